"""Raw table schemas, readers and static lookup files."""

from salesframe.sources.raw import MissingColumnError, read_lookup_csv, read_raw, table_path
from salesframe.sources.schemas import ID_COLUMNS, RAW_DDL, RAW_TABLES, raw_columns, raw_schema

__all__ = [
    "ID_COLUMNS",
    "RAW_DDL",
    "RAW_TABLES",
    "MissingColumnError",
    "raw_columns",
    "raw_schema",
    "read_lookup_csv",
    "read_raw",
    "table_path",
]
