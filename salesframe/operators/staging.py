"""Staging projections: rename the record id and pass the raw columns through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.sources.schemas import ID_COLUMNS, raw_columns


def staging_view_name(table: str) -> str:
    """Name of the staging relation of a raw table."""
    return f"stg_crm__{table}"


def stage(raw: DataFrame, table: str) -> DataFrame:
    """Rename ``id`` to the table's id column and keep the other raw columns in order.

    No filter, cast, deduplication or other rename. A declared column that the
    input lacks raises an analysis error; undeclared input columns are dropped.
    """
    cols = raw_columns(table)
    return raw.select(F.col("id").alias(ID_COLUMNS[table]), *[F.col(c) for c in cols[1:]])
