"""Readers for the raw CRM extract tables and static lookups."""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from salesframe.sources.schemas import raw_schema


class MissingColumnError(ValueError):
    """A raw table lacks a column of its declared schema."""


def table_path(base_dir: str, table: str) -> str:
    """Location of one raw table below ``base_dir`` (a parquet file or folder)."""
    return os.path.join(base_dir, f"{table}.parquet")


def check_columns(found: StructType, declared: StructType, what: str) -> None:
    """Fail when ``found`` lacks a declared column or holds it with another type."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{what}: missing declared column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} ({have[f.name].simpleString()} instead of {f.dataType.simpleString()})"
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise MissingColumnError(f"{what}: column(s) with another type: {', '.join(wrong)}")


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The file footer is checked first, so that a missing column fails the read
    instead of silently turning into NULLs. Only the declared columns are
    returned, in declared order; Catalyst prunes unused ones at the scan.
    """
    schema = raw_schema(table)
    path = table_path(base_dir, table)
    check_columns(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a small static CSV lookup (with a header row) under a declared schema.

    A plain local path (such as a file shipped inside this package) exists on
    the driver only, so it is read there and handed to Spark as a small local
    relation; a URI (``scheme://...``) is read by Spark itself. A row that does
    not fit the schema fails the read.
    """
    if "://" in path or path.startswith("file:"):
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    struct = schema if isinstance(schema, StructType) else _ddl_struct(schema)
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    header, body = rows[0], rows[1:]
    if header != struct.fieldNames():
        raise ValueError(f"{path}: header {header} does not match schema {struct.fieldNames()}")
    converted = [tuple(_convert(v, f.dataType) for v, f in zip(r, struct.fields, strict=True)) for r in body if r]
    return spark.createDataFrame(converted, struct)


def _ddl_struct(ddl: str) -> StructType:
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, {"string": StringType(), "double": DoubleType()}[type_name], True))
    return StructType(fields)


def _convert(value: str, data_type):
    if value == "":
        return None
    if isinstance(data_type, DoubleType):
        return float(value)
    return value
