"""Shared inputs of the jobs: raw tables and their current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.versions import distinct_by_key, latest_version
from salesframe.sources.raw import read_raw

MONEY_SUM = "decimal(28,2)"


def raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A raw table read with its declared schema."""
    return read_raw(spark, base_dir, table)


def current(spark: SparkSession, base_dir: str, table: str, cols: list[str] | None = None) -> DataFrame:
    """Current version of each record: the row with the greatest systemmodstamp per id.

    ``cols`` narrows the columns first, so the scan reads only what is used.
    """
    df = read_raw(spark, base_dir, table)
    if cols is not None:
        keep = list(dict.fromkeys(["id", "systemmodstamp", *cols]))
        df = df.select(*keep)
    return latest_version(df)


def changes(spark: SparkSession, base_dir: str, table: str, key: str, cols: list[str] | None = None) -> DataFrame:
    """A change-history table with identical repeated rows taken once and NULL ``key`` excluded.

    Rows equal in id are identical copies, so deduplicating on id suffices.
    """
    df = read_raw(spark, base_dir, table)
    if cols is not None:
        df = df.select(*list(dict.fromkeys(["id", key, *cols])))
    return distinct_by_key(df.where(F.col(key).isNotNull()), "id")


def money_sum(col: str) -> F.Column:
    """Sum of a money column as decimal(28,2); NULL when every value is NULL."""
    return F.sum(col).cast(MONEY_SUM)


def money_sum_or_zero(col: str) -> F.Column:
    """Sum of the non-NULL values of a money column as decimal(28,2); 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)
