"""Current versions of records in appended extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "id", order: str = "systemmodstamp") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Appended extracts repeat a record as later versions; rows equal in key and
    order are identical copies, so any one of them may stand for the group.
    The ``row_number() = 1`` filter lets Spark insert a partial group limit
    before the shuffle, so repeated versions are dropped map-side. Rows with a
    NULL key are dropped.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are identical copies."""
    return df.dropDuplicates([key])
