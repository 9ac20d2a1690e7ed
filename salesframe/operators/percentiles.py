"""Exact percentiles per group without holding a group's values in one buffer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, key: str, value: str, shares: Mapping[str, float]) -> DataFrame:
    """Percentiles of a numeric column per ``key``, interpolated between the closest ranks.

    ``shares`` maps the name of each result column to a share from 0 to 1. The
    values are counted per whole number first; only those numbers that hold a
    wanted rank have their values put in order. NULL values don't count, and a
    NULL key is a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_whole", F.floor("_value"))
    upto = Window.partitionBy(key).orderBy("_whole")
    wholes = counts.groupBy(key, "_whole").agg(F.sum("_n").alias("_in_whole"))
    wholes = wholes.withColumns(
        {"_before": F.sum("_in_whole").over(upto) - F.col("_in_whole"), "_total": F.sum("_in_whole").over(Window.partitionBy(key))}
    )
    place = {name: F.lit(float(share)) * (F.col("_total") - 1) for name, share in shares.items()}
    ranks = F.array(*[end(at) for at in place.values() for end in (F.floor, F.ceil)])
    first, after = F.col("_before"), F.col("_before") + F.col("_in_whole")
    wholes = wholes.where(F.exists(ranks, lambda rank: (rank >= first) & (rank < after)))
    wholes = wholes.select(F.col(key).alias("_key"), F.col("_whole").alias("_at"), "_before", "_total")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_whole") == F.col("_at"))
    ordered = Window.partitionBy(key, "_whole").orderBy("_value")
    rows = counts.join(wholes, same).withColumn("_last", F.col("_before") + F.sum("_n").over(ordered) - 1)

    def at_rank(rank: F.Column) -> F.Column:
        return F.max(F.when((rank > F.col("_last") - F.col("_n")) & (rank <= F.col("_last")), F.col("_value")))

    found = []
    for name, at in place.items():
        low, high = at_rank(F.floor(at)), at_rank(F.ceil(at))
        found.append((low + (high - low) * F.max(at - F.floor(at))).alias(name))
    return rows.groupBy(key).agg(*found)
