"""Ordered change sequences per key: numbering, neighbours and running totals.

A plain window partitioned by the key puts every change of one key into one
task. Change tables are skewed (one opportunity may hold a tenth of all
changes), so large keys are range-partitioned by key and order first.
Spark takes the ranges from the data, so they are of similar size, and a large
key spans several of them. Each (key, range) has a window of its own, and a
small summary per range stitches them together: row offsets, the last row of
the range before and the first row of the one after. The result equals the
single-window computation.

``sequence_neighbors`` does so only for keys that hold more than an even share
of the rows; all others need a single window. ``running_total`` cuts all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import cut_lineage


def _in_ranges(df: DataFrame, key: str, order: Sequence[str], parts: int | None) -> DataFrame:
    """Add ``_bucket``, which ascends with key and order; stored, since a rerun could cut elsewhere."""
    ranges = [key, *order] if parts is None else [parts, key, *order]
    return cut_lineage(df.repartitionByRange(*ranges).withColumn("_bucket", F.spark_partition_id()))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def sequence_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    parts: int | None = None,
) -> DataFrame:
    """Number each key's rows in ``order`` and add the neighbours' values.

    Adds ``seq`` (1 for the first row), ``is_last``, and for each column ``c``
    in ``cols`` the columns ``prev_<c>`` and ``next_<c>`` (NULL at the ends).
    Rows with a NULL key are dropped.
    ``order`` must be a total order within a key (end it with a unique id).
    ``parts`` is the number of even shares, by default that of shuffle partitions;
    a key that holds more than one share is cut into ranges.
    """
    rows = cut_lineage(df.where(F.col(key).isNotNull()))
    share = rows.count() / (parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Fewer keys than there are shares, whatever the size of the data.
    large = cut_lineage(rows.groupBy(key).count().where(F.col("count") > share).select(key))
    if large.isEmpty():
        return _neighbors_by_key(rows, key, order, cols)
    others = _neighbors_by_key(rows.join(F.broadcast(large), key, "left_anti"), key, order, cols)
    return others.unionByName(_neighbors_in_ranges(rows.join(F.broadcast(large), key, "left_semi"), key, order, cols, parts))


def _neighbors_by_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``sequence_neighbors`` with all rows of a key in one task."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    neighbors = [x for c in cols for x in (F.lag(c).over(w).alias(f"prev_{c}"), F.lead(c).over(w).alias(f"next_{c}"))]
    return df.select(
        key,
        *[c for c in df.columns if c != key],
        *neighbors,
        F.row_number().over(w).cast("bigint").alias("seq"),
        F.lead(F.lit(True)).over(w).isNull().alias("is_last"),
    )


def _neighbors_in_ranges(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], parts: int | None) -> DataFrame:
    """``sequence_neighbors`` with the rows of a key dealt out to several tasks."""
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    b = _in_ranges(df, key, order, parts)
    w = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    inner = b.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))

    ordering = _order_struct(order)
    stats = b.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min_by(F.col(c), ordering).alias(f"_first_{c}") for c in cols],
        *[F.max_by(F.col(c), ordering).alias(f"_last_{c}") for c in cols],
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        key,
        "_bucket",
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        (F.lead("_n").over(wb).isNull()).alias("_last_bucket"),
        *[F.lag(f"_last_{c}").over(wb).alias(f"_before_{c}") for c in cols],
        *[F.lead(f"_first_{c}").over(wb).alias(f"_after_{c}") for c in cols],
    )
    out = inner.join(stats, [key, "_bucket"])
    first_in_bucket = F.col("_rn") == 1
    last_in_bucket = F.col("_rn") == F.col("_n")
    out = out.withColumns(
        {
            "seq": (F.col("_offset") + F.col("_rn")).cast("bigint"),
            "is_last": last_in_bucket & F.col("_last_bucket"),
            **{f"prev_{c}": F.when(first_in_bucket, F.col(f"_before_{c}")).otherwise(F.col(f"prev_{c}")) for c in cols},
            **{f"next_{c}": F.when(last_in_bucket, F.col(f"_after_{c}")).otherwise(F.col(f"next_{c}")) for c in cols},
        }
    )
    helpers = ["_bucket", "_rn", "_n", "_offset", "_last_bucket"]
    helpers += [f"_{p}_{c}" for c in cols for p in ("first", "last", "before", "after")]
    return out.drop(*helpers)


def running_total(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    parts: int | None = None,
) -> DataFrame:
    """Cumulative sum of ``value`` within each key in ``order``, as column ``name``.

    NULL values add nothing; the total stays NULL while every value so far is
    NULL. Computed per (key, range) and offset by the sums of earlier ranges.
    """
    b = _in_ranges(df, key, order, parts)
    w = (
        Window.partitionBy(key, "_bucket")
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = b.withColumn("_inner_sum", F.sum(value).over(w))
    totals = b.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_sum"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_bucket", F.sum("_bucket_sum").over(wb).alias("_before_sum"))
    out = inner.join(totals, [key, "_bucket"])
    total = F.when(
        F.col("_inner_sum").isNull() & F.col("_before_sum").isNull(), F.lit(None)
    ).otherwise(F.coalesce("_before_sum", F.lit(0)) + F.coalesce("_inner_sum", F.lit(0)))
    return out.withColumn(name, total).drop("_bucket", "_inner_sum", "_before_sum")


def last_in_sequence(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the greatest row in ``order``.

    A grouped ``max_by`` rather than a window: partial aggregation reduces a
    hot key to one row per input partition before the shuffle.
    """
    ordering = _order_struct(order)
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_last")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])
