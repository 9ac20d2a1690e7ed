"""Data tests. Each returns its violations as a DataFrame; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent.field``.

    A left anti join; the parent side is reduced to its distinct keys first so
    that repeated parent rows cannot inflate the build side.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(
    df: DataFrame, col: str, values: Sequence[str], count_name: str = "n_rows"
) -> DataFrame:
    """Distinct values outside ``values`` (exact comparison), with row counts; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Combinations of ``cols`` held by more than one row; NULLs group together."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


#: Longer texts are compared by their digest, which takes as many characters.
LONG_VALUE = 64


def _column_id(table_name: Column, column_name: Column) -> Column:
    """A number that stands for one column of one table, so that cells need not carry both names."""
    return F.xxhash64(table_name, column_name)


def table_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot a table to one row per cell: (column_id, text, instant), equal where the values are.

    Dates and wall times stand in ``instant``, which takes a quarter of the space of their text; all other values
    stand in ``text``. Both are NULL for a NULL value.
    """
    cells = []
    for f in df.schema:
        value, kind = F.col(f.name), f.dataType.typeName()
        if kind in ("double", "float"):
            value += F.lit(0.0)  # makes -0.0 the same as 0.0
        timed = kind in ("date", "timestamp_ntz")
        text, instant = (F.lit(None), value) if timed else (value, F.lit(None))
        column_id = _column_id(F.lit(table_name), F.lit(f.name))
        cells.append(F.struct(column_id.alias("column_id"), text.cast("string").alias("text"), instant.cast("timestamp_ntz").alias("instant")))
    short = F.when(F.length("cell.text") >= LONG_VALUE, F.sha2("cell.text", 256)).otherwise(F.col("cell.text"))
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.column_id", short.alias("text"), "cell.instant")


def profile_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Row count, NULL count, distinct non-NULL count and NULL share of each of ``columns`` (table_name, column_name).

    Two plain aggregations instead of a distinct aggregate: first per
    (column, value), which partial aggregation shrinks map-side however often
    a value repeats, then per column. Every row yields one cell per column, so
    a column's cell count is its table's row count. A table without rows has
    counts of 0 and no share.
    """
    per_value = cells.groupBy("column_id", "text", "instant").agg(F.count(F.lit(1)).alias("_n"))
    is_null = F.col("text").isNull() & F.col("instant").isNull()
    counts = per_value.groupBy("column_id").agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(is_null, F.col("_n"))).alias("n_nulls"), F.count(F.when(~is_null, True)).alias("n_distinct")
    )
    named = columns.withColumn("column_id", _column_id(F.col("table_name"), F.col("column_name")))
    found = named.join(counts, "column_id", "left").drop("column_id").fillna(0, ["n_rows", "n_nulls", "n_distinct"])
    return found.withColumn("null_share", F.try_divide(F.col("n_nulls").cast("double"), F.col("n_rows").cast("double")))


def count_orphans_by_link(refs: DataFrame, keys: DataFrame, links: DataFrame) -> DataFrame:
    """Checked and orphaned references per link, for many links in one plan.

    ``refs`` holds (child_table, child_column, parent_table, ref), ``keys``
    (parent_table, key) and ``links`` one row per (child_table, child_column,
    parent_table) to report. References are first counted per distinct value,
    so a value that a third of the rows carry reaches the join as one row;
    parent keys are deduplicated, so no reference is counted twice.
    """
    link = ["child_table", "child_column", "parent_table"]
    per_value = refs.where(F.col("ref").isNotNull()).groupBy(*link, "ref").agg(F.count(F.lit(1)).alias("_n"))
    found = keys.where(F.col("key").isNotNull()).select("parent_table", "key").distinct().withColumn("_found", F.lit(True))
    joined = per_value.join(
        found, (per_value["parent_table"] == found["parent_table"]) & (F.col("ref") == F.col("key")), "left"
    ).select(*[per_value[c] for c in link], "_n", "_found")
    counts = joined.groupBy(*link).agg(
        F.sum("_n").alias("n_checked"), F.sum(F.when(F.col("_found").isNull(), F.col("_n"))).alias("n_orphans")
    )
    return links.join(counts, link, "left").select(
        *link,
        F.coalesce("n_checked", F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce("n_orphans", F.lit(0)).cast("bigint").alias("n_orphans"),
    )
