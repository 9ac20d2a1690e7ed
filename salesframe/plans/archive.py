"""Archive of opportunity changes in a folder partitioned by month of change.

The archive is written with dynamic partition overwrite: a run replaces
exactly the month partitions present in its input and leaves every other
month alone, so a rerun on the same input rewrites the same rows and never
duplicates them. Rows are gathered by month first, and large months are split
again, so that the number of files follows the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salesframe.session import new_run_dir
from salesframe.sources.raw import read_raw
from salesframe.sources.schemas import raw_schema

PARTITION = "month_start"


def write_monthly_archive(df: DataFrame, out_dir: str, ts_col: str) -> None:
    """Write ``df`` unchanged below ``out_dir``, one partition per month of ``ts_col``.

    A NULL ``ts_col`` goes to the default (NULL) partition.
    """
    (
        df.withColumn(PARTITION, F.trunc(F.col(ts_col), "month"))
        .hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(out_dir)
    )


def read_monthly_archive(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Read an archive written by ``write_monthly_archive``, month as a date column."""
    full = StructType([*schema.fields, StructField(PARTITION, DateType())])
    return spark.read.schema(full).parquet(out_dir)


def partition_report(archive: DataFrame, months: DataFrame, ts_col: str) -> DataFrame:
    """Rows, first and last change of each archived month listed in ``months``."""
    listed = months.select(F.col(PARTITION).alias("_listed")).distinct()
    present = archive.join(listed, F.col(PARTITION).eqNullSafe(F.col("_listed")), "left_semi")
    return present.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(ts_col).alias("first_change"),
        F.max(ts_col).alias("last_change"),
    )


def archive_history(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Archive every opportunity_history row by month of createddate; report each partition."""
    history = read_raw(spark, base_dir, "opportunity_history")
    write_monthly_archive(history, out_dir, "createddate")
    stored = read_monthly_archive(spark, out_dir, raw_schema("opportunity_history"))
    months = history.select(F.trunc("createddate", "month").alias(PARTITION))
    return partition_report(stored, months, "createddate")


def archive_history_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive opportunity changes into a fresh folder and report the partitions written."""
    return archive_history(spark, base_dir, new_run_dir(spark, "archive_history_by_month"))


# Reference SQL of the partition report.
ARCHIVE_HISTORY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', createddate) AS DATE) AS month_start, COUNT(*) AS n_rows,
       MIN(createddate) AS first_change, MAX(createddate) AS last_change
FROM opportunity_history GROUP BY 1
"""
