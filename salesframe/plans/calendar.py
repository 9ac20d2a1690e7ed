"""Calendar dimension over the span of opportunity close dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.plans.common import raw


def date_dimension_between(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` (dates, both included) with calendar and ISO parts."""
    n_days = (end - start).days + 1
    days = spark.range(0, max(n_days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    iso_weekday = F.weekday("date_day") + 1  # Monday 1 .. Sunday 7
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.extract(F.lit("YEAROFWEEK"), F.col("date_day")).cast("int").alias("iso_year"),
        F.weekofyear("date_day").alias("iso_week"),
        iso_weekday.cast("int").alias("iso_weekday"),
        F.trunc("date_day", "month").alias("month_start"),
        F.date_sub("date_day", (iso_weekday - 1).cast("int")).alias("week_start"),
    )


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day from the earliest to the latest opportunity close date."""
    bounds = raw(spark, base_dir, "opportunities").agg(F.min("closedate"), F.max("closedate")).first()
    if bounds[0] is None:
        return spark.createDataFrame(
            [],
            "date_day date, year int, quarter int, month int, day_of_month int, iso_year int, iso_week int, "
            "iso_weekday int, month_start date, week_start date",
        )
    return date_dimension_between(spark, bounds[0], bounds[1])
