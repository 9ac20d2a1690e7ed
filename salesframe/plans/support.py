"""Support-case reports: current cases, resolution times, backlog, status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.text import strip_space
from salesframe.functions.time import seconds_between
from salesframe.operators.percentiles import exact_percentiles
from salesframe.operators.sequences import sequence_neighbors
from salesframe.plans.common import changes, current, raw

CASE_ORDER = ["lastmodifieddate", "id"]


def current_support_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version (greatest systemmodstamp) of every case id, all raw columns."""
    return current(spark, base_dir, "support_cases")


def case_resolution_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priority: closed cases and mean, median and 90th percentile of hours to close.

    The percentiles are exact, interpolated between the closest ranks.
    """
    cases = current(spark, base_dir, "support_cases", ["priority", "isclosed", "closeddate", "createddate"]).where(
        (F.col("isclosed") == F.lit(True)) & F.col("closeddate").isNotNull()
    )
    hours = seconds_between("createddate", "closeddate") / 3600.0
    cases = cases.select("priority", hours.alias("_h"))
    means = cases.groupBy("priority").agg(F.count(F.lit(1)).alias("n_cases"), F.avg("_h").alias("avg_hours"))
    ranks = exact_percentiles(cases, "priority", "_h", {"median_hours": 0.5, "p90_hours": 0.9})
    return means.join(ranks.withColumnRenamed("priority", "_p"), F.col("priority").eqNullSafe(F.col("_p")), "left").drop("_p")


def open_case_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases open at the end of each day, with the day's openings and closings.

    A running sum over day-level deltas (+1 on the creation day, -1 on the day
    a case stops being open), so the work is one row per case plus one per day.
    """
    cases = current(spark, base_dir, "support_cases", ["createddate", "closeddate"])
    created = F.to_date("createddate")
    # A case created at D counts from the end of D; closed at C it stops
    # counting from the end of C (closeddate >= D + 1 day means open at D).
    closed = F.to_date("closeddate")
    opens = cases.select(created.alias("day"), F.lit(1).alias("d_open"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    stops = cases.where(F.col("closeddate").isNotNull()).select(
        F.when(closed >= created, closed).otherwise(created).alias("day"),
        F.lit(-1).alias("d_open"),
        F.lit(0).alias("opened"),
        F.lit(0).alias("closed"),
    )
    closings = cases.where(F.col("closeddate").isNotNull()).select(
        closed.alias("day"), F.lit(0).alias("d_open"), F.lit(0).alias("opened"), F.lit(1).alias("closed")
    )
    per_day = opens.unionByName(stops).unionByName(closings).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("d_open").alias("d_open"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    bounds = cases.agg(
        F.min(created).alias("lo"),
        F.greatest(F.max(created), F.max(closed)).alias("hi"),
    ).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, open_cases bigint, opened bigint, closed bigint")
    days = spark.range(0, (bounds["hi"] - bounds["lo"]).days + 1).select(
        F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("day")
    )
    filled = days.join(per_day, "day", "left").na.fill(0, ["d_open", "opened", "closed"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "day",
        F.sum("d_open").over(w).cast("bigint").alias("open_cases"),
        F.col("opened").cast("bigint").alias("opened"),
        F.col("closed").cast("bigint").alias("closed"),
    )


def _case_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    h = changes(spark, base_dir, "case_history", "caseid", ["status", "lastmodifieddate"])
    return h.withColumn("status", strip_space("status"))


def case_status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed status: intervals spent in it and their total and mean hours."""
    seq = sequence_neighbors(_case_changes(spark, base_dir), "caseid", CASE_ORDER, ["lastmodifieddate"])
    hours = F.when(~F.col("is_last"), seconds_between("lastmodifieddate", "next_lastmodifieddate") / 3600.0)
    return seq.withColumn("_h", hours).groupBy("status").agg(
        F.count("_h").alias("n_intervals"), F.sum("_h").alias("total_hours"), F.avg("_h").alias("avg_hours")
    )


def reopened_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases whose history shows a non-closed status right after a closed one."""
    seq = sequence_neighbors(_case_changes(spark, base_dir), "caseid", CASE_ORDER, ["status"])

    def closed(c: str) -> Column:
        return F.coalesce(F.lower(F.col(c)) == F.lit("closed"), F.lit(False))

    reopens = seq.where(closed("prev_status") & ~closed("status"))
    return reopens.groupBy("caseid").agg(
        F.count(F.lit(1)).alias("n_reopens"), F.min("lastmodifieddate").alias("first_reopen_at")
    )


def escalation_rate_by_product_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product family: cases, escalated cases and their share."""
    cases = current(spark, base_dir, "support_cases", ["productid", "isescalated"])
    families = raw(spark, base_dir, "products").select(F.col("id").alias("productid"), "family")
    return (
        cases.join(families, "productid", "left")
        .groupBy("family")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count(F.when(F.col("isescalated") == F.lit(True), 1)).alias("n_escalated"),
        )
        .withColumn("escalation_rate", (F.col("n_escalated") / F.col("n_cases")).cast("double"))
    )


def products_without_active_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with no usable (active, not deleted, not archived) price-book entry."""
    entries = raw(spark, base_dir, "pricebook_entries")
    usable = (
        entries.where(
            (F.col("isactive") == F.lit(True))
            & ~F.coalesce(F.col("isdeleted"), F.lit(False))
            & ~F.coalesce(F.col("isarchived"), F.lit(False))
        )
        .select(F.col("product2id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    products = raw(spark, base_dir, "products").select("id", "name", "isactive")
    return products.join(usable, "id", "left_anti")


def price_spread_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: active prices, price books, lowest and highest unit price and their spread."""
    entries = raw(spark, base_dir, "pricebook_entries").where(
        (F.col("isactive") == F.lit(True)) & ~F.coalesce(F.col("isdeleted"), F.lit(False))
    )
    per_product = entries.where(F.col("product2id").isNotNull()).groupBy("product2id").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.count_distinct("pricebook2id").alias("n_books"),
        F.min("unitprice").alias("min_price"),
        F.max("unitprice").alias("max_price"),
    )
    names = raw(spark, base_dir, "products").select(F.col("id").alias("product2id"), "name")
    return per_product.join(names, "product2id", "left").select(
        "product2id",
        "name",
        "n_prices",
        "n_books",
        "min_price",
        "max_price",
        (F.col("max_price") - F.col("min_price")).cast("decimal(18,2)").alias("spread"),
    )


# Reference SQL. ``s`` is the current version of each case.
_S = "s AS (SELECT * FROM support_cases QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
_CH = "h AS (SELECT DISTINCT id, caseid, trim(status, ' \t\n\r') AS status, lastmodifieddate FROM case_history WHERE caseid IS NOT NULL)"
_CW = "OVER (PARTITION BY caseid ORDER BY lastmodifieddate, id)"

CURRENT_SUPPORT_CASES_SQL = f"WITH {_S} SELECT * FROM s"

CASE_RESOLUTION_BY_PRIORITY_SQL = f"""
WITH {_S}, r AS (SELECT priority, (epoch_us(closeddate) - epoch_us(createddate)) / 3600e6 AS h
                 FROM s WHERE isclosed AND closeddate IS NOT NULL)
SELECT priority, COUNT(*) AS n_cases, AVG(h) AS avg_hours, quantile_cont(h, 0.5) AS median_hours,
       quantile_cont(h, 0.9) AS p90_hours
FROM r GROUP BY priority
"""

OPEN_CASE_BACKLOG_DAILY_SQL = f"""
WITH {_S},
days AS (SELECT CAST(unnest(generate_series(
           (SELECT MIN(CAST(createddate AS DATE)) FROM s),
           (SELECT GREATEST(MAX(CAST(createddate AS DATE)), MAX(CAST(closeddate AS DATE))) FROM s),
           INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day,
       (SELECT COUNT(*) FROM s WHERE s.createddate < d.day + INTERVAL 1 DAY
          AND (s.closeddate IS NULL OR s.closeddate >= d.day + INTERVAL 1 DAY)) AS open_cases,
       (SELECT COUNT(*) FROM s WHERE CAST(s.createddate AS DATE) = d.day) AS opened,
       (SELECT COUNT(*) FROM s WHERE CAST(s.closeddate AS DATE) = d.day) AS closed
FROM days d
"""

CASE_STATUS_DURATIONS_SQL = f"""
WITH {_CH}, x AS (SELECT status, (epoch_us(LEAD(lastmodifieddate) {_CW}) - epoch_us(lastmodifieddate)) / 3600e6 AS hrs FROM h)
SELECT status, COUNT(hrs) AS n_intervals, SUM(hrs) AS total_hours, AVG(hrs) AS avg_hours FROM x GROUP BY status
"""

REOPENED_CASES_SQL = f"""
WITH {_CH}, x AS (SELECT caseid, lastmodifieddate, COALESCE(lower(status) = 'closed', false) AS is_closed,
                         LAG(COALESCE(lower(status) = 'closed', false)) {_CW} AS prev_closed FROM h)
SELECT caseid, COUNT(*) AS n_reopens, MIN(lastmodifieddate) AS first_reopen_at
FROM x WHERE prev_closed AND NOT is_closed GROUP BY caseid
"""

ESCALATION_RATE_BY_PRODUCT_FAMILY_SQL = f"""
WITH {_S}
SELECT p.family, COUNT(*) AS n_cases, COUNT(*) FILTER (WHERE s.isescalated) AS n_escalated,
       COUNT(*) FILTER (WHERE s.isescalated) / COUNT(*) AS escalation_rate
FROM s LEFT JOIN products p ON p.id = s.productid GROUP BY p.family
"""

PRODUCTS_WITHOUT_ACTIVE_PRICE_SQL = """
SELECT id, name, isactive FROM products p WHERE NOT EXISTS (
  SELECT 1 FROM pricebook_entries e WHERE e.product2id = p.id AND e.isactive
    AND e.isdeleted IS NOT TRUE AND e.isarchived IS NOT TRUE)
"""

PRICE_SPREAD_PER_PRODUCT_SQL = """
SELECT e.product2id, p.name, COUNT(*) AS n_prices, COUNT(DISTINCT e.pricebook2id) AS n_books,
       MIN(e.unitprice) AS min_price, MAX(e.unitprice) AS max_price, MAX(e.unitprice) - MIN(e.unitprice) AS spread
FROM pricebook_entries e LEFT JOIN products p ON p.id = e.product2id
WHERE e.isactive AND e.isdeleted IS NOT TRUE AND e.product2id IS NOT NULL
GROUP BY e.product2id, p.name
"""
