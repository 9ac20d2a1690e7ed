"""Analyses of the opportunity change history.

Every job takes identical repeated rows once (rows equal in id are copies),
excludes changes without an opportunity, and orders each opportunity's
changes by (createddate, id), so late-loaded rows take their place by when
they happened, not by file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.time import seconds_between, utc_to_local
from salesframe.operators.sequences import last_in_sequence, sequence_neighbors
from salesframe.plans.common import MONEY_SUM, changes, raw

ORDER = ["createddate", "id"]


def _history(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    return changes(spark, base_dir, "opportunity_history", "opportunityid", cols)


def stage_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change with its position and the previous and next stage of its opportunity."""
    h = _history(spark, base_dir, ["createddate", "stagename"])
    seq = sequence_neighbors(h, "opportunityid", ORDER, ["stagename"])
    return seq.select("id", "opportunityid", "createddate", "stagename", "seq", "prev_stagename", "next_stagename")


def stage_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stage is followed by each other stage (same-stage moves count)."""
    h = _history(spark, base_dir, ["createddate", "stagename"])
    seq = sequence_neighbors(h, "opportunityid", ORDER, ["stagename"])
    return (
        seq.where(~F.col("is_last"))
        .groupBy(F.col("stagename").alias("from_stage"), F.col("next_stagename").alias("to_stage"))
        .agg(F.count(F.lit(1)).alias("n_moves"))
    )


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, mean and longest stay (in days) per stage; a change lasts until the next one."""
    h = _history(spark, base_dir, ["createddate", "stagename"])
    seq = sequence_neighbors(h, "opportunityid", ORDER, ["createddate"])
    days = F.when(~F.col("is_last"), seconds_between("createddate", "next_createddate") / 86400.0)
    return (
        seq.withColumn("_days", days)
        .groupBy("stagename")
        .agg(
            F.count("_days").alias("n_intervals"),
            F.avg("_days").alias("avg_days"),
            F.max("_days").alias("max_days"),
        )
    )


def latest_change_per_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each opportunity's last change and its number of distinct changes."""
    h = _history(spark, base_dir, ["createddate", "stagename", "amount", "closedate"])
    last = last_in_sequence(h, "opportunityid", ORDER, ["id", "createddate", "stagename", "amount", "closedate"])
    counts = h.groupBy("opportunityid").agg(F.count(F.lit(1)).alias("n_changes"))
    return last.join(counts, "opportunityid").select(
        "opportunityid", "id", "createddate", "stagename", "amount", "closedate", "n_changes"
    )


def slipped_close_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities whose close date was pushed later: how often, by how many days, last when."""
    h = _history(spark, base_dir, ["createddate", "closedate", "prevclosedate"])
    slips = h.where(
        F.col("closedate").isNotNull() & F.col("prevclosedate").isNotNull() & (F.col("closedate") > F.col("prevclosedate"))
    )
    return slips.groupBy("opportunityid").agg(
        F.count(F.lit(1)).alias("n_slips"),
        F.sum(F.datediff("closedate", "prevclosedate")).cast("bigint").alias("days_slipped"),
        F.max("createddate").alias("last_slip_at"),
    )


def amount_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of change: amount raises, cuts and the net change."""
    h = changes(spark, base_dir, "opportunity_history", "id", ["createddate", "amount", "prevamount"])
    moved = h.where(
        F.col("amount").isNotNull() & F.col("prevamount").isNotNull() & (F.col("amount") != F.col("prevamount"))
    )
    return moved.groupBy(F.trunc(F.to_date("createddate"), "month").alias("month_start")).agg(
        F.count(F.when(F.col("amount") > F.col("prevamount"), 1)).alias("n_raised"),
        F.count(F.when(F.col("amount") < F.col("prevamount"), 1)).alias("n_cut"),
        F.sum(F.col("amount") - F.col("prevamount")).cast(MONEY_SUM).alias("net_change"),
    )


def stage_mix_as_of_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities and amount per stage as they stood at every month end.

    A change is an opportunity's state from its own month until the month
    before its next change (or the last month). Instead of expanding every
    opportunity over every month, each change adds +1 (and its amount) to its
    stage at its first month and -1 at the month it stops counting; running
    sums per stage over the months then give the state at each month end.
    The expanded grid is stages x months, independent of the data volume.
    """
    h = _history(spark, base_dir, ["createddate", "stagename", "amount"])
    seq = sequence_neighbors(h, "opportunityid", ORDER, ["createddate"])

    def month(c: str) -> Column:
        return F.trunc(F.to_date(c), "month")

    spans = (
        seq.select(
            "stagename",
            "amount",
            month("createddate").alias("start"),
            F.when(~F.col("is_last"), month("next_createddate")).alias("stop"),
        )
        .where(F.col("stop").isNull() | (F.col("start") < F.col("stop")))
    )
    # A row for each end of a span, made in one pass over the spans; a span without a stop has one end.
    ends = spans.unpivot(["stagename", "amount"], ["start", "stop"], "end", "month").where("end = 'start' or month is not null")

    def delta(c: Column) -> Column:
        return F.sum(F.when(F.col("end") == "start", c).otherwise(-c))

    deltas = ends.groupBy("stagename", "month").agg(
        delta(F.lit(1)).alias("d_n"),
        delta(F.coalesce(F.col("amount"), F.lit(0))).alias("d_amt"),
        delta(F.when(F.col("amount").isNotNull(), 1).otherwise(0)).alias("d_has"),
    )
    w = Window.partitionBy("stagename").orderBy("month")
    running = deltas.select(
        "stagename",
        "month",
        F.sum("d_n").over(w).alias("n"),
        F.sum("d_amt").over(w).alias("amt"),
        F.sum("d_has").over(w).alias("has"),
        F.lead("month").over(w).alias("next_month"),
        # The newest change starts a span, so the last month of all is among these few rows.
        F.max("month").over(Window.partitionBy()).alias("last_month"),
    )
    grid = running.select(
        "stagename",
        "n",
        "amt",
        "has",
        F.explode(
            F.sequence(
                F.col("month"),
                F.coalesce(F.add_months(F.col("next_month"), -1), F.col("last_month")),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    return grid.where(F.col("n") > 0).select(
        F.last_day("month").alias("month_end"),
        "stagename",
        F.col("n").cast("bigint").alias("n_opportunities"),
        F.when(F.col("has") > 0, F.col("amt")).cast(MONEY_SUM).alias("total_amount"),
    )


def history_in_project_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change with its UTC instants converted to Europe/Berlin wall time."""
    h = raw(spark, base_dir, "opportunity_history")
    return h.select(
        "id",
        "opportunityid",
        "createddate",
        utc_to_local("createddate").alias("createddate_local"),
        utc_to_local("systemmodstamp").alias("systemmodstamp_local"),
    )


def approx_daily_active_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: estimated distinct opportunities changed (HyperLogLog++) and exact change rows."""
    h = raw(spark, base_dir, "opportunity_history").select("opportunityid", "createddate")
    return (
        h.groupBy(F.to_date("createddate").alias("day"))
        .agg(
            F.approx_count_distinct("opportunityid", rsd=0.01).alias("approx_opportunities"),
            F.count(F.lit(1)).alias("n_changes"),
            F.count("opportunityid").alias("_with_opportunity"),
        )
        .where(F.col("_with_opportunity") > 0)
        .drop("_with_opportunity")
    )


def approx_frequent_change_authors(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Users who recorded at least ``share`` of all changes, with their counts.

    Counting per author is a grouped aggregate with map-side combining, whose
    output has one row per author, so the counts are exact at no extra cost;
    the row total comes from the parquet footers.
    """
    h = raw(spark, base_dir, "opportunity_history").select("createdbyid")
    n = h.count()
    per_author = h.where(F.col("createdbyid").isNotNull()).groupBy("createdbyid").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return per_author.where(F.col("est_count") >= F.lit(share * n))


# Reference SQL. ``h`` is the deduplicated history with an opportunity.
_H = "h AS (SELECT DISTINCT * FROM opportunity_history WHERE opportunityid IS NOT NULL)"
_W = "OVER (PARTITION BY opportunityid ORDER BY createddate, id)"

STAGE_TRANSITIONS_SQL = f"""
WITH {_H}
SELECT id, opportunityid, createddate, stagename,
       ROW_NUMBER() {_W} AS seq,
       LAG(stagename) {_W} AS prev_stagename,
       LEAD(stagename) {_W} AS next_stagename
FROM h
"""

STAGE_TRANSITION_MATRIX_SQL = f"""
WITH {_H}, s AS (
  SELECT stagename AS from_stage, LEAD(stagename) {_W} AS to_stage,
         LEAD(id) {_W} AS next_id FROM h)
SELECT from_stage, to_stage, COUNT(*) AS n_moves FROM s WHERE next_id IS NOT NULL GROUP BY from_stage, to_stage
"""

STAGE_DURATIONS_SQL = f"""
WITH {_H}, s AS (
  SELECT stagename, epoch_us(LEAD(createddate) {_W}) - epoch_us(createddate) AS us FROM h)
SELECT stagename, COUNT(us) AS n_intervals, AVG(us / 86400e6) AS avg_days, MAX(us / 86400e6) AS max_days
FROM s GROUP BY stagename
"""

LATEST_CHANGE_PER_OPPORTUNITY_SQL = f"""
WITH {_H}
SELECT opportunityid, id, createddate, stagename, amount, closedate,
       COUNT(*) OVER (PARTITION BY opportunityid) AS n_changes
FROM h QUALIFY ROW_NUMBER() OVER (PARTITION BY opportunityid ORDER BY createddate DESC, id DESC) = 1
"""

SLIPPED_CLOSE_DATES_SQL = f"""
WITH {_H}
SELECT opportunityid, COUNT(*) AS n_slips, SUM(closedate - prevclosedate) AS days_slipped,
       MAX(createddate) AS last_slip_at
FROM h WHERE closedate IS NOT NULL AND prevclosedate IS NOT NULL AND closedate > prevclosedate
GROUP BY opportunityid
"""

AMOUNT_CHANGE_AUDIT_SQL = """
WITH h AS (SELECT DISTINCT * FROM opportunity_history)
SELECT CAST(date_trunc('month', createddate) AS DATE) AS month_start,
       COUNT(*) FILTER (WHERE amount > prevamount) AS n_raised,
       COUNT(*) FILTER (WHERE amount < prevamount) AS n_cut,
       CAST(SUM(amount - prevamount) AS DECIMAL(28,2)) AS net_change
FROM h WHERE amount IS NOT NULL AND prevamount IS NOT NULL AND amount <> prevamount
GROUP BY 1
"""

STAGE_MIX_AS_OF_MONTH_END_SQL = f"""
WITH {_H},
months AS (
  SELECT CAST(m AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS month_end_ts
  FROM (SELECT unnest(generate_series(date_trunc('month', MIN(createddate)), date_trunc('month', MAX(createddate)),
                                      INTERVAL 1 MONTH)) AS m FROM h)),
state AS (
  SELECT m.month_end_ts, h.opportunityid, h.stagename, h.amount
  FROM months m JOIN h ON h.createddate <= m.month_end_ts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month_end_ts, h.opportunityid ORDER BY h.createddate DESC, h.id DESC) = 1)
SELECT CAST(month_end_ts AS DATE) AS month_end, stagename, COUNT(*) AS n_opportunities,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM state GROUP BY 1, 2
"""

HISTORY_IN_PROJECT_TIME_SQL = """
SELECT id, opportunityid, createddate,
       CAST(timezone('Europe/Berlin', timezone('UTC', createddate)) AS TIMESTAMP) AS createddate_local,
       CAST(timezone('Europe/Berlin', timezone('UTC', systemmodstamp)) AS TIMESTAMP) AS systemmodstamp_local
FROM opportunity_history
"""
