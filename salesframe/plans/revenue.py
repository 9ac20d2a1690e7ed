"""Where revenue comes from and goes to: cohorts, coverage, the open-deal waterfall and campaign credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.stages import is_won_stage
from salesframe.plans.common import MONEY_SUM, changes, current, money_sum_or_zero, raw
from salesframe.session import cut_lineage


def _quarter_number(date: str) -> F.Column:
    """Calendar quarters since year 0, so that quarters can be added and compared."""
    return F.year(date) * 4 + F.quarter(date) - 1


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by the quarter of their first won deal, and how many buy again in each later quarter.

    Deals are summed per account and quarter first, so a large account brings
    no more rows to the later steps than there are quarters.
    """
    won = current(spark, base_dir, "opportunities", ["accountid", "stagename", "closedate", "amount"]).where(
        is_won_stage("stagename") & F.col("accountid").isNotNull()
    )
    bought = won.groupBy("accountid", F.trunc("closedate", "quarter").alias("quarter")).agg(
        money_sum_or_zero("amount").alias("amount")
    )
    first = F.min("quarter").over(Window.partitionBy("accountid"))
    active = (
        bought.withColumn("cohort_quarter", first)
        .withColumn("quarters_since", _quarter_number("quarter") - _quarter_number("cohort_quarter"))
        .groupBy("cohort_quarter", "quarters_since")
        .agg(F.count("*").alias("n_active"), money_sum_or_zero("amount").alias("won_amount"))
    )
    # Every customer is active in the quarter that made it one.
    n_customers = F.max(F.when(F.col("quarters_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_quarter"))
    return active.withColumn("n_customers", n_customers).select(
        "cohort_quarter",
        "quarters_since",
        "n_customers",
        "n_active",
        (F.col("n_active") / F.col("n_customers")).alias("retention"),
        "won_amount",
    )


def owner_pipeline_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner and quarter, the pipeline open at its start against the won value of the four quarters before.

    Deals are summed per owner and quarter; only those sums are then carried
    into the four quarters that look back on them.
    """
    deals = current(
        spark, base_dir, "opportunities", ["ownerid", "createddate", "closedate", "stagename", "amount"]
    ).where("ownerid is not null")
    was_open = F.col("createddate") < F.trunc("closedate", "quarter").cast("timestamp_ntz")
    won = F.coalesce(is_won_stage("stagename"), F.lit(False))
    sums = cut_lineage(
        deals.groupBy("ownerid", _quarter_number("closedate").alias("quarter")).agg(
            money_sum_or_zero(F.when(was_open, F.col("amount"))).alias("due"),
            money_sum_or_zero(F.when(won, F.col("amount"))).alias("won"),
            F.max(was_open).alias("has_due"),
            F.max(won).alias("has_won"),
        )
    )
    last = sums.agg(F.max("quarter")).first()[0]
    nothing = F.lit(0).cast(MONEY_SUM)
    pipeline = sums.where("has_due").select("ownerid", "quarter", F.col("due").alias("open_pipeline"), nothing.alias("trailing_won"))
    later = F.explode(F.sequence(F.col("quarter") + 1, F.col("quarter") + 4))
    trailing = sums.where("has_won").select("ownerid", later.alias("quarter"), nothing.alias("open_pipeline"), F.col("won").alias("trailing_won"))
    both = (
        pipeline.unionByName(trailing)
        .where(F.col("quarter") <= F.lit(last))
        .groupBy("ownerid", "quarter")
        .agg(F.sum("open_pipeline").cast(MONEY_SUM).alias("open_pipeline"), F.sum("trailing_won").cast(MONEY_SUM).alias("trailing_won"))
        .withColumn("run_rate", F.col("trailing_won").cast("double") / 4)
    )
    return both.select(
        "ownerid",
        F.floor(F.col("quarter") / 4).cast("bigint").alias("fiscalyear"),
        (F.col("quarter") % 4 + 1).cast("bigint").alias("fiscalquarter"),
        "open_pipeline",
        "trailing_won",
        "run_rate",
        F.when(F.col("run_rate") > 0, F.col("open_pipeline").cast("double") / F.col("run_rate")).alias("coverage"),
        (F.col("open_pipeline") * 4 < F.col("trailing_won")).alias("is_short"),
    )


def open_deal_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month, how the value of open deals moved: added, revised, won and lost.

    Only a deal's last change in a month counts, and a deal without a change
    moves nothing. So each month's movements come from the deals changed in
    it, and the balances are running sums over one row per month.
    """
    history = changes(spark, base_dir, "opportunity_history", "opportunityid", ["createddate", "stagename", "amount"])
    month = F.trunc("createddate", "month").alias("month_start")
    state = F.struct(F.coalesce("stagename", F.lit("")).alias("stage"), F.coalesce("amount", F.lit(0)).alias("amount"))
    ends = history.groupBy("opportunityid", month).agg(F.max_by(state, F.struct("createddate", "id")).alias("now"))
    ends = ends.withColumn("old", F.lag("now").over(Window.partitionBy("opportunityid").orderBy("month_start")))
    closed = ("Closed Won", "Closed Lost")
    is_open, was_open = ~F.col("now.stage").isin(*closed), F.coalesce(~F.col("old.stage").isin(*closed), F.lit(False))
    moves = ends.groupBy("month_start").agg(
        money_sum_or_zero(F.when(is_open & ~was_open, F.col("now.amount"))).alias("added_amount"),
        money_sum_or_zero(F.when(is_open & was_open, F.col("now.amount") - F.col("old.amount"))).alias("revised_amount"),
        money_sum_or_zero(F.when(was_open & (F.col("now.stage") == "Closed Won"), F.col("old.amount"))).alias("won_amount"),
        money_sum_or_zero(F.when(was_open & (F.col("now.stage") == "Closed Lost"), F.col("old.amount"))).alias("lost_amount"),
    )
    change = F.col("added_amount") + F.col("revised_amount") - F.col("won_amount") - F.col("lost_amount")
    closing = F.sum(change).over(Window.orderBy("month_start")).cast(MONEY_SUM)
    return moves.withColumn("closing_amount", closing).select(
        "month_start",
        (F.col("closing_amount") - change).cast(MONEY_SUM).alias("opening_amount"),
        "added_amount",
        "revised_amount",
        "won_amount",
        "lost_amount",
        "closing_amount",
    )


def campaign_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won deals credited to the campaigns that reached their people: by first touch, last touch and equal shares.

    A response touches a won deal when it came no later than the deal's close,
    from the deal's contact or from the lead that became the deal.
    """
    campaigns = raw(spark, base_dir, "campaigns").select("id", "name")
    members = current(spark, base_dir, "campaign_members", ["campaignid", "leadid", "contactid", "firstrespondeddate"])
    members = members.where("firstrespondeddate is not null").join(campaigns.select(F.col("id").alias("campaignid")), "campaignid")
    deals = current(spark, base_dir, "opportunities", ["stagename", "contactid", "closedate", "amount"]).where(is_won_stage())
    deals = deals.select(F.col("id").alias("deal"), "contactid", "closedate", F.coalesce("amount", F.lit(0)).alias("amount"))
    leads = current(spark, base_dir, "leads", ["convertedopportunityid"]).select(
        F.col("id").alias("leadid"), F.col("convertedopportunityid").alias("deal")
    )
    touch = ["deal", "amount", "campaignid", "firstrespondeddate"]
    in_time = F.col("firstrespondeddate") <= F.col("closedate")
    by_contact = deals.join(members.select("contactid", "campaignid", "firstrespondeddate"), "contactid")
    by_lead = members.select("leadid", "campaignid", "firstrespondeddate").join(leads.where("deal is not null"), "leadid").join(deals, "deal")
    touches = by_contact.where(in_time).select(touch).unionByName(by_lead.where(in_time).select(touch))
    per_campaign = touches.groupBy("deal", "amount", "campaignid").agg(
        F.min("firstrespondeddate").alias("first"), F.max("firstrespondeddate").alias("last")
    )
    of_deal = Window.partitionBy("deal")
    credit = per_campaign.select(
        "campaignid",
        "amount",
        F.min(F.struct("first", "campaignid")).over(of_deal)["campaignid"].alias("first_campaign"),
        F.min(F.struct(-F.unix_date("last"), "campaignid")).over(of_deal)["campaignid"].alias("last_campaign"),
        F.count("*").over(of_deal).alias("n"),
    )
    sums = credit.groupBy(F.col("campaignid").alias("id")).agg(
        F.count("*").alias("n_deals"),
        F.sum(F.when(F.col("first_campaign") == F.col("campaignid"), F.col("amount"))).alias("first_touch"),
        F.sum(F.when(F.col("last_campaign") == F.col("campaignid"), F.col("amount"))).alias("last_touch"),
        F.sum(F.col("amount").cast("double") / F.col("n")).alias("shared"),
    )
    return campaigns.join(sums, "id", "left").select(
        "id",
        "name",
        F.coalesce("n_deals", F.lit(0)).alias("n_deals"),
        F.coalesce("first_touch", F.lit(0)).cast(MONEY_SUM).alias("first_touch_amount"),
        F.coalesce("last_touch", F.lit(0)).cast(MONEY_SUM).alias("last_touch_amount"),
        F.coalesce("shared", F.lit(0.0)).alias("shared_amount"),
    )


_OPPS = """o AS (SELECT * FROM opportunities WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {_OPPS}, w AS (
  SELECT accountid, date_trunc('quarter', closedate)::DATE AS q, amount,
         min(date_trunc('quarter', closedate)::DATE) OVER (PARTITION BY accountid) AS c
  FROM o WHERE stagename = 'Closed Won' AND accountid IS NOT NULL),
size AS (SELECT c, count(DISTINCT accountid) AS n FROM w GROUP BY c)
SELECT w.c AS cohort_quarter, date_diff('quarter', w.c, w.q) AS quarters_since, any_value(size.n) AS n_customers,
       count(DISTINCT accountid) AS n_active, count(DISTINCT accountid) / any_value(size.n) AS retention,
       coalesce(sum(amount), 0) AS won_amount
FROM w JOIN size ON w.c = size.c GROUP BY w.c, w.q
"""

OWNER_PIPELINE_COVERAGE_SQL = f"""
WITH {_OPPS}, d AS (SELECT *, date_trunc('quarter', closedate)::DATE AS q FROM o WHERE ownerid IS NOT NULL),
quarters AS (SELECT unnest(generate_series((SELECT min(q) FROM d), (SELECT max(q) FROM d), INTERVAL 3 MONTH))::DATE AS q),
both_sums AS (
  SELECT d.ownerid, quarters.q,
         coalesce(sum(amount) FILTER (d.q = quarters.q), 0) AS p, coalesce(sum(amount) FILTER (d.q < quarters.q), 0) AS t
  FROM quarters JOIN d ON (d.q = quarters.q AND d.createddate < d.q)
    OR (d.stagename = 'Closed Won' AND d.q < quarters.q AND d.q >= quarters.q - INTERVAL 12 MONTH)
  GROUP BY ALL)
SELECT ownerid, year(q) AS fiscalyear, quarter(q) AS fiscalquarter, p AS open_pipeline, t AS trailing_won,
       t::DOUBLE / 4 AS run_rate, CASE WHEN t > 0 THEN p::DOUBLE / (t::DOUBLE / 4) END AS coverage, p * 4 < t AS is_short
FROM both_sums
"""

OPEN_DEAL_WATERFALL_SQL = """
WITH h AS (SELECT DISTINCT id, opportunityid, createddate, stagename, coalesce(amount, 0) AS amount FROM opportunity_history),
months AS (SELECT DISTINCT date_trunc('month', createddate)::DATE AS m FROM h),
ends AS (
  SELECT m, opportunityid, arg_max(stagename, (createddate, id)) AS stage, arg_max(amount, (createddate, id)) AS amount
  FROM months JOIN h ON h.createddate < m + INTERVAL 1 MONTH GROUP BY ALL),
steps AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM months),
pairs AS (
  SELECT steps.m, n.stage, n.amount, n.stage NOT IN ('Closed Won', 'Closed Lost') AS is_open, p.amount AS old,
         coalesce(p.stage NOT IN ('Closed Won', 'Closed Lost'), false) AS was_open
  FROM steps JOIN ends n ON n.m = steps.m LEFT JOIN ends p ON p.m = steps.before AND p.opportunityid = n.opportunityid)
SELECT m AS month_start, coalesce(sum(old) FILTER (was_open), 0) AS opening_amount,
       coalesce(sum(amount) FILTER (is_open AND NOT was_open), 0) AS added_amount,
       coalesce(sum(amount - old) FILTER (is_open AND was_open), 0) AS revised_amount,
       coalesce(sum(old) FILTER (was_open AND stage = 'Closed Won'), 0) AS won_amount,
       coalesce(sum(old) FILTER (was_open AND stage = 'Closed Lost'), 0) AS lost_amount,
       coalesce(sum(amount) FILTER (is_open), 0) AS closing_amount
FROM pairs GROUP BY m
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH {_OPPS}, m AS (SELECT * FROM campaign_members QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
l AS (SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
t AS (
  SELECT o.id, coalesce(o.amount, 0) AS amount, m.campaignid AS c, m.firstrespondeddate AS d
  FROM o JOIN m ON m.firstrespondeddate <= o.closedate
    AND (m.contactid = o.contactid OR m.leadid IN (SELECT l.id FROM l WHERE l.convertedopportunityid = o.id))
  WHERE o.stagename = 'Closed Won' AND m.campaignid IN (SELECT id FROM campaigns)),
firsts AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, c) = 1),
lasts AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY d DESC, c) = 1),
shares AS (SELECT id, amount::DOUBLE / count(*) OVER (PARTITION BY id) AS part, c FROM (SELECT DISTINCT id, amount, c FROM t))
SELECT id, name, (SELECT count(*) FROM shares WHERE c = g.id) AS n_deals,
       coalesce((SELECT sum(amount) FROM firsts WHERE c = g.id), 0) AS first_touch_amount,
       coalesce((SELECT sum(amount) FROM lasts WHERE c = g.id), 0) AS last_touch_amount,
       coalesce((SELECT sum(part) FROM shares WHERE c = g.id), 0) AS shared_amount
FROM campaigns g
"""
