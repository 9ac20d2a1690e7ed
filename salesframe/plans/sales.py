"""Sales reports over the current version of each opportunity.

Opportunities are an appended extract: each job first keeps, per id, the row
with the greatest systemmodstamp (soft-deleted rows are kept), narrowed to the
columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.stages import WON_STAGE, is_won_stage
from salesframe.operators.sequences import running_total
from salesframe.plans.common import MONEY_SUM, current, money_sum, money_sum_or_zero, raw
from salesframe.sources.raw import read_lookup_csv

FORECAST_WEIGHTS_SCHEMA = "forecastcategory string, weight double"


def _opps(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    return current(spark, base_dir, "opportunities", cols)


def open_deals_by_stage_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open deals per stage and expected close month: count and amount."""
    o = _opps(spark, base_dir, ["stagename", "closedate", "amount", "isclosed"]).where(F.col("isclosed") == F.lit(False))
    return o.groupBy("stagename", F.trunc("closedate", "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("n_deals"), money_sum("amount").alias("total_amount")
    )


def win_rate_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed deals, won deals, win rate and won amount per owner."""
    o = _opps(spark, base_dir, ["ownerid", "isclosed", "iswon", "amount"]).where(
        (F.col("isclosed") == F.lit(True)) & F.col("ownerid").isNotNull()
    )
    per_owner = o.groupBy("ownerid").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.count(F.when(F.col("iswon") == F.lit(True), 1)).alias("n_won"),
        money_sum_or_zero(F.when(F.col("iswon") == F.lit(True), F.col("amount"))).alias("won_amount"),
    )
    users = raw(spark, base_dir, "users").select(F.col("id").alias("ownerid"), "username")
    return per_owner.join(users, "ownerid", "left").select(
        "ownerid",
        "username",
        "n_closed",
        "n_won",
        (F.col("n_won") / F.col("n_closed")).cast("double").alias("win_rate"),
        "won_amount",
    )


def _won_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _opps(spark, base_dir, ["accountid", "stagename", "amount"]).where(
        is_won_stage("stagename") & F.col("accountid").isNotNull()
    )
    return o.groupBy("accountid").agg(
        money_sum_or_zero("amount").alias("won_value"), F.count(F.lit(1)).alias("n_won")
    )


def top_accounts_by_won_value(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the greatest won value, ranked 1..n, with their current names.

    The top-n is taken over the per-account totals (one row per account), so
    Spark's TakeOrderedAndProject keeps only n rows per partition.
    """
    top = _won_by_account(spark, base_dir).orderBy(F.col("won_value").desc(), F.col("accountid").asc()).limit(n)
    names = current(spark, base_dir, "accounts", ["name"]).select(
        F.col("id").alias("accountid"), F.col("name").alias("account_name")
    )
    ranked = top.join(names, "accountid", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("won_value").desc(), F.col("accountid").asc())).cast("int"),
    )
    return ranked.select("rank", "accountid", "account_name", "won_value", "n_won")


def owner_quarter_leaderboard(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` owners by won amount in every fiscal quarter."""
    o = _opps(spark, base_dir, ["ownerid", "stagename", "amount", "fiscalyear", "fiscalquarter"]).where(
        is_won_stage("stagename")
        & F.col("ownerid").isNotNull()
        & F.col("fiscalyear").isNotNull()
        & F.col("fiscalquarter").isNotNull()
    )
    per_owner = o.groupBy("fiscalyear", "fiscalquarter", "ownerid").agg(
        money_sum("amount").alias("won_amount"), F.count(F.lit(1)).alias("n_won")
    )
    w = Window.partitionBy("fiscalyear", "fiscalquarter").orderBy(
        F.col("won_amount").desc_nulls_last(), F.col("ownerid").asc()
    )
    return (
        per_owner.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("fiscalyear", "fiscalquarter", "rank", "ownerid", "won_amount", "n_won")
    )


def forecast_by_category_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals, amount and expected revenue per fiscal quarter and forecast category."""
    o = _opps(spark, base_dir, ["fiscalyear", "fiscalquarter", "forecastcategory", "amount", "expectedrevenue"])
    return o.groupBy("fiscalyear", "fiscalquarter", "forecastcategory").agg(
        F.count(F.lit(1)).alias("n_deals"),
        money_sum("amount").alias("total_amount"),
        money_sum("expectedrevenue").alias("total_expected"),
    )


def won_amount_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won value by account industry and type with every subtotal and the grand total."""
    o = _opps(spark, base_dir, ["accountid", "stagename", "amount"]).where(is_won_stage("stagename"))
    accounts = current(spark, base_dir, "accounts", ["industry", "type"]).select(
        F.col("id").alias("accountid"), "industry", "type"
    )
    # One row per account meets the join, however many deals it has.
    per_account = o.groupBy("accountid").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    won = per_account.join(accounts, "accountid", "inner")
    return won.cube("industry", "type").agg(
        F.grouping("industry").cast("boolean").alias("industry_rolled_up"),
        F.grouping("type").cast("boolean").alias("type_rolled_up"),
        F.sum("n").alias("n_won"),
        money_sum("amount").alias("won_amount"),
    ).select("industry", "type", "industry_rolled_up", "type_rolled_up", "n_won", "won_amount")


def inactive_owners_with_open_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners of open deals who are inactive or no longer exist, with what they hold."""
    o = _opps(spark, base_dir, ["ownerid", "isclosed", "amount"]).where(
        (F.col("isclosed") == F.lit(False)) & F.col("ownerid").isNotNull()
    )
    per_owner = o.groupBy("ownerid").agg(F.count(F.lit(1)).alias("n_open"), money_sum("amount").alias("open_amount"))
    users = raw(spark, base_dir, "users").select(F.col("id").alias("ownerid"), "isactive")
    state = F.when(F.col("isactive").isNull() & F.col("_known").isNull(), F.lit("missing")).when(
        F.col("isactive") == F.lit(False), F.lit("inactive")
    )
    return (
        per_owner.join(users.withColumn("_known", F.lit(True)), "ownerid", "left")
        .withColumn("owner_state", state)
        .where(F.col("owner_state").isNotNull())
        .select("ownerid", "owner_state", "n_open", "open_amount")
    )


def weighted_deal_amounts(spark: SparkSession, base_dir: str, weights_path: str | None = None) -> DataFrame:
    """Every opportunity row with its forecast-category weight and weighted amount.

    The weights come from a static CSV with a declared schema. The lookup is a
    handful of rows, so it is broadcast; it does not grow with the data.
    """
    if weights_path is None:
        from salesframe.sources.lookups import FORECAST_CATEGORY_WEIGHTS as weights_path
    weights = read_lookup_csv(spark, weights_path, FORECAST_WEIGHTS_SCHEMA)
    o = raw(spark, base_dir, "opportunities").select("id", "forecastcategory", "amount")
    return o.join(F.broadcast(weights), "forecastcategory", "left").select(
        "id",
        "forecastcategory",
        "amount",
        "weight",
        (F.col("amount").cast("double") * F.col("weight")).alias("weighted_amount"),
    )


def running_won_total_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each won deal with its account's cumulative won amount up to and including it."""
    o = _opps(spark, base_dir, ["accountid", "stagename", "closedate", "amount"]).where(
        is_won_stage("stagename") & F.col("accountid").isNotNull()
    )
    out = running_total(o, "accountid", ["closedate", "id"], "amount", "running_won_amount")
    return out.select(
        "id", "accountid", "closedate", "amount", F.col("running_won_amount").cast(MONEY_SUM).alias("running_won_amount")
    )


def lead_funnel_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead source: leads, conversions, conversion rate, resulting deals and won deals."""
    leads = current(spark, base_dir, "leads", ["leadsource", "isconverted", "convertedopportunityid"])
    converted = F.col("isconverted") == F.lit(True)
    with_deal = converted & F.col("convertedopportunityid").isNotNull()
    counts = leads.groupBy("leadsource").agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count(F.when(converted, 1)).alias("n_converted"),
        F.count(F.when(with_deal, 1)).alias("n_with_deal"),
        F.lit(0).cast("bigint").alias("n_won_deals"),
    )
    # Only leads with a deal take part in the join.
    won = _opps(spark, base_dir, ["stagename"]).where(is_won_stage("stagename"))
    won = leads.where(with_deal).join(won.select(F.col("id").alias("convertedopportunityid")), "convertedopportunityid")
    won = won.groupBy("leadsource").agg(F.count(F.lit(1)).alias("n_won_deals"))
    names = ["n_leads", "n_converted", "n_with_deal", "n_won_deals"]
    sums = counts.unionByName(won, allowMissingColumns=True).groupBy("leadsource").agg(*[F.sum(c).alias(c) for c in names])
    rate = (F.col("n_converted") / F.col("n_leads")).cast("double").alias("conversion_rate")
    return sums.select("leadsource", "n_leads", "n_converted", rate, "n_with_deal", "n_won_deals")


def lead_time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead source: converted leads, mean and median days from creation to conversion."""
    leads = current(spark, base_dir, "leads", ["leadsource", "isconverted", "converteddate", "createddate"]).where(
        (F.col("isconverted") == F.lit(True)) & F.col("converteddate").isNotNull()
    )
    days = F.datediff("converteddate", F.to_date("createddate")).cast("double")
    return leads.withColumn("_days", days).groupBy("leadsource").agg(
        F.count(F.lit(1)).alias("n_converted"),
        F.avg("_days").alias("avg_days"),
        F.median("_days").cast("double").alias("median_days"),
    )


def campaign_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: actual cost, deals sourced, won amount and return on cost."""
    campaigns = raw(spark, base_dir, "campaigns").select("id", "name", "actualcost")
    o = _opps(spark, base_dir, ["campaignid", "stagename", "amount"]).where(F.col("campaignid").isNotNull())
    per_campaign = o.groupBy(F.col("campaignid").alias("id")).agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum(F.when(is_won_stage("stagename"), F.col("amount"))).alias("_won"),
    )
    won_amount = F.coalesce("_won", F.lit(0)).cast(MONEY_SUM)
    cost = F.col("actualcost")
    return (
        campaigns.join(per_campaign, "id", "left")
        .select(
            "id",
            "name",
            "actualcost",
            F.coalesce("n_deals", F.lit(0)).cast("bigint").alias("n_deals"),
            won_amount.alias("won_amount"),
        )
        .withColumn(
            "return_ratio",
            F.when(cost.isNotNull() & (cost != 0), (F.col("won_amount") - cost).cast("double") / cost.cast("double")),
        )
    )


def account_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current account: contacts, open cases, open deals, won value, latest activity.

    Each child table is aggregated per account before it is joined, so the
    joins see one row per account and a hot account cannot fan out.
    """
    accounts = current(spark, base_dir, "accounts", ["name"]).select("id", "name")
    contacts = current(spark, base_dir, "contacts", ["accountid", "createddate"]).where(F.col("accountid").isNotNull())
    cases = current(spark, base_dir, "support_cases", ["accountid", "isclosed", "createddate"]).where(
        F.col("accountid").isNotNull()
    )
    deals = _opps(spark, base_dir, ["accountid", "isclosed", "stagename", "amount", "createddate"]).where(
        F.col("accountid").isNotNull()
    )
    c = contacts.groupBy(F.col("accountid").alias("id")).agg(
        F.count(F.lit(1)).alias("n_contacts"), F.max("createddate").alias("_c_last")
    )
    s = cases.groupBy(F.col("accountid").alias("id")).agg(
        F.count(F.when(F.col("isclosed") == F.lit(False), 1)).alias("n_open_cases"), F.max("createddate").alias("_s_last")
    )
    d = deals.groupBy(F.col("accountid").alias("id")).agg(
        F.count(F.when(F.col("isclosed") == F.lit(False), 1)).alias("n_open_deals"),
        F.sum(F.when(is_won_stage("stagename"), F.col("amount"))).alias("_won"),
        F.max("createddate").alias("_d_last"),
    )
    return (
        accounts.join(c, "id", "left")
        .join(s, "id", "left")
        .join(d, "id", "left")
        .select(
            "id",
            "name",
            F.coalesce("n_contacts", F.lit(0)).cast("bigint").alias("n_contacts"),
            F.coalesce("n_open_cases", F.lit(0)).cast("bigint").alias("n_open_cases"),
            F.coalesce("n_open_deals", F.lit(0)).cast("bigint").alias("n_open_deals"),
            F.coalesce("_won", F.lit(0)).cast(MONEY_SUM).alias("won_value"),
            F.greatest("_c_last", "_s_last", "_d_last").alias("last_activity"),
        )
    )


def accounts_without_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that no contact row (any version) belongs to, with their current names."""
    accounts = current(spark, base_dir, "accounts", ["name"]).select("id", "name")
    refs = raw(spark, base_dir, "contacts").select(F.col("accountid").alias("id")).where(F.col("id").isNotNull()).distinct()
    return accounts.join(refs, "id", "left_anti")


# Reference SQL. ``o`` is the current version of each opportunity.
_O = "o AS (SELECT * FROM opportunities QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
_A = "a AS (SELECT * FROM accounts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"

OPEN_DEALS_BY_STAGE_MONTH_SQL = f"""
WITH {_O}
SELECT stagename, CAST(date_trunc('month', closedate) AS DATE) AS close_month, COUNT(*) AS n_deals,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM o WHERE isclosed = false GROUP BY 1, 2
"""

WIN_RATE_BY_OWNER_SQL = f"""
WITH {_O}, g AS (
  SELECT ownerid, COUNT(*) AS n_closed, COUNT(*) FILTER (WHERE iswon) AS n_won,
         CAST(COALESCE(SUM(amount) FILTER (WHERE iswon), 0) AS DECIMAL(28,2)) AS won_amount
  FROM o WHERE isclosed AND ownerid IS NOT NULL GROUP BY ownerid)
SELECT g.ownerid, u.username, n_closed, n_won, n_won / n_closed AS win_rate, won_amount
FROM g LEFT JOIN users u ON u.id = g.ownerid
"""

TOP_ACCOUNTS_BY_WON_VALUE_SQL = f"""
WITH {_O}, {_A}, g AS (
  SELECT accountid, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS won_value, COUNT(*) AS n_won
  FROM o WHERE stagename = 'Closed Won' AND accountid IS NOT NULL GROUP BY accountid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY won_value DESC, g.accountid) AS INTEGER) AS rank,
       g.accountid, a.name AS account_name, won_value, n_won
FROM g LEFT JOIN a ON a.id = g.accountid
QUALIFY rank <= 100
"""

OWNER_QUARTER_LEADERBOARD_SQL = f"""
WITH {_O}, g AS (
  SELECT fiscalyear, fiscalquarter, ownerid, CAST(SUM(amount) AS DECIMAL(28,2)) AS won_amount, COUNT(*) AS n_won
  FROM o WHERE stagename = 'Closed Won' AND ownerid IS NOT NULL AND fiscalyear IS NOT NULL
    AND fiscalquarter IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT fiscalyear, fiscalquarter,
       CAST(ROW_NUMBER() OVER (PARTITION BY fiscalyear, fiscalquarter ORDER BY won_amount DESC NULLS LAST, ownerid)
            AS INTEGER) AS rank,
       ownerid, won_amount, n_won
FROM g QUALIFY rank <= 3
"""

FORECAST_BY_CATEGORY_QUARTER_SQL = f"""
WITH {_O}
SELECT fiscalyear, fiscalquarter, forecastcategory, COUNT(*) AS n_deals,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, CAST(SUM(expectedrevenue) AS DECIMAL(28,2)) AS total_expected
FROM o GROUP BY 1, 2, 3
"""

WON_AMOUNT_CUBE_SQL = f"""
WITH {_O}, {_A}
SELECT a.industry, a.type, GROUPING(a.industry) = 1 AS industry_rolled_up, GROUPING(a.type) = 1 AS type_rolled_up,
       COUNT(*) AS n_won, CAST(SUM(o.amount) AS DECIMAL(28,2)) AS won_amount
FROM o JOIN a ON a.id = o.accountid WHERE o.stagename = 'Closed Won'
GROUP BY CUBE (a.industry, a.type)
"""

INACTIVE_OWNERS_WITH_OPEN_DEALS_SQL = f"""
WITH {_O}, g AS (
  SELECT ownerid, COUNT(*) AS n_open, CAST(SUM(amount) AS DECIMAL(28,2)) AS open_amount
  FROM o WHERE isclosed = false AND ownerid IS NOT NULL GROUP BY ownerid)
SELECT g.ownerid, CASE WHEN u.id IS NULL THEN 'missing' ELSE 'inactive' END AS owner_state, n_open, open_amount
FROM g LEFT JOIN users u ON u.id = g.ownerid WHERE u.id IS NULL OR u.isactive = false
"""

WEIGHTED_DEAL_AMOUNTS_SQL = """
WITH w(forecastcategory, weight) AS (VALUES ('Pipeline', 0.25), ('BestCase', 0.5), ('Commit', 0.9))
SELECT o.id, o.forecastcategory, o.amount, CAST(w.weight AS DOUBLE) AS weight,
       CAST(o.amount AS DOUBLE) * CAST(w.weight AS DOUBLE) AS weighted_amount
FROM opportunities o LEFT JOIN w ON w.forecastcategory = o.forecastcategory
"""

RUNNING_WON_TOTAL_PER_ACCOUNT_SQL = f"""
WITH {_O}
SELECT id, accountid, closedate, amount,
       CAST(SUM(amount) OVER (PARTITION BY accountid ORDER BY closedate, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_won_amount
FROM o WHERE stagename = 'Closed Won' AND accountid IS NOT NULL
"""

LEAD_FUNNEL_BY_SOURCE_SQL = f"""
WITH {_O}, l AS (SELECT * FROM leads QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
SELECT l.leadsource, COUNT(*) AS n_leads, COUNT(*) FILTER (WHERE l.isconverted) AS n_converted,
       COUNT(*) FILTER (WHERE l.isconverted) / COUNT(*) AS conversion_rate,
       COUNT(*) FILTER (WHERE l.isconverted AND l.convertedopportunityid IS NOT NULL) AS n_with_deal,
       COUNT(*) FILTER (WHERE l.isconverted AND l.convertedopportunityid IS NOT NULL
                        AND o.stagename = 'Closed Won') AS n_won_deals
FROM l LEFT JOIN o ON o.id = l.convertedopportunityid
GROUP BY l.leadsource
"""

LEAD_TIME_TO_CONVERT_SQL = """
WITH l AS (SELECT * FROM leads QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
SELECT leadsource, COUNT(*) AS n_converted,
       AVG(converteddate - CAST(createddate AS DATE)) AS avg_days,
       CAST(MEDIAN(converteddate - CAST(createddate AS DATE)) AS DOUBLE) AS median_days
FROM l WHERE isconverted AND converteddate IS NOT NULL GROUP BY leadsource
"""

CAMPAIGN_RETURN_SQL = f"""
WITH {_O}, g AS (
  SELECT campaignid, COUNT(*) AS n_deals, SUM(amount) FILTER (WHERE stagename = 'Closed Won') AS won
  FROM o WHERE campaignid IS NOT NULL GROUP BY campaignid)
SELECT c.id, c.name, c.actualcost, COALESCE(g.n_deals, 0) AS n_deals,
       CAST(COALESCE(g.won, 0) AS DECIMAL(28,2)) AS won_amount,
       CASE WHEN c.actualcost IS NULL OR c.actualcost = 0 THEN NULL
            ELSE CAST(COALESCE(g.won, 0) - c.actualcost AS DOUBLE) / CAST(c.actualcost AS DOUBLE) END AS return_ratio
FROM campaigns c LEFT JOIN g ON g.campaignid = c.id
"""

ACCOUNT_OVERVIEW_SQL = f"""
WITH {_O}, {_A},
c AS (SELECT * FROM contacts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
s AS (SELECT * FROM support_cases QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
gc AS (SELECT accountid, COUNT(*) AS n, MAX(createddate) AS last FROM c GROUP BY accountid),
gs AS (SELECT accountid, COUNT(*) FILTER (WHERE isclosed = false) AS n, MAX(createddate) AS last FROM s GROUP BY accountid),
go AS (SELECT accountid, COUNT(*) FILTER (WHERE isclosed = false) AS n,
              SUM(amount) FILTER (WHERE stagename = 'Closed Won') AS won, MAX(createddate) AS last
       FROM o GROUP BY accountid)
SELECT a.id, a.name, COALESCE(gc.n, 0) AS n_contacts, COALESCE(gs.n, 0) AS n_open_cases,
       COALESCE(go.n, 0) AS n_open_deals, CAST(COALESCE(go.won, 0) AS DECIMAL(28,2)) AS won_value,
       GREATEST(gc.last, gs.last, go.last) AS last_activity
FROM a LEFT JOIN gc ON gc.accountid = a.id LEFT JOIN gs ON gs.accountid = a.id LEFT JOIN go ON go.accountid = a.id
"""

ACCOUNTS_WITHOUT_CONTACTS_SQL = f"""
WITH {_A}
SELECT id, name FROM a WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.accountid = a.id)
"""
