"""Jobs over whole records: account health, account merges, the mailing list and the field-level change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.stages import is_won_stage
from salesframe.functions.text import email_key
from salesframe.operators.hierarchy import resolve_chains
from salesframe.operators.sequences import running_total
from salesframe.plans.common import current, money_sum_or_zero, raw
from salesframe.session import cut_lineage, new_run_dir

#: Column that points to an account, by table.
ACCOUNT_LINKS = {
    "accounts": "parentid",
    "contacts": "accountid",
    "opportunities": "accountid",
    "support_cases": "accountid",
    "leads": "convertedaccountid",
}
#: Weight of each figure in the health score. All figures enter on a log scale.
HEALTH_WEIGHTS = {"recent_won": 1.0, "open_pipeline": 0.5, "n_open_cases": -2.0, "n_open_escalated": -3.0}
RECENT_DAYS = 365


def _log_scale(c: str) -> Column:
    """A number on a log scale that keeps order and sign, also below zero."""
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def account_health_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts ranked by health: recent won value and open deals count for them, open and escalated cases against.

    Cases and deals are summed per account before they meet the accounts, and
    the rank is counted over ranges of the score, so no task orders all accounts.
    """
    accounts = current(spark, base_dir, "accounts", ["name"]).select("id", "name")
    cases = current(spark, base_dir, "support_cases", ["accountid", "isclosed", "isescalated"])
    cases = cases.where("accountid is not null and isclosed = false").groupBy(F.col("accountid").alias("id"))
    cases = cases.agg(F.count("*").alias("n_open_cases"), F.count_if(F.col("isescalated")).alias("n_open_escalated"))
    deals = current(spark, base_dir, "opportunities", ["accountid", "stagename", "closedate", "createddate", "isclosed", "amount"])
    latest = deals.agg(F.to_date(F.max("createddate"))).first()[0]
    age = F.datediff(F.lit(latest).cast("date"), "closedate")
    recent = is_won_stage() & (age >= 0) & (age < RECENT_DAYS)
    deals = deals.where("accountid is not null").groupBy(F.col("accountid").alias("id"))
    deals = deals.agg(
        money_sum_or_zero(F.when(recent, F.col("amount"))).alias("recent_won"),
        money_sum_or_zero(F.when(~F.col("isclosed"), F.col("amount"))).alias("open_pipeline"),
    )
    figures = accounts.join(cases, "id", "left").join(deals, "id", "left").fillna(0, list(HEALTH_WEIGHTS))
    score = reduce(Column.__add__, (w * _log_scale(c) for c, w in HEALTH_WEIGHTS.items()))
    scored = figures.withColumn("health_score", score).withColumns({"_all": F.lit(1), "_low": -F.col("health_score")})
    ranked = running_total(scored, "_all", ["_low", "id"], "_all", "health_rank")
    money = [F.col(c).cast("decimal(28,2)").alias(c) for c in ("recent_won", "open_pipeline")]
    return ranked.select("id", "name", "n_open_cases", "n_open_escalated", *money, "health_score", "health_rank")


def merged_accounts(accounts: DataFrame) -> DataFrame:
    """Survivor of each merged account: (merged, survivor).

    ``accounts`` holds (id, masterrecordid), one row each. Merges that run
    into a cycle or to an unknown account have no survivor and are left out.
    """
    edges = accounts.select("id", F.col("masterrecordid").alias("parent"))
    known = accounts.select(F.col("id").alias("parent"))
    unknown = edges.where("parent is not null").select("parent").distinct().join(known, "parent", "left_anti")
    ends = unknown.select(F.col("parent").alias("id"), F.lit(None).cast("string").alias("parent"))
    tops = resolve_chains(edges.unionByName(ends)).where("resolved and depth > 0")
    return tops.select(F.col("id").alias("merged"), F.col("top").alias("survivor")).join(
        ends.select(F.col("id").alias("survivor")), "survivor", "left_anti"
    ).select("merged", "survivor")


def move_links(records: DataFrame, link: str, survivors: DataFrame, to_self: str | None = None) -> DataFrame:
    """``records`` with ``link`` moved from merged accounts to their survivors.

    With ``to_self``, a link that would then equal that column becomes NULL.
    """
    moved = F.col("survivor") if to_self is None else F.when(F.col("survivor") != F.col(to_self), F.col("survivor"))
    value = F.when(F.col("survivor").isNull(), F.col(link)).otherwise(moved)
    return records.join(survivors, F.col(link) == F.col("merged"), "left").withColumn(link, value).select(records.columns)


def apply_account_merges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current records with every link to a merged account moved to its survivor; report the moved links.

    Each table goes to a folder of its name below ``out_dir``, by default a
    fresh one. The raw tables stay as they are.
    """
    out_dir = out_dir or new_run_dir(spark, "account-merges")
    survivors = cut_lineage(merged_accounts(current(spark, base_dir, "accounts", ["masterrecordid"])))
    reports = []
    for table, link in ACCOUNT_LINKS.items():
        to_self = "id" if table == "accounts" else None
        move_links(current(spark, base_dir, table), link, survivors, to_self).write.parquet(f"{out_dir}/{table}")
        old = current(spark, base_dir, table, [link]).select("id", F.col(link).alias("old_account_id"))
        linked = old.join(survivors, F.col("old_account_id") == F.col("merged")).withColumn("new_account_id", F.col("old_account_id"))
        moved = move_links(linked.drop("merged", "survivor"), "new_account_id", survivors, to_self)
        reports.append(moved.select(F.lit(table).alias("table_name"), "id", "old_account_id", "new_account_id"))
    return reduce(DataFrame.unionByName, reports)


def marketing_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per address that may be written to, from leads and contacts.

    An opt-out on any record with the address, deleted or not, keeps it off the list.
    """
    columns = ["email", "isdeleted", "hasoptedoutofemail", "firstname", "lastname"]
    tables = [current(spark, base_dir, t, columns).withColumn("is_lead", F.lit(t == "leads")) for t in ("leads", "contacts")]
    people = tables[0].unionByName(tables[1]).withColumn("email", email_key("email")).where(F.col("email").contains("@"))
    kept = ~F.coalesce("isdeleted", F.lit(False))
    person = F.struct(F.col("id").alias("record_id"), "firstname", "lastname")
    return (
        people.groupBy("email")
        .agg(
            F.count_if(kept & F.col("is_lead")).alias("n_leads"),
            F.count_if(kept & ~F.col("is_lead")).alias("n_contacts"),
            F.min(F.when(kept, person)).alias("person"),
            F.count_if(F.col("hasoptedoutofemail")).alias("n_out"),
        )
        .where("n_out = 0 and person is not null")
        .select("email", "n_leads", "n_contacts", "person.*")
    )


def version_changes(df: DataFrame, table_name: str) -> DataFrame:
    """Names of the columns that differ between each version of a record and the one before.

    Long texts are compared by their SHA-256, so that they need not be shuffled.
    """
    ignored = ("id", "systemmodstamp", "lastmodifieddate")
    compared = [(c, t) for c, t in df.dtypes if c not in ignored]
    short = [
        F.when(F.length(c) > 64, F.sha2(F.encode(c, "UTF-8"), 256)).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in compared
    ]
    rows = df.where("id is not null").select("id", "systemmodstamp", F.struct(*short).alias("now"))
    versions = Window.partitionBy("id").orderBy("systemmodstamp")
    steps = rows.withColumns(
        {"previous_systemmodstamp": F.lag("systemmodstamp").over(versions), "old": F.lag("now").over(versions)}
    ).where("old is not null and not systemmodstamp <=> previous_systemmodstamp")
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(c for c, _ in compared)]
    return steps.select(
        F.lit(table_name).alias("table_name"),
        "id",
        "systemmodstamp",
        "previous_systemmodstamp",
        F.array_compact(F.array(*differs)).alias("changed_columns"),
    )


def record_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns changed each time a record of the appended extracts was extracted again."""
    return reduce(DataFrame.unionByName, (version_changes(raw(spark, base_dir, t), t) for t in ACCOUNT_LINKS))


MARKETING_AUDIENCE_SQL = """
WITH p AS (
  SELECT id, email, isdeleted, hasoptedoutofemail, firstname, lastname, true AS is_lead FROM leads
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1
  UNION ALL
  SELECT id, email, isdeleted, hasoptedoutofemail, firstname, lastname, false FROM contacts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
SELECT lower(trim(email, E' \\t\\n\\r')) AS email, count(*) FILTER (is_lead AND NOT isdeleted) AS n_leads,
       count(*) FILTER (NOT is_lead AND NOT isdeleted) AS n_contacts, min(id) FILTER (NOT isdeleted) AS record_id,
       arg_min(struct_pack(n := firstname), id) FILTER (NOT isdeleted).n AS firstname,
       arg_min(struct_pack(n := lastname), id) FILTER (NOT isdeleted).n AS lastname
FROM p WHERE email LIKE '%@%' GROUP BY 1
HAVING NOT coalesce(bool_or(hasoptedoutofemail), false) AND NOT bool_and(isdeleted)
"""
