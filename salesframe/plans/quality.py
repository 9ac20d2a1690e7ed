"""Data-quality jobs: the project's data tests, a column profile, a reference
sweep and the split of opportunities into clean and quarantined rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.stages import ACCEPTED_STAGES
from salesframe.operators import checks
from salesframe.plans import models
from salesframe.plans.common import raw
from salesframe.session import new_run_dir
from salesframe.sources.schemas import RAW_TABLES, raw_columns

# Links between raw tables as (child table, child column, parent table); the
# parent column is always the parent's id.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("accounts", "parentid", "accounts"),
    ("accounts", "masterrecordid", "accounts"),
    ("contacts", "accountid", "accounts"),
    ("contacts", "reportstoid", "contacts"),
    ("leads", "convertedaccountid", "accounts"),
    ("leads", "convertedcontactid", "contacts"),
    ("leads", "convertedopportunityid", "opportunities"),
    ("opportunities", "accountid", "accounts"),
    ("opportunities", "campaignid", "campaigns"),
    ("opportunities", "contactid", "contacts"),
    ("opportunities", "ownerid", "users"),
    ("opportunity_history", "opportunityid", "opportunities"),
    ("support_cases", "accountid", "accounts"),
    ("support_cases", "contactid", "contacts"),
    ("support_cases", "productid", "products"),
    ("support_cases", "parentid", "support_cases"),
    ("case_history", "caseid", "support_cases"),
    ("campaigns", "parentid", "campaigns"),
    ("users", "managerid", "users"),
    ("users", "userroleid", "user_roles"),
    ("user_roles", "parentroleid", "user_roles"),
    ("pricebook_entries", "product2id", "products"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique_account_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account ids held by more than one accounts row, with their row counts."""
    return checks.check_unique(raw(spark, base_dir, "accounts").select("id"), "id")


def check_not_null_opportunity_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunity rows without an account."""
    opps = raw(spark, base_dir, "opportunities")
    return checks.check_not_null(opps, "accountid").select("id", "name", "stagename", "systemmodstamp")


def check_relationships_opportunity_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunity rows whose owner is no known user."""
    opps = raw(spark, base_dir, "opportunities").select("id", "ownerid")
    return checks.check_relationships(opps, "ownerid", raw(spark, base_dir, "users"), "id")


def check_accepted_stage_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunity stage values outside the standard list, with row counts."""
    opps = raw(spark, base_dir, "opportunities").select("stagename")
    return checks.check_accepted_values(opps, "stagename", ACCEPTED_STAGES)


def check_unique_change_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """(opportunityid, createddate) pairs held by more than one change row."""
    h = raw(spark, base_dir, "opportunity_history").select("opportunityid", "createddate")
    return checks.check_unique_combination(h, ["opportunityid", "createddate"])


def profile_column_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, NULL and distinct counts and NULL share of every column of every raw table.

    The cells of all tables are profiled together in one plan.
    """
    tables = {t: raw(spark, base_dir, t) for t in RAW_TABLES}
    columns = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return checks.profile_cells(_union([checks.table_cells(df, t) for t, df in tables.items()]), columns)


def check_all_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each link between raw tables: non-NULL references and those that point to no record.

    All links are checked in one join of every reference against every parent key.
    """
    refs = _union(
        [
            raw(spark, base_dir, child).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col(col).alias("ref"),
            )
            for child, col, parent in REFERENCES
        ]
    )
    parents = sorted({parent for _, _, parent in REFERENCES})
    keys = _union([raw(spark, base_dir, p).select(F.lit(p).alias("parent_table"), F.col("id").alias("key")) for p in parents])
    links = spark.createDataFrame(list(REFERENCES), "child_table string, child_column string, parent_table string")
    return checks.count_orphans_by_link(refs, keys, links)


def validate_opportunities(opps: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Every opportunity row with ``reasons`` (sorted names of failed rules) and ``is_valid``.

    Rules: account_null, account_unknown, owner_unknown, stage_not_accepted.
    Parent keys are deduplicated before the joins, so each row is kept once
    per occurrence.
    """
    account_keys = accounts.select(F.col("id").alias("_account_key")).where("_account_key IS NOT NULL").distinct()
    user_keys = users.select(F.col("id").alias("_user_key")).where("_user_key IS NOT NULL").distinct()
    joined = opps.join(account_keys, F.col("accountid") == F.col("_account_key"), "left").join(
        user_keys, F.col("ownerid") == F.col("_user_key"), "left"
    )
    failed = [
        F.when(F.col("accountid").isNull(), F.lit("account_null")),
        F.when(F.col("accountid").isNotNull() & F.col("_account_key").isNull(), F.lit("account_unknown")),
        F.when(F.col("ownerid").isNotNull() & F.col("_user_key").isNull(), F.lit("owner_unknown")),
        F.when(
            F.col("stagename").isNull() | ~F.col("stagename").isin(list(ACCEPTED_STAGES)),
            F.lit("stage_not_accepted"),
        ),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*failed)))
    return (
        joined.withColumn("reasons", reasons)
        .withColumn("is_valid", F.size("reasons") == 0)
        .drop("_account_key", "_user_key")
    )


def quarantine_opportunities(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Validate opportunities and write them to two new tables below ``out_dir``.

    ``clean`` has all raw columns and ``quarantine`` also ``reasons``. Every
    input row lands in exactly one of them, and both exist even if empty.
    Returns the stored rows' id, systemmodstamp, is_valid and reasons.
    """
    opps = raw(spark, base_dir, "opportunities")
    checked = validate_opportunities(opps, raw(spark, base_dir, "accounts"), raw(spark, base_dir, "users")).persist()
    checked.where("is_valid").select(opps.columns).write.parquet(f"{out_dir}/clean")
    checked.where("not is_valid").drop("is_valid").write.parquet(f"{out_dir}/quarantine")
    checked.unpersist()
    clean = clean_rows(spark, out_dir).withColumn("reasons", F.array().cast("array<string>"))
    stored = clean.withColumn("is_valid", F.lit(True)).unionByName(
        quarantined_rows(spark, out_dir).withColumn("is_valid", F.lit(False))
    )
    return stored.select("id", "systemmodstamp", "is_valid", "reasons")


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table written by ``quarantine_opportunities``."""
    return spark.read.parquet(f"{out_dir}/clean")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by ``quarantine_opportunities``."""
    return spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_invalid_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split opportunities into clean and quarantined rows in a fresh folder and report every row."""
    return quarantine_opportunities(spark, base_dir, new_run_dir(spark, "quarantine_opportunities"))


def _count_test(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("test_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def run_mart_tests(dim: DataFrame, fct: DataFrame, accounts: DataFrame) -> DataFrame:
    """Run the marts' data tests; one row per test with its violation count."""
    tests = [
        ("unique_dim_users_user_sk", checks.check_unique(dim, "user_sk")),
        ("not_null_dim_users_user_sk", checks.check_not_null(dim, "user_sk")),
        ("unique_fct_opportunities_opportunity_fk", checks.check_unique(fct, "opportunity_fk")),
        ("not_null_fct_opportunities_opportunity_fk", checks.check_not_null(fct, "opportunity_fk")),
        ("relationships_fct_owner_id_dim_users", checks.check_relationships(fct, "owner_id", dim, "user_id")),
        ("relationships_fct_account_id_accounts", checks.check_relationships(fct, "account_id", accounts, "id")),
        ("accepted_values_fct_stage", checks.check_accepted_values(fct, "stage", ACCEPTED_STAGES)),
        (
            "unique_combination_fct_opportunity_id_last_modified_date",
            checks.check_unique_combination(fct, ["opportunity_id", "last_modified_date"]),
        ),
    ]
    return _union([_count_test(name, v) for name, v in tests])


def build_and_test_marts(spark: SparkSession, base_dir: str, loaded_at=None) -> DataFrame:
    """Build and store both marts, then test the stored tables; one row per test."""
    dim = models.dim_users(spark, base_dir, loaded_at)
    fct = models.fct_opportunities(spark, base_dir, loaded_at)
    return run_mart_tests(dim, fct, raw(spark, base_dir, "accounts"))


# Reference SQL of the column profile: one SELECT per column of every raw table.
PROFILE_COLUMN_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"COUNT(*) - COUNT({c}) AS n_nulls, COUNT(DISTINCT {c}) AS n_distinct, "
    f"CAST((COUNT(*) - COUNT({c})) AS DOUBLE) / COUNT(*) AS null_share FROM {t}"
    for t in RAW_TABLES
    for c in raw_columns(t)
)

_ACCEPTED_SQL_LIST = ", ".join(f"'{s}'" for s in ACCEPTED_STAGES)

# Reference SQL of the data tests.
CHECK_UNIQUE_ACCOUNT_IDS_SQL = "SELECT id, COUNT(*) AS n_rows FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1"
CHECK_NOT_NULL_OPPORTUNITY_ACCOUNT_SQL = "SELECT id, name, stagename, systemmodstamp FROM opportunities WHERE accountid IS NULL"
CHECK_RELATIONSHIPS_OPPORTUNITY_OWNER_SQL = (
    "SELECT id, ownerid FROM opportunities o WHERE ownerid IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = o.ownerid)"
)
CHECK_ACCEPTED_STAGE_VALUES_SQL = (
    f"SELECT stagename, COUNT(*) AS n_rows FROM opportunities WHERE stagename IS NOT NULL "
    f"AND stagename NOT IN ({_ACCEPTED_SQL_LIST}) GROUP BY stagename"
)
CHECK_UNIQUE_CHANGE_COMBINATION_SQL = (
    "SELECT opportunityid, createddate, COUNT(*) AS n_rows FROM opportunity_history "
    "GROUP BY opportunityid, createddate HAVING COUNT(*) > 1"
)
CHECK_ALL_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"COUNT(*) AS n_checked, "
    f"COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} p WHERE p.id = c.{col})) AS n_orphans "
    f"FROM {c} c WHERE c.{col} IS NOT NULL"
    for c, col, p in REFERENCES
)
QUARANTINE_INVALID_OPPORTUNITIES_SQL = f"""
SELECT id, systemmodstamp, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT o.id, o.systemmodstamp,
         list_sort(list_filter([
           CASE WHEN o.accountid IS NULL THEN 'account_null' END,
           CASE WHEN o.accountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = o.accountid)
                THEN 'account_unknown' END,
           CASE WHEN o.ownerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = o.ownerid)
                THEN 'owner_unknown' END,
           CASE WHEN o.stagename IS NULL OR o.stagename NOT IN ({_ACCEPTED_SQL_LIST}) THEN 'stage_not_accepted' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM opportunities o)
"""
