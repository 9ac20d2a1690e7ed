"""The full warehouse run: staging views, the account roll-up and both marts.

The run publishes one staging view per raw table, then builds the intermediate table from the staging views and the
two mart tables after it, and reports each relation with its row count. A
rerun replaces the tables with the same rows and republishes the same views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import conform, marts, metrics
from salesframe.operators.staging import staging_view_name
from salesframe.plans.staging import publish_staging_view
from salesframe.session import warehouse_root
from salesframe.sources.catalog import ensure_schema, publish_table, resolve_schema
from salesframe.sources.raw import read_raw
from salesframe.sources.schemas import RAW_TABLES

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


def _report(spark: SparkSession, relation: str, schema: str, name: str, kind: str) -> DataFrame:
    return spark.table(relation).agg(
        F.lit(schema).alias("schema_name"),
        F.lit(name).alias("relation_name"),
        F.lit(kind).alias("kind"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def build_warehouse(
    spark: SparkSession,
    base_dir: str,
    loaded_at=None,
    staging_schema: str | None = STAGING,
    intermediate_schema: str | None = INTERMEDIATE,
    marts_schema: str | None = MARTS,
    location_root: str | None = None,
) -> DataFrame:
    """Publish the staging, intermediate and marts layers; one report row per relation.

    Schema names are used as given, trimmed and without a prefix; ``None``
    means the session's current database. Every raw table is read with its
    declared column list first, so a missing column fails before anything is
    built. Tables are written with overwrite, so a rerun leaves the same rows.
    """
    root = location_root or warehouse_root(spark)
    schemas = {
        "staging": resolve_schema(spark, staging_schema),
        "intermediate": resolve_schema(spark, intermediate_schema),
        "marts": resolve_schema(spark, marts_schema),
    }
    for schema in schemas.values():
        ensure_schema(spark, schema, root)

    views = {t: publish_staging_view(spark, base_dir, t, schemas["staging"], root) for t in RAW_TABLES}
    staged = {t: spark.table(v) for t, v in views.items()}

    rollup = metrics.accounts_with_metrics(
        conform.conform_accounts(staged["accounts"]),
        conform.conform_opportunities(staged["opportunities"]),
        conform.conform_leads(staged["leads"]),
    )
    rollup_name = publish_table(rollup, "int_accounts_with_metrics", schemas["intermediate"])

    users = conform.conform_users(staged["users"])
    dim_name = publish_table(marts.dim_users(users, loaded_at), "dim_users", schemas["marts"])
    details = marts.opportunity_details(
        conform.conform_opportunities(staged["opportunities"]),
        read_raw(spark, base_dir, "accounts"),
        users,
    )
    fct_name = publish_table(marts.fct_opportunities(details, loaded_at), "fct_opportunities", schemas["marts"])

    reports = [_report(spark, views[t], schemas["staging"], staging_view_name(t), "view") for t in RAW_TABLES]
    reports.append(_report(spark, rollup_name, schemas["intermediate"], "int_accounts_with_metrics", "table"))
    reports.append(_report(spark, dim_name, schemas["marts"], "dim_users", "table"))
    reports.append(_report(spark, fct_name, schemas["marts"], "fct_opportunities", "table"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL of the run report: staging views keep every raw row; the
# three tables have the row counts of their models over the same input.
BUILD_WAREHOUSE_SQL = (
    " UNION ALL ".join(
        f"SELECT 'staging' AS schema_name, 'stg_crm__{t}' AS relation_name, 'view' AS kind, "
        f"COUNT(*) AS n_rows FROM {t}"
        for t in RAW_TABLES
    )
    + """
UNION ALL SELECT 'intermediate', 'int_accounts_with_metrics', 'table', COUNT(*)
  FROM (SELECT DISTINCT id, name FROM accounts)
UNION ALL SELECT 'marts', 'dim_users', 'table', COUNT(*) FROM users
UNION ALL SELECT 'marts', 'fct_opportunities', 'table', COUNT(*) FROM opportunities
"""
)
