"""Staging views: one per raw table, with the record id renamed.

Each ``stage_*`` job registers its raw table in the catalog, publishes the
view ``staging.stg_crm__<table>`` over it and returns the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.staging import staging_view_name
from salesframe.session import warehouse_root
from salesframe.sources.catalog import ensure_schema, publish_view, quote, raw_relation
from salesframe.sources.schemas import ID_COLUMNS, RAW_TABLES, raw_columns

STAGING_SCHEMA = "staging"


def staging_select(table: str, relation: str) -> str:
    """The SELECT of a staging view over ``relation``: ``id`` renamed, then every other raw column in order."""
    cols = raw_columns(table)
    items = [f"{quote('id')} AS {quote(ID_COLUMNS[table])}"] + [quote(c) for c in cols[1:]]
    return f"SELECT {', '.join(items)} FROM {relation}"


def publish_staging_view(
    spark: SparkSession,
    base_dir: str,
    table: str,
    schema: str | None = STAGING_SCHEMA,
    location_root: str | None = None,
) -> str:
    """Publish the staging view of ``table`` over its raw files."""
    if schema is not None:
        ensure_schema(spark, schema.strip(), location_root or warehouse_root(spark))
    return publish_view(spark, staging_select(table, raw_relation(spark, base_dir, table)), staging_view_name(table), schema)


def staging_job(table: str):
    """The job that publishes and returns the staging view of ``table``."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return spark.table(publish_staging_view(spark, base_dir, table))

    job.__name__ = f"stage_{table}"
    job.__doc__ = f"Publish and return the staging view of raw table {table!r}."
    return job


stage_accounts = staging_job("accounts")
stage_campaigns = staging_job("campaigns")
stage_cases = staging_job("support_cases")
stage_case_history = staging_job("case_history")
stage_contacts = staging_job("contacts")
stage_leads = staging_job("leads")
stage_opportunities = staging_job("opportunities")
stage_opportunity_history = staging_job("opportunity_history")
stage_pricebook_entries = staging_job("pricebook_entries")
stage_products = staging_job("products")
stage_users = staging_job("users")
stage_user_roles = staging_job("user_roles")
stage_record_types = staging_job("record_types")
stage_solutions = staging_job("solutions")


def build_staging_views(spark: SparkSession, base_dir: str, schema: str | None = STAGING_SCHEMA) -> DataFrame:
    """Publish one staging view per raw table and report each one.

    Columns: relation_name, id_column, n_columns (raw column count), n_rows.
    Every view is published before any is counted, so a missing raw column
    fails the run before work is done. The counts come from one aggregate per
    view; parquet answers them from file footers.
    """
    names = {t: publish_staging_view(spark, base_dir, t, schema) for t in RAW_TABLES}
    reports = [
        spark.table(names[t]).agg(
            F.lit(staging_view_name(t)).alias("relation_name"),
            F.lit(ID_COLUMNS[t]).alias("id_column"),
            F.lit(len(raw_columns(t))).cast("bigint").alias("n_columns"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        for t in RAW_TABLES
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _stage_sql(table: str) -> str:
    """Reference SQL of a staging relation over the raw table of the same name."""
    cols = raw_columns(table)
    return f"SELECT id AS {ID_COLUMNS[table]}, {', '.join(cols[1:])} FROM {table}"


STAGE_CAMPAIGNS_SQL = _stage_sql("campaigns")
STAGE_CASES_SQL = _stage_sql("support_cases")
STAGE_CASE_HISTORY_SQL = _stage_sql("case_history")
STAGE_CONTACTS_SQL = _stage_sql("contacts")
STAGE_LEADS_SQL = _stage_sql("leads")
STAGE_OPPORTUNITIES_SQL = _stage_sql("opportunities")
STAGE_OPPORTUNITY_HISTORY_SQL = _stage_sql("opportunity_history")
STAGE_PRICEBOOK_ENTRIES_SQL = _stage_sql("pricebook_entries")
STAGE_PRODUCTS_SQL = _stage_sql("products")
STAGE_USER_ROLES_SQL = _stage_sql("user_roles")
STAGE_ACCOUNTS_SQL = _stage_sql("accounts")
STAGE_USERS_SQL = _stage_sql("users")

# Staging report: one row per raw table with its view name, id column, width and rows.
BUILD_STAGING_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT 'stg_crm__{t}' AS relation_name, '{ID_COLUMNS[t]}' AS id_column, "
    f"CAST({len(raw_columns(t))} AS BIGINT) AS n_columns, COUNT(*) AS n_rows FROM {t}"
    for t in RAW_TABLES
)
