"""The account roll-up, the opportunity details and the two marts.

Each job reads the raw tables, stages and conforms them, and builds its model.
Those with a table step publish the result in their schema (replacing earlier
contents) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import conform, marts, metrics
from salesframe.operators.staging import stage
from salesframe.session import warehouse_root
from salesframe.sources.catalog import ensure_schema, publish_table
from salesframe.sources.raw import read_raw

INTERMEDIATE_SCHEMA = "intermediate"
MARTS_SCHEMA = "marts"


def _staged(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return stage(read_raw(spark, base_dir, table), table)


def build_accounts_with_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account roll-up as a DataFrame (not stored)."""
    return metrics.accounts_with_metrics(
        conform.conform_accounts(_staged(spark, base_dir, "accounts")),
        conform.conform_opportunities(_staged(spark, base_dir, "opportunities")),
        conform.conform_leads(_staged(spark, base_dir, "leads")),
    )


def build_opportunity_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed opportunities with account and owner names (not stored)."""
    return marts.opportunity_details(
        conform.conform_opportunities(_staged(spark, base_dir, "opportunities")),
        read_raw(spark, base_dir, "accounts"),
        conform.conform_users(_staged(spark, base_dir, "users")),
    )


def build_dim_users(spark: SparkSession, base_dir: str, loaded_at=None) -> DataFrame:
    """The user dimension (not stored)."""
    return marts.dim_users(conform.conform_users(_staged(spark, base_dir, "users")), loaded_at)


def build_fct_opportunities(spark: SparkSession, base_dir: str, loaded_at=None) -> DataFrame:
    """The opportunity fact (not stored)."""
    return marts.fct_opportunities(build_opportunity_details(spark, base_dir), loaded_at)


def _store(spark: SparkSession, df: DataFrame, name: str, schema: str, location_root: str | None) -> DataFrame:
    ensure_schema(spark, schema, location_root or warehouse_root(spark))
    return spark.table(publish_table(df, name, schema))


def accounts_with_metrics(
    spark: SparkSession, base_dir: str, schema: str = INTERMEDIATE_SCHEMA, location_root: str | None = None
) -> DataFrame:
    """Per-account sales roll-up, stored as ``intermediate.int_accounts_with_metrics``."""
    return _store(spark, build_accounts_with_metrics(spark, base_dir), "int_accounts_with_metrics", schema, location_root)


def opportunities_with_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every opportunity row with its account's current name and its owner's user name."""
    return build_opportunity_details(spark, base_dir)


def dim_users(
    spark: SparkSession, base_dir: str, loaded_at=None, schema: str = MARTS_SCHEMA, location_root: str | None = None
) -> DataFrame:
    """User dimension, stored as ``marts.dim_users``."""
    return _store(spark, build_dim_users(spark, base_dir, loaded_at), "dim_users", schema, location_root)


def fct_opportunities(
    spark: SparkSession, base_dir: str, loaded_at=None, schema: str = MARTS_SCHEMA, location_root: str | None = None
) -> DataFrame:
    """Opportunity fact, stored as ``marts.fct_opportunities``."""
    return _store(spark, build_fct_opportunities(spark, base_dir, loaded_at), "fct_opportunities", schema, location_root)


# Reference SQL of the detailed opportunities.
OPPORTUNITIES_WITH_DETAILS_SQL = """
WITH acc AS (
  SELECT id, name FROM accounts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
SELECT o.id AS opportunity_id, o.accountid AS account_id, o.ownerid AS owner_id,
       acc.name AS account_name, u.username AS owner_name, o.name AS opportunity_name,
       o.stagename AS stage, o.amount, o.iswon AS is_won, o.isclosed AS is_closed,
       o.closedate AS close_date, o.createddate AS created_date, o.lastmodifieddate AS last_modified_date
FROM opportunities o
LEFT JOIN acc ON o.accountid = acc.id
LEFT JOIN users u ON o.ownerid = u.id
"""
