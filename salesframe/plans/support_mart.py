"""The support side of the dimensional model: accounts by version, products, and cases tied to both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.keys import surrogate_key
from salesframe.operators.versions import distinct_by_key
from salesframe.plans.common import current, raw
from salesframe.session import warehouse_root
from salesframe.sources.catalog import ensure_schema, publish_table

MARTS_SCHEMA = "marts"


def account_versions(accounts: DataFrame) -> DataFrame:
    """One row per version of an account, with ``valid_from`` and ``valid_to`` (excluded; NULL for the last).

    ``is_first`` marks the version that also stands for all time before it.
    """
    versions = accounts.where("id is not null").dropDuplicates(["id", "systemmodstamp"])
    in_order = Window.partitionBy("id").orderBy("systemmodstamp")
    return versions.withColumns(
        {
            "valid_from": F.col("systemmodstamp"),
            "valid_to": F.lead("systemmodstamp").over(in_order),
            "is_first": F.row_number().over(in_order) == 1,
        }
    )


def case_facts(cases: DataFrame, versions: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One row per case, with its account as it was when the case was created.

    An account has one version at any time, and products and users one row
    each, so no case is repeated; unknown links leave NULLs.
    """
    c, a = cases.alias("c"), versions.alias("a")
    then = (F.col("a.is_first") | (F.col("a.valid_from") <= F.col("c.createddate"))) & (
        F.col("a.valid_to").isNull() | (F.col("c.createddate") < F.col("a.valid_to"))
    )
    return (
        c.join(a, (F.col("c.accountid") == F.col("a.id")) & then, "left")
        .join(products.alias("p"), F.col("c.productid") == F.col("p.id"), "left")
        .join(users.alias("u"), F.col("c.ownerid") == F.col("u.id"), "left")
        .select(
            surrogate_key("c.id").alias("case_sk"),
            F.col("c.id").alias("case_id"),
            F.col("c.accountid").alias("account_id"),
            F.col("a.name").alias("account_name"),
            F.col("a.valid_from").alias("account_valid_from"),
            F.col("p.name").alias("product_name"),
            F.col("p.family").alias("product_family"),
            F.col("u.username").alias("owner_name"),
            "c.status",
            "c.priority",
            F.col("c.isescalated").alias("is_escalated"),
            F.col("c.createddate").alias("created_date"),
            F.col("c.closeddate").alias("closed_date"),
        )
    )


def build_support_mart(
    spark: SparkSession, base_dir: str, schema: str = MARTS_SCHEMA, location_root: str | None = None
) -> DataFrame:
    """Publish ``dim_accounts``, ``dim_products`` and ``fct_cases``, replacing earlier contents; returns the cases."""
    ensure_schema(spark, schema, location_root or warehouse_root(spark))
    accounts = spark.table(publish_table(account_versions(raw(spark, base_dir, "accounts")), "dim_accounts", schema))
    products = spark.table(publish_table(distinct_by_key(raw(spark, base_dir, "products")), "dim_products", schema))
    users = distinct_by_key(raw(spark, base_dir, "users").select("id", "username"))
    return spark.table(publish_table(case_facts(current(spark, base_dir, "support_cases"), accounts, products, users), "fct_cases", schema))


BUILD_SUPPORT_MART_SQL = """
WITH a AS (
  SELECT id, name, systemmodstamp AS since, lag(systemmodstamp) OVER w AS before, lead(systemmodstamp) OVER w AS until
  FROM (SELECT DISTINCT id, name, systemmodstamp FROM accounts) WINDOW w AS (PARTITION BY id ORDER BY systemmodstamp)),
c AS (SELECT * FROM support_cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)
SELECT md5(c.id) AS case_sk, c.id AS case_id, c.accountid AS account_id, a.name AS account_name, a.since AS account_valid_from,
       p.name AS product_name, p.family AS product_family, u.username AS owner_name, c.status, c.priority,
       c.isescalated AS is_escalated, c.createddate AS created_date, c.closeddate AS closed_date
FROM c LEFT JOIN a ON a.id = c.accountid AND (a.before IS NULL OR a.since <= c.createddate) AND (a.until IS NULL OR c.createddate < a.until)
LEFT JOIN products p ON p.id = c.productid LEFT JOIN users u ON u.id = c.ownerid
"""
