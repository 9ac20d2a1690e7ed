"""The per-account sales roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.stages import is_won_stage

MONEY_SUM = "decimal(28,2)"


def opportunity_metrics(opps: DataFrame) -> DataFrame:
    """Per ``account_id``: distinct and won-distinct opportunity counts and both sums.

    Aggregated in two steps so that no distinct-count ``Expand`` is needed:
    first per (account, opportunity id), then per account. Repeated rows count
    once but are summed as often as they occur; rows with a NULL id are summed
    but not counted. Rows with a NULL account match no account and are dropped.
    """
    won = is_won_stage("stage")
    per_opp = (
        opps.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "opportunity_id")
        .agg(
            F.sum(F.when(won, F.col("amount")).otherwise(F.lit(0))).alias("won_sum"),
            F.sum("amount").alias("amount_sum"),
            F.max(F.coalesce(won, F.lit(False))).alias("any_won"),
        )
    )
    return per_opp.groupBy("account_id").agg(
        F.count("opportunity_id").alias("total_opportunities"),
        F.count(F.when(F.col("any_won"), F.col("opportunity_id"))).alias("won_opportunities"),
        F.sum("won_sum").alias("won_sum"),
        F.sum("amount_sum").alias("amount_sum"),
        F.lit(True).alias("_has_opportunities"),
    )


def lead_metrics(leads: DataFrame) -> DataFrame:
    """Distinct leads per converted account id."""
    return (
        leads.where(F.col("company_id").isNotNull())
        .groupBy(F.col("company_id").alias("account_id"))
        .agg(F.count_distinct("lead_id").alias("total_leads"))
    )


def accounts_with_metrics(accounts: DataFrame, opps: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per (account_id, account_name) with opportunity and lead metrics.

    Equal to left-joining accounts to opportunities and to leads and grouping,
    but the children are aggregated first (eager aggregation), so the joins see
    one row per account however skewed the child tables are. An account pair
    held by ``n`` rows would have been joined ``n`` times, so its sums are
    multiplied by ``n``; counts are distinct and stay as they are.
    """
    groups = accounts.groupBy("account_id", "account_name").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n").cast("decimal(20,0)")
    return (
        groups.join(opportunity_metrics(opps), "account_id", "left")
        .join(lead_metrics(leads), "account_id", "left")
        .select(
            "account_id",
            "account_name",
            F.coalesce("total_opportunities", F.lit(0)).cast("bigint").alias("total_opportunities"),
            F.coalesce("won_opportunities", F.lit(0)).cast("bigint").alias("won_opportunities"),
            F.when(F.col("_has_opportunities").isNull(), F.lit(0))
            .otherwise(F.col("won_sum") * n)
            .cast(MONEY_SUM)
            .alias("total_won_value"),
            (F.col("amount_sum") * n).cast(MONEY_SUM).alias("total_opportunity_value"),
            F.coalesce("total_leads", F.lit(0)).cast("bigint").alias("total_leads"),
        )
    )
