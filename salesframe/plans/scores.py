"""Predictive jobs: conversion, win and escalation scores, size segments, bookings forecast.

Each classifier learns from the current versions of past records and scores
the recent ones, using only fields known before the outcome. Training and
scoring run on Spark ML over hashed features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.loads.store import wall_time
from salesframe.operators.scoring import category, fit_and_score, kmeans_fixed_point, log_value
from salesframe.plans.common import current

LEAD_CUTOFF = dt.datetime(2024, 1, 1)
DEAL_CUTOFF = dt.datetime(2023, 1, 1)
CASE_CUTOFF = dt.datetime(2024, 1, 1)


def _split(df: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = F.col("createddate") < wall_time(cutoff)
    return df.where(before), df.where(~before)


def lead_features(leads: DataFrame) -> DataFrame:
    """Lead features known before the outcome (never status or conversion fields)."""
    return leads.select(
        F.col("id").alias("lead_id"),
        "createddate",
        "isconverted",
        category("leadsource").alias("f_source"),
        category("rating").alias("f_rating"),
        category("industry").alias("f_industry"),
        category(F.col("website").isNotNull().cast("string")).alias("f_has_website"),
        category(F.col("phone").isNotNull().cast("string")).alias("f_has_phone"),
        category("hasoptedoutofemail").alias("f_opted_out"),
        log_value("annualrevenue").alias("f_revenue"),
        log_value("numberofemployees").alias("f_employees"),
    )


# Low-cardinality profile fields; free-form ones (title, owner, domain) only add noise.
LEAD_CATEGORIES = ["f_source", "f_rating", "f_industry", "f_has_website", "f_has_phone", "f_opted_out"]


def lead_conversion_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion probability of each lead created since the cutoff, learnt from earlier leads."""
    feats = lead_features(current(spark, base_dir, "leads"))
    train, score = _split(feats, LEAD_CUTOFF)
    return fit_and_score(
        train, score, "lead_id", F.col("isconverted"), LEAD_CATEGORIES, ["f_revenue", "f_employees"]
    )


def deal_features(opps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closed-deal features that do not reveal the outcome, with the account's profile."""
    acc = accounts.select(
        F.col("id").alias("_acc"),
        category("type").alias("f_acc_type"),
        category("rating").alias("f_acc_rating"),
    )
    cycle_days = F.datediff(F.col("closedate"), F.to_date("createddate"))
    return opps.join(acc, F.col("accountid") == F.col("_acc"), "left").select(
        F.col("id").alias("opportunity_id"),
        "createddate",
        "iswon",
        category("type").alias("f_type"),
        category("leadsource").alias("f_source"),
        category(F.col("campaignid").isNotNull().cast("string")).alias("f_has_campaign"),
        category("ownerid").alias("f_owner"),
        category(F.col("fiscalquarter").cast("string")).alias("f_fiscal_quarter"),
        category("f_acc_type").alias("f_acc_type"),
        category("f_acc_rating").alias("f_acc_rating"),
        log_value("amount").alias("f_amount"),
        F.coalesce(F.log10(F.greatest(cycle_days, F.lit(0)) + 1.0), F.lit(0.0)).alias("f_cycle"),
    )


DEAL_CATEGORIES = ["f_type", "f_source", "f_has_campaign", "f_fiscal_quarter", "f_acc_rating", "f_acc_type"]


def opportunity_win_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win probability of each closed deal created since the cutoff, learnt from earlier closed deals."""
    opps = current(spark, base_dir, "opportunities").where(F.col("isclosed"))
    accounts = current(spark, base_dir, "accounts")
    feats = deal_features(opps, accounts)
    train, score = _split(feats, DEAL_CUTOFF)
    return fit_and_score(
        train, score, "opportunity_id", F.col("iswon"), DEAL_CATEGORIES,
        ["f_amount", "f_cycle"],
    )


def case_features(cases: DataFrame, products: DataFrame) -> DataFrame:
    """What is known of a case when it is opened, with its product's attributes."""
    prod = products.select(
        F.col("id").alias("_prod"),
        category("family").alias("f_family"),
    )
    return cases.join(prod, F.col("productid") == F.col("_prod"), "left").select(
        F.col("id").alias("case_id"),
        "createddate",
        "isescalated",
        category("priority").alias("f_priority"),
        category("origin").alias("f_origin"),
        category("type").alias("f_type"),
        category("reason").alias("f_reason"),
        category(F.col("contactid").isNotNull().cast("string")).alias("f_has_contact"),
        category("f_family").alias("f_family"),
    )


CASE_CATEGORIES = ["f_priority", "f_origin", "f_type", "f_reason", "f_family", "f_has_contact"]


def case_escalation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Escalation probability of each case opened since the cutoff, learnt from earlier cases."""
    feats = case_features(current(spark, base_dir, "support_cases"), current(spark, base_dir, "products"))
    train, score = _split(feats, CASE_CUTOFF)
    return fit_and_score(
        train, score, "case_id", F.col("isescalated"), CASE_CATEGORIES
    )


def account_size_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Four size segments of current accounts from log revenue and log head count (k-means)."""
    accounts = current(spark, base_dir, "accounts", ["annualrevenue", "numberofemployees"])
    points = accounts.where((F.col("annualrevenue") > 0) & (F.col("numberofemployees") > 0)).select(
        "id",
        F.log10(F.col("annualrevenue").cast("double")).alias("x"),
        F.log10(F.col("numberofemployees").cast("double")).alias("y"),
    )
    return kmeans_fixed_point(points, k).select("id", "segment", "centroid_x", "centroid_y", "distance")


def _add_quarters(day: dt.date, n: int) -> dt.date:
    months = day.year * 12 + (day.month - 1) + 3 * n
    return dt.date(months // 12, months % 12 + 1, 1)


def forecast_bookings(opps: DataFrame, trailing_quarters: int = 4) -> DataFrame:
    """Next quarter's won value per owner: what known deals should bring, and deals yet to be created.

    "Now" is the latest creation of a deal. A deal was known if it existed as
    long before the quarter it was due in as now is before the next one. Of
    the value of known deals due in the last full quarters, some share was won;
    the deals due next quarter should bring as much. New business is the mean
    won value of deals not known. ``trailing_avg_won`` counts all won deals.
    """
    opps = opps.where(~F.coalesce(F.col("isdeleted"), F.lit(False)))
    now = opps.agg(F.to_date(F.max("createddate")).alias("now")).first()["now"] or dt.date(1970, 1, 1)
    this_q = dt.date(now.year, 3 * ((now.month - 1) // 3) + 1, 1)
    next_q, after_next_q = _add_quarters(this_q, 1), _add_quarters(this_q, 2)
    first_q = _add_quarters(this_q, -trailing_quarters)

    known = F.to_date("createddate") <= F.date_sub(F.trunc("closedate", "quarter"), (next_q - now).days)
    won = F.coalesce(F.col("isclosed") & F.col("iswon"), F.lit(False))
    past = opps.where((F.col("closedate") >= F.lit(first_q)) & (F.col("closedate") < F.lit(this_q)))
    share = past.where(known).agg((F.sum(F.when(won, F.col("amount"))) / F.sum("amount")).cast("double").alias("won")).first()["won"]
    booked = past.where(won).groupBy("ownerid").agg(
        (F.sum("amount") / trailing_quarters).alias("trailing_avg_won"),
        (F.sum(F.when(~known, F.col("amount"))) / trailing_quarters).alias("new_business"),
    )
    due = opps.where((F.col("closedate") >= F.lit(next_q)) & (F.col("closedate") < F.lit(after_next_q)))
    due = due.groupBy("ownerid").agg(F.count("*").alias("n_deals_due"), F.sum("amount").alias("amount_due"))
    # Deals without an owner are one group on either side.
    sums = booked.unionByName(due, allowMissingColumns=True).groupBy(F.col("ownerid").alias("owner_id"))
    money = ["amount_due", "trailing_avg_won", "new_business"]
    return sums.agg(
        F.lit(next_q).alias("forecast_quarter"),
        F.coalesce(F.sum("n_deals_due"), F.lit(0)).alias("n_deals_due"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in money],
    ).withColumn("forecast_won_value", (F.col("amount_due") * F.lit(share or 0.0) + F.col("new_business")).cast("decimal(28,2)"))


def bookings_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next quarter's won value per owner, from past bookings and the deals due."""
    columns = ["ownerid", "amount", "createddate", "closedate", "isclosed", "iswon", "isdeleted"]
    return forecast_bookings(current(spark, base_dir, "opportunities", columns))
