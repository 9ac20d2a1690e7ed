"""The user dimension and the opportunity fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.keys import surrogate_key
from salesframe.operators.versions import latest_version


def load_instant(loaded_at: dt.datetime | str | None = None) -> Column:
    """The load instant stamped on every row: a fixed value when given, else the query start."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def opportunity_details(opps: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Conformed opportunities with their account's name and their owner's user name.

    ``accounts`` is the raw accounts extract: the name comes from the row with
    the greatest ``systemmodstamp`` per id, so the lookup side has one row per
    id and the join cannot fan out. ``users`` has one row per id. Both are
    left joins: every opportunity row is kept, repeats included.
    """
    names = latest_version(accounts.select("id", "name", "systemmodstamp")).select(
        F.col("id").alias("_account_key"), F.col("name").alias("account_name")
    )
    owners = users.select(F.col("user_id").alias("_owner_key"), F.col("user_name").alias("owner_name"))
    return (
        opps.join(names, F.col("account_id") == F.col("_account_key"), "left")
        .join(owners, F.col("owner_id") == F.col("_owner_key"), "left")
        .select(
            "opportunity_id",
            "account_id",
            "owner_id",
            "account_name",
            "owner_name",
            "opportunity_name",
            "stage",
            "amount",
            "is_won",
            "is_closed",
            "close_date",
            "created_date",
            "last_modified_date",
        )
    )


def dim_users(users: DataFrame, loaded_at=None) -> DataFrame:
    """One row per conformed user row with ``user_sk = md5(user_id)`` and the load instant."""
    return users.select(
        surrogate_key("user_id").alias("user_sk"),
        "user_id",
        "user_name",
        "email",
        "phone",
        "department",
        "title",
        "created_date",
        load_instant(loaded_at).alias("loaded_at"),
    )


def fct_opportunities(details: DataFrame, loaded_at=None) -> DataFrame:
    """One row per detailed opportunity row with ``opportunity_fk = md5(opportunity_id)``."""
    return details.select(
        surrogate_key("opportunity_id").alias("opportunity_fk"),
        "opportunity_id",
        "account_id",
        "owner_id",
        "account_name",
        "owner_name",
        "opportunity_name",
        "stage",
        "amount",
        "is_won",
        "is_closed",
        "close_date",
        "created_date",
        "last_modified_date",
        load_instant(loaded_at).alias("loaded_at"),
    )
