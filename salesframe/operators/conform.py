"""Conformed inputs of the account roll-up and the marts.

These adapters give the staging relations the column names that the models
read. Keeping them apart means that changing a mapping touches one function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_accounts(stg_accounts: DataFrame) -> DataFrame:
    """``account_id`` and ``name`` as ``account_name``."""
    return stg_accounts.select("account_id", F.col("name").alias("account_name"))


def conform_opportunities(stg_opportunities: DataFrame) -> DataFrame:
    """Opportunity columns under the names the marts use."""
    return stg_opportunities.select(
        "opportunity_id",
        F.col("accountid").alias("account_id"),
        F.col("ownerid").alias("owner_id"),
        F.col("name").alias("opportunity_name"),
        F.col("stagename").alias("stage"),
        "amount",
        F.col("iswon").alias("is_won"),
        F.col("isclosed").alias("is_closed"),
        F.col("closedate").alias("close_date"),
        F.col("createddate").alias("created_date"),
        F.col("lastmodifieddate").alias("last_modified_date"),
    )


def conform_leads(stg_leads: DataFrame) -> DataFrame:
    """``lead_id`` and the account it converted into as ``company_id``."""
    return stg_leads.select("lead_id", F.col("convertedaccountid").alias("company_id"))


def conform_users(stg_users: DataFrame) -> DataFrame:
    """User identity fields under the names the dimension uses."""
    return stg_users.select(
        "user_id",
        F.col("username").alias("user_name"),
        "email",
        "phone",
        "department",
        "title",
        F.col("createddate").alias("created_date"),
    )
