"""Hierarchy jobs: account parents and merges, management chains, contact
org charts, and roll-ups over the campaign, account and role trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.stages import is_won_stage
from salesframe.operators.hierarchy import (
    cycle_members,
    known_parent_edges,
    resolve_chains,
    subtree_totals,
    without_cycles,
)
from salesframe.plans.common import MONEY_SUM, current, raw


def account_ultimate_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current account's top-level parent and its depth below it."""
    accounts = current(spark, base_dir, "accounts", ["parentid"])
    chains = resolve_chains(known_parent_edges(accounts, "id", "parentid"))
    return chains.select("id", F.col("top").alias("ultimate_parent_id"), "depth")


def account_merge_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every merged account mapped to the account that finally survives its merges.

    A master id that names no current account ends the chain and is itself
    the survivor, so it joins the graph as a node without a parent.
    """
    accounts = current(spark, base_dir, "accounts", ["masterrecordid"]).select(
        "id", F.col("masterrecordid").alias("parent")
    )
    ids = accounts.select(F.col("id").alias("_known"))
    outside = (
        accounts.where(F.col("parent").isNotNull())
        .select(F.col("parent").alias("id"))
        .distinct()
        .join(ids, F.col("id") == F.col("_known"), "left_anti")
        .select("id", F.lit(None).cast("string").alias("parent"))
    )
    chains = resolve_chains(accounts.unionByName(outside))
    merged = accounts.where(F.col("parent").isNotNull()).select("id")
    return merged.join(chains, "id").select("id", F.col("top").alias("survivor_id"), F.col("depth").alias("hops"))


def user_management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's top manager, the levels between, and how many users report through them."""
    edges = known_parent_edges(raw(spark, base_dir, "users").select("id", "managerid"), "id", "managerid")
    chains = resolve_chains(edges)
    teams = subtree_totals(edges.select("id"), edges, cycle_members(edges, chains), [])
    reports = teams.select("id", (F.col("subtree_size") - 1).alias("n_reports"))
    return chains.join(reports, "id").select(
        "id",
        F.col("top").alias("top_manager_id"),
        "depth",
        "n_reports",
    )


def contact_reporting_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current contact's top contact through the reports-to chain, and its depth."""
    contacts = current(spark, base_dir, "contacts", ["reportstoid", "accountid"])
    chains = resolve_chains(known_parent_edges(contacts, "id", "reportstoid"))
    return contacts.select("id", "accountid").join(chains, "id").select(
        "id", "accountid", F.col("top").alias("top_contact_id"), "depth"
    )


def _won_deals(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    deals = current(spark, base_dir, "opportunities", [key, "stagename", "amount"])
    return deals.where(F.col(key).isNotNull())


def campaign_hierarchy_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, deals and won value of each campaign together with all campaigns below it."""
    campaigns = raw(spark, base_dir, "campaigns").select("id", "parentid", "actualcost", "budgetedcost")
    edges = known_parent_edges(campaigns, "id", "parentid")
    chains = resolve_chains(edges)
    deals = _won_deals(spark, base_dir, "campaignid").groupBy(F.col("campaignid").alias("id")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.when(is_won_stage("stagename"), F.col("amount"))).alias("won"),
    )
    values = campaigns.join(deals, "id", "left").select(
        "id",
        F.coalesce("actualcost", F.lit(0)).alias("actualcost"),
        F.coalesce("budgetedcost", F.lit(0)).alias("budgetedcost"),
        F.coalesce("won", F.lit(0)).alias("won"),
        F.coalesce("deals", F.lit(0)).alias("deals"),
    )
    totals = subtree_totals(values, edges, cycle_members(edges, chains), ["actualcost", "budgetedcost", "won", "deals"])
    return totals.join(chains.select("id", "depth"), "id").select(
        "id",
        "depth",
        "subtree_size",
        F.col("actualcost").cast(MONEY_SUM).alias("hierarchy_actualcost"),
        F.col("budgetedcost").cast(MONEY_SUM).alias("hierarchy_budgetedcost"),
        F.col("deals").cast("bigint").alias("hierarchy_deals"),
        F.col("won").cast(MONEY_SUM).alias("hierarchy_won_amount"),
    )


def account_family_won_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won value of each current account and of its family (itself and all accounts below it).

    An account on a parent cycle has only itself as family.
    """
    accounts = current(spark, base_dir, "accounts", ["parentid"])
    edges = known_parent_edges(accounts, "id", "parentid")
    families = without_cycles(edges, cycle_members(edges, resolve_chains(edges)))
    won = (
        _won_deals(spark, base_dir, "accountid")
        .where(is_won_stage("stagename"))
        .groupBy(F.col("accountid").alias("id"))
        .agg(F.sum("amount").alias("won"))
    )
    values = accounts.select("id").join(won, "id", "left").select("id", F.coalesce("won", F.lit(0)).alias("won"))
    totals = subtree_totals(values, families, None, ["won"])
    return values.join(totals.withColumnRenamed("won", "family_won"), "id").select(
        "id",
        F.col("subtree_size").alias("family_size"),
        F.col("won").cast(MONEY_SUM).alias("own_won"),
        F.col("family_won").cast(MONEY_SUM).alias("family_won"),
    )


def role_won_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: users and won deals in the role and every role below it."""
    roles = raw(spark, base_dir, "user_roles").select("id", "name", "parentroleid")
    edges = known_parent_edges(roles, "id", "parentroleid")
    users = raw(spark, base_dir, "users").select(F.col("id").alias("ownerid"), F.col("userroleid"))
    won = (
        _won_deals(spark, base_dir, "ownerid")
        .where(is_won_stage("stagename"))
        .groupBy("ownerid")
        .agg(F.count(F.lit(1)).alias("n_won"), F.sum("amount").alias("won"))
    )
    per_role = (
        users.join(won, "ownerid", "left")
        .groupBy(F.col("userroleid").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.coalesce(F.sum("n_won"), F.lit(0)).alias("n_won"),
            F.coalesce(F.sum("won"), F.lit(0)).alias("won"),
        )
    )
    values = roles.select("id").join(per_role, "id", "left").select(
        "id",
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        F.coalesce("n_won", F.lit(0)).alias("n_won"),
        F.coalesce("won", F.lit(0)).alias("won"),
    )
    totals = subtree_totals(values, edges, cycle_members(edges, resolve_chains(edges)), ["won", "n_users", "n_won"])
    return roles.select("id", "name").join(totals, "id").select(
        "id",
        "name",
        F.col("n_users").cast("bigint").alias("n_users"),
        F.col("n_won").cast("bigint").alias("n_won"),
        F.col("won").cast(MONEY_SUM).alias("won_amount"),
    )


def _walk_sql(nodes: str, parent_col: str) -> str:
    """Reference SQL pieces: ``e`` (id, parent known or NULL) and ``walk`` (id, cur, depth),
    every ancestor reached from each id, cut off after as many steps as there are nodes."""
    return f"""
e AS (SELECT n.id, p.id AS parent FROM {nodes} n LEFT JOIN {nodes} p ON p.id = n.{parent_col}),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM e
  UNION ALL
  SELECT w.id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth < (SELECT COUNT(*) FROM e)),
ends AS (
  SELECT w.id, w.cur, w.depth, e.parent IS NULL AS at_top FROM walk w JOIN e ON e.id = w.cur
  QUALIFY ROW_NUMBER() OVER (PARTITION BY w.id ORDER BY w.depth DESC) = 1),
chains AS (SELECT id, CASE WHEN at_top THEN cur END AS top, CASE WHEN at_top THEN depth END AS depth FROM ends),
pairs AS (SELECT DISTINCT id, cur AS anc FROM walk WHERE depth > 0)"""


_CURRENT_ACCOUNTS = (
    "ca AS (SELECT * FROM accounts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
)
_CURRENT_OPPS = (
    "co AS (SELECT * FROM opportunities QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
)

ACCOUNT_ULTIMATE_PARENT_SQL = f"""
WITH RECURSIVE {_CURRENT_ACCOUNTS}, {_walk_sql("ca", "parentid")}
SELECT id, top AS ultimate_parent_id, CAST(depth AS INTEGER) AS depth FROM chains
"""

CONTACT_REPORTING_DEPTH_SQL = f"""
WITH RECURSIVE cc AS (SELECT * FROM contacts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
{_walk_sql("cc", "reportstoid")}
SELECT chains.id, cc.accountid, top AS top_contact_id, CAST(depth AS INTEGER) AS depth
FROM chains JOIN cc ON cc.id = chains.id
"""

USER_MANAGEMENT_CHAIN_SQL = f"""
WITH RECURSIVE {_walk_sql("users", "managerid")}
SELECT c.id, c.top AS top_manager_id, CAST(c.depth AS INTEGER) AS depth,
       (SELECT COUNT(*) FROM pairs p WHERE p.anc = c.id AND p.id <> c.id) AS n_reports
FROM chains c
"""

ACCOUNT_MERGE_SURVIVORS_SQL = f"""
WITH RECURSIVE {_CURRENT_ACCOUNTS},
nodes AS (
  SELECT id, masterrecordid FROM ca
  UNION ALL
  SELECT DISTINCT masterrecordid, NULL FROM ca
  WHERE masterrecordid IS NOT NULL AND masterrecordid NOT IN (SELECT id FROM ca)),
{_walk_sql("nodes", "masterrecordid")}
SELECT c.id, c.top AS survivor_id, CAST(c.depth AS INTEGER) AS hops
FROM chains c JOIN ca ON ca.id = c.id WHERE ca.masterrecordid IS NOT NULL
"""

CAMPAIGN_HIERARCHY_TOTALS_SQL = f"""
WITH RECURSIVE {_CURRENT_OPPS}, {_walk_sql("campaigns", "parentid")},
d AS (SELECT campaignid, COUNT(*) AS deals, SUM(amount) FILTER (WHERE stagename = 'Closed Won') AS won
      FROM co WHERE campaignid IS NOT NULL GROUP BY campaignid),
v AS (SELECT c.id, COALESCE(c.actualcost, 0) AS ac, COALESCE(c.budgetedcost, 0) AS bc,
             COALESCE(d.deals, 0) AS deals, COALESCE(d.won, 0) AS won
      FROM campaigns c LEFT JOIN d ON d.campaignid = c.id),
members AS (SELECT id AS root, id AS member FROM v UNION SELECT anc, id FROM pairs)
SELECT m.root AS id, CAST(ch.depth AS INTEGER) AS depth, COUNT(*) AS subtree_size,
       CAST(SUM(v.ac) AS DECIMAL(28,2)) AS hierarchy_actualcost, CAST(SUM(v.bc) AS DECIMAL(28,2)) AS hierarchy_budgetedcost,
       SUM(v.deals) AS hierarchy_deals, CAST(SUM(v.won) AS DECIMAL(28,2)) AS hierarchy_won_amount
FROM members m JOIN v ON v.id = m.member JOIN chains ch ON ch.id = m.root
GROUP BY m.root, ch.depth
"""

ACCOUNT_FAMILY_WON_ROLLUP_SQL = f"""
WITH RECURSIVE {_CURRENT_ACCOUNTS}, {_CURRENT_OPPS}, {_walk_sql("ca", "parentid")},
cyc AS (SELECT id FROM pairs WHERE id = anc),
w AS (SELECT accountid, SUM(amount) AS won FROM co WHERE stagename = 'Closed Won' AND accountid IS NOT NULL
      GROUP BY accountid),
v AS (SELECT ca.id, COALESCE(w.won, 0) AS won FROM ca LEFT JOIN w ON w.accountid = ca.id),
members AS (SELECT id AS root, id AS member FROM v
            UNION SELECT anc, id FROM pairs WHERE anc NOT IN (SELECT id FROM cyc))
SELECT m.root AS id, COUNT(*) AS family_size, CAST(MAX(CASE WHEN m.member = m.root THEN v.won END) AS DECIMAL(28,2)) AS own_won,
       CAST(SUM(v.won) AS DECIMAL(28,2)) AS family_won
FROM members m JOIN v ON v.id = m.member GROUP BY m.root
"""

ROLE_WON_ROLLUP_SQL = f"""
WITH RECURSIVE {_CURRENT_OPPS}, {_walk_sql("user_roles", "parentroleid")},
w AS (SELECT ownerid, COUNT(*) AS n_won, SUM(amount) AS won FROM co WHERE stagename = 'Closed Won' GROUP BY ownerid),
pr AS (SELECT u.userroleid AS id, COUNT(*) AS n_users, COALESCE(SUM(w.n_won), 0) AS n_won, COALESCE(SUM(w.won), 0) AS won
       FROM users u LEFT JOIN w ON w.ownerid = u.id GROUP BY u.userroleid),
members AS (SELECT id AS root, id AS member FROM user_roles UNION SELECT anc, id FROM pairs)
SELECT r.id, r.name, COALESCE(SUM(pr.n_users), 0) AS n_users, COALESCE(SUM(pr.n_won), 0) AS n_won,
       CAST(COALESCE(SUM(pr.won), 0) AS DECIMAL(28,2)) AS won_amount
FROM user_roles r JOIN members m ON m.root = r.id LEFT JOIN pr ON pr.id = m.member
GROUP BY r.id, r.name
"""
