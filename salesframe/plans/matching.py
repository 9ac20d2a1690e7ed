"""Record matching: leads against contacts and accounts, duplicate names and
duplicate leads, e-mail domains, and approximate distinct prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.text import email_domain, email_key, normalized_name, phone_key, website_domain
from salesframe.operators.components import connected_components, star_links
from salesframe.plans.common import current, raw


def _open_leads(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    leads = current(spark, base_dir, "leads", ["isconverted", *cols])
    return leads.where(~F.coalesce(F.col("isconverted"), F.lit(False)))


def lead_contact_email_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open leads whose normalised e-mail equals a current contact's, with the contact's account."""
    leads = _open_leads(spark, base_dir, ["email"]).select(F.col("id").alias("lead_id"), email_key("email").alias("k"))
    contacts = current(spark, base_dir, "contacts", ["email", "accountid"]).select(
        F.col("id").alias("contact_id"), "accountid", email_key("email").alias("k")
    )
    return (
        leads.where(F.col("k").isNotNull())
        .join(contacts.where(F.col("k").isNotNull()), "k")
        .select("lead_id", "contact_id", "accountid")
    )


def lead_account_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each open lead matched by website domain to one current account.

    Accounts are reduced to one row per domain (the earliest-created account,
    ties by smallest id, and the candidate count) before the join, so a
    common domain never produces lead x account pairs.
    """
    leads = _open_leads(spark, base_dir, ["website"]).select(
        F.col("id").alias("lead_id"), website_domain("website").alias("domain")
    )
    accounts = current(spark, base_dir, "accounts", ["website", "createddate"]).select(
        "id", "createddate", website_domain("website").alias("domain")
    )
    per_domain = (
        accounts.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.min_by("id", F.struct("createddate", "id")).alias("account_id"),
            F.count(F.lit(1)).alias("n_candidates"),
        )
    )
    return leads.where(F.col("domain").isNotNull()).join(per_domain, "domain").select(
        "lead_id", "domain", "account_id", "n_candidates"
    )


def duplicate_account_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised account names held by two or more current accounts."""
    accounts = current(spark, base_dir, "accounts", ["name"]).where(F.col("name").isNotNull())
    named = accounts.select("id", normalized_name("name").alias("norm_name"))
    return (
        named.groupBy("norm_name")
        .agg(F.count_distinct("id").alias("n_accounts"), F.min("id").alias("first_id"))
        .where(F.col("n_accounts") >= 2)
    )


def duplicate_lead_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads linked (transitively) by a shared normalised e-mail or phone, in clusters of two or more."""
    leads = current(spark, base_dir, "leads", ["email", "phone"]).select(
        "id", email_key("email").alias("email_key"), phone_key("phone").alias("phone_key")
    )
    links = star_links(leads, "id", "email_key").unionByName(star_links(leads, "id", "phone_key"))
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("lead_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def contact_email_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current contacts and opt-outs per normalised e-mail domain."""
    contacts = current(spark, base_dir, "contacts", ["email", "hasoptedoutofemail"])
    with_domain = contacts.select(email_domain("email").alias("domain"), "hasoptedoutofemail").where(
        F.col("domain").isNotNull()
    )
    return with_domain.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count(F.when(F.col("hasoptedoutofemail") == F.lit(True), 1)).alias("n_opted_out"),
    )


def approx_distinct_lead_emails_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead source: estimated distinct normalised e-mails (HyperLogLog++) and exact rows."""
    leads = raw(spark, base_dir, "leads").select("leadsource", email_key("email").alias("k"))
    return (
        leads.groupBy("leadsource")
        .agg(
            F.approx_count_distinct("k", rsd=0.01).alias("approx_distinct"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("k").alias("_keys"),
        )
        .where(F.col("_keys") > 0)
        .drop("_keys")
    )


def approx_amount_quantiles_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage: deal count and approximate 50th, 90th and 99th percentile of amount.

    ``percentile_approx`` keeps a bounded quantile sketch per group (accuracy
    10000, so the rank error is at most n/10000) and merges sketches map-side.
    """
    deals = current(spark, base_dir, "opportunities", ["stagename", "amount"]).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return deals.groupBy("stagename").agg(F.count(F.lit(1)).alias("n_deals"), q.alias("_q")).select(
        "stagename",
        "n_deals",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


# Reference SQL (ASCII white space only; the Spark jobs also strip Unicode spaces).
_CL = "cl AS (SELECT * FROM leads QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
_CC = "cc AS (SELECT * FROM contacts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1)"
_KEY = "NULLIF(lower(trim({c})), '')"

LEAD_CONTACT_EMAIL_MATCH_SQL = f"""
WITH {_CL}, {_CC}
SELECT cl.id AS lead_id, cc.id AS contact_id, cc.accountid
FROM cl JOIN cc ON {_KEY.format(c="cl.email")} = {_KEY.format(c="cc.email")}
WHERE cl.isconverted IS NOT TRUE
"""

_DOMAIN = (
    "NULLIF(regexp_replace(regexp_replace(regexp_replace(lower(trim({c})), '^https?://', ''), '^www\\.', ''), "
    "'/.*$', ''), '')"
)

LEAD_ACCOUNT_MATCH_SQL = f"""
WITH {_CL}, ca AS (SELECT * FROM accounts QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1),
ad AS (SELECT id, createddate, {_DOMAIN.format(c="website")} AS domain FROM ca),
ld AS (SELECT id, {_DOMAIN.format(c="website")} AS domain FROM cl WHERE isconverted IS NOT TRUE)
SELECT ld.id AS lead_id, ld.domain, arg_min(ad.id, (ad.createddate, ad.id)) AS account_id, COUNT(*) AS n_candidates
FROM ld JOIN ad ON ad.domain = ld.domain GROUP BY ld.id, ld.domain
"""

CONTACT_EMAIL_DOMAINS_SQL = f"""
WITH {_CC}, k AS (SELECT {_KEY.format(c="email")} AS e, hasoptedoutofemail FROM cc)
SELECT split_part(e, '@', -1) AS domain, COUNT(*) AS n_contacts, COUNT(*) FILTER (WHERE hasoptedoutofemail) AS n_opted_out
FROM k WHERE e LIKE '%@%' GROUP BY 1
"""
