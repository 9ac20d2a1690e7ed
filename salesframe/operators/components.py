"""Connected components over undirected links, for grouping duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.session import cut_lineage


def star_links(members: DataFrame, node: str, key: str) -> DataFrame:
    """Links that connect every node sharing a key, without listing all pairs.

    Each key group is linked as a star around its smallest node, so a group
    of n nodes yields n - 1 links instead of n^2 / 2. NULL keys link nothing.
    """
    m = members.select(F.col(node).alias("node"), F.col(key).alias("key")).where(
        F.col("key").isNotNull() & F.col("node").isNotNull()
    )
    centre = m.groupBy("key").agg(F.min("node").alias("centre"))
    return m.join(centre, "key").where(F.col("node") != F.col("centre")).select(
        F.col("node").alias("src"), F.col("centre").alias("dst")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds (src, dst) pairs, read as undirected. Each round every node
    takes the smallest label among itself and its neighbours, then jumps to
    its label's label (shortcutting), which roughly halves chain lengths per
    round; the rounds end when no label changes. Labels are checkpointed every
    round. Returns (node, component).
    """
    und = (
        links.select("src", "dst")
        .unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    und = cut_lineage(und)
    labels = cut_lineage(und.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        neigh = (
            und.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("_cand"))
        )
        step = labels.join(neigh, "node", "left").select("node", F.least("label", "_cand").alias("label"))
        hop = step.select(F.col("node").alias("_at"), F.col("label").alias("_next"))
        jumped = step.join(hop, F.col("label") == F.col("_at"), "left").select(
            "node", F.least("label", F.coalesce("_next", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
