"""Parent-pointer hierarchies: chain resolution and subtree roll-ups.

Records point to their parent (account parentid, user managerid, contact
reportstoid, campaign parentid, role parentroleid, account masterrecordid).
Chains have no length limit and dirty data may hold cycles.

* ``resolve_chains`` finds each node's top and depth by pointer jumping: every
  round each unresolved node jumps to its pointer's pointer, so a chain of
  length d resolves in about log2(d) rounds of one join each. Nodes on a cycle
  or leading into one never reach a top and come out with NULLs.
* ``cycle_members`` finds the nodes on cycles the same way.
* ``subtree_totals`` sums node values over each node's subtree. Each round adds
  every node's sum to the ancestor 1, 2, 4, ... steps up, so there is one row
  per node at all times, and log2(depth) rounds.

Every round cuts the lineage with a reliable checkpoint in the shared folder,
so plans stay small and a lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.session import cut_lineage


def known_parent_edges(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """(id, parent) with a parent naming no node replaced by NULL. ``nodes`` has one row per id."""
    ids = nodes.select(F.col(id_col).alias("_pid")).where(F.col("_pid").isNotNull())
    return (
        nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("_parent"))
        .where(F.col("id").isNotNull())
        .join(ids, F.col("_parent") == F.col("_pid"), "left")
        .select("id", F.col("_pid").alias("parent"))
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Top of each node's chain and the number of steps to it.

    ``edges`` holds (id, parent) with one row per node and parent NULL or a
    node id. Returns (id, top, depth, resolved); a node without a parent is
    its own top at depth 0; nodes on or leading into a cycle get NULL top and
    depth and ``resolved`` false.
    """
    state = cut_lineage(
        edges.select(
            "id",
            F.coalesce("parent", "id").alias("ptr"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
            F.col("parent").isNull().alias("done"),
        )
    )
    pending = state.where(~F.col("done")).count()
    while pending:
        look = state.select(
            F.col("id").alias("_lid"), F.col("ptr").alias("_lptr"), F.col("dist").alias("_ldist"), F.col("done").alias("_ldone")
        )
        moved = (
            state.where(~F.col("done"))
            .join(look, F.col("ptr") == F.col("_lid"), "inner")
            .select(
                "id",
                F.col("_lptr").alias("ptr"),
                (F.col("dist") + F.col("_ldist")).alias("dist"),
                F.col("_ldone").alias("done"),
            )
        )
        state = cut_lineage(state.where(F.col("done")).unionByName(moved))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("top"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.col("done").alias("resolved"),
    )


def cycle_members(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """Nodes on a cycle (id) with the least id of their cycle (cycle).

    ``resolved`` is the output of ``resolve_chains`` over the same edges. After
    as many steps as there are unresolved nodes, every walk is on a cycle and
    has been all around it.
    """
    loose = edges.join(resolved.where(~F.col("resolved")).select("id"), "id")
    walks = cut_lineage(loose.select("id", F.col("parent").alias("at"), F.col("id").alias("least")))
    n_nodes, steps = walks.count(), 1
    while steps < n_nodes:
        further = walks.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("least").alias("_least"))
        walks = cut_lineage(
            walks.join(further, "at").select("id", F.col("_at").alias("at"), F.least("least", "_least").alias("least"))
        )
        steps *= 2
    on_cycle = walks.select(F.col("at").alias("id")).distinct()
    return walks.join(on_cycle, "id").select("id", F.col("least").alias("cycle"))


def without_cycles(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """The edges with nodes on cycles cut off from each other and from the nodes below them."""
    below = cycles.select(F.col("id").alias("parent"), F.lit(True).alias("_below"))
    on_cycle = cycles.select("id", F.lit(True).alias("_on"))
    cut = edges.where("parent is not null").join(below, "parent", "left_anti").join(on_cycle, "id", "left_anti")
    return edges.select("id").join(cut.select("id", "parent"), "id", "left")


def subtree_totals(values: DataFrame, edges: DataFrame, cycles: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """For each node: its own values plus those of every node below it.

    ``values`` has one row per node (id and numeric ``columns`` without
    NULLs). All nodes of a cycle are below each other, so a cycle counts as one
    node, and each of its members gets the sum of all; ``cycles`` comes from
    ``cycle_members``, or is None if ``edges`` have no cycles. Returns
    (id, subtree_size, <columns>).
    """
    links = edges.where("parent is not null").select("id", "parent")
    nodes = values.withColumn("node", F.col("id"))
    if cycles is not None:
        above = cycles.select(F.col("id").alias("parent"), "cycle")
        links = links.join(cycles.select("id"), "id", "left_anti").join(above, "parent", "left")
        links = links.select("id", F.coalesce("cycle", "parent").alias("parent"))
        nodes = values.join(cycles, "id", "left").withColumn("node", F.coalesce("cycle", "id")).drop("cycle")
    names = cut_lineage(nodes.select("id", "node"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("subtree_size"), *[F.sum(c).alias(c) for c in columns])
    totals, links = cut_lineage(sizes), cut_lineage(links)
    kinds = dict(totals.dtypes)
    summed = ["subtree_size", *columns]
    while not links.isEmpty():
        gains = links.join(totals, links["id"] == totals["node"]).groupBy(F.col("parent").alias("node"))
        gains = gains.agg(*[F.sum(c).alias(f"_{c}") for c in summed])
        added = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(kinds[c]).alias(c) for c in summed]
        totals = cut_lineage(totals.join(gains, "node", "left").select("node", *added))
        above = links.select(F.col("id").alias("parent"), F.col("parent").alias("_next"))
        links = cut_lineage(links.join(above, "parent").select("id", F.col("_next").alias("parent")))
    return names.join(totals, "node").select("id", *summed)
