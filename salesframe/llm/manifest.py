"""Merkle manifest of a table: one root that seals all rows, and a proof for each row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
a last tree. Leaves stand in ascending order of id, but they are never sorted:

* Each group keeps its ids as a bitmap of 64-bit words, of which only those
  with an id exist, and a directory that counts the rows before each word. An
  id's place is that count and the number of lower bits set in its own word.
* Nodes go to slots of fixed-size blocks by their place. One pass over the
  blocks reduces ten levels at once, so a table of any size needs few passes,
  and no task holds more than a block of a group at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.operators.sequences import running_total, sequence_neighbors
from salesframe.session import cut_lineage

#: Levels of a tree that one pass reduces; a block has 2 to this power slots.
LEVELS = 10
#: The bitmap word of rows without an id lies before that of the least one.
NO_ID = -(1 << 57) - 1

STEP = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 (hex) of some fields: for each its UTF-8 length, a colon and its text, or ``-`` if it is NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _combined(nodes: Column) -> Column:
    """The level above some nodes: the digest of each two, or of the last one alone."""
    pair = lambda i: F.concat(F.get(nodes, i - 1), F.coalesce(F.get(nodes, i), F.lit("")))
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(2)), lambda i: F.sha2(pair(i), 256))


def _levels() -> Column:
    """All levels of a block, its slots first. A tree of ``size`` nodes has no more levels than it needs."""
    needed = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.least(needed, F.lit(LEVELS)))
    slots = F.array(F.transform("slots", lambda s: s["digest"]))
    return F.aggregate(steps, slots, lambda done, _: F.concat(done, F.array(_combined(F.element_at(done, -1)))))


def _steps(slot: Column) -> Column:
    """What stands left and right of a slot's branch at each level of its block, up to the last but one."""

    def beside(level: Column, depth: Column) -> Column:
        at = F.floor(slot / F.pow(F.lit(2), depth)).cast("int")
        left, right = F.when(at % 2 == 1, F.get(level, at - 1)), F.when(at % 2 == 0, F.get(level, at + 1))
        return F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)


def _reduce(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees to their roots; returns the blocks of every pass, and the roots.

    ``nodes`` holds key (the tree), place (from 0), digest and row (anything).
    """
    passes, sizes = [], None
    while sizes is None or (largest := sizes.agg(F.max("size")).first()[0] or 1) > 1:
        block = F.shiftright("place", LEVELS).alias("block")
        slots = F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("slots")
        blocks = cut_lineage(nodes.groupBy("key", block).agg(slots))
        if sizes is None:
            sizes = cut_lineage(blocks.groupBy("key").agg(F.sum(F.size("slots")).alias("size")))
        blocks = blocks.join(sizes, "key")
        passes.append(blocks)
        root = F.element_at(F.element_at(_levels(), -1), 1)
        nodes = blocks.select("key", F.col("block").alias("place"), root.alias("digest"), F.lit(0).alias("row"))
        sizes = sizes.select("key", F.ceil(F.col("size") / (1 << LEVELS)).alias("size"))
    return passes, nodes


def _prove(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Rows of the first pass with their digest and proof, from the roots down.

    ``roots`` holds key, place, proof (what leads on from the root) and seal (anything).
    """
    for blocks in reversed(passes):
        above = roots.withColumnRenamed("place", "block")
        levels = blocks.join(above, ["key", "block"]).withColumn("levels", _levels())
        slots = F.transform("slots", lambda s, i: F.struct(s.alias("slot"), F.concat(_steps(i), "proof").alias("proof")))
        roots = levels.select("key", "seal", F.inline(slots)).select("key", "seal", "proof", "slot.*")
    return roots


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place among those of its key, by bitmap rank."""
    shifted = lambda value: F.call_function("shiftleft", F.lit(value).cast("bigint"), F.coalesce(F.pmod("id", F.lit(64)), F.lit(0)).cast("int"))
    word = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID))
    leaves = leaves.withColumns({"word": word, "bit": shifted(1), "lower": F.bitwise_not(shifted(-1))})
    bitmap = leaves.groupBy("key", "word").agg(F.bit_or("bit").alias("bits"), F.count("*").alias("n"))
    directory = cut_lineage(running_total(bitmap, "key", ["word"], "n", "upto"))
    found = leaves.join(directory, ["key", "word"])
    before = F.col("upto") - F.col("n")
    alone = F.col("n") == F.bit_count("bits")
    rank = before + F.bit_count(F.col("bits").bitwiseAND(F.col("lower")))
    placed = found.where(alone).withColumn("place", rank)
    if not directory.where(~alone).isEmpty():
        # Bits cannot tell rows with one id apart, so the rows of such words are numbered.
        shared = found.where(~alone).withColumn("both", F.struct("key", "word"))
        shared = sequence_neighbors(shared, "both", ["id", "digest"], [])
        placed = placed.unionByName(shared.withColumn("place", before + F.col("seq") - 1).drop("both", "seq", "is_last"))
    return placed.select("key", "place", "digest", "row")


def seal_rows(docs: DataFrame, leaf: Column, group: str = "lang", doc_id: str = "doc_id", note: Column | None = None) -> DataFrame:
    """Build the trees over all rows of ``docs`` and prove that each row belongs to them.

    ``leaf`` gives a row's digest, ``doc_id`` (an integer) its place within its
    ``group`` (text); NULL comes first in both. Rows with one id in one group
    go by their digest, and repeated rows are leaves of their own. Returns
    doc_id, leaf, note (a value of each row that is handed on), subroot (of the
    group's tree), root and proof: for each level from the leaf up, the digest
    that stands left or right of the branch, or two empty texts for none. Other
    columns of ``docs`` are left out, whatever their names. No rows, no result.
    """
    # A text that sorts as the group does and is never NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    note = F.lit(None).cast("string") if note is None else note
    leaves = docs.select(key.alias("key"), F.col(doc_id).cast("bigint").alias("id"), leaf.alias("digest"), note.alias("note"))
    leaves = cut_lineage(leaves).withColumn("row", F.struct("id", "note")).drop("note")
    passes, subroots = _reduce(_placed(leaves))

    groups = subroots.select(F.lit(0).alias("all"), "key", "digest")
    groups = sequence_neighbors(groups, "all", ["key"], []).select(
        F.lit("").alias("key"), (F.col("seq") - 1).alias("place"), "digest", F.col("key").alias("row")
    )
    top, roots = _reduce(groups)
    start = roots.select("key", "place", F.array().cast(STEP).alias("proof"), F.col("digest").alias("seal"))
    sealed = _prove(top, start).select(
        F.col("row").alias("key"),
        F.lit(0).cast("bigint").alias("place"),
        "proof",
        F.struct(F.col("digest").alias("subroot"), F.col("seal").alias("root")).alias("seal"),
    )
    kind = docs.schema[doc_id].dataType
    return _prove(passes, cut_lineage(sealed)).select(
        F.col("row.id").cast(kind).alias("doc_id"), F.col("digest").alias("leaf"), F.col("row.note").alias("note"), "seal.*", "proof"
    )


def fold(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
