"""Trie of conversations: what conversations share from their first turn on, and what sharing saves.

A node stands for one sequence of first turns. Conversations are sorted by the
digests of their turns, so that those of a node lie side by side:

* Each batch of sorted conversations becomes a forest. The depths to which
  neighbours agree are joined by union-find, deepest first; every merge makes
  the node where conversations part.
* Nodes that go on in a neighbouring batch are open there. Each batch counts
  only what begins or ends in it, so the parts of an open node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import cut_lineage

#: What a node reports besides its conversations' ids.
COUNTS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _first(conv_id):
    """Sorts ids with NULL first."""
    return conv_id is not None, conv_id


def _listed(conv_ids: list) -> str:
    return ",".join("" if x is None else str(x) for x in conv_ids)


def _agreement(a: list, b: list) -> int:
    """Number of first turns that two conversations share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Forest:
    """The trie of some sorted conversations.

    ``shared[i]`` is the number of turns that conversation i shares with the one
    before it; the first and last entry tell of the conversations on either
    side of the forest, -1 if there is none.
    """

    def __init__(self, ids: list, paths: list[list[bytes]], sizes: list[list[int]], left: int, right: int):
        self.ids, self.paths = ids, paths
        self.shared = [left, *(_agreement(a, b) for a, b in zip(paths, paths[1:])), right]
        self.size_of = [list(accumulate(x, initial=0)) for x in sizes]
        in_common = [size[max(n, 0)] for size, n in zip(self.size_of, self.shared)]
        self.common_before = list(accumulate(in_common, initial=0))
        ends = [after < len(path) for path, after in zip(paths, self.shared[1:])]
        ends[-1] = ends[-1] or right < 0
        self.leaves_before = list(accumulate(ends, initial=0))
        # For each node its least conversation, first and last one, depth, branches after the first, and the node above.
        self.nodes = [[x, i, i, len(path), 0, None] for i, (x, path) in enumerate(zip(ids, paths))]
        self._merge()

    def _merge(self) -> None:
        group = list(range(len(self.ids)))
        top = group[:]

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for i in sorted(range(1, len(group)), key=lambda i: -self.shared[i]):
            depth, a, b = self.shared[i], find(i - 1), find(i)
            left, right = self.nodes[top[a]], self.nodes[top[b]]
            if left[3] > depth:
                self.nodes.append([left[0], left[1], left[2], depth, 0, None])
                left[5] = top[a] = len(self.nodes) - 1
                left = self.nodes[top[a]]
            left[0], left[2] = min(left[0], right[0], key=_first), right[2]
            left[4] += right[3] > depth
            right[5] = top[a]
            group[b] = a

    def rows(self) -> Iterator[tuple]:
        """(key, key above, id, depth, id above, counts, ids that end here); keys are there for open nodes only."""
        first, last = (self._keys(i, n) for i, n in ((0, self.shared[0]), (-1, self.shared[-1])))
        key_of = lambda lo, hi, depth: (
            first[depth] if lo == 0 and depth < len(first) else last[depth] if hi == len(self.ids) - 1 and depth < len(last) else None
        )
        for least, lo, hi, bottom, branches, above in self.nodes:
            upper = (None, None, None, -1) if above is None else self.nodes[above][:4]
            over_id, over_key = upper[0], None if above is None else key_of(*upper[1:])
            for depth in range(upper[3] + 1, bottom + 1):
                key, known = key_of(lo, hi, depth), self.size_of[lo][max(depth - 1, 0)]
                begun = lo + (self.shared[lo] < depth)  # the first one here that shares this node with the one before it
                saved = self.common_before[hi + 1] - self.common_before[begun] - (hi + 1 - begun) * known
                children = (branches if depth == bottom else 0) + (self.shared[lo] <= depth < len(self.paths[lo]))
                leaves = self.leaves_before[hi + 1] - self.leaves_before[lo]
                ends = []
                if depth == bottom:
                    stop = lo
                    while stop <= hi and len(self.paths[stop]) == depth:
                        stop += 1
                    ends = self.ids[lo:stop]
                yield key, over_key, least, depth, None if over_key else over_id, hi - lo + 1, children, leaves, saved, ends
                over_id, over_key = least, key

    def _keys(self, i: int, depth: int) -> list[bytes]:
        """Digests of the first 0 to ``depth`` turns of a conversation."""
        if depth < 0:
            return []
        return list(accumulate(self.paths[i][:depth], lambda key, turn: hashlib.sha256(key + turn).digest(), initial=b"root"))


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, in order of the digests of its turns: conv_id, path and sizes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return cut_lineage(rows.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes")).orderBy("path", "conv_id"))


def _edges(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part of the sorted conversations, how many turns its first and last one share with the parts beside it."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first = first or batch.column(0)[0].as_py()
                last = batch.column(0)[len(batch) - 1].as_py()
        if last is not None:
            row = [[TaskContext.get().partitionId()], [first or []], [last]]
            types = [pa.int32(), *[pa.list_(pa.binary())] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], ["part", "first", "last"])

    found = paths.select("path").mapInArrow(ends, "part int, first array<binary>, last array<binary>")
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    parted = F.array_position(F.zip_with("before", "first", lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    same = F.when(F.col("before").isNull(), -1).when(parted == 0, F.size("first")).otherwise(parted - 1)
    found = found.withColumn("before", F.lag("last").over(order)).select("part", same.cast("int").alias("left"))
    # Two numbers for each part, and there are only as many parts as tasks.
    rows = sorted(found.collect())
    return {part: (left, after) for (part, left), after in zip(rows, [*(r["left"] for r in rows[1:]), -1])}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, turn, role and text; other columns do not matter.
    Turns go by ``turn``, NULL first, and by a digest where that ties; a NULL
    role or text counts as empty, and repeated rows are turns of their own.
    ``conversations`` may name conversations (conv_id) that have no turns. Rows
    with a NULL conv_id are one conversation. Without conversations there is no
    row, not even for the root. A task holds the digests, not the texts, of a
    whole conversation.

    Returns conv_id (least one that begins so), depth (number of turns),
    parent_conv_id (that of the node above), n_convs, n_children, n_leaves
    (nodes below, or this one, that nothing follows), saved_tokens (bytes of
    last turns that need not be repeated, in this node and below it) and
    ends_sha256 (of the ids, in order, of conversations that end here).
    """
    paths = _sorted_paths(turns, conversations)
    kind = paths.schema["conv_id"].dataType.simpleString()
    edges = _edges(paths)
    fields = f"key binary, parent_key binary, conv_id {kind}, depth bigint, parent_conv_id {kind}, {COUNTS}, ends string"
    names = [x.split(" ")[0] for x in fields.split(", ")]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, number = TaskContext.get().partitionId(), None, 0
        left, right = edges.get(part, (-1, -1))
        waiting = [x for x in (next(batches, None),) if x is not None]
        while waiting:
            columns = [waiting[0].column(k).to_pylist() for k in range(3)]
            type_of_id = waiting[0].column(0).type
            following = next((x for x in batches if len(x)), None)
            waiting = [] if following is None else [following]
            if not columns[0]:
                continue
            after = right if following is None else _agreement(columns[1][-1], following.column(1)[0].as_py())
            rows = Forest(*columns, left, after).rows()
            done = [
                (*r[:9], _listed(r[9]) if r[0] else hashlib.sha256(_listed(r[9]).encode()).hexdigest(), part, number) for r in rows
            ]
            left, number = after, number + 1
            types = [pa.binary(), pa.binary(), type_of_id, pa.int64(), type_of_id, *[pa.int64()] * 4, pa.string(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], [*names, "part", "batch"])

    nodes = cut_lineage(paths.mapInArrow(grow, f"{fields}, part int, batch int"))
    whole, parts = nodes.where("key is null").drop("part", "batch"), nodes.where("key is not null")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ends, types = None, None, None
        for batch in batches:
            types, done = [c.type for c in batch.columns[:10]], []
            for row in zip(*(c.to_pylist() for c in batch.columns[:10])):
                if now is None or row[0] != now[0]:
                    if now is not None:
                        done.append([*now[:9], ends.hexdigest()])
                    now, ends, comma = list(row), hashlib.sha256(), ""
                else:
                    now[2] = min(now[2], row[2], key=_first)
                    now[5:9] = [a + b for a, b in zip(now[5:9], row[5:9])]
                if row[9]:
                    ends.update((comma + row[9]).encode())
                    comma = ","
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([*now[:9], ends.hexdigest()], types)], names)

    parts = parts.repartition("key").sortWithinPartitions("key", "part", "batch")
    joined = cut_lineage(parts.mapInArrow(add_up, fields))
    found = whole.unionByName(joined)
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    below = found.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("_above"))
    found = found.where("parent_key is null").unionByName(below.select(found.columns))
    return found.drop("key", "parent_key").withColumnRenamed("ends", "ends_sha256")
