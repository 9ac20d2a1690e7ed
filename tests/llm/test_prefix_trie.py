"""Prefix tries against one that is built sequence by sequence. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesframe.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int"


def expected(talks: dict[int, tuple]) -> list[tuple]:
    members, below, done = defaultdict(list), defaultdict(list), {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        convs, after = members[start], below[start]
        leaves = sum(done[x][5] for x in after) if after else 1
        saved = sum(done[x][6] for x in after) + ((len(convs) - 1) * len(start[-1][1].encode()) if start else 0)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(start))
        above = members[start[:-1]][0] if start else None
        done[start] = (convs[0], len(start), above, len(convs), len(after), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(done.values(), key=repr)


@pytest.mark.parametrize("batch", ["1", "4", "10000"])
def test_nodes_equal_a_plain_trie(spark, batch):
    rng = random.Random(8)
    say = [("user", "hi"), ("user", "é" * 7), ("assistant", ""), ("", "x")]
    talks = {i: tuple(rng.choices(say, k=rng.choice([0, 1, 2, 2, 3, 5]))) for i in range(120)}
    talks |= {i: talks[7] for i in range(130, 150)} | {200: tuple(say * 100), 201: tuple(say * 100 + say[:1])}
    null = lambda x: x or None
    rows = [(c, i or None, null(role), null(text), 1) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=repr) == expected(talks)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_tries_without_turns_or_ids(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    silent = prefix_trie(none, spark.createDataFrame([(5,), (3,), (3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in silent] == expected({3: (), 5: ()})
    rows = [(None, 1, "user", "a", 0), (None, 2, "user", "b", 0), (1, 1, "user", "a", 0)]
    found = sorted(prefix_trie(spark.createDataFrame(rows, TURNS)).collect(), key=lambda r: r["depth"])
    assert [(r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in found] == [(None, 2, 1), (None, 2, 1), (None, 1, 0)]
