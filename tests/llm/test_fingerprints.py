"""Fingerprints against the phrases they sample, on made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from salesframe.llm import fingerprints as fp

SOUNDS = "ba ce di fo gu ha ji lo me nu pa qi ro sa ti vu".split()


def say(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS, k=rng.randint(1, 4))) for _ in range(words))


def likeness(a: str, b: str) -> float:
    one, other = (fp.fingerprint_array(pa.array([x])) for x in (a, b))
    return fp.likeness_array(one, other)[0].as_py()


def test_likeness_is_the_share_of_common_wording():
    rng = random.Random(1)
    for words in (60, 300, 4_000):
        a, b, c = (say(rng, words) for _ in range(3))
        assert likeness(a, a) == 1 and likeness(a, b) < 0.15
        assert abs(likeness(f"{a} {b}", f"{a} {c}") - 1 / 3) < 0.2
        assert likeness(f"{a} {b}", f"{b} {a}") > 0.7
        assert likeness(a, "xy" + a) > 0.7


def test_short_long_and_odd_texts():
    assert likeness("", "") == 1 and likeness("", "a") == 0 and likeness("a", "a") == 1 and likeness("a", "b") == 0
    assert likeness("a" * 5_000, "a" * 5_001) == 0 and likeness("z" * 5_000, "z" * 5_000) == 1
    assert 0.2 < likeness("the quick brown fox jumps", "the quick brown fox sleeps") < 1
    # A text of several pieces, of which only the last word differs.
    text = say(random.Random(2), 700_000)
    assert len(text) > fp.PIECE / 2 and likeness(text, text + " end") > 0.9


def test_columns_get_the_same_fingerprints_in_any_company(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "9", *(say(rng, n) for n in (1, 3, 50, 900)), "Жук 你好 " * 30]
    rows = [(x, y, "x") for x, y in zip([*texts, *texts], [*texts[1:], "a", *texts[::-1]])]
    docs = spark.createDataFrame(rows, "text string, other string, found string")
    found = docs.select("text", "other", fp.fingerprints("text", "other").alias("f"))
    found = found.withColumn("like", fp.likeness(F.col("f.fingerprint")[0], F.col("f.fingerprint")[1]))
    alone = {x: fp.fingerprint_array(pa.array([x], pa.string()))[0].as_py() for x in texts}
    for r in found.collect():
        assert r["f"]["fingerprint"] == [alone[r["text"]], alone[r["other"]]]
        assert r["f"]["likeness"] == [1, r["like"]] and r["like"] == likeness(r["text"] or "", r["other"] or "")
    assert docs.limit(0).select(fp.fingerprints("text")).count() == 0

