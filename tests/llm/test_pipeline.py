"""Stages of the corpus pipeline on made-up rows with NULL ids, repeated ids and columns with awkward names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"
#: Names that the stages might use for columns of their own.
EXTRA = ("copies", "_copy", "_doc", "_score", "key", "doc", "row")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    say = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    texts = [say(60) for _ in range(20)]
    ids = [None, None, 1, 1, *range(2, 18)]
    found = [(i, "ab"[k % 2], "en", len(t), t) for k, (i, t) in enumerate(zip(ids, texts))]
    # A row twice, a copy under another id, and rows without text.
    found += [found[5], (90, "a", None, None, texts[7]), (91, None, None, None, None), (91, "a", "en", 0, "")]
    return [(*r, *([k] * len(EXTRA))) for k, r in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline") / "docs")
    spark.createDataFrame(rows, COLUMNS + "".join(f", {x} long" for x in EXTRA)).write.parquet(folder)
    return spark.read.parquet(folder)


def test_one_of_each_group_stays(spark, docs, rows):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    # All but the repeated row and the copy.
    assert Counter(r["text"] for r in found) == Counter({r[4] for r in rows})
    assert {r["doc_id"] for r in found if r["text"] == rows[7][4]} == {rows[7][0]}
    # Rows that were never in a file give the same texts.
    loose = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, docs.schema), "")
    assert Counter(r["text"] for r in loose.collect()) == Counter({r[4] for r in rows})


def test_mix_repeats_whole_rows(spark, docs, rows):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    found = Counter(tuple(r) for r in mixed.collect())
    assert set(found) <= set(rows) and max(found.values()) <= 3
    words = Counter()
    for row, n in found.items():
        words[row[1]] += n * len((row[4] or "").split())
    total = sum(len((r[4] or "").split()) for r in rows)
    # Sources a and b weigh 1 and 2, and the one without words takes none.
    assert words["a"] == pytest.approx(total / 3, abs=60) and words["b"] == pytest.approx(total * 2 / 3, abs=60)


def test_rejected_rows_go_and_others_stay_as_they_are(spark, docs, rows, tmp_path):
    # Made-up labels: all good, so no row may go.
    spark.createDataFrame([(i, 1) for i in range(1, 18)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and Counter(map(tuple, good.collect())) == Counter(rows)


def test_benchmark_text_is_cut(spark, docs, rows, tmp_path):
    item = " ".join(rows[4][4].split()[10:30])
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.cut_benchmarks(spark, docs, str(tmp_path))
    found = {r["row"]: r for r in clean.collect()}
    assert clean.columns == docs.columns and len(found) == len(rows)
    assert found[4]["text"].split() == rows[4][4].split()[:10] + rows[4][4].split()[30:]
    assert found[4]["n_chars"] == len(found[4]["text"])
    assert all(found[k]["text"] == r[4] for k, r in enumerate(rows) if k != 4)


def test_stages_take_empty_tables(spark, docs):
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.mix):
        assert stage(spark, docs.limit(0), "").count() == 0
