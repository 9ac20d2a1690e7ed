"""Quality scores of texts from a factorisation machine.

Features are hashed words weighted by frequency, structure statistics of the
text (sizes, shares of character kinds, repetition) and numeric metadata, the
latter two in bins. Besides its own weight every feature has a short vector; a
pair of features adds the product of their vectors, which for all pairs at
once is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import mix, text_groups, words_of

WORD_BUCKETS = 1 << 15
BINS = 16
#: Most labelled documents that a model learns from, picked by a hash of their ids.
TRAINING_ROWS = 8_000

_KINDS = np.full(256, 5)  # other bytes of non-ASCII characters
_KINDS[:128] = 0  # symbols and control characters
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 1, 2, 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 4
_KINDS[[ord(x) for x in ".,;:'\"-()?"]] = 6


@dataclass
class Features:
    """Sparse rows: row i has the entries bounds[i]:bounds[i + 1]."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray, metadata: Sequence[np.ndarray] = ()) -> Features:
    """Features of a group of texts. ``metadata`` holds one number per text in each array, NaN where unknown."""
    n, words = len(offsets) - 1, words_of(data, offsets)
    bucket = (words.hash >> np.uint64(49)).astype(np.int64)
    key, count = np.unique(words.text * WORD_BUCKETS + bucket, return_counts=True)
    row, weight = key // WORD_BUCKETS, np.sqrt(count)
    norm = np.sqrt(np.bincount(row, weight**2, n))
    same = np.concatenate((words.text[1:] == words.text[:-1], [False]))[: len(bucket)]
    repeats = words.text[:-1][same[:-1] & (words.hash[:-1] == words.hash[1:])] if len(bucket) else words.text
    pairs = mix(words.hash[:-1] + np.uint64(3) * words.hash[1:])[same[:-1]] if len(bucket) else np.zeros(0, np.uint64)
    pair_text = words.text[:-1][same[:-1]] if len(bucket) else words.text
    distinct_pairs = np.unique(pair_text * (1 << 20) + (pairs >> np.uint64(44)).astype(np.int64)) >> 20
    kinds = np.array([np.bincount(_KINDS[data[a:b]], minlength=7) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(n, 7)
    size, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words.bounds), 1)
    shares = [np.sqrt(kinds[:, k] / size) for k in range(7)]
    repetition = [
        np.bincount(row, minlength=n) / n_words,
        np.sqrt(np.bincount(repeats, minlength=n) / n_words),
        np.bincount(distinct_pairs, minlength=n) / np.maximum(np.bincount(pair_text, minlength=n), 1),
    ]
    sizes = [np.log2(n_words) / 16, size / n_words / 16, *(np.log2(np.maximum(x, 0) + 1) / 24 for x in metadata)]
    statistics = np.stack([*shares, *repetition, *sizes], axis=1)
    bins = np.where(np.isnan(statistics), BINS, np.clip(np.nan_to_num(statistics) * BINS, 0, BINS - 1)).astype(np.int64)
    extra = bins + WORD_BUCKETS + np.arange(statistics.shape[1]) * (BINS + 1)
    order = np.argsort(np.concatenate((row, np.repeat(np.arange(n), extra.shape[1]))), kind="stable")
    index = np.concatenate((key % WORD_BUCKETS, extra.ravel()))[order]
    value = np.concatenate((weight / norm[row], np.full(extra.size, 0.5)))[order]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=n) + extra.shape[1])))
    return Features(index.astype(np.int32), value.astype(np.float32), bounds)


@dataclass
class FactorisationMachine:
    """Bias, weights and vectors of a fitted model."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row, in time linear in the entries."""
        return 1 / (1 + np.exp(-np.clip(self._margin(x)[0], -30, 30)))

    def _margin(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[x.index] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.bounds[:-1])
        squares = np.add.reduceat((scaled**2).sum(axis=1), x.bounds[:-1])
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.bounds[:-1])
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit(rows: list[Features], labels: np.ndarray, rank: int = 8, steps: int = 600, rate: float = 0.08) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size for each parameter (AdaGrad).

    ``rows`` holds one document each. Without rows, every score is 0.5; with
    one label only, all scores lean to it.
    """
    size, random = WORD_BUCKETS + 64 * (BINS + 1), np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, rank)).astype(np.float32))
    if not rows:
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    past_w, past_v = np.full(size, 1e-3, np.float32), np.full((size, rank), 1e-3, np.float32)
    batches = -(-len(rows) // 128)
    for _ in range(-(-steps // batches)):
        for some in np.array_split(random.permutation(len(rows)), batches):
            index, value = (np.concatenate([getattr(rows[i], k) for i in some]) for k in ("index", "value"))
            lengths = np.array([len(rows[i].index) for i in some])
            batch = Features(index, value, np.concatenate(([0], np.cumsum(lengths))))
            margin, sums = model._margin(batch)
            error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some], lengths).astype(np.float32) * value
            slope = error[:, None] * (np.repeat(sums, lengths, axis=0) - model.vectors[index] * value[:, None])
            at, place = np.unique(index, return_inverse=True)
            order = np.argsort(place, kind="stable")
            starts = np.searchsorted(place[order], np.arange(len(at)))
            step_w = np.add.reduceat(error[order], starts) / len(some) + 1e-5 * model.weights[at]
            step_v = np.add.reduceat(slope[order], starts) / len(some) + 1e-4 * model.vectors[at]
            past_w[at] += step_w**2
            past_v[at] += step_v**2
            model.weights[at] -= rate * step_w / np.sqrt(past_w[at])
            model.vectors[at] -= rate / 4 * step_v / np.sqrt(past_v[at])
    return model


def _group_features(batch: pa.RecordBatch, text: int, numbers: Sequence[int]) -> Iterator[tuple[int, int, Features]]:
    for first, data, offsets in text_groups(batch.column(text)):
        n = len(offsets) - 1
        known = [batch.column(k).slice(first, n).cast(pa.float64()).fill_null(np.nan).to_numpy() for k in numbers]
        yield first, n, text_features(data, offsets, known)


def fit_quality(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), max_rows: int = TRAINING_ROWS
) -> FactorisationMachine:
    """Learn ``labels`` (doc_id, label 0 or 1) from at most ``max_rows`` of the labelled documents.

    Rows with a NULL id or label teach nothing. The model is the same for the same rows.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    columns = ["text", *metadata]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, x in _group_features(batch, 2, range(3, 2 + len(columns))):
                parts = [[a[i:j].tobytes() for i, j in zip(x.bounds[:-1], x.bounds[1:])] for a in (x.index, x.value)]
                arrays = [*(batch.column(k).slice(first, n) for k in (0, 1)), *(pa.array(p, pa.binary()) for p in parts)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "label", "index", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id")  # at most max_rows ids
    found = (
        joined.select("doc_id", F.col("label").cast("double"), *columns)
        .mapInArrow(extract, f"doc_id {kind}, label double, index binary, value binary")
        .collect()
    )
    found.sort(key=lambda r: (r["doc_id"], bytes(r["index"])))
    rows = [Features(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32), np.zeros(0)) for r in found]
    return fit(rows, np.array([r["label"] for r in found]))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ("n_chars",), name: str = "score"
) -> DataFrame:
    """``docs`` with its quality score, from 0 to 1, in the new column ``name``.

    NULL and empty texts are scored by their statistics. Raises ValueError
    when ``docs`` already has a column ``name``.
    """
    if name in docs.columns:
        raise ValueError(f"docs already has a column {name}")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), [docs.columns.index(x) for x in ("text", *metadata)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, x in _group_features(batch, at[0], at[1:]):
                columns = [*batch.slice(first, n).columns, pa.array(shared.value.score(x), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, name])

    return docs.mapInArrow(add, docs.select("*", F.lit(0.0).alias(name)).schema)


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> F.Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


#: Documents that score lower are rejected.
LEAST_SCORE = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs.select("doc_id", "text", "n_chars"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
