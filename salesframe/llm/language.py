"""Label the language of every word of a text, and of the text as a whole.

Each word is scored for each language by its letter triples. Languages that do
not use the word's script are ruled out. The labels of a text are the path of
highest total score when each change of language costs ``SWITCH``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import text_groups

TRIPLE_BITS = 16
GROUP = 1 << 21
#: Cost of a change of language, in units of log probability.
SWITCH = 25.0
#: Taken from a word's score for a language that does not use its script.
WRONG_SCRIPT = 50.0
#: Most documents that the letter triples are learned from, picked by a hash of their ids.
TRAINING_ROWS = 20_000
UNKNOWN = "und"

#: First and last code point of each script; letters elsewhere share one more class.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter (0 for anything else) and its script."""
    letters = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)
    scripts = np.full(0x110000, len(SCRIPTS), np.uint8)
    for k, ranges in enumerate(SCRIPTS.values()):
        for low, high in ranges:
            scripts[low : high + 1] = k
    return letters, scripts


@dataclass
class Letters:
    """Words of letters in a group of texts."""

    triples: np.ndarray  # one hashed triple per letter
    first: np.ndarray  # each word's first letter in triples
    script: np.ndarray
    text: np.ndarray
    start: np.ndarray  # in characters of the text
    end: np.ndarray


def letters_of(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Split a group of texts into words of letters and hash the triples around each letter."""
    table, scripts = _characters()
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    symbols = np.zeros(len(points) + 2, np.uint32)
    symbols[1:-1] = table[points]
    at = np.flatnonzero(symbols[1:-1])
    edge = np.zeros(len(points) + 1, bool)
    edge[starts] = True
    opens, closes = (symbols[at] == 0) | edge[at], (symbols[at + 2] == 0) | edge[at + 1]
    before, after = np.where(opens, 0, symbols[at]), np.where(closes, 0, symbols[at + 2])
    mixed = before * np.uint32(0x9E3779B1) + symbols[at + 1] * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(opens)
    start = at[first]
    text = np.searchsorted(starts, start, "right") - 1
    end = at[np.flatnonzero(closes)] + 1
    triples = (mixed >> np.uint32(32 - TRIPLE_BITS)).astype(np.int64)
    return Letters(triples, first, scripts[points[start]], text, start - starts[text], end - starts[text])


@dataclass
class LanguageModel:
    """Log probability of each letter triple per language, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Letters) -> np.ndarray:
        scores = np.stack([np.add.reduceat(t[words.triples], words.first) for t in self.triples], axis=1)
        allowed = self.scripts[:, words.script].T
        return scores - WRONG_SCRIPT * (~allowed & allowed.any(axis=1, keepdims=True))


def fit_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most ``max_rows`` rows of ``docs`` (doc_id, text, lang); a NULL lang teaches nothing."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1), GROUP):
                languages, names = np.unique(batch.column(0).slice(first, len(offsets) - 1).to_pylist(), return_inverse=True)
                words = letters_of(data, offsets)
                if not len(words.first):
                    continue
                of_word = names[words.text]
                of_letter = np.repeat(of_word, np.diff(np.append(words.first, len(words.triples))))
                for k, name in enumerate(languages):
                    row = np.concatenate(
                        (
                            np.bincount(words.triples[of_letter == k], minlength=1 << TRIPLE_BITS),
                            np.bincount(words.script[of_word == k], minlength=len(SCRIPTS) + 1),
                        )
                    )
                    total[str(name)] = total.get(str(name), 0) + row
        for name, row in total.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": np.repeat(name, len(at)), "at": at, "n": row[at]})

    counted = known.join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(count, "lang string, at bigint, n bigint")
    # At most one number per language and table entry comes back.
    rows = counted.groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), (1 << TRIPLE_BITS) + len(SCRIPTS) + 1))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["at"].astype(int)] = rows["n"]
    triples, scripts = counts[:, : 1 << TRIPLE_BITS] + 0.05, counts[:, 1 << TRIPLE_BITS :]
    triples = np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, triples, scripts > 0.01 * scripts.sum(axis=1, keepdims=True))


def best_path(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of each word: per text, the labels of highest score less ``switch`` for each change.

    Where no stretch of words gains even half a change by another language,
    the text's best single language is the answer. All other texts go through
    the recursion side by side, longest first.
    """
    starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    lengths = np.diff(np.append(starts, len(text)))
    single = np.add.reduceat(scores, starts).argmax(axis=1)
    labels = np.repeat(single, lengths)
    gains = np.cumsum(scores - scores[np.arange(len(scores)), labels][:, None], axis=0)
    gains = np.concatenate((np.zeros((1, gains.shape[1])), gains))
    number = np.repeat(np.arange(len(starts)), lengths)
    # Lowering each text below all before it restarts the running minimum there.
    drop = (np.abs(gains).max() * 2 + 1) * number[:, None]
    rise = gains[1:] - drop - np.minimum.accumulate(gains[:-1] - drop)
    mixed = np.flatnonzero(np.maximum.reduceat(rise.max(axis=1), starts) > switch / 2)
    mixed = mixed[np.argsort(-lengths[mixed], kind="stable")]
    if not len(mixed):
        return labels
    begin, length = starts[mixed], lengths[mixed]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    best, came_from = scores[begin], []
    for step in range(1, length[0]):
        now = best[: active[step]]
        top = now.argmax(axis=1)
        jump = now[np.arange(len(now)), top][:, None] - switch
        came_from.append(np.where(jump > now, top[:, None], np.arange(now.shape[1])).astype(np.int16))
        best[: active[step]] = np.maximum(now, jump) + scores[begin[: active[step]] + step]
    at = best.argmax(axis=1)
    for step in reversed(range(length[0])):
        n = active[step]
        labels[begin[:n] + step] = at[:n]
        if step:
            at[:n] = came_from[step - 1][np.arange(n), at[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its main language, a score and its spans.

    ``score`` is the share of words in the main language, or less where the
    letters leave doubt. ``spans`` are runs of words of one language, in
    characters. A text without letters, or NULL, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<lang:string,start:bigint,end:bigint>>"
    kind = docs.schema[doc_id].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1), GROUP):
                n = len(offsets) - 1
                found, score, spans = _label_group(letters_of(data, offsets), n, shared.value)
                kinds = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                arrays = [batch.column(0).slice(first, n), pa.array(found), pa.array(score), pa.array(spans, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(doc_id, text).mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, spans {span}")


def _label_group(words: Letters, n: int, model: LanguageModel) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    found, score, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
    if not len(words.first) or not model.languages:
        return found, score, spans
    scores = model.word_scores(words).astype(np.float64)
    labels = best_path(scores, words.text)
    size = len(model.languages)
    share = np.bincount(words.text * size + labels, minlength=n * size).reshape(n, size)
    main, texts = share.argmax(axis=1), np.unique(words.text)
    totals = np.stack([np.bincount(words.text, scores[:, k], n) for k in range(size)], axis=1)
    sure = 1 / np.exp(np.minimum(totals - totals.max(axis=1, keepdims=True), 0)).sum(axis=1)
    score[texts] = np.minimum(share[texts, main[texts]] / share[texts].sum(axis=1), sure[texts])
    for i in texts.tolist():
        found[i] = model.languages[main[i]]
    new = np.concatenate(([True], (words.text[1:] != words.text[:-1]) | (labels[1:] != labels[:-1])))
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(new)) - 1
    for i, k, a, b in zip(words.text[begin].tolist(), labels[begin].tolist(), words.start[begin].tolist(), words.end[last].tolist()):
        spans[i].append({"lang": model.languages[k], "start": a, "end": b})
    return found, score, spans


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents with a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = label_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
