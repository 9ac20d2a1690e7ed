"""Find and cut benchmark passages in training texts with an FM-index per group of texts.

Words are runs of ASCII digits, ASCII letters (A-Z as a-z) and non-ASCII
characters. A test phrase is ``window`` consecutive words of a benchmark item;
an item of fewer words is one phrase, an item without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import ALPHANUMERIC, Words, text_groups, words_of
from salesframe.session import new_run_dir

#: Benchmark words whose phrases are sent to every task at once (some 100 bytes each); the documents are read once for each such slice.
SLICE_WORDS = 2_000_000
FOUND = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start:bigint,end:bigint>>"


class FMIndex:
    """Full-text index over a sequence of small integers that ends with its only 0.

    The Burrows-Wheeler transform is held as a wavelet matrix; of the suffix
    array only every ``step``-th text position is kept.
    """

    def __init__(self, sequence: np.ndarray, step: int = 16):
        n = len(sequence)
        order = _suffix_array(sequence)
        self.last = sequence[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(sequence))))
        self.levels = []
        column = self.last
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), n - int(ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self.sampled = order % step == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        begin = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return row - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase (one per line), found from its last symbol backwards."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low, high = (self.first[symbol] + self.rank(symbol, x) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back until a sampled position is met."""
        found, steps, open_ = np.zeros_like(rows), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            found[open_[known]] = self.samples[self.sample_rank[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows, steps = self.first[symbol] + self.rank(symbol, rows), steps + 1
        return found


def _suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until no two tie."""
    rank, width, n = sequence.astype(np.int64), 1, len(sequence)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if steps[-1] == n - 1:
            return order
        width *= 2


@dataclass
class Phrases:
    """Test phrases as ids of benchmark words, by phrase length."""

    vocabulary: np.ndarray
    item_ids: list[str | None]
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # phrases, and the item of each


@dataclass
class Benchmark:
    """A benchmark of any size: runs of hashed words, with the length of the phrases in them."""

    runs: DataFrame

    def slices(self) -> Iterator[Phrases]:
        """The phrases in slices of about ``SLICE_WORDS`` words; at least one slice, if need be without phrases."""
        held, size = [], 0
        for row in self.runs.toLocalIterator():
            if held and size + len(row["words"]) // 8 > SLICE_WORDS:
                yield _phrases(held)
                held, size = [], 0
            held.append(row)
            size += len(row["words"]) // 8
        yield _phrases(held)


def benchmark_phrases(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10) -> Benchmark:
    """Cut the benchmark into test phrases; long items are spread over several runs of words."""
    step = max(1, SLICE_WORDS // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                words = words_of(data, offsets, ALPHANUMERIC)
                for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    width = min(window, b - a)
                    for begin in range(a, b - width + 1 if width else a, step):
                        run = words.hash[begin : min(b, begin + step + width - 1)].tobytes()
                        names = batch.column(0).slice(first + i, 1)
                        yield pa.RecordBatch.from_arrays([names, pa.array([width]), pa.array([run])], ["item_id", "width", "words"])

    rows = items.select(F.col(item_id).cast("string"), F.col(text))
    return Benchmark(rows.mapInArrow(cut, "item_id string, width bigint, words binary"))


def _phrases(runs: list) -> Phrases:
    found: dict[int, tuple[list, list]] = {}
    for owner, run in enumerate(runs):
        phrases, owners = found.setdefault(run["width"], ([], []))
        phrases.append(np.lib.stride_tricks.sliding_window_view(np.frombuffer(run["words"], np.uint64), run["width"]))
        owners.append(np.full(len(phrases[-1]), owner))
    merged = {k: (np.concatenate(p), np.concatenate(o)) for k, (p, o) in found.items()}
    vocabulary = np.unique(np.concatenate([p.ravel() for p, _ in merged.values()] or [np.zeros(0, np.uint64)]))
    return Phrases(vocabulary, [r["item_id"] for r in runs], {k: (np.searchsorted(vocabulary, p) + 2, o) for k, (p, o) in merged.items()})


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence of a phrase, and the distinct (text, item) pairs.

    Only runs of benchmark words long enough for a phrase can hold one, so the
    index is built over those runs, with a 1 after each.
    """
    hit, no_pairs = np.zeros(len(words.hash), bool), np.zeros((0, 2), np.int64)
    if not phrases.by_length or not len(words.hash):
        return hit, no_pairs
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbol] == words.hash
    begins = known & ~np.concatenate(([False], known[:-1] & (words.text[1:] == words.text[:-1])))
    begin = np.flatnonzero(begins)
    if not len(begin):
        return hit, no_pairs
    length = np.add.reduceat(known.astype(np.int64), begin)
    long_enough = length >= min(phrases.by_length)
    begin, length = begin[long_enough], length[long_enough]
    if not len(begin):
        return hit, no_pairs
    first = np.cumsum(length + 1) - length - 1
    at = np.arange(int((length + 1).sum())) + np.repeat(begin - first, length + 1)
    sequence = symbol[np.minimum(at, len(symbol) - 1)] + 2
    sequence[first + length] = 1
    index = FMIndex(np.concatenate((sequence, [0])))
    edges, pairs = np.zeros(len(hit) + 1, np.int64), [no_pairs]
    for width, (lines, owners) in phrases.by_length.items():
        low, high = index.search(np.where(lines < len(index.first) - 1, lines, 0))
        high = np.where((lines < len(index.first) - 1).all(axis=1), high, low)
        count = np.maximum(high - low, 0)
        rows = np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)
        start = at[index.locate(rows)]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + width, -1)
        pairs.append(np.unique(np.stack((words.text[start], np.repeat(owners, count)), axis=1), axis=0))
    return np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _spans(words: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged byte spans of hit words: text, start and end within the group."""
    same = words.text[1:] == words.text[:-1]
    first = np.flatnonzero(hit & ~np.concatenate(([False], hit[:-1] & same)))
    last = np.flatnonzero(hit & ~np.concatenate((hit[1:] & same, [False])))
    return words.text[first], words.start[first], words.end[last]


def _within(words: Words, offsets: np.ndarray, spans: list[list[dict] | None]) -> np.ndarray:
    """Which words lie in the spans that were found in each text before."""
    edges = np.zeros(len(words.hash) + 1, np.int64)
    found = [(offsets[i] + x["start"], offsets[i] + x["end"]) for i, text in enumerate(spans) for x in text or ()]
    if found:
        start, end = np.array(found).T
        np.add.at(edges, np.searchsorted(words.start, start), 1)
        np.add.at(edges, np.searchsorted(words.start, end), -1)
    return np.cumsum(edges[:-1]) > 0


def _searched(docs: DataFrame, benchmark: Benchmark, text: str, keep_text: bool) -> DataFrame:
    """The columns of ``FOUND`` for each row of ``docs``; one pass over the rows for each slice.

    The struct ``doc`` holds all columns but the text, which is in ``text``, or NULL there if it need not be kept.
    """
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (x.split(" ", 1) for x in FOUND.split(", "))]
    others = [c for c in docs.columns if c != text]
    rows = docs.select((F.struct(*others) if others else F.lit(0)).alias("doc"), F.col(text).alias("text"), *nothing)
    schema = rows.schema

    def searching(phrases: Phrases, keep: bool):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = np.array(shared.value.item_ids, object)
            for batch in batches:
                for first, data, offsets in text_groups(batch.column(1)):
                    words, n = words_of(data, offsets, ALPHANUMERIC), len(offsets) - 1
                    part = batch.slice(first, n)
                    hit, pairs = occurrences(words, shared.value)
                    hit |= _within(words, offsets, part.column(5).to_pylist())
                    owner, start, end = _spans(words, hit)
                    known = part.column(4).to_pylist()
                    ids = [
                        sorted({x for x in names[pairs[a:b, 1]] if x is not None}.union(known[i] or ()))
                        for i, (a, b) in enumerate(_ranges(pairs[:, 0], n))
                    ]
                    spans = [
                        [{"start": s, "end": e} for s, e in zip((start[a:b] - offsets[i]).tolist(), (end[a:b] - offsets[i]).tolist())]
                        for i, (a, b) in enumerate(_ranges(owner, n))
                    ]
                    columns = [
                        part.column(0),
                        part.column(1) if keep else pa.nulls(n, part.column(1).type),
                        pa.array(np.diff(words.bounds)),
                        pa.array(np.bincount(words.text[hit], minlength=n)),
                        pa.array(ids, pa.list_(pa.string())),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        return search

    slices = benchmark.slices()
    phrases = next(slices)
    while phrases is not None:
        following = next(slices, None)
        rows = rows.mapInArrow(searching(phrases, keep_text or following is not None), schema)
        phrases = following
        if phrases is not None:
            # Written, so that no task holds the phrases of two slices.
            folder = new_run_dir(docs.sparkSession, "benchmark")
            rows.write.parquet(folder)
            rows = docs.sparkSession.read.parquet(folder)
    return rows


def find_benchmark_text(docs: DataFrame, benchmark: Benchmark, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its words, hit words, items met and merged spans.

    ``spans`` are byte positions in the UTF-8 text. A NULL or empty text has no
    words; repeated rows are each reported; an empty benchmark hits nothing.
    """
    found = _searched(docs.select(doc_id, text), benchmark, text, keep_text=False)
    return found.select(F.col("doc")[doc_id].alias("doc_id"), "n_words", "n_hit", "item_ids", "spans")


def remove_benchmark_text(docs: DataFrame, benchmark: Benchmark, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all else unchanged.

    A text that held nothing but benchmark words keeps its row, with what was
    around the words. Texts without a passage are passed on as they are.
    """
    whole = F.col("text")
    begin = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.end"))
    end = F.concat(F.col("spans.start"), F.array(F.octet_length(whole).cast("bigint")))
    piece = lambda a, b: F.substring(whole.cast("binary"), (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    clean = F.when(F.size("spans") > 0, F.array_join(F.zip_with(begin, end, piece), "")).otherwise(whole)
    found = _searched(docs, benchmark, text, keep_text=True)
    return found.select(*((clean if c == text else F.col("doc")[c]).alias(c) for c in docs.columns))


def _ranges(owner: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """For each of n texts, where its entries begin and end in a sorted list of owners."""
    bounds = np.searchsorted(owner, np.arange(n + 1))
    return zip(bounds[:-1].tolist(), bounds[1:].tolist())


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items met."""
    phrases = benchmark_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = find_benchmark_text(spark.read.parquet(f"{sf_dir}/documents.parquet"), phrases)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
