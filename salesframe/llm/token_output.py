"""Write token ids as compact binary blocks and read them back.

A block holds the ids of consecutive documents. It ranks its distinct ids by
frequency and stores each id's rank in one to four bytes, so that frequent ids
take one byte; the byte counts stand apart, four to a control byte. Blocks are
rows of a Parquet folder, which any store that Spark writes to can hold.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesframe.llm.text import text_groups
from salesframe.session import new_run_dir

#: Most words whose ids a task remembers.
MEMORY_WORDS = 800_000
#: Words that go to the tokenizer as one string.
JOINED_WORDS = 4_000

#: White space between words that is more than one character, so that it must not be cut anywhere.
LONG_SPACE = re.compile(r"\s\s")
#: Where a text can be cut: before a single space, and after a single line break.
WORD_START = re.compile(r"(?<=\S)(?= \S)|(?<=\S\n)(?=\S)")
#: Stands before words that no space leads. Texts that hold it are encoded whole.
NO_SPACE = "\x01"
LINE_START = f"\n {NO_SPACE}"

#: How byte-level pieces write a space.
SPACE_LETTER = "\u0120"

BLOCK = "part int, ids_before bigint, doc_ids array<{id}>, lengths array<bigint>, ranking binary, control binary, bytes binary"
#: Byte counts of the four numbers that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


class Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Right for tokenizers that never merge across the start of a space-led
    word or of a line, as byte-level BPE does.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, self.mark = next(
            (i, t.content) for i, t in sorted(self.tokenizer.get_added_tokens_decoder().items()) if t.special
        )
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for piece, i in vocabulary.items() if piece.startswith(SPACE_LETTER)]] = True
        self._forget()

    def _forget(self) -> None:
        self.number = Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has."""
        if len(self.number) > MEMORY_WORDS:
            self._forget()
        seen, words, sizes = len(self.number), [], []
        for text in texts:
            if NO_SPACE in text:
                some = [NO_SPACE + text]
            elif LONG_SPACE.search(text):
                some = [x[1:] if x.startswith(" ") else NO_SPACE + x for x in WORD_START.split(text)]
            else:
                some = (NO_SPACE + text.replace("\n", LINE_START)).split(" ")
            words += some
            sizes.append(len(some))
        index = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if len(self.number) > seen:
            self._learn(list(islice(self.number, seen, None)))
        counts = np.diff(self.bounds)[index]
        at = np.arange(int(counts.sum())) + np.repeat(self.bounds[index] - np.cumsum(counts) + counts, counts)
        return self.ids[at], np.add.reduceat(counts, np.cumsum([0, *sizes[:-1]])) if sizes else np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        found, counts = [self.ids], [np.diff(self.bounds)]
        for i in range(0, len(words), JOINED_WORDS):
            some = words[i : i + JOINED_WORDS]
            # A space before a word tells where it begins; only words with more spaces, or none, need marks between them.
            apart = [" " in x or x.startswith(NO_SPACE) for x in some]
            plain, sizes, ids = ~np.array(apart), np.zeros(len(some), np.int64), [np.zeros(0, np.uint32)] * 2
            if not all(apart):
                ids[1], sizes[plain] = self._spaced([" " + x for x, a in zip(some, apart) if not a])
            if any(apart):
                ids[0], sizes[~plain] = self._marked([x[1:] if x.startswith(NO_SPACE) else " " + x for x, a in zip(some, apart) if a])
            both = np.empty(int(sizes.sum()), np.uint32)
            easy = np.repeat(plain, sizes)
            both[~easy], both[easy] = ids
            found.append(both)
            counts.append(sizes)
        self.ids = np.concatenate(found)
        self.bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts))))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each begin with their only space, and how many each has."""
        (ids,) = self._encoded(["".join(parts)])
        begins = np.flatnonzero(self.begins_word[ids])
        return (ids, np.diff(begins, append=len(ids))) if len(begins) == len(parts) else self._marked(parts)

    def _marked(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, and how many each has."""
        (ids,) = self._encoded([self.mark.join(parts)])
        marks = np.flatnonzero(ids == self.mark_id)
        if len(marks) == len(parts) - 1:
            return np.delete(ids, marks), np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1
        each = self._encoded(parts)  # a word holds the mark itself
        return np.concatenate(each), np.array([len(x) for x in each], np.int64)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranking, control bytes and number bytes of a sequence of ids."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking))
    values = rank[ids]
    size = 1 + (values > 0xFF).astype(np.int64) + (values > 0xFFFF) + (values > 0xFFFFFF)
    at = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        more = size > k
        out[at[more] + k] = values[more] >> np.uint32(8 * k) & np.uint32(0xFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return ranking.astype("<u4").tobytes(), control.tobytes(), out.tobytes()


def unpack(ranking: bytes, control: bytes, packed: bytes, n: int) -> np.ndarray:
    """The n ids that ``pack`` stored."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(size) - size
    data = np.frombuffer(packed, np.uint8)
    values = data[at].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        more = np.flatnonzero(size > k)
        values[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranking, "<u4")[values]


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` to each and pack the ids in ascending order of doc_id.

    ``tokenizer`` is the path of a tokenizer file with a special token. NULL
    counts as an empty text, a NULL id comes first, repeated rows are each
    encoded. Written as Parquet, the blocks can be read by ``read_token_ids``.
    """
    schema = BLOCK.format(id=docs.schema[doc_id].dataType.simpleString())
    names = [x.split(" ")[0] for x in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, _, offsets in text_groups(batch.column(1)):
                n = len(offsets) - 1
                ids, counts = encoder.encode([x or "" for x in batch.column(1).slice(first, n).to_pylist()])
                ids, lengths = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                doc_ids = batch.column(0).slice(first, n)
                row = [[part], [before], [doc_ids.to_pylist()], [lengths], *([x] for x in pack(ids))]
                types = [pa.int32(), pa.int64(), pa.list_(doc_ids.type), pa.list_(pa.int64()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names)
                before += len(ids)

    return docs.select(doc_id, text).orderBy(doc_id).mapInArrow(encode, schema)


def read_token_ids(spark: SparkSession, folder: str, summary=None, fields: str = "ids array<bigint>") -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and its ids.

    ``summary`` may turn the array of ids into other values, one for each of ``fields``.
    """
    blocks = spark.read.parquet(folder)
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    # One row per part that was written, so few enough for every task.
    starts = {r["part"]: r["n"] for r in totals.collect()}
    before = dict(zip(sorted(starts), np.cumsum([0, *(starts[k] for k in sorted(starts))]).tolist()))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    columns = ["doc_id", "start", "n_tokens", *(x.split()[0] for x in fields.split(", "))]
    summary = summary or (lambda ids: (ids.tolist(),))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, ahead, doc_ids, lengths, *packed = (batch.column(k)[i] for k in range(7))
                lengths = lengths.values.to_numpy()
                ids = unpack(*(x.as_py() for x in packed), int(lengths.sum()))
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                rest = zip(*(summary(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])))
                start = bounds[:-1] + before[part.as_py()] + ahead.as_py()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start), pa.array(lengths), *(pa.array(list(x)) for x in rest)], columns
                )

    return blocks.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, {fields}")


def token_id_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and report place, length and CRC-32 of each."""
    folder = new_run_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer).write.parquet(folder)
    return read_token_ids(spark, folder, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 bigint")
