"""Count the word pieces of texts without cutting them into pieces.

A word is read once, byte by byte, through a trie of the vocabulary. Where no
vocabulary entry goes on, the node's failure link leads to the node of what is
left after the longest matches are taken off, and the node knows how many
those are.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Most words whose counts a task remembers.
MEMORY_WORDS = 500_000


class PieceCounter:
    """Greedy longest-match piece counts for a vocabulary of byte strings.

    Bytes that the vocabulary lacks count as pieces of their own.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node
        ends, children = {0}, [[]]
        for piece in [*(bytes([b]) for b in range(256)), *vocabulary]:
            node = 0
            for byte in piece:
                step = node << 8 | byte
                if step not in self.next:
                    self.next[step] = len(children)
                    children[node].append(byte)
                    children.append([])
                node = self.next[step]
            ends.add(node)
        self.left, self.taken = [0] * len(children), [1] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte in children[parent]:
                node = self.next[parent << 8 | byte]
                queue.append(node)
                if node not in ends:
                    at, taken = self.left[parent], self.taken[parent]
                    while at << 8 | byte not in self.next:
                        at, taken = self.left[at], taken + self.taken[at]
                    self.left[node], self.taken[node] = self.next[at << 8 | byte], taken
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        step, left, taken = self.next.get, self.left, self.taken
        node = pieces = 0
        for byte in word:
            after = step(node << 8 | byte)
            while after is None:
                pieces += taken[node]
                node = left[node]
                after = step(node << 8 | byte)
            node = after
        while node:
            pieces += taken[node]
            node = left[node]
        return pieces

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Words and pieces of a text; every word but one at its very start has a space before it."""
        words, known = text.split(), self.known
        if len(known) > MEMORY_WORDS:
            known.clear()
        pieces = 0
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self.count(b" " + word)
            pieces += found
        if words and text.startswith(words[0]):
            pieces += self.count(words[0]) - known[words[0]]
        return len(words), pieces


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter for a file of base64 pieces and ranks, one to a line; built once per Python worker."""
    with open(path, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def count_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and n_pieces; both are 0 for NULL and empty texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            counts = [counter.count_text(x or b"") for x in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_pieces"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_words bigint, n_pieces bigint")


def document_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and word pieces of all documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
