"""Group documents that share most of their five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold; groups are the connected components. The result is exact:

* In an order common to all documents, two similar sets share several of their
  first shingles. So each may leave out its commonest ones but for one less,
  and the two still meet. Common passages bring few strangers together.
* Documents that share such a shingle meet in a block, named after the least
  of them. There each is compared with that one first. Only those that don't
  link to it search the whole block, by counting in how many of their
  shingles' inverted lists another document occurs.
* Equal sets count once, and blocks of many documents are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.text import mix, text_groups, words_of
from salesframe.operators.components import connected_components
from salesframe.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
#: Shingles in more than one of so many documents come last in the common order.
COMMON = 1_000
#: The filter that tells shared shingles from others has at most 2^30 bits (128 MB), filled in pieces of 2^20.
FILTER_BITS, PIECE_BITS = 30, 20
FILTER_SHIFTS = (0, 17, 34)
#: Documents that one task holds of a block.
BLOCK_ROWS = 2_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct hashed shingles of each text, in ascending order.

    A text of fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    words = words_of(data, offsets)
    hashes, n = words.hash, max(0, len(words.hash) - width + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    joined, found = mix(joined), []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            found.append(np.unique(joined[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole ^ hashes[k : k + 1])
            found.append(whole)
    return found


def least_overlap(n: int, percent: int = SIMILARITY) -> int:
    """Shingles that a set of n must share with any similar set."""
    return -(-percent * n // 100)


def sure_matches(n: int) -> int:
    """Shingles that two similar sets, the smaller of n, share at least among the first of each."""
    return max(1, n // 5)


def similar(n: np.ndarray, m: np.ndarray, common: np.ndarray, percent: int = SIMILARITY) -> np.ndarray:
    """Whether sets of n and m shingles with so many in common are similar."""
    return 100 * common >= percent * (n + m - common)


class InvertedLists:
    """For each shingle of a block, the documents that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]

    def search(self, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents in at least ``least`` lists of the wanted shingles, and in how many.

        The longest lists are set aside. Whoever reaches the count must reach
        what they leave of it in the short lists, which are merged; only those
        few are looked up in the long lists by binary search.
        """
        low, high = (np.searchsorted(self.shingles, wanted, side) for side in ("left", "right"))
        length = high - low
        order = np.argsort(length, kind="stable")
        low, length = low[order], length[order]
        n_long = min(least - 1, int(least / (0.01 * np.log2(length[-1] + 2) + 1) / 2))
        n_short = len(order) - n_long
        counts = length[:n_short]
        at = np.arange(int(counts.sum())) + np.repeat(low[:n_short] - np.cumsum(counts) + counts, counts)
        seen = np.bincount(self.owners[at], minlength=len(self.sizes))
        found = np.flatnonzero(seen >= least - n_long)
        total = seen[found]
        for k in range(n_short, len(order)):
            members = self.owners[low[k] : low[k] + length[k]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            total = total + (members[place] == found)
            alive = total >= least - (len(order) - 1 - k)
            found, total = found[alive], total[alive]
        return found, total


def block_links(sets: list[np.ndarray], percent: int = SIMILARITY, search: bool = True) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect the similar sets of a block, and the sets that don't link to the first.

    With ``search`` false the latter are not looked up in the block.
    """
    sizes, links, apart = np.array([len(x) for x in sets]), [], []
    first = sets[0]
    for i in range(1, len(sets)):
        place = np.minimum(np.searchsorted(first, sets[i]), len(first) - 1)
        common = np.count_nonzero(first[place] == sets[i])
        (links.append((0, i)) if similar(sizes[0], sizes[i], common, percent) else apart.append(i))
    if search and len(apart) > 0 and len(sets) > 2:
        links += search_links(sets, apart, percent)
    return joining(links, len(sets)), apart


def joining(links: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Those of the links among n sets that join two groups not yet joined by the ones before."""
    parent, kept = list(range(n)), []
    for link in links:
        a, b = link
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            parent[b] = a
            kept.append(link)
    return kept


def search_links(sets: list[np.ndarray], queries: list[int], percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links of some sets of a block to all others in it."""
    lists, links = InvertedLists(sets), []
    for i in queries:
        n = len(sets[i])
        found, common = lists.search(sets[i], least_overlap(n, percent))
        links += [(i, int(j)) for j in found[similar(n, lists.sizes[found], common, percent)] if j != i]
    return links


def _common_order(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles with common ones last, the commonest at the end; ``common`` is sorted by hash, with ranks."""
    if not len(common):
        return shingles
    place = np.minimum(np.searchsorted(common["hash"], shingles), len(common) - 1)
    known = common["hash"][place] == shingles
    last = shingles[known][np.argsort(common["rank"][place[known]])]
    return np.concatenate((shingles[~known], last))


def _key(shingles: np.ndarray) -> np.int64:
    """Stands for a whole set."""
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]


def _sets(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for first, data, offsets in text_groups(batch.column(at)):
            yield batch.slice(first, len(offsets) - 1), shingle_sets(data, offsets)


def common_shingles(texts: DataFrame, share: int = COMMON) -> np.ndarray:
    """Shingles in more than one of ``share`` documents, with their place by frequency.

    A shingle that is so common overall is so in some batch of rows, so each
    batch passes on only those. There can't be more than ``share`` times the
    shingles of an average document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, 0):
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(2, len(sets) // share)
            yield pa.RecordBatch.from_pydict({"shingle": found[often].view(np.int64), "n": n[often]})

    counted = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") * share > texts.count()).toPandas().sort_values(["n", "shingle"])
    table = np.zeros(len(rows), [("hash", np.uint64), ("rank", np.int64)])
    table["hash"], table["rank"] = rows["shingle"].to_numpy(np.int64).view(np.uint64), np.arange(len(rows))
    return np.sort(table, order="hash")


def _filter(tokens: DataFrame) -> np.ndarray:
    """A Bloom filter of the tokens: each sets a few bits, taken from different parts of its hash.

    It has about eight bits a token, up to ``FILTER_BITS``. When it fills up,
    more documents than needed are looked at, and none is missed.
    """
    size = min(FILTER_BITS, max(PIECE_BITS, (8 * tokens.count()).bit_length()))
    places = (F.shiftrightunsigned("token", shift).bitwiseAND(F.lit((1 << size) - 1)) for shift in FILTER_SHIFTS)
    bits = tokens.select(F.explode(F.array(*places)).alias("place")).withColumn("piece", F.shiftright("place", PIECE_BITS))

    def fill(rows: pa.Table) -> pa.Table:
        piece = np.zeros(1 << PIECE_BITS, bool)
        piece[rows["place"].to_numpy() & ((1 << PIECE_BITS) - 1)] = True
        return pa.table({"piece": [rows["piece"][0].as_py()], "bits": [np.packbits(piece, bitorder="little").tobytes()]})

    table = np.zeros((1 << size - PIECE_BITS, 1 << PIECE_BITS - 3), np.uint8)
    for row in bits.groupBy("piece").applyInArrow(fill, "piece bigint, bits binary").toLocalIterator():
        table[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _passes(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    found = np.ones(len(tokens), bool)
    for shift in FILTER_SHIFTS:
        place = (tokens >> np.uint64(shift) & np.uint64(8 * len(table) - 1)).astype(np.int64)
        found &= (table[place >> 3] >> (place & 7)) & 1 == 1
    return found


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the least doc_id of its group.

    Words are split at white space and A-Z counts as a-z. Documents without
    words, or with a NULL text, link with nothing. Rows of one doc_id count
    as documents of their own that share a name.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(texts.select("text")))

    def first_shingles(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        return _common_order(shingles, common.value)[: n - least_overlap(n, percent) + sure_matches(n) if n else 0]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, 0):
            found = [first_shingles(x) for x in sets]
            keys = np.repeat(np.array([_key(x) for x in sets]), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"token": np.concatenate(found).view(np.int64), "key": keys})

    held = texts.select("text").mapInArrow(tokens, "token bigint, key bigint")
    shared = held.groupBy("token").agg(
        F.min("key").alias("home"), F.max("key").alias("last"), F.count("*").alias("holders")
    )
    shared = cut_lineage(shared.where("home <> last").select("token", "home", "holders"))
    bits = spark.sparkContext.broadcast(_filter(shared))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, 1):
            # A similar set has at least the least overlap.
            needed = [sure_matches(least_overlap(len(x), percent)) for x in sets]
            found = [x[_passes(bits.value, x)] for x in map(first_shingles, sets)]
            found = [x if len(x) >= n else x[:0] for x, n in zip(found, needed)]
            columns = {
                "doc_id": part.column(0),
                "n_shingles": [len(x) for x in sets],
                "key": pa.array([_key(x) if len(x) else None for x in sets], pa.int64()),
                "needed": needed,
                "tokens": pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                "shingles": pa.array([x.tobytes() if len(y) else None for x, y in zip(sets, found)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[doc_id].dataType.simpleString()
    described = cut_lineage(
        texts.mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, key bigint, needed bigint, tokens array<bigint>, shingles binary")
    )
    links = _links(described, shared, percent)
    groups = connected_components(links).select(F.col("node").alias("key"), "component")
    names = described.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"))
    named = names.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("key", "component_id")
    return (
        described.select("doc_id", "n_shingles", "key")
        .join(named, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _links(described: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between set keys that connect all similar sets."""
    sets = cut_lineage(described.where("size(tokens) > 0").select("key", "needed", "tokens", "shingles").dropDuplicates(["key"]))
    met = sets.select("key", "needed", F.explode("tokens").alias("token")).join(shared, "token")
    by_holders = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("holders"), "token"))
    homes = cut_lineage(met.withColumn("place", by_holders).where("place >= needed").select("home", "key").distinct())
    # A block's namesake may have left out the shingle, so the least set that is in the block comes first.
    blocks = homes.groupBy("home").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
    blocks = blocks.select("home", "first", F.ceil(F.col("n") / BLOCK_ROWS).alias("parts"))
    placed = homes.join(blocks, "home").join(sets.select("key", "shingles"), "key")
    everywhere, own = F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.pmod(F.xxhash64("key"), "parts"))
    is_first = F.col("key") == F.col("first")

    def spread(rows: DataFrame, to_all: F.Column) -> DataFrame:
        """Deal each block out to its parts; some rows go to all of them, and stand first."""
        dealt = rows.withColumn("part", F.explode(F.when(to_all, everywhere).otherwise(own))).withColumn("asks", to_all)
        return dealt.repartition("home", "part").sortWithinPartitions("home", "part", F.desc("asks"), "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            links, apart = block_links([np.frombuffer(r["shingles"], np.uint64) for r in rows], percent, rows[0]["parts"] == 1)
            if rows[0]["parts"] == 1:
                apart = []
            yield _pairs([(rows[i]["key"], rows[j]["key"]) for i, j in links] + [(rows[i]["key"], None) for i in apart])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            asking = [i for i, r in enumerate(rows) if r["asks"]]
            links = search_links([np.frombuffer(r["shingles"], np.uint64) for r in rows], asking, percent)
            yield _pairs([(rows[i]["key"], rows[j]["key"]) for i, j in joining(links, len(rows))])

    found = cut_lineage(spread(placed, is_first).mapInArrow(compare, "src bigint, dst bigint"))
    links, apart = found.where("dst is not null"), found.where("dst is null").select(F.col("src").alias("key")).distinct()
    if apart.isEmpty():
        return links
    large = placed.where("parts > 1").join(apart.withColumn("apart", F.lit(True)), "key", "left")
    asking = spread(large, F.coalesce("apart", F.lit(False)))
    return links.unionByName(asking.mapInArrow(search, "src bigint, dst bigint"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one part of a block at a time, from rows sorted by it."""
    run: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if run and (row["home"], row["part"]) != (run[0]["home"], run[0]["part"]):
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def _pairs(pairs: list[tuple[int, int | None]]) -> pa.RecordBatch:
    src, dst = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
