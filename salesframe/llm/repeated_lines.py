"""Delete passages that an earlier document, or an earlier part of the same one, already has.

Passages are runs of words, wherever lines begin and end:

* Winnowing finds the places to look at. A fingerprint is the hash of some
  words in a row; of those that begin within a window of words, only the one
  whose first word has the least hash is kept. Gram and window together are as
  long as a passage, so two texts that share a passage keep the same
  fingerprint of it.
* Around each fingerprint that occurs more than once, all passages are hashed,
  and each that is not the first of its kind is cut.

Of equal texts only the first is searched; the others go as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.session import cut_lineage

PASSAGE_WORDS = 50

SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\f\r"
#: Words of the parts whose hashes make up that of a passage.
PART_WORDS = 8
#: Stands for the end of any text.
_END = (1 << 31) - 1
#: Bits for each document to look for, and for all of them: more documents only share bits.
BITS_EACH, MOST_BITS = 16, 1 << 27


def _gram_and_window(passage_words: int) -> tuple[int, int]:
    """Words of a fingerprint, and of the window that keeps one; a passage is one word shorter than both."""
    gram = passage_words * 3 // 8 + 1
    return gram, passage_words - gram + 1


def _words(text: str = "text") -> Column:
    return F.split(F.btrim(text, F.lit(_SPACES)), f"[{SPACE}]+")


def _doc() -> Column:
    return F.xxhash64("doc_id", "text")


def _sift(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose doc may be one of ``wanted``, and those whose doc is none of them.

    A bitmap of the wanted documents goes to where the texts are, so that only
    texts that are needed move. It takes 16 MB at most.
    """
    place = F.pmod("doc", F.lit(min(max(1, wanted.count()) * BITS_EACH, MOST_BITS)))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    maybe = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    found = docs.join(F.broadcast(bits), bucket == F.col("_bucket"), "left").withColumn("_maybe", maybe)
    return tuple(found.where(x).select(*docs.columns) for x in (F.col("_maybe"), ~F.col("_maybe")))


def _combine(df: DataFrame, name: str, width: int, by: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each entry of an array by the combination of the ``width`` entries from it on, doubling the reach.

    Entries closer to the end combine what there is.
    """
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        df = df.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), by))
        reach += step
    return df


def _fingerprints(docs: DataFrame, passage_words: int) -> DataFrame:
    """One row per text: doc_id, doc, same (hash of the text), and its fingerprints (at, gram).

    Texts too short for a passage have none. They are not filtered out here, as
    Spark would then find the words of each text twice.
    """
    gram, window = _gram_and_window(passage_words)
    texts = docs.select("doc_id", _doc().alias("doc"), F.xxhash64("text").alias("same"), _words().alias("words"))
    # The place is in the lower half, so the least entry tells where it is; equal words go by place.
    placed = F.transform("words", lambda x, i: F.xxhash64(x).bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("bigint")))
    n = F.when(F.size("words") >= passage_words, F.size("words") - gram + 1).otherwise(0)
    least = texts.withColumn("least", F.slice(placed, 1, n))
    least = _combine(least, "least", window, lambda x, y: F.least(x, y))
    # Only whole windows count: each is that of one passage.
    whole = F.slice("least", 1, F.greatest(F.size("least") - window + 1, F.lit(0)))
    least = least.withColumn("least", F.array_distinct(whole))
    found = least.withColumn("at", F.transform("least", lambda x: x.bitwiseAND(F.lit(_END)).cast("int")))
    grams = F.transform("at", lambda at: F.xxhash64(F.slice("words", at + 1, gram)))
    return found.select("doc_id", "doc", "same", "at", grams.alias("gram"))


def _passages(docs: DataFrame, near: DataFrame, passage_words: int) -> DataFrame:
    """Hashes of all passages that hold one of the fingerprints at ``near``: doc_id, doc, at and hash."""
    texts = _sift(docs.withColumn("doc", _doc()), near)[0].join(near, "doc")
    hashed = texts.select("doc_id", "doc", "near", F.transform(_words(), lambda x: F.xxhash64(x)).alias("hash"))
    # Few passages hold a fingerprint, so only short parts are hashed everywhere; the last two may overlap.
    part = min(PART_WORDS, passage_words)
    parts = [*range(0, passage_words - part, part), passage_words - part]
    hashed = _combine(hashed, "hash", part, lambda x, y: F.xxhash64(x, y))
    _, window = _gram_and_window(passage_words)
    last = F.size("hash") - passage_words
    begins = F.transform("near", lambda at: F.sequence(F.greatest(at - window + 1, F.lit(0)), F.greatest(F.least(at, last), F.lit(0))))
    begins = F.array_distinct(F.flatten(F.filter(begins, lambda x: F.element_at(x, 1) <= last)))
    passages = hashed.withColumn("at", begins)
    return passages.select("doc_id", "doc", "at", F.transform("at", lambda at: F.xxhash64(*[F.get("hash", at + k) for k in parts])).alias("hash"))


def repeated_words(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Words to delete: doc (xxhash64 of doc_id and text) and ranges (start, end) of its words, from 0, that lie apart.

    Documents go by doc_id, NULL first. A word is listed when it lies in a
    passage of ``passage_words`` words that an earlier document has, or that
    begins further up in its own. A passage that overlaps its first copy loses
    only what lies behind that copy. Words are equal when all their characters
    are; the white space between them does not count. Repeated rows count as
    one document.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    prints = cut_lineage(_fingerprints(docs, passage_words)).where(F.size("at") > 0)
    firsts = prints.groupBy("same").agg(F.min(F.struct("doc_id", "doc")).alias("first"))
    firsts = cut_lineage(firsts.select("same", F.col("first.doc").alias("first")))
    copies = prints.select("doc", "same").join(firsts, "same").where("doc <> first").select("doc").distinct()
    whole = copies.select("doc", F.array(F.struct(F.lit(0).alias("start"), F.lit(_END).alias("end"))).alias("ranges"))

    marks = prints.select("same", F.inline(F.arrays_zip("at", "gram")))
    # Windows move each row once, in the order of the texts, where it packs well.
    place, alike = F.xxhash64("same", "at"), Window.partitionBy("gram")
    shared = marks.withColumn("a", F.min(place).over(alike)).withColumn("b", F.max(place).over(alike)).where("a <> b")
    near = shared.groupBy("same").agg(F.collect_set("at").alias("near"))
    near = cut_lineage(near.join(firsts, "same").select(F.col("first").alias("doc"), "near"))

    passages = cut_lineage(_passages(docs, near, passage_words)).select("doc_id", "doc", F.inline(F.arrays_zip("at", "hash")))
    first = F.min(F.struct("doc_id", "doc", "at")).over(Window.partitionBy("hash"))
    later = passages.withColumn("first", first).select("doc", "at", F.col("first.doc").alias("source"), F.col("first.at").alias("source_at"))
    inside = F.col("doc") == F.col("source")
    later = later.where(~inside | (F.col("at") > F.col("source_at"))).select(
        "doc",
        F.when(inside, F.greatest("at", F.col("source_at") + passage_words)).otherwise(F.col("at")).alias("start"),
        (F.col("at") + passage_words).alias("end"),
    )
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    runs = later.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start))
    runs = runs.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).unionByName(whole)


def _kept_lines(df: DataFrame) -> DataFrame:
    """Add ``lines``: those of ``text`` that keep a word or never had one, NULL where there are no ``ranges`` to delete.

    A d stands for each word to delete, and a k before each other word that
    begins with d or k. Texts that go as a whole need no such marks.
    """
    whole = F.element_at("ranges", 1)["end"] == _END
    pieces = F.when(~whole, F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+[{SPACE}]*"), F.lit(0)))
    df = df.withColumn("pieces", pieces).withColumn("ranges", F.sort_array("ranges"))

    def words(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("pieces", start + 1, end - start), "")

    def keep(start: Column, end: Column) -> Column:
        return F.regexp_replace(words(start, end), f"[dk](?<![^{SPACE}][dk])", "k$0")

    def keep_and_cut(r: Column, i: Column) -> Column:
        before = F.coalesce(F.get("ranges", i - 1)["end"], F.lit(0))
        return F.concat(keep(before, r["start"]), F.regexp_replace(words(r["start"], r["end"]), f"[^{SPACE}]+", "d"))

    marked = F.array_join(F.transform("ranges", keep_and_cut), "")
    rest = keep(F.element_at("ranges", -1)["end"], F.size("pieces"))
    marked = F.concat(F.regexp_extract("text", f"^[{SPACE}]*", 0), marked, rest)
    has = lambda line, letter: line.rlike(f"(?:^|[{SPACE}]){letter}")
    some = F.filter(F.split(marked, "\n"), lambda line: has(line, f"[^d{SPACE}]") | ~has(line, "d"))
    blank = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) == "")
    return df.withColumn("lines", F.when(whole, blank).when(~whole, some))


def drop_repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` (with doc_id and text) without repeated passages, and the number of lines that went whole as ``lines_dropped``.

    A line that is repeated in part keeps its other words. All other columns
    stay as they are; a NULL text stays NULL. Raises ValueError when ``docs``
    already has a column ``lines_dropped``.
    """
    if "lines_dropped" in docs.columns:
        raise ValueError("docs already has a column lines_dropped")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    repeats = cut_lineage(repeated_words(docs, passage_words))
    some, untouched = _sift(docs.select("doc_id", "text", _doc().alias("doc"), *rest), repeats)
    joined = _kept_lines(some.join(repeats, "doc", "left")).unionByName(untouched, allowMissingColumns=True)
    dropped = F.when(F.col("lines").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("lines"))
    kept = F.regexp_replace(F.array_join("lines", "\n"), f"[dk](?<![^{SPACE}][dk])[\\x20\\x09\\x0B-\\x0D]*", "")
    joined = joined.withColumn("lines_dropped", dropped)
    joined = joined.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept))
    columns = [F.col("rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns]
    return joined.select(*columns, "lines_dropped")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
