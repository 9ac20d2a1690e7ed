"""Mix sources to target sizes by repeating and leaving out whole documents.

Entropy balancing: of all document rates that give a source its target number
of words, take those closest to 1 in relative entropy. They have the form
exp(lambda * size), held at the most copies allowed, and lambda comes from
Newton steps on the convex dual. A rate depends on source and size alone, so
the steps run over counts of documents by source and size, not over documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.session import cut_lineage

MOST_COPIES = 3
#: A source's words may miss its target by this share before documents are added or taken back one by one.
NEAR = 0.002
#: Documents that are put in order together when copies are handed out.
BUCKET_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def _exact(amount: Column) -> Column:
    """A number whose sum does not depend on the order of the rows."""
    return amount.cast("decimal(38,9)")


def source_targets(sizes: DataFrame, weight: str, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` holds one row per source (source, source_size); what a source
    cannot take goes to the others by weight. Adds ``number`` (place of the
    source by code point, NULL last, from 0) and ``target``. ``weight``, an SQL expression, may
    use ``number``. There is one row per source, few enough to order in one task.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    own, limit = F.expr(weight).cast("double"), most * F.col("source_size").cast("double")
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    full = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = numbered.withColumns({"weight": own, "limit": limit}).withColumn("level", (total - full) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.least("limit", F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return levels.select("source", "source_size", "number", target.alias("target"))


def _balance(counts: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Lambda of each source: Newton steps, kept between bounds that close in, until every target is met."""
    goal = F.col("target") / F.col("source_size")
    edge = F.log(goal) * F.col("mean_size") / F.col("least_size")
    state = sources.where((F.col("target") > 0) & (goal < most * (1 - 1e-9))).select(
        "number",
        "target",
        "mean_size",
        F.lit(0.0).alias("tilt"),
        F.least(edge, F.lit(0.0)).alias("low"),
        F.greatest(edge, F.lit(0.0)).alias("high"),
        F.lit(False).alias("met"),
    )
    state, step = cut_lineage(state), 0
    while not state.where("not met").isEmpty():
        scaled = F.col("size") / F.col("mean_size")
        rate = F.least(F.exp(F.col("tilt") * scaled), F.lit(float(most)))
        words = F.col("n") * F.col("size") * rate
        sums = (
            counts.join(state, "number")
            .groupBy("number")
            .agg(
                F.sum(_exact(words)).cast("double").alias("words"),
                F.sum(_exact(F.when(rate < most, words * scaled).otherwise(0))).cast("double").alias("slope"),
            )
        )
        newton = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope")
        middle = (F.col("low") + F.col("high")) / 2
        inside = (newton > F.col("low")) & (newton < F.col("high")) & F.lit(step % 4 != 3)
        met = (F.abs(F.col("words") / F.col("target") - 1) < 1e-6) | (F.col("high") - F.col("low") < 1e-12)
        state = cut_lineage(
            state.join(sums, "number")
            .withColumn("met", F.col("met") | met)
            .withColumn("low", F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("tilt", F.when(F.col("met"), F.col("tilt")).when(inside, newton).otherwise(middle))
            .drop("words", "slope")
        )
        step += 1
    return state.select("number", "tilt")


def _whole_copies(counts: DataFrame, sources: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """Copies of the documents of each source and size together, in whole numbers.

    Fractions are carried from size to size. What a source then still misses
    is made up by single documents, each the one that comes closest.
    """
    scaled = F.col("size") / F.col("mean_size")
    rate = F.when(F.col("target") <= 0, 0.0).otherwise(F.least(F.coalesce(F.exp(F.col("tilt") * scaled), F.lit(1e9)), F.lit(most)))
    by_size = Window.partitionBy("number").orderBy("size")
    before = F.coalesce(F.sum("due").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    due = F.sum("due").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    plan = cut_lineage(
        counts.join(sources, "number")
        .join(tilts, "number", "left")
        .withColumn("due", _exact(F.col("n") * rate))
        .withColumn("copies", (F.floor(due + F.lit(0.5)) - F.floor(before + F.lit(0.5))).cast("bigint"))
        .select("number", "size", "n", "target", F.greatest(F.lit(0), F.least("copies", F.col("n") * most)).alias("copies"))
    )
    while True:
        missing = plan.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
        missing = missing.join(sources.select("number", "target"), "number").where(F.abs("missing") > NEAR * F.col("target"))
        can = F.when(F.col("missing") > 0, F.col("copies") < F.col("n") * most).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("missing") - F.col("size"))
        best = (
            plan.join(missing.select("number", "missing"), "number")
            .where(can & (left < F.abs("missing")))
            .groupBy("number")
            .agg(F.min(F.struct(left.alias("left"), F.col("size"), F.signum("missing").cast("bigint").alias("step"))).alias("b"))
            .select("number", "b.size", "b.step")
        )
        best = cut_lineage(best)
        if best.isEmpty():
            return plan
        plan = cut_lineage(
            plan.join(best, ["number", "size"], "left")
            .withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0)))
            .drop("step")
        )


def mix_sources(docs: DataFrame, weight: str, most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` holds doc_id, source and size (words; NULL counts as 0); all
    sources together keep their total size, shared by ``weight`` (see
    ``source_targets``). Returns one row per row of ``docs``: doc_id, size,
    source_size, target, copies (0 to ``most``) and taken (copies * size).
    A NULL source is a source of its own; documents of size 0 are not taken.
    Among documents of one source and size a hash of the id decides, so the
    same rows always give the same mix.
    """
    docs = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")))
    by_size = docs.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = by_size.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum(F.when(F.col("size") > 0, F.col("n")))).alias("mean_size"),
        F.sum("n").alias("rows"),
    )
    totals = cut_lineage(totals)
    targets = source_targets(totals.select("source", "source_size"), weight, most).drop("source_size")
    sources = cut_lineage(totals.join(targets, totals["source"].eqNullSafe(targets["source"])).drop(targets["source"]))
    same_source = by_size["source"].eqNullSafe(sources["source"])
    counts = by_size.where("size > 0").join(sources.select("source", "number"), same_source).select("number", "size", "n")
    counts = cut_lineage(counts)
    numbers = sources.drop("source", "rows")
    plan = _whole_copies(counts, numbers, _balance(counts, numbers, most), most)

    # Documents of one source and size are ordered in buckets, so that no task has to order all of them.
    buckets = 1 + (sources.agg(F.sum("rows")).first()[0] or 0) // BUCKET_ROWS
    chance = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    named = docs.join(sources.select("source", "source_size", "number", "target"), docs["source"].eqNullSafe(sources["source"]))
    named = named.drop("source").withColumns({"chance": chance, "bucket": F.pmod(chance, F.lit(buckets))})
    group = ["number", "size", "bucket"]
    earlier = Window.partitionBy("number", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = named.groupBy(*group).agg(F.count("*").alias("k"))
    filled = filled.withColumn("ahead", F.coalesce(F.sum("k").over(earlier), F.lit(0))).drop("k")
    offers = filled.join(plan.select("number", "size", "n", F.col("copies").alias("planned")), ["number", "size"], "left")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy(*group).orderBy("chance", "doc_id"))
    all_get, some_get = F.floor(F.col("planned") / F.col("n")), F.col("planned") % F.col("n")
    copies = F.coalesce(all_get + (F.col("place") <= some_get).cast("bigint"), F.lit(0))
    return (
        named.join(offers, group)
        .withColumn("place", place)
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def word_count(text: str = "text") -> Column:
    """Words of a text, split at white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


#: Sources in order of their names weigh 1, 2, 3, 1, 2, 3 and so on.
ROTATING_WEIGHT = "number % 3 + 1"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents: how many words of each document the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", word_count().alias("size")), ROTATING_WEIGHT)
