"""From raw documents to a training corpus of token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes each result and reads it
again, so that a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import decontaminate, mixing, near_duplicates, quality, token_output
from salesframe.session import new_run_dir


def name_rows(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``doc``, beside a ``key`` that no other row has.

    Ids may be NULL or repeated, so the place of the row in its file is part
    of the key, which orders by doc_id first. Rows that don't come from files
    are written to some.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        folder = new_run_dir(docs.sparkSession, "rows")
        docs.write.parquet(folder)
        docs = docs.sparkSession.read.parquet(folder)
        place = docs.metadataColumn("_metadata")
    row = F.xxhash64(place["file_path"], place["row_index"]).alias("row")
    return docs.select(F.struct("doc_id", row).alias("key"), F.struct(*docs.columns).alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.where(~quality.held_out()))
    score = max(docs.columns, key=len) + "_score"  # longer than the name of any column
    return quality.score_quality(docs, model, name=score).where(F.col(score) >= quality.LEAST_SCORE).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id; of rows with one id, any one."""
    rows = name_rows(docs)
    groups = near_duplicates.near_duplicates(rows.select("key", "doc.text"), doc_id="key")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return rows.join(others, "key", "left_anti").select("doc.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts and count their characters anew."""
    phrases = decontaminate.benchmark_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = decontaminate.remove_benchmark_text(docs, phrases)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share of all words."""
    rows = name_rows(docs)
    sizes = rows.select(F.col("key").alias("doc_id"), "doc.source", mixing.word_count("doc.text").alias("size"))
    copies = mixing.mix_sources(sizes, mixing.ROTATING_WEIGHT).where("copies > 0")
    repeated = rows.join(copies.select(F.col("doc_id").alias("key"), "copies"), "key")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of token ids in order of doc_id, as ``token_output.read_token_ids`` reads them."""
    return token_output.token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", cut_benchmarks),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages; the result is what the last one wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
