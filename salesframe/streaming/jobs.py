"""Streaming jobs over the raw extracts.

Each job reads a raw table as a stream with its declared schema, handles
every micro-batch with idempotent sinks (see ``sinks``), and keeps its
checkpoint and tables in one folder. Running a job again on the same folder
continues after the last committed micro-batch: nothing is counted twice
and nothing is lost. The ``*_job`` functions take the stream and the folder;
the registered queries run them over a whole raw table in a fresh folder
and return the resulting table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesframe.functions.text import strip_space
from salesframe.functions.time import seconds_between, start_of_hour
from salesframe.session import new_run_dir
from salesframe.sources.schemas import raw_schema
from salesframe.streaming.sinks import PERIOD, BatchParts, PeriodResult, SeenOnceLog, month_of, run_to_end
from salesframe.streaming.sources import stream_table

HISTORY_COLUMNS = ["id", "opportunityid", "createddate", "stagename", "amount", "systemmodstamp"]


def _subset(table: str, cols: list[str]) -> StructType:
    fields = {f.name: f for f in raw_schema(table).fields}
    return StructType([fields[c] for c in cols])


# --- counts of stage changes per day of change -----------------------------

STAGE_CHANGES_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("stagename", StringType()),
        StructField("n_changes", LongType()),
        StructField("n_opportunities", LongType()),
    ]
)


def stage_changes_per_day_job(stream: DataFrame, folder: str) -> DataFrame:
    """Count each change once in the day it happened, per stage; late rows update their day."""
    spark = stream.sparkSession
    log = SeenOnceLog(
        spark, f"{folder}/changes", _subset("opportunity_history", ["id", "opportunityid", "createddate", "stagename"]),
        "id", month_of("createddate"),
    )
    result = PeriodResult(spark, f"{folder}/result", STAGE_CHANGES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        periods = log.add(batch, batch_id)
        if periods:
            counts = (
                log.read(periods)
                .withColumn("day", F.to_date("createddate"))
                .groupBy(PERIOD, "day", "stagename")
                .agg(F.count(F.lit(1)).alias("n_changes"), F.count_distinct("opportunityid").alias("n_opportunities"))
            )
            result.update(counts)

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return result.read()


def stream_stage_changes_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage changes per day of change and stage, counted from the change stream."""
    stream = stream_table(spark, base_dir, "opportunity_history")
    return stage_changes_per_day_job(stream, new_run_dir(spark, "stream_stage_changes_per_day"))


# --- hourly case status changes --------------------------------------------

CASE_STATUS_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("n_changes", LongType()),
        StructField("n_cases", LongType()),
    ]
)


def case_status_hourly_job(stream: DataFrame, folder: str) -> DataFrame:
    """Count each case change once in the hour it happened, per trimmed status."""
    spark = stream.sparkSession
    log = SeenOnceLog(
        spark, f"{folder}/changes", _subset("case_history", ["id", "caseid", "status", "lastmodifieddate"]),
        "id", month_of("lastmodifieddate"),
    )
    result = PeriodResult(spark, f"{folder}/result", CASE_STATUS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        periods = log.add(batch, batch_id)
        if periods:
            counts = (
                log.read(periods)
                .withColumn("hour_start", start_of_hour("lastmodifieddate"))
                .withColumn("status", strip_space("status"))
                .groupBy(PERIOD, "hour_start", "status")
                .agg(F.count(F.lit(1)).alias("n_changes"), F.count_distinct("caseid").alias("n_cases"))
            )
            result.update(counts)

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return result.read()


def stream_case_status_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case status changes per hour and status, counted from the case change stream."""
    stream = stream_table(spark, base_dir, "case_history")
    return case_status_hourly_job(stream, new_run_dir(spark, "stream_case_status_hourly"))


# --- late-loaded changes per load day --------------------------------------

LATE_CHANGES_SCHEMA = StructType(
    [
        StructField("load_day", DateType()),
        StructField("n_loaded", LongType()),
        StructField("n_late", LongType()),
        StructField("max_lag_hours", DoubleType()),
    ]
)

LATE_AFTER_SECONDS = 24 * 3600


def late_change_report_job(stream: DataFrame, folder: str) -> DataFrame:
    """Per load day: changes loaded, those loaded over a day after they happened, and the worst lag."""
    spark = stream.sparkSession
    log = SeenOnceLog(
        spark, f"{folder}/changes", _subset("opportunity_history", ["id", "createddate", "systemmodstamp"]),
        "id", month_of("systemmodstamp"),
    )
    result = PeriodResult(spark, f"{folder}/result", LATE_CHANGES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        periods = log.add(batch, batch_id)
        if periods:
            lag = seconds_between("createddate", "systemmodstamp")
            counts = (
                log.read(periods)
                .withColumn("_lag", lag)
                .withColumn("load_day", F.to_date("systemmodstamp"))
                .groupBy(PERIOD, "load_day")
                .agg(
                    F.count(F.lit(1)).alias("n_loaded"),
                    F.count(F.when(F.col("_lag") > LATE_AFTER_SECONDS, True)).alias("n_late"),
                    (F.max("_lag") / 3600.0).alias("max_lag_hours"),
                )
            )
            result.update(counts)

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return result.read()


def stream_late_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-loaded opportunity changes per load day, from the change stream."""
    stream = stream_table(spark, base_dir, "opportunity_history")
    return late_change_report_job(stream, new_run_dir(spark, "stream_late_change_report"))


# --- validated ingest of changes -------------------------------------------

QUARANTINE_SCHEMA = StructType([*raw_schema("opportunity_history").fields, StructField("reason", StringType())])

REQUIRED = ["opportunityid", "createddate", "stagename"]


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The complete changes, and those that lack a required value with their ``reason``."""
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in REQUIRED])
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in REQUIRED])
    return changes.where(complete), changes.where(~complete).withColumn("reason", reason)


def history_ingest_job(stream: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write good changes once per id and bad ones, with their reason, to a quarantine table.

    Returns (good rows, quarantined rows).
    """
    spark = stream.sparkSession
    good = SeenOnceLog(spark, f"{folder}/good", raw_schema("opportunity_history"), "id", month_of("createddate"))
    bad = BatchParts(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept until both tables are written, so that the source is read once.
        batch.persist()
        complete, incomplete = split_changes(batch)
        good.add_kept(complete, batch_id)
        bad.write(incomplete, batch_id)
        batch.unpersist()

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return good.read().drop(PERIOD), bad.read()


def stream_history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated opportunity changes, one row per change id, ingested from the change stream."""
    stream = stream_table(spark, base_dir, "opportunity_history")
    good, _ = history_ingest_job(stream, new_run_dir(spark, "stream_history_ingest"))
    return good.select(*HISTORY_COLUMNS)


# --- current state of opportunities ----------------------------------------

CURRENT_STATE_COLUMNS = ["id", "accountid", "stagename", "amount", "isclosed", "iswon", "closedate", "systemmodstamp"]


def latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest version (NULL versions lose).

    A grouped ``max_by``: partial aggregation cuts each key to one row per
    task before the shuffle, so a hot key costs no more than any other.
    """
    cols = [c for c in df.columns if c != key]
    order = F.struct(F.col(version).isNotNull(), F.col(version))
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def opportunity_current_state_job(stream: DataFrame, folder: str) -> DataFrame:
    """Upsert each micro-batch's latest row per id; returns the current table.

    Each micro-batch appends its latest row per id as one part; the table
    reads as the latest row per id over all parts, so an older row that
    arrives late never replaces a newer one, whatever the batch order.
    """
    spark = stream.sparkSession
    schema = _subset("opportunities", CURRENT_STATE_COLUMNS)
    parts = BatchParts(spark, f"{folder}/upserts", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CURRENT_STATE_COLUMNS).where(F.col("id").isNotNull())
        parts.write(latest_rows(rows, "id", "systemmodstamp"), batch_id)

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return latest_rows(parts.read(), "id", "systemmodstamp")


def stream_opportunity_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of each opportunity, maintained from the extract stream."""
    stream = stream_table(spark, base_dir, "opportunities")
    return opportunity_current_state_job(stream, new_run_dir(spark, "stream_opportunity_current_state"))


# Reference SQL of the final tables after the whole extract has been read.
STREAM_STAGE_CHANGES_PER_DAY_SQL = """
WITH c AS (SELECT DISTINCT id, opportunityid, createddate, stagename FROM opportunity_history)
SELECT CAST(createddate AS DATE) AS day, stagename, COUNT(*) AS n_changes,
       COUNT(DISTINCT opportunityid) AS n_opportunities
FROM c GROUP BY 1, 2
"""

STREAM_CASE_STATUS_HOURLY_SQL = r"""
WITH c AS (SELECT DISTINCT id, caseid, status, lastmodifieddate FROM case_history)
SELECT date_trunc('hour', lastmodifieddate) AS hour_start,
       regexp_replace(status, '^\s+|\s+$', '', 'g') AS status,
       COUNT(*) AS n_changes, COUNT(DISTINCT caseid) AS n_cases
FROM c GROUP BY 1, 2
"""

STREAM_LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT id, createddate, systemmodstamp FROM opportunity_history),
l AS (SELECT *, (epoch_us(systemmodstamp) - epoch_us(createddate)) / 1e6 AS lag FROM c)
SELECT CAST(systemmodstamp AS DATE) AS load_day, COUNT(*) AS n_loaded,
       COUNT(*) FILTER (WHERE lag > 86400) AS n_late, MAX(lag) / 3600.0 AS max_lag_hours
FROM l GROUP BY 1
"""

STREAM_HISTORY_INGEST_SQL = """
SELECT DISTINCT id, opportunityid, createddate, stagename, amount, systemmodstamp
FROM opportunity_history
WHERE opportunityid IS NOT NULL AND createddate IS NOT NULL AND stagename IS NOT NULL
"""

STREAM_OPPORTUNITY_CURRENT_STATE_SQL = """
SELECT id, accountid, stagename, amount, isclosed, iswon, closedate, systemmodstamp
FROM opportunities WHERE id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY systemmodstamp DESC NULLS LAST) = 1
"""
