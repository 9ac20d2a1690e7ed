"""Idempotent micro-batch sinks for ``foreachBatch``.

Every sink writes the output of micro-batch ``N`` under ``batch_id=N``,
replacing whatever a stopped attempt of the same batch left there. After a
restart Structured Streaming replays the last uncommitted batch with the
same id and the same rows, so the replay rewrites the same partition and
nothing is applied twice.

``SeenOnceLog`` keeps each key once: a batch's rows are compared with the
keys of earlier batches on (period, key), where the period (a month start)
is fixed per key, so only the log partitions of the periods a batch touches
are read. ``PeriodResult`` recomputes an aggregate for the periods a batch
touched and overwrites just those partitions of the result table. Months keep
the partition count small (one per month, not per day) while late rows still
touch only the few months they belong to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

BATCH = "batch_id"
PERIOD = "_period"


def _read_or_none(spark: SparkSession, schema: StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def month_of(c: str) -> Column:
    """The partition period of a timestamp or date column: the first day of its month."""
    return F.trunc(F.to_date(F.col(c)), "month")


class SeenOnceLog:
    """Append-only table that holds each key once, partitioned by micro-batch and period."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, period: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        # A key whose period is unknown is filed under the first calendar day.
        self.period = F.coalesce(period, F.lit("0001-01-01").cast("date"))
        self.stored = StructType([*schema.fields, StructField(BATCH, LongType()), StructField(PERIOD, DateType())])

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.stored, self.root)

    def add(self, rows: DataFrame, batch_id: int) -> list[dt.date]:
        """Store the rows of keys not stored by an earlier batch; returns the periods touched.

        The list of periods is bounded by the calendar, not by the data volume.
        """
        kept = rows.select(*self.schema.fieldNames()).persist()
        periods = self.add_kept(kept, batch_id)
        kept.unpersist()
        return periods

    def add_kept(self, rows: DataFrame, batch_id: int) -> list[dt.date]:
        """Like ``add``, for rows that the caller has persisted: they are read once for their periods and once to store them."""
        dated = rows.select(*self.schema.fieldNames()).withColumn(PERIOD, self.period)
        periods = [r[PERIOD] for r in dated.select(PERIOD).distinct().collect()]
        fresh, log = dated.dropDuplicates([self.key]), self._log()
        if log is not None and periods:
            earlier = log.where((F.col(BATCH) < batch_id) & F.col(PERIOD).isin(periods)).select(PERIOD, self.key)
            fresh = fresh.join(earlier, [PERIOD, self.key], "left_anti")
        fresh.hint("rebalance", PERIOD).write.mode("overwrite").partitionBy(PERIOD).parquet(f"{self.root}/{BATCH}={batch_id}")
        return periods

    def read(self, periods: list[dt.date] | None = None) -> DataFrame:
        """Stored rows (with the period column), optionally only of ``periods``."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.stored).drop(BATCH)
        if periods is not None:
            log = log.where(F.col(PERIOD).isin(periods))
        return log.drop(BATCH)


class PeriodResult:
    """Result table partitioned by period; a batch overwrites only the periods it touched."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = StructType([*schema.fields, StructField(PERIOD, DateType())])

    def update(self, rows: DataFrame) -> None:
        """Replace the period partitions present in ``rows`` (which carries the period column)."""
        (
            rows.select(*self.stored.fieldNames())
            .hint("rebalance", PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PERIOD)
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        table = _read_or_none(self.spark, self.stored, self.root)
        if table is None:
            table = self.spark.createDataFrame([], self.stored)
        return table.drop(PERIOD)


class BatchParts:
    """Append-only table of per-batch outputs, e.g. a quarantine table."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")

    def read(self) -> DataFrame:
        table = _read_or_none(self.spark, StructType([*self.schema.fields, StructField(BATCH, LongType())]), self.root)
        if table is None:
            return self.spark.createDataFrame([], self.schema)
        return table.drop(BATCH)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records the source offsets of each committed batch, so a
    later run continues after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
