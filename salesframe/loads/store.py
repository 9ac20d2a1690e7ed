"""Folders of committed load steps.

A load target lives in one folder. Every step writes its data under a new
sequence number and then appends one row to the commit log ``_commits``; a
reader only sees data of committed sequence numbers. A step that stopped
half-way left files under an uncommitted number, which the next step
overwrites, so a stop never leaves half a batch visible and a restart
resumes from the last commit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType
from pyspark.errors import AnalysisException

SEQ = "seq"

COMMIT_SCHEMA = StructType(
    [
        StructField(SEQ, LongType(), False),
        StructField("n_rows", LongType(), True),
        StructField("high_water", TimestampNTZType(), True),
        StructField("base_seq", LongType(), True),
    ]
)


def wall_time(value) -> Column:
    """A zone-less timestamp literal, built from text so no session time zone applies."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Commit:
    seq: int
    n_rows: int | None
    high_water: object
    base_seq: int | None = None


class CommittedFolder:
    """A load target: data parts by sequence number plus a commit log.

    One writer per folder: the newest commit is read from the log once and
    then tracked as this object commits; readers refresh it first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: Commit | None = None
        self._loaded = False

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def last_commit(self) -> Commit | None:
        """The newest commit, or None before the first one."""
        if not self._loaded:
            self._last = self._read_last_commit()
            self._loaded = True
        return self._last

    def refresh(self) -> None:
        """Forget the tracked commit, so the next look reads the log again."""
        self._loaded = False

    def _read_last_commit(self) -> Commit | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("_commits"))
        except AnalysisException:
            return None
        row: Row | None = log.orderBy(F.col(SEQ).desc()).limit(1).first()
        if row is None:
            return None
        return Commit(row[SEQ], row["n_rows"], row["high_water"], row["base_seq"])

    def commit(self, seq: int, n_rows: int | None = None, high_water=None, base_seq: int | None = None) -> None:
        """Record ``seq`` as complete; done last, after its data is written."""
        values = (F.lit(n_rows), wall_time(high_water), F.lit(base_seq))
        row = self.spark.range(1).select(
            *[v.cast(f.dataType).alias(f.name) for v, f in zip(values, COMMIT_SCHEMA.fields[1:])]
        )
        row.write.mode("overwrite").parquet(self.path(f"_commits/{SEQ}={seq}"))
        self._last, self._loaded = Commit(seq, n_rows, high_water, base_seq), True

    def write_part(self, df: DataFrame, part: str, seq: int) -> None:
        """Write ``df`` as the data of sequence number ``seq`` in ``part``, replacing a stopped attempt."""
        df.write.mode("overwrite").parquet(self.path(f"{part}/{SEQ}={seq}"))

    def write_counted(self, df: DataFrame, part: str, seq: int, latest: str | None = None) -> tuple[int, dt.datetime | None]:
        """Write as ``write_part`` does; returns the number of rows and the greatest ``latest``, counted on the way."""
        seen = Observation()
        greatest = F.max(latest).cast("string") if latest else F.lit(None).cast("string")
        self.write_part(df.observe(seen, F.count(F.lit(1)).alias("n"), greatest.alias("latest")), part, seq)
        found = seen.get
        return found.get("n") or 0, dt.datetime.fromisoformat(found["latest"]) if found.get("latest") else None

    def stage(self, df: DataFrame, latest: str | None = None) -> tuple[DataFrame, int, dt.datetime | None]:
        """Store a batch, in place of the one before, so that it is computed once and its size is known."""
        n, greatest = self.write_counted(df, "incoming", 0, latest)
        return self.spark.read.schema(df.schema).parquet(self.path(f"incoming/{SEQ}=0")), n, greatest

    def read_parts(
        self, part: str, schema: StructType, upto: int | None, only: int | None = None, since: int | None = None,
        keep_seq: bool = False,
    ) -> DataFrame:
        """Committed data of ``part``: sequence numbers ``since``..``upto`` (or just ``only``).

        Other parts are never read. From ``since`` on, every number must have
        data; those folders are then the only ones that are listed.
        """
        full = StructType([*schema.fields, StructField(SEQ, LongType())])
        if upto is not None and since is not None and since <= upto:
            paths = [self.path(f"{part}/{SEQ}={seq}") for seq in range(since, upto + 1)]
            df = self.spark.read.schema(full).option("basePath", self.path(part)).parquet(*paths)
            return df if keep_seq else df.drop(SEQ)
        if upto is None or since is not None:
            empty = self.spark.createDataFrame([], full)
            return empty if keep_seq else empty.drop(SEQ)
        try:
            df = self.spark.read.schema(full).parquet(self.path(part))
        except AnalysisException:
            empty = self.spark.createDataFrame([], full)
            return empty if keep_seq else empty.drop(SEQ)
        df = df.where(F.col(SEQ) <= upto if only is None else F.col(SEQ) == only)
        return df if keep_seq else df.drop(SEQ)


#: Batches of up to so many keys are sent to every task.
SMALL_BATCH = 100_000


def rows_of_keys(stored: DataFrame, batch: DataFrame, key: str, n: int) -> DataFrame:
    """Stored rows whose key occurs in a batch of ``n`` rows.

    A small batch goes to where the stored rows are, so that they need not be
    shuffled; they are then few enough to be sent on.
    """
    keys = batch.select(F.col(key).alias("_batch_key"))
    found = stored.join(F.broadcast(keys) if n <= SMALL_BATCH else keys, F.col(key) == F.col("_batch_key"), "left_semi")
    return F.broadcast(found) if n <= SMALL_BATCH else found
