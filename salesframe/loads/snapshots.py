"""Type-2 snapshots: versioned history of a source's state, run after run.

Every version row carries ``valid_from`` and ``valid_to``; the interval is
half-open and ``valid_to`` is NULL on the open version. Two change rules:

* by timestamp: a row whose update instant is strictly newer than the open
  version's closes it at that instant and opens a new version from it;
* by content: a row whose tracked columns differ from the open version's (NULL
  equal to NULL) closes it at the run instant and opens a new version from it.

A key that is new opens a version; a key missing from a run stays open. A run
stores only the versions it opens, as these also tell when the ones before them
ended; a run without changes stores nothing. Every few runs the versions
collected so far are settled: closed ones are put away for good, and the open
ones become the base that the next runs are compared with.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from salesframe.loads.store import SEQ, Commit, CommittedFolder, rows_of_keys, wall_time
from salesframe.operators.versions import latest_version

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


class SnapshotTable:
    """A stored type-2 history that takes one source state per run.

    With ``updated_at`` the timestamp rule applies, otherwise the content rule.
    The update instant must be one that never falls behind, such as the instant
    of extraction: rows older than the latest one of earlier runs are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        cols: Sequence[str],
        schema: StructType,
        updated_at: str | None = None,
        settle_every: int = 16,
    ):
        self.folder = CommittedFolder(spark, root)
        self.key = key
        self.cols = list(cols)
        self.updated_at = updated_at
        self.settle_every = settle_every
        self.value_cols = list(dict.fromkeys([*cols, *([updated_at] if updated_at else [])]))
        fields = {f.name: f for f in schema.fields}
        self.opened = StructType([fields[key], *[fields[c] for c in self.value_cols], StructField(VALID_FROM, TimestampNTZType())])
        self.schema = StructType([*self.opened.fields, StructField(VALID_TO, TimestampNTZType())])

    def run(self, state: DataFrame, run_at: dt.datetime | None = None) -> int:
        """Apply one run's state; returns the number of versions opened.

        By timestamp, ``state`` may hold several rows per key, of which the
        newest counts, and any rows of earlier runs; by content it holds one
        row per key, and ``run_at`` is needed.
        """
        last = self.folder.last_commit()
        seq = 1 if last is None else last.seq + 1
        rows, start = self.unseen(state), wall_time(run_at)
        if self.updated_at is not None:
            rows, start = latest_version(rows, self.key, self.updated_at), F.col(self.updated_at)
        if last is not None:
            rows = self._changed(rows, last)
        n, latest = self.folder.write_counted(rows.withColumn(VALID_FROM, start), "opened", seq, self.updated_at)
        if n:
            self.folder.commit(seq, n, latest or (last and last.high_water), base_seq=None if last is None else last.base_seq)
            if seq - (self.folder.last_commit().base_seq or 0) >= self.settle_every:
                self._settle()
        return n

    def unseen(self, state: DataFrame) -> DataFrame:
        """Rows of a state that earlier runs cannot have seen, by their update instant; all without one."""
        rows, last = state.select(self.key, *self.value_cols), self.folder.last_commit()
        if self.updated_at is None or last is None or last.high_water is None:
            return rows
        return rows.where(F.col(self.updated_at).isNull() | (F.col(self.updated_at) >= wall_time(last.high_water)))

    def _changed(self, rows: DataFrame, last: Commit) -> DataFrame:
        """Rows whose key has no open version, or one that they replace."""
        stored = self._unsettled(last)
        if self.updated_at is not None:
            rows, n, _ = self.folder.stage(rows)
            stored = rows_of_keys(stored, rows, self.key, n)
        open_now = stored.groupBy(F.col(self.key).alias("_key")).agg(F.max_by(F.struct(*self.value_cols), SEQ).alias("_open"))
        joined = rows.join(open_now, F.col(self.key) == F.col("_key"), "left")
        if self.updated_at is not None:
            replaces = F.col(self.updated_at) > F.col(f"_open.{self.updated_at}")
        else:
            replaces = ~F.struct(*self.cols).eqNullSafe(F.struct(*[F.col(f"_open.{c}").alias(c) for c in self.cols]))
        return joined.where(F.col("_key").isNull() | replaces).select(self.key, *self.value_cols)

    def _unsettled(self, last: Commit) -> DataFrame:
        """Versions that were open at the last settlement, and those opened since."""
        since = 1 if last.base_seq is None else last.base_seq + 1
        opened = self.folder.read_parts("opened", self.opened, last.seq, since=since, keep_seq=True)
        if last.base_seq is None:
            return opened
        return self.folder.read_parts("open", self.opened, last.seq, only=last.base_seq, keep_seq=True).unionByName(opened)

    def _versions(self, last: Commit) -> DataFrame:
        """Unsettled versions with their ends: each lasts until the next one of its key begins."""
        runs = Window.partitionBy(self.key).orderBy(SEQ)
        ends = self._unsettled(last).withColumn(VALID_TO, F.lead(VALID_FROM).over(runs))
        return ends.withColumn("_open", F.lead(SEQ).over(runs).isNull()).drop(SEQ)

    def _settle(self) -> None:
        """Put closed versions away and make the open ones the new base, as a committed step of its own."""
        last = self.folder.last_commit()
        seq = last.seq + 1
        versions = self._versions(last)
        self.folder.write_part(versions.where("not _open").drop("_open"), "closed", seq)
        self.folder.write_part(versions.where("_open").drop("_open", VALID_TO), "open", seq)
        self.folder.commit(seq, None, last.high_water, base_seq=seq)

    def read(self) -> DataFrame:
        """Every version, closed or open, of all committed runs."""
        self.folder.refresh()
        last = self.folder.last_commit()
        if last is None:
            return self.folder.read_parts("closed", self.schema, None)
        versions = self._versions(last).drop("_open")
        if last.base_seq is None:
            return versions
        return versions.unionByName(self.folder.read_parts("closed", self.schema, last.base_seq))
