"""Incremental loads: append-only by load instant, and upsert of the latest rows.

Both keep their target in a ``CommittedFolder``, so applying a batch twice
changes nothing and a restart resumes from the last committed step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from salesframe.loads.store import SEQ, Commit, CommittedFolder, rows_of_keys, wall_time
from salesframe.operators.versions import latest_version


class AppendTarget:
    """Append-only target that adds only rows loaded after its highest load instant.

    The high-water mark is kept in the commit log, so the cursor is read from
    one small row instead of scanning the target. Each batch is written as its
    own part; the target is never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, loaded_col: str = "systemmodstamp"):
        self.folder = CommittedFolder(spark, root)
        self.schema = schema
        self.loaded_col = loaded_col

    def apply(self, batch: DataFrame) -> int:
        """Add the batch rows loaded after the target's highest load instant; returns rows added.

        An empty target takes every batch row. Rows are counted while they are
        written; a batch that adds nothing (such as a replay) is not committed.
        """
        last = self.folder.last_commit()
        seq = 1 if last is None else last.seq + 1
        cursor = None if last is None else last.high_water
        rows = batch.select(*self.schema.fieldNames())
        if cursor is not None:
            rows = rows.where(F.col(self.loaded_col) > wall_time(cursor))
        n, latest = self.folder.write_counted(rows, "data", seq, self.loaded_col)
        if n:
            self.folder.commit(seq, n, latest or cursor)
        return n

    def read(self) -> DataFrame:
        self.folder.refresh()
        last = self.folder.last_commit()
        return self.folder.read_parts("data", self.schema, None if last is None else last.seq)


class UpsertTarget:
    """Current-state target: one row per key, the row with the greatest version column.

    A batch's latest row per key replaces the target row of that key when it
    is newer, and is added when the key is new; keys absent from the batch
    keep their row, and a row equal in key and version to the stored one is
    the same record, so a replayed batch changes nothing.

    The state is a base part plus delta parts. A batch whose rows are all newer
    than everything stored becomes a delta as it is. Any other is compared with
    the key and version columns of the state, and only its changed rows become
    a delta. Reading resolves the newest row per key across the base and its
    deltas. Every ``compact_every`` deltas the resolved state is written as a
    new base, so reads stay bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str = "id",
        version: str = "systemmodstamp",
        compact_every: int = 16,
    ):
        self.folder = CommittedFolder(spark, root)
        self.schema = schema
        self.key = key
        self.version = version
        self.compact_every = compact_every

    def _parts(self, last: Commit) -> DataFrame:
        return self.folder.read_parts("state", self.schema, last.seq, since=last.base_seq, keep_seq=True)

    def apply(self, batch: DataFrame) -> int:
        """Merge one batch; returns the number of keys added or replaced.

        Only the batch's keys and versions are read to see whether it changes
        anything; whole rows are read when they are stored. Stored rows of other
        keys are left where they are, so a small batch shuffles nothing of the
        state. A batch with no change commits nothing.
        """
        last = self.folder.last_commit()
        seq = 1 if last is None else last.seq + 1
        rows = batch.select(*self.schema.fieldNames()).where(F.col(self.key).isNotNull())
        n, oldest, latest = self._extent(rows)
        if n and last is not None and not (oldest and last.high_water and oldest > last.high_water):
            rows = self._changed(rows, n, last, oldest)
            n = rows.select(self.key).count()
        if n == 0:
            return 0
        n, _ = self.folder.write_counted(latest_version(rows, self.key, self.version), "state", seq)
        if last is not None:
            # Unknown stays unknown: earlier steps may have stored newer rows.
            latest = last.high_water and max(last.high_water, latest or last.high_water)
        base = seq if last is None else last.base_seq
        self.folder.commit(seq, n, latest, base_seq=base)
        if seq - base >= self.compact_every:
            self._compact()
        return n

    def _extent(self, rows: DataFrame) -> tuple[int, dt.datetime | None, dt.datetime | None]:
        """Number of rows, and their least and greatest version.

        Both are None unless versions are zone-less instants, which the commit
        log can hold; the least one also when a row has no version.
        """
        n, version = F.count(F.lit(1)), F.col(self.version)
        if not isinstance(self.schema[self.version].dataType, TimestampNTZType):
            return rows.count(), None, None
        least = F.when(F.count(version) == n, F.min(version))
        found = rows.agg(n, least.cast("string"), F.max(version).cast("string")).first()
        return found[0], *[x and dt.datetime.fromisoformat(x) for x in found[1:]]

    def _changed(self, incoming: DataFrame, n: int, last: Commit, oldest: dt.datetime | None = None) -> DataFrame:
        """Rows of a batch of which no stored row of the same key is as new or newer.

        Stored rows before the ``oldest`` version of the batch don't matter.
        """
        stored = self._parts(last).select(self.key, self.version)
        if oldest is not None:
            stored = stored.where(F.col(self.version) >= wall_time(oldest))
        stored = rows_of_keys(stored, incoming, self.key, n).toDF("_key", "_version")
        covered = (F.col(self.key) == F.col("_key")) & (F.col(self.version).isNull() | (F.col("_version") >= F.col(self.version)))
        return incoming.join(stored, covered, "left_anti")

    def _compact(self) -> None:
        """Write the resolved state as a new base part, as its own committed step."""
        last = self.folder.last_commit()
        seq = last.seq + 1
        self.folder.write_part(latest_with_seq(self._parts(last), self.key, self.version), "state", seq)
        self.folder.commit(seq, None, last.high_water, base_seq=seq)

    def read(self) -> DataFrame:
        self.folder.refresh()
        last = self.folder.last_commit()
        if last is None:
            return self.folder.read_parts("state", self.schema, None)
        return latest_with_seq(self._parts(last), self.key, self.version)


def latest_with_seq(parts: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest version, later parts winning ties; drops the part number."""
    cols = [c for c in parts.columns if c != SEQ]
    order = F.struct(F.col(version).isNotNull(), F.col(version), F.col(SEQ))
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    return parts.groupBy(key).agg(picked).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
