"""Incremental append, upsert merge and snapshots: replays, restarts and late rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from salesframe.loads.incremental import AppendTarget, UpsertTarget
from salesframe.loads.snapshots import SnapshotTable
from salesframe.loads.store import CommittedFolder

SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("stage", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("systemmodstamp", TimestampNTZType()),
    ]
)


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_takes_only_newer_rows_and_replays_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="append-")
    target = AppendTarget(spark, root, SCHEMA)
    b1 = spark.createDataFrame([("a", "x", None, t(1)), ("a", "x", None, t(1)), ("b", None, None, t(2))], SCHEMA)
    assert target.apply(b1) == 3
    assert target.apply(b1) == 0
    # A late row loaded at an old instant and one new row.
    b2 = spark.createDataFrame([("c", "y", None, t(1, 1)), ("d", "z", None, t(3))], SCHEMA)
    assert target.apply(b2) == 1
    # A new object on the same folder resumes from the commit log.
    again = AppendTarget(spark, root, SCHEMA)
    assert again.apply(b2) == 0
    assert [r[0] for r in rows(again.read())] == ["a", "a", "b", "d"]


def test_append_ignores_a_stopped_step(spark):
    root = tempfile.mkdtemp(prefix="append-stop-")
    target = AppendTarget(spark, root, SCHEMA)
    target.apply(spark.createDataFrame([("a", "x", None, t(1))], SCHEMA))
    # Data of step 2 was written but the step stopped before its commit.
    CommittedFolder(spark, root).write_part(spark.createDataFrame([("zz", "x", None, t(9))], SCHEMA), "data", 2)
    assert [r[0] for r in rows(target.read())] == ["a"]
    target.apply(spark.createDataFrame([("b", "x", None, t(2))], SCHEMA))
    assert [r[0] for r in rows(target.read())] == ["a", "b"]


def test_upsert_keeps_the_newest_row_per_id(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    target = UpsertTarget(spark, root, SCHEMA)
    b1 = spark.createDataFrame([("a", "s1", 1, t(1)), ("a", "s2", 2, t(2)), ("b", "s1", 5, t(1))], "id string, stage string, amount int, systemmodstamp timestamp_ntz")
    b1 = b1.selectExpr("id", "stage", "cast(amount as decimal(18,2)) amount", "systemmodstamp")
    target.apply(b1)
    target.apply(b1)
    # An older version of a arrives late; b gets a newer one; c is new.
    b2 = spark.createDataFrame([("a", "old", None, t(1, 5)), ("b", "s9", None, t(4)), ("c", "s1", None, t(4))], SCHEMA)
    UpsertTarget(spark, root, SCHEMA).apply(b2)
    got = {r["id"]: r["stage"] for r in target.read().collect()}
    assert got == {"a": "s2", "b": "s9", "c": "s1"}


def _intervals_do_not_overlap(versions):
    by_id = {}
    for r in versions:
        by_id.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_id.values():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2 and s1 < e1


def test_timestamp_snapshot_versions_and_replay(spark):
    root = tempfile.mkdtemp(prefix="snap-ts-")
    schema = SCHEMA
    table = SnapshotTable(spark, root, "id", ["stage"], schema, "systemmodstamp")
    run1 = spark.createDataFrame([("a", "x", None, t(1)), ("b", "x", None, t(1))], schema)
    run2 = spark.createDataFrame([("a", "y", None, t(5))], schema)
    table.run(run1)
    table.run(run2)
    before = rows(table.read())
    SnapshotTable(spark, root, "id", ["stage"], schema, "systemmodstamp").run(run2)
    after = table.read().collect()
    assert rows(table.read()) == before
    _intervals_do_not_overlap(after)
    a = sorted((r["stage"], r["valid_from"], r["valid_to"]) for r in after if r["id"] == "a")
    assert a == [("x", t(1), t(5)), ("y", t(5), None)]


def test_check_snapshot_compares_nulls_as_equal(spark):
    root = tempfile.mkdtemp(prefix="snap-check-")
    state_schema = "id string, stage string, amount decimal(18,2)"
    table = SnapshotTable(spark, root, "id", ["stage", "amount"], SCHEMA)
    table.run(spark.createDataFrame([("a", None, None), ("b", "x", None)], state_schema), t(1))
    table.run(spark.createDataFrame([("a", None, None), ("b", "y", None)], state_schema), t(2))
    table.run(spark.createDataFrame([("a", None, None)], state_schema), t(3))
    got = sorted((r["id"], r["stage"], r["valid_from"], r["valid_to"]) for r in table.read().collect())
    assert got == [("a", None, t(1), None), ("b", "x", t(1), t(2)), ("b", "y", t(2), None)]


def test_a_small_batch_leaves_the_stored_state_where_it_is(spark, monkeypatch):
    target = UpsertTarget(spark, tempfile.mkdtemp(prefix="upsert-plan-"), SCHEMA)
    target.apply(spark.createDataFrame([(f"k{i}", "x", None, t(1)) for i in range(50)], SCHEMA))
    batch = spark.createDataFrame([("k1", "y", None, t(2)), ("k2", "old", None, t(1)), ("new", "z", None, t(1))], SCHEMA)
    staged, n, _ = target.folder.stage(batch)
    changed = target._changed(staged, n, target.folder.last_commit())
    assert "Exchange hashpartitioning" not in changed._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in changed.collect()) == ["k1", "new"]
    # A batch that is too large to send around gives the same rows.
    monkeypatch.setattr("salesframe.loads.store.SMALL_BATCH", 0)
    assert target.apply(batch) == 2 and target.apply(batch) == 0
    assert {r["id"]: r["stage"] for r in target.read().collect() if r["id"] in ("k1", "k2", "new")} == {"k1": "y", "k2": "x", "new": "z"}


def test_only_batches_with_old_rows_are_compared_with_the_state(spark, monkeypatch):
    compared, changed = [], UpsertTarget._changed
    monkeypatch.setattr(UpsertTarget, "_changed", lambda target, *args: compared.append(args[1]) or changed(target, *args))
    root = tempfile.mkdtemp(prefix="upsert-newer-")

    def apply(*rows):
        # A new object each time: what is known of the state comes from its folder.
        target = UpsertTarget(spark, root, SCHEMA, compact_every=2)
        return target.apply(spark.createDataFrame([(key, stage, None, at) for key, stage, at in rows], SCHEMA))

    assert [apply(("a", "1", t(1)), ("b", "1", t(1))), apply(("a", "2", t(2)), ("c", "2", t(3))), apply(("b", "3", t(4)))] == [2, 2, 1]
    assert compared == []
    assert apply(("b", "3", t(4))) == 0
    # Late rows, of which one is new; then rows without a version.
    assert apply(("a", "old", t(1, 5)), ("d", "4", t(2))) == 1
    assert apply(("a", "none", None), ("e", "5", None)) == 1
    assert compared == [1, 2, 2]
    assert apply(("e", "6", t(5))) == 1 and len(compared) == 3
    found = {r["id"]: r["stage"] for r in UpsertTarget(spark, root, SCHEMA).read().collect()}
    assert found == {"a": "2", "b": "3", "c": "2", "d": "4", "e": "6"}


def test_upsert_by_a_version_number(spark):
    schema = "id string, n long"
    rows = lambda *found: spark.createDataFrame(found, schema)
    target = UpsertTarget(spark, tempfile.mkdtemp(prefix="upsert-number-"), rows(("a", 1)).schema, version="n")
    assert [target.apply(rows(*x)) for x in ([("a", 9), ("b", 9)], [("a", 10), ("b", 8)], [("a", 10)])] == [2, 1, 0]
    assert sorted(map(tuple, target.read().collect())) == [("a", 10), ("b", 9)]


def test_an_append_reads_its_batch_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    target = AppendTarget(spark, tempfile.mkdtemp(prefix="append-once-"), SCHEMA)
    batch = spark.createDataFrame([("a", "x", None, t(1)), ("b", "x", None, t(2))], SCHEMA)
    assert target.apply(batch.mapInPandas(count, SCHEMA)) == 2
    assert read.value == 2
    assert target.apply(spark.createDataFrame([], SCHEMA)) == 0


def _opened_rows(table: SnapshotTable) -> int:
    """Rows stored by all runs, settled or not."""
    return table.folder.spark.read.parquet(table.folder.path("opened")).count()


def test_a_run_without_changes_stores_no_versions(spark):
    state = "id string, stage string, amount decimal(18,2)"
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-same-"), "id", ["stage", "amount"], SCHEMA)
    rows_now = [(f"k{i}", "x", None) for i in range(20)]
    assert table.run(spark.createDataFrame(rows_now, state), t(1)) == 20
    assert table.run(spark.createDataFrame(rows_now, state), t(2)) == 0
    assert table.run(spark.createDataFrame([*rows_now[1:], ("k0", "y", None)], state), t(3)) == 1
    assert _opened_rows(table) == 21


def test_settled_versions_read_the_same(spark):
    runs = [[("a", "x", None, t(1)), ("b", "x", None, t(1))], [("a", "y", None, t(2))], [("a", "y", None, t(2)), ("c", "x", None, t(3))]]
    runs += [[("a", "z", None, t(4)), ("a", "y", None, t(3, 5)), ("b", "w", None, t(5))], [("b", "v", None, t(6))]]
    found = []
    for settle_every in (2, 100):
        table = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-settle-"), "id", ["stage"], SCHEMA, "systemmodstamp", settle_every)
        for run in runs:
            table.run(spark.createDataFrame(run, SCHEMA))
            assert table.run(spark.createDataFrame(run, SCHEMA)) == 0
        found.append(sorted(map(repr, table.read().collect())))
    assert found[0] == found[1] and len(found[0]) == 7


def test_a_timestamp_run_asks_the_files_for_newer_rows_only(spark, tmp_path):
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-push-"), "id", ["stage"], SCHEMA, "systemmodstamp")
    table.run(spark.createDataFrame([("a", "x", None, t(3))], SCHEMA))
    spark.createDataFrame([("a", "x", None, t(3)), ("b", "x", None, t(4))], SCHEMA).write.parquet(str(tmp_path / "rows"))
    plan = table.unseen(spark.read.parquet(str(tmp_path / "rows")))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(systemmodstamp,2024-01-03" in plan.split("PushedFilters")[1]
