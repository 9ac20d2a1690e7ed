"""Jobs over whole records: small made-up inputs with known answers, and laws that must hold on real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesframe.plans import records, support_mart
from salesframe.sources.schemas import raw_schema


def test_health_score_orders_accounts(spark, odd_dir):
    rows = sorted(records.account_health_scores(spark, odd_dir).collect(), key=lambda r: r["health_rank"])
    assert [r["health_rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r["id"] for r in rows}) == len(rows)
    assert [(-r["health_score"], r["id"]) for r in rows] == sorted((-r["health_score"], r["id"]) for r in rows)
    figures = [((r["recent_won"], r["open_pipeline"], -r["n_open_cases"], -r["n_open_escalated"]), r["health_score"]) for r in rows]
    for x, score in figures[::7]:
        for y, other in figures:
            if x == y:
                assert score == other
            elif all(a >= b for a, b in zip(x, y)):
                assert score > other


def test_merged_accounts_end_at_a_known_survivor(spark):
    links = [("a", "b"), ("b", "c"), ("c", None), ("d", "gone"), ("e", "f"), ("f", "e"), ("g", "e")]
    accounts = spark.createDataFrame(links, "id string, masterrecordid string")
    survivors = records.merged_accounts(accounts)
    assert sorted(map(tuple, survivors.collect())) == [("a", "c"), ("b", "c")]
    children = spark.createDataFrame([("c", "a"), ("x", "b"), ("y", "d"), ("z", None)], "id string, parentid string")
    moved = records.move_links(children, "parentid", survivors, "id")
    assert dict(map(tuple, moved.collect())) == {"c": None, "x": "c", "y": "d", "z": None}


def test_applied_merges_leave_nothing_to_move(spark, odd_dir, tmp_path):
    first = records.apply_account_merges(spark, odd_dir, str(tmp_path / "once"))
    assert first.count() > 0
    for table in records.ACCOUNT_LINKS:
        stored = spark.read.parquet(str(tmp_path / "once" / table))
        assert stored.columns == raw_schema(table).names
        assert stored.count() == records.current(spark, odd_dir, table, []).count()
        stored.write.parquet(str(tmp_path / "again" / f"{table}.parquet"))
    assert records.apply_account_merges(spark, str(tmp_path / "again"), str(tmp_path / "twice")).count() == 0


def test_changed_columns_of_each_version(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    long = "x" * 100
    rows = [
        ("a", day[1], "n", None, float("nan")),
        ("a", day[0], "N", long, float("nan")),
        ("a", day[1], "n", None, float("nan")),
        ("a", day[2], "n", None, float("nan")),
        ("b", day[3], "n", long, 1.0),
    ]
    table = spark.createDataFrame(rows, "id string, systemmodstamp timestamp_ntz, name string, description string, rate double")
    found = sorted(map(tuple, records.version_changes(table, "t").collect()))
    assert found == [("t", "a", day[1], day[0], ["description", "name"]), ("t", "a", day[2], day[1], [])]


def test_case_meets_the_account_as_it_was(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    accounts = spark.createDataFrame([("a", day[1], "old"), ("a", day[3], "new"), ("a", day[3], "new")], "id string, systemmodstamp timestamp_ntz, name string")
    columns = "id string, accountid string, productid string, ownerid string, status string, priority string, isescalated boolean, createddate timestamp_ntz, closeddate timestamp_ntz"
    cases = spark.createDataFrame([(str(i), "a" if i < 5 else None, None, "?", "New", "High", False, day[i % 5], None) for i in range(6)], columns)
    nothing = spark.createDataFrame([], "id string, name string, family string, username string")
    facts = support_mart.case_facts(cases, support_mart.account_versions(accounts), nothing, nothing)
    assert {r["case_id"]: r["account_name"] for r in facts.collect()} == {"0": "old", "1": "old", "2": "old", "3": "new", "4": "new", "5": None}
    assert facts.where(F.col("case_sk") == F.md5("case_id")).count() == 6
