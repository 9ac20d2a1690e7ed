"""Streaming jobs: restart from the checkpoint, repeated deliveries and late rows.

Extract files are made up for the tests and land in a folder one at a time.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from salesframe.sources.schemas import raw_schema
from salesframe.streaming.jobs import (
    history_ingest_job,
    late_change_report_job,
    opportunity_current_state_job,
    stage_changes_per_day_job,
)
from salesframe.streaming.sources import stream_folder


def history_rows(spark, rows):
    """opportunity_history rows from (id, opportunityid, createddate, stagename, systemmodstamp)."""
    schema = raw_schema("opportunity_history")
    df = spark.createDataFrame(rows, "id string, opportunityid string, createddate timestamp_ntz, stagename string, systemmodstamp timestamp_ntz")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def d(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


FIRST = [
    ("h1", "o1", d(1, 9), "Prospecting", d(1, 10)),
    ("h2", "o1", d(2, 9), "Qualification", d(2, 10)),
    ("h2", "o1", d(2, 9), "Qualification", d(2, 10)),
    ("h3", "o2", d(2, 11), "Prospecting", d(2, 12)),
]
SECOND = [
    ("h2", "o1", d(2, 9), "Qualification", d(2, 10)),
    ("h4", "o3", d(1, 8), "Prospecting", d(9, 8)),
    ("h5", None, d(3, 8), "Prospecting", d(3, 9)),
]


def brute_force_stage_counts(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    groups = defaultdict(lambda: [0, set()])
    for rid, opp, created, stage, _ in seen.values():
        g = groups[(created.date(), stage)]
        g[0] += 1
        g[1].add(opp)
    return sorted((day, stage, n, len([o for o in opps if o is not None])) for (day, stage), (n, opps) in groups.items())


def test_stage_counts_survive_restart_and_redelivery(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="job-")
    land(history_rows(spark, FIRST), landing, "part-1")
    stream = stream_folder(spark, landing, "opportunity_history", max_files_per_trigger=1)
    first = sorted(tuple(r) for r in stage_changes_per_day_job(stream, work).collect())
    assert first == brute_force_stage_counts(FIRST)
    # A new file arrives with a repeated delivery and a change that happened on day 1.
    land(history_rows(spark, SECOND), landing, "part-2")
    stream = stream_folder(spark, landing, "opportunity_history", max_files_per_trigger=1)
    second = sorted(tuple(r) for r in stage_changes_per_day_job(stream, work).collect())
    assert second == brute_force_stage_counts(FIRST + SECOND)
    # Running again with nothing new changes nothing.
    stream = stream_folder(spark, landing, "opportunity_history", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in stage_changes_per_day_job(stream, work).collect()) == second


def test_ingest_quarantines_bad_rows_and_keeps_good_ones_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="job-")
    land(history_rows(spark, FIRST), landing, "part-1")
    land(history_rows(spark, SECOND), landing, "part-2")
    good, bad = history_ingest_job(stream_folder(spark, landing, "opportunity_history", 1), work)
    assert sorted(r["id"] for r in good.collect()) == ["h1", "h2", "h3", "h4"]
    assert [(r["id"], r["reason"]) for r in bad.collect()] == [("h5", "opportunityid_null")]


def test_ingest_reads_each_change_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = [*FIRST, *SECOND, ("h6", "", d(1), "", None), ("h7", None, None, None, d(1)), ("h7", None, None, None, d(1)), (None, "o1", d(1), "Prospecting", None)]
    land(history_rows(spark, rows), landing, "part-1")
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    stream = stream_folder(spark, landing, "opportunity_history").withColumn("id", F.udf(counted, "string").asNondeterministic()("id"))
    good, bad = history_ingest_job(stream, tempfile.mkdtemp(prefix="job-"))
    assert seen.value == len(rows)
    assert {r["id"] for r in good.collect()} == {"h1", "h2", "h3", "h4", "h6", None} and good.count() == 6
    nothing = "opportunityid_null,createddate_null,stagename_null"
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [("h5", "opportunityid_null"), ("h7", nothing), ("h7", nothing)]


def test_late_report_counts_changes_loaded_a_day_late(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="job-")
    land(history_rows(spark, FIRST + SECOND), landing, "part-1")
    report = {r["load_day"]: r for r in late_change_report_job(stream_folder(spark, landing, "opportunity_history"), work).collect()}
    assert report[dt.date(2024, 3, 9)]["n_late"] == 1
    assert abs(report[dt.date(2024, 3, 9)]["max_lag_hours"] - 192.0) < 1e-9
    assert report[dt.date(2024, 3, 2)]["n_loaded"] == 2


def test_current_state_never_goes_back_to_an_older_row(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="job-")
    schema = raw_schema("opportunities")

    def opps(rows):
        df = spark.createDataFrame(rows, "id string, stagename string, systemmodstamp timestamp_ntz")
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    land(opps([("o1", "Negotiation/Review", d(5)), ("o2", "Prospecting", d(1))]), landing, "part-1")
    opportunity_current_state_job(stream_folder(spark, landing, "opportunities", 1), work)
    land(opps([("o1", "Prospecting", d(2)), ("o2", "Closed Won", d(6))]), landing, "part-2")
    state = opportunity_current_state_job(stream_folder(spark, landing, "opportunities", 1), work)
    assert {r["id"]: r["stagename"] for r in state.collect()} == {"o1": "Negotiation/Review", "o2": "Closed Won"}
