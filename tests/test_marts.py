"""The user dimension, the opportunity fact, the calendar and the column profile, by value. All rows are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from salesframe.operators import checks, conform, marts
from salesframe.plans.calendar import date_dimension_between

MADE, EDITED = dt.datetime(2024, 2, 29, 23, 59, 59, 123456), dt.datetime(2024, 3, 1)
LOADED = "2025-01-02 03:04:05"
USER = ("u1", "ann", " Ann@x.org ", None, "Sales", "VP", MADE)
USERS = "user_id string, username string, email string, phone string, department string, title string, createddate timestamp_ntz"


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def users(spark):
    staged = spark.createDataFrame([(*USER, True), ("ü2", None, None, "1", None, None, None, False)], USERS + ", isactive boolean")
    return conform.conform_users(staged)


def loaded(df) -> list[tuple]:
    """Rows in order, the load instant as text in the session's time zone."""
    return sorted(tuple(r) for r in df.withColumn("loaded_at", F.col("loaded_at").cast("string")).collect())


def test_users_keep_their_values_and_get_a_key(spark):
    assert users(spark).columns == ["user_id", "user_name", "email", "phone", "department", "title", "created_date"]
    assert tuple(users(spark).where("user_id = 'u1'").first()) == USER
    dim = marts.dim_users(users(spark), LOADED)
    assert loaded(dim) == sorted([(md5("u1"), *USER, LOADED), (md5("ü2"), "ü2", None, None, "1", None, None, None, LOADED)])
    assert dim.dtypes[0] == ("user_sk", "string") and dim.dtypes[-2:] == [("created_date", "timestamp_ntz"), ("loaded_at", "timestamp")]


def test_opportunity_facts(spark):
    deal = ("o1", "a1", "u1", "Big deal", "Closed Won", Decimal("12.50"), False, True, dt.date(2024, 4, 1), MADE, EDITED)
    lost = ("o2", "gone", None, None, None, None, None, None, None, None, None)
    deals = spark.createDataFrame(
        [deal, deal, lost],
        "opportunity_id string, account_id string, owner_id string, opportunity_name string, stage string, amount decimal(18,2), "
        "is_won boolean, is_closed boolean, close_date date, created_date timestamp_ntz, last_modified_date timestamp_ntz",
    )
    accounts = spark.createDataFrame([("a1", "Old", MADE), ("a1", "New", EDITED)], "id string, name string, systemmodstamp timestamp_ntz")
    facts = marts.fct_opportunities(marts.opportunity_details(deals, accounts, users(spark)), LOADED)
    row = (md5("o1"), *deal[:3], "New", "ann", *deal[3:], LOADED)
    assert loaded(facts) == sorted([row, row, (md5("o2"), "o2", "gone", *[None] * 11, LOADED)])
    assert facts.dtypes == [
        ("opportunity_fk", "string"),
        ("opportunity_id", "string"),
        ("account_id", "string"),
        ("owner_id", "string"),
        ("account_name", "string"),
        ("owner_name", "string"),
        ("opportunity_name", "string"),
        ("stage", "string"),
        ("amount", "decimal(18,2)"),
        ("is_won", "boolean"),
        ("is_closed", "boolean"),
        ("close_date", "date"),
        ("created_date", "timestamp_ntz"),
        ("last_modified_date", "timestamp_ntz"),
        ("loaded_at", "timestamp"),
    ]


def test_all_rows_carry_one_load_instant(spark):
    before = dt.datetime.now()
    now = {r[0] for r in spark.range(0, 1000, 1, 8).select(marts.load_instant()).collect()}
    assert len(now) == 1 and before - dt.timedelta(seconds=1) <= now.pop() <= dt.datetime.now()
    given = spark.range(3).select(marts.load_instant(LOADED).cast("string")).distinct().collect()
    assert [r[0] for r in given] == [LOADED]


def test_calendar_around_new_year(spark):
    days = date_dimension_between(spark, dt.date(2020, 12, 27), dt.date(2022, 1, 3)).collect()
    assert len(days) == 373
    for r in days:
        day, (year, week, weekday) = r["date_day"], r["date_day"].isocalendar()
        monday = day - dt.timedelta(days=weekday - 1)
        assert tuple(r)[1:] == (day.year, (day.month + 2) // 3, day.month, day.day, year, week, weekday, day.replace(day=1), monday)
    assert tuple(next(r for r in days if r["date_day"] == dt.date(2021, 1, 3)))[5:8] == (2020, 53, 7)
    assert date_dimension_between(spark, dt.date(2021, 1, 2), dt.date(2021, 1, 1)).count() == 0


def test_profile_of_odd_columns(spark):
    long = "x" * 5_000
    rows = [(0.0, long, None), (-0.0, long + "y", None), (float("nan"), "", None), (None, "a", None), (float("nan"), "a ", None)]
    kind = "number double, text string, nothing date"
    tables = {"full": spark.createDataFrame(rows, kind), "none": spark.createDataFrame([], kind)}
    columns = spark.createDataFrame([(t, c) for t in tables for c in ("number", "text", "nothing")], "table_name string, column_name string")
    cells = checks.table_cells(tables["full"], "full").unionByName(checks.table_cells(tables["none"], "none"))
    assert sorted(map(tuple, checks.profile_cells(cells, columns).collect()), key=lambda r: r[:2]) == [
        ("full", "nothing", 5, 5, 0, 1.0),
        ("full", "number", 5, 1, 2, 0.2),
        ("full", "text", 5, 0, 5, 0.0),
        ("none", "nothing", 0, 0, 0, None),
        ("none", "number", 0, 0, 0, None),
        ("none", "text", 0, 0, 0, None),
    ]


def test_profile_keeps_times_out_of_texts(spark):
    noon = dt.datetime(2024, 3, 31, 12)
    rows = [(noon, noon.date(), "2024-03-31"), (noon, noon.date(), None), (noon + dt.timedelta(microseconds=1), None, "2024-03-31"), (None, dt.date(1, 1, 1), "")]
    df = spark.createDataFrame(rows, "at timestamp_ntz, day date, text string")
    cells = checks.table_cells(df, "a").unionByName(checks.table_cells(df.limit(1), "b"))
    # Neither names nor the text of a time take room in each cell.
    assert cells.dtypes == [("column_id", "bigint"), ("text", "string"), ("instant", "timestamp_ntz")]
    assert cells.where("text is not null").count() == 4 and cells.where("instant is not null").count() == 8
    columns = spark.createDataFrame([(t, c) for t in "ab" for c in df.columns], "table_name string, column_name string")
    assert sorted(map(tuple, checks.profile_cells(cells, columns).collect())) == [
        ("a", "at", 4, 1, 2, 0.25),
        ("a", "day", 4, 1, 2, 0.25),
        ("a", "text", 4, 1, 2, 0.25),
        ("b", "at", 1, 0, 1, 0.0),
        ("b", "day", 1, 0, 1, 0.0),
        ("b", "text", 1, 0, 1, 0.0),
    ]
