"""Small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesframe.functions.time import seconds_between, start_of_hour
from salesframe.loads.store import wall_time
from salesframe.operators import metrics
from salesframe.operators.components import connected_components
from salesframe.operators.hierarchy import cycle_members, resolve_chains, subtree_totals, without_cycles
from salesframe.operators.percentiles import exact_percentiles
from salesframe.operators.scoring import kmeans_fixed_point
from salesframe.operators.sequences import running_total, sequence_neighbors
from salesframe.plans import history, quality, scores, staging
from salesframe.sources.schemas import raw_schema


def test_account_roll_up(spark):
    accounts = spark.createDataFrame([("a", "A"), ("b", "B")], "account_id string, account_name string")
    deals = spark.createDataFrame(
        [("1", "a", "Closed Won", Decimal(5)), ("2", "a", "Prospecting", Decimal(7)), ("3", None, "Closed Won", Decimal(9))],
        "opportunity_id string, account_id string, stage string, amount decimal(18,2)",
    )
    leads = spark.createDataFrame([("x", "a"), ("y", None)], "lead_id string, company_id string")
    rows = {r["account_id"]: r.asDict() for r in metrics.accounts_with_metrics(accounts, deals, leads).collect()}
    assert rows["a"]["total_opportunities"] == 2 and rows["a"]["won_opportunities"] == 1
    assert rows["a"]["total_won_value"] == 5 and rows["a"]["total_opportunity_value"] == 12
    assert rows["a"]["total_leads"] == 1
    assert rows["b"]["total_opportunities"] == 0 and rows["b"]["total_leads"] == 0


def test_staging_leaves_other_raw_tables_alone(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("DROP TABLE IF EXISTS raw.accounts")
    spark.range(7).write.saveAsTable("raw.accounts")
    assert staging.stage_accounts(spark, small_dir).count() > 7
    assert spark.table("raw.accounts").count() == 7
    spark.sql("DROP TABLE raw.accounts")


def test_optional_tables_are_staged(spark, small_dir):
    assert staging.stage_solutions(spark, small_dir).columns[0] == "solution_id"
    assert len(staging.stage_record_types(spark, small_dir).columns) == 13


def test_wall_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        start, end = (wall_time(dt.datetime(2024, 3, 31, hour, 30)) for hour in (2, 4))
        row = (
            spark.range(1)
            .select(start.alias("s"), end.alias("e"))
            .select(seconds_between("s", "e").alias("d"), start_of_hour("s").cast("string").alias("h"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == 7200 and row["h"] == "2024-03-31 02:00:00"


def test_long_chains_resolve(spark):
    edges = spark.range(3000).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    last = resolve_chains(edges).where("id = 2999").first()
    assert last["top"] == 0 and last["depth"] == 2999


def test_chained_links_form_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(links).select("component").distinct().count() == 1


def test_too_few_points_for_the_segments(spark):
    with pytest.raises(ValueError):
        kmeans_fixed_point(spark.createDataFrame([(1.0, 1.0)] * 9, "x double, y double"), k=4)


def _tree(spark, pairs):
    edges = spark.createDataFrame(pairs, "id string, parent string")
    return edges, cycle_members(edges, resolve_chains(edges)), edges.select("id", F.lit(1).alias("v"))


def test_subtree_totals_with_cycles(spark):
    # a over b over c; x and y over each other, z below y; s is its own parent.
    edges, cycles, values = _tree(
        spark, [("a", None), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), ("z", "y"), ("s", "s")]
    )
    assert {tuple(r) for r in cycles.collect()} == {("x", "x"), ("y", "x"), ("s", "s")}
    totals = {r["id"]: (r["subtree_size"], r["v"]) for r in subtree_totals(values, edges, cycles, ["v"]).collect()}
    assert totals == {"a": (3, 3), "b": (2, 2), "c": (1, 1), "x": (3, 3), "y": (3, 3), "z": (1, 1), "s": (1, 1)}
    apart = subtree_totals(values, without_cycles(edges, cycles), None, ["v"])
    assert {r["id"]: r["v"] for r in apart.collect()} == {"a": 3, "b": 2, "c": 1, "x": 1, "y": 1, "z": 1, "s": 1}


def test_subtree_totals_of_a_long_chain(spark):
    edges = spark.range(10_000).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    totals = subtree_totals(edges.select("id", F.lit(2).alias("v")), edges, None, ["v"])
    assert totals.where("subtree_size <> 10000 - id or v <> 2 * subtree_size").isEmpty() and totals.count() == 10_000


def test_sequences_of_a_key_that_spans_ranges(spark):
    # Most rows belong to one key and one day.
    rows = spark.range(2_000).select(
        F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("k"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 50)").alias("at"),
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"),
    )
    order = Window.partitionBy("k").orderBy("at", "id")
    plain = rows.select("id", F.row_number().over(order), F.lag("v").over(order), F.lead("v").over(order), F.sum("v").over(order))
    found = sequence_neighbors(rows, "k", ["at", "id"], ["v"], parts=16)
    sums = running_total(rows, "k", ["at", "id"], "v", "total", parts=16).select("id", "total")
    found = found.join(sums, "id").select("id", "seq", "prev_v", "next_v", "total")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))


def test_sequences_of_keys_of_even_size(spark):
    # Keys with a NULL in them are keys, a NULL key is none.
    pair = F.when(F.col("id") % 5 > 0, F.struct((F.col("id") % 5).alias("a"), F.when(F.col("id") % 2 > 0, "x").alias("b")))
    rows = spark.range(200).select(pair.alias("k"), (F.col("id") % 3).alias("at"), "id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"))
    order = Window.partitionBy("k").orderBy("at", "id")
    plain = rows.where("k is not null").select("k", "at", "id", "v", F.lag("v").over(order), F.lead("v").over(order), F.row_number().over(order), F.lead("id").over(order).isNull())
    found = sequence_neighbors(rows, "k", ["at", "id"], ["v"], parts=2)
    # No key is large enough to be cut, so the rows move once.
    assert _exchanges_by(found, "k") == 1
    assert found.columns == ["k", "at", "id", "v", "prev_v", "next_v", "seq", "is_last"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == sorted(map(tuple, plain.collect()), key=lambda r: r[2])
    assert sequence_neighbors(rows.limit(0), "k", ["at", "id"], ["v"]).isEmpty()


def _exchanges_by(df, key: str) -> int:
    """How often the plan of ``df``, before it has run, deals out rows by ``key``."""
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({key}#")


def test_month_end_mix_of_odd_changes(spark, tmp_path):
    jan, feb, may = dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1), dt.datetime(2024, 5, 2)
    rows = [
        ("h1", "o1", jan, "New", 5), ("h1", "o1", jan, "New", 5), ("h2", "o1", feb, "Won", None), ("h3", "o1", feb, "New", 7),
        ("h4", "o2", feb, None, None), ("h5", "o2", may, "Won", None), ("h6", None, dt.datetime(2025, 1, 1), "New", 1),
        ("h7", "o3", None, "New", 100), ("h8", "o4", None, "New", 1000), ("h9", "o4", may, "Won", 2),
    ]
    given = spark.createDataFrame(rows, "id string, opportunityid string, createddate timestamp_ntz, stagename string, amount int")

    def mix(changes, folder):
        columns = [(F.col(f.name) if f.name in changes.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in raw_schema("opportunity_history")]
        changes.select(columns).write.parquet(f"{tmp_path}/{folder}/opportunity_history.parquet")
        return history.stage_mix_as_of_month_end(spark, f"{tmp_path}/{folder}")

    # A change without a date counts from the start if no other follows it.
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31)]
    expected = [(ends[0], "New", 2, 105), *[(day, "New", 2, 107) for day in ends[1:]], *[(day, None, 1, None) for day in ends[1:4]], (ends[4], "Won", 2, 2)]
    found = mix(given, "odd")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert found.dtypes == [("month_end", "date"), ("stagename", "string"), ("n_opportunities", "bigint"), ("total_amount", "decimal(28,2)")]
    undated = mix(given.where("createddate is null"), "undated")
    assert undated.isEmpty() and undated.dtypes == found.dtypes and mix(given.limit(0), "none").isEmpty()
    # Changes are dealt out by opportunity once; what moves after that are sums per stage and month.
    even = spark.range(100).select(F.col("id").cast("string"), F.col("id").cast("string").alias("opportunityid"), F.lit(feb).cast("timestamp_ntz").alias("createddate"))
    assert _exchanges_by(mix(even, "even"), "opportunityid") == 1


def test_exact_percentiles(spark):
    rows = [("a", float(x)) for x in (1, 2, 2, 2.5, 2.75, 9)] + [(None, 4.0), ("b", 1.0), ("b", 2.0), ("b", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", {"mid": 0.5, "high": 0.9})
    found = {r["k"]: (r["mid"], round(r["high"], 9)) for r in found.collect()}
    assert found == {"a": (2.25, 5.875), None: (4.0, 4.0), "b": (1.5, 1.9)}


def test_quarantine_tables_exist_when_empty(spark, small_dir, tmp_path):
    for table in ("accounts", "users"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    deals = spark.read.parquet(f"{small_dir}/opportunities.parquet")
    deals.limit(0).write.parquet(f"{tmp_path}/opportunities.parquet")
    assert quality.quarantine_opportunities(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert quality.clean_rows(spark, f"{tmp_path}/out").columns == deals.columns
    assert quality.quarantined_rows(spark, f"{tmp_path}/out").columns == [*deals.columns, "reasons"]


def test_bookings_forecast(spark):
    # "Now" is 1 December 2024, a month before the quarter to forecast. Deal 1 was
    # not known a month before its quarter; of the others due then, half was won.
    deals = spark.sql("""
        SELECT owner AS ownerid, CAST(amount AS decimal(18,2)) AS amount, CAST(created AS timestamp_ntz) AS createddate,
               CAST(closes AS date) AS closedate, closed AS isclosed, won AS iswon, false AS isdeleted
        FROM VALUES ('u', 400, '2024-08-01', '2024-08-20', true, true),
                    ('u', 800, '2024-01-01', '2024-09-01', true, true),
                    ('v', 600, '2024-02-01', '2024-09-02', true, false),
                    ('u', 200, '2024-02-01', '2024-09-02', false, null),
                    ('u', 1000, '2024-12-01', '2025-02-01', false, false),
                    (null, 60, '2024-11-01', '2025-03-31', false, false),
                    ('u', 70, '2024-11-01', '2025-04-01', false, false)
             AS t(owner, amount, created, closes, closed, won)""")
    rows = {r["owner_id"]: r for r in scores.forecast_bookings(deals).collect()}
    assert set(rows) == {"u", None} and rows["u"]["forecast_quarter"] == dt.date(2025, 1, 1)
    assert rows["u"]["amount_due"] == 1000 and rows["u"]["trailing_avg_won"] == 300
    assert rows["u"]["new_business"] == 100 and rows["u"]["forecast_won_value"] == 600
    assert rows[None]["n_deals_due"] == 1 and rows[None]["forecast_won_value"] == 30
