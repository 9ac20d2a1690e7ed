"""Classifier and k-means operators on made-up data with a known answer."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesframe.operators.scoring import fit_and_score, kmeans_fixed_point
from salesframe.plans import scores


def auc(pairs):
    """Area under the ROC curve by counting ordered pairs (ties count half)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_learns_a_held_out_signal(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        source = rng.choice(["web", "partner", "list", None])
        p = {"web": 0.3, "partner": 0.8, "list": 0.1, None: 0.4}[source]
        rows.append((f"r{i}", i < 1400, source, rng.random() * 3, rng.random() < p))
    df = spark.createDataFrame(rows, "id string, past boolean, f_source string, f_size double, label boolean")
    df = df.withColumn("f_source", F.coalesce("f_source", F.lit("<none>")))
    scored = fit_and_score(df.where("past"), df.where("not past"), "id", F.col("label"), ["f_source"], ["f_size"])
    got = {r["id"]: r["score"] for r in scored.collect()}
    assert len(got) == 600 and all(0.0 <= s <= 1.0 for s in got.values())
    held_out = [(got[r[0]], r[4]) for r in rows[1400:]]
    assert auc(held_out) > 0.75


def observe_a_query(spark):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5


def test_classifier_scores_in_a_session_that_observed_a_query(spark):
    observe_a_query(spark)
    df = spark.range(40).selectExpr("id", "if(id % 2 = 0, 'a', 'b') f_kind", "id % 2 = 0 label")
    got = {r["id"]: r["score"] for r in fit_and_score(df, df, "id", F.col("label"), ["f_kind"]).collect()}
    assert len(got) == 40 and all((score > 0.5) == (i % 2 == 0) for i, score in got.items())


@pytest.mark.parametrize("job", [scores.lead_conversion_scores, scores.opportunity_win_scores, scores.case_escalation_scores])
def test_scores_in_a_session_that_observed_a_query(spark, small_dir, job):
    observe_a_query(spark)
    got = [r["score"] for r in job(spark, small_dir).collect()]
    assert got and all(0.0 <= score <= 1.0 for score in got)


def test_kmeans_reaches_a_fixed_point(spark):
    rng = random.Random(5)
    centers = [(0, 0), (5, 0), (0, 5), (5, 5)]
    pts = [(f"p{i}", cx + rng.gauss(0, 0.7), cy + rng.gauss(0, 0.7)) for i in range(400) for cx, cy in [centers[i % 4]]]
    pts.append(("odd", 2.5, 2.5))
    out = kmeans_fixed_point(spark.createDataFrame(pts, "id string, x double, y double"), 4).collect()
    assert len(out) == len(pts)
    cents = {r["segment"]: (r["centroid_x"], r["centroid_y"]) for r in out}
    assert sorted(cents) == [0, 1, 2, 3]
    for seg, (cx, cy) in cents.items():
        members = [r for r in out if r["segment"] == seg]
        assert abs(sum(r["x"] for r in members) / len(members) - cx) < 1e-9
        assert abs(sum(r["y"] for r in members) / len(members) - cy) < 1e-9
    for r in out:
        d2 = [(r["x"] - cx) ** 2 + (r["y"] - cy) ** 2 for cx, cy in (cents[i] for i in range(4))]
        best = min(range(4), key=lambda i: (d2[i], i))
        assert r["segment"] == best
        assert abs(r["distance"] - d2[best] ** 0.5) < 1e-9
