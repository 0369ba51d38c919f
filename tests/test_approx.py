"""Approximate statistics stay within their stated error against exact values."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from usagelens.plans import reports
from usagelens.plans.marts import Marts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rel(a, b):
    return abs(a - b) / b if b else abs(a - b)


def test_daily_unique_users(spark, location):
    approx = reports.approx_daily_unique_users(spark, location)
    exact = Marts(spark, location).daily.select("org_id", "activity_date", "unique_user_count")
    on = approx["org_id"].eqNullSafe(exact["org_id"]) & approx["activity_date"].eqNullSafe(
        exact["activity_date"])
    rows = approx.join(exact, on, "full").collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [_rel(r.approx_users, r.unique_user_count) for r in rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_platform_daily_actors(spark, location):
    approx = reports.approx_platform_daily_active_users(spark, location)
    staged = Marts(spark, location).staged.where(F.col("activity_date").isNotNull())
    exact = staged.groupBy("activity_date").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_distinct("distinct_id").alias("actors"))
    for r in approx.join(exact, "activity_date", "full").collect():
        assert r.events == r.n
        assert _rel(r.approx_actors, r.actors) <= 0.02


def test_ai_feature_reach(spark, location):
    approx = reports.approx_ai_feature_reach(spark, location)
    ai = Marts(spark, location).resolved.where(F.col("is_ai_event") == 1).withColumn(
        "feature", F.substring_index("event", ":", 1))
    exact = ai.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct("org_id").alias("orgs"),
                                      F.count_distinct("distinct_id").alias("actors"))
    for r in approx.join(exact, "feature", "full").collect():
        assert r.events == r.n
        assert _rel(r.approx_orgs, r.orgs) <= 0.05 and _rel(r.approx_actors, r.actors) <= 0.05


def test_percentiles_are_near_ranks(spark, location):
    approx = {r.activity_date: r for r in reports.events_per_user_percentiles(spark, location).collect()}
    daily = Marts(spark, location).daily.where(
        F.col("avg_events_per_user").isNotNull() & F.col("activity_date").isNotNull())
    values: dict = {}
    for r in daily.select("activity_date", "avg_events_per_user").collect():
        values.setdefault(r.activity_date, []).append(r.avg_events_per_user)
    assert set(values) == set(approx)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, approx[day].p50), (0.9, approx[day].p90), (0.99, approx[day].p99)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack
        assert approx[day].orgs == n
