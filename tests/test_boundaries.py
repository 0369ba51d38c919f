"""Band edges, exact rounding and classification corner cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from usagelens.functions.columns import classify_event, direct_org_id, ratio_half_up
from usagelens.functions.scores import DEFAULT_ADOPTION as A
from usagelens.functions.scores import DEFAULT_READINESS as R


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0].v


@pytest.mark.parametrize("days,points", [(15, "17.5"), (16, "24.5"), (21, "24.5"), (22, "29.8"),
                                         (27, "29.8"), (28, "33.3")])
def test_usage_bands(spark, days, points):
    assert _one(spark, R.usage_component(F.lit(days))) == Decimal(points)


@pytest.mark.parametrize("actor_days,rows,seats,points", [
    (1, 2, 1, "22.8"),      # utilization exactly 0.5
    (3, 4, 1, "28.0"),      # exactly 0.75
    (4, 4, 1, "33.3"),
    (4, 1, None, "22.8"),   # no seats
])
def test_engagement_bands(spark, actor_days, rows, seats, points):
    expr = R.engagement_component(F.lit(actor_days), F.lit(rows), F.lit(seats).cast("long"))
    assert _one(spark, expr) == Decimal(points)


def test_readiness_arr_and_tenure_edges(spark):
    health = F.lit(Decimal("90.1"))
    jan31 = F.lit(dt.date(2024, 1, 31))
    feb1 = F.lit(dt.date(2024, 2, 1))
    assert _one(spark, R.tenure_points(jan31)) == Decimal("70")
    assert _one(spark, R.tenure_points(feb1)) == Decimal("95")
    # 150,000 is not above 150,000: 75 and 75 points.
    at_150k = _one(spark, R.readiness(health, F.lit(150000.0), feb1))
    # 0.35 x 90.1 + 0.25 x 75 + 0.20 x 75 + 0.15 x 95 + 5 = 84.535, shown as 84.5.
    assert at_150k == Decimal("84.5")
    above = _one(spark, R.readiness(health, F.lit(250000.0), feb1))
    # 250,000 is above 150,000 (100 points) but not above 250,000 (90 size points):
    # 31.535 + 25 + 18 + 14.25 + 5 = 93.785, shown as 93.8.
    assert above == Decimal("93.8")
    assert _one(spark, R.readiness(health, F.lit(None).cast("double"), feb1)) == at_150k


def test_adoption_score_edges(spark):
    nine = A.raw_score(F.lit(Decimal("93.70")), F.lit(9))
    assert _one(spark, A.score(nine)) == Decimal("90.0")
    assert _one(spark, A.tier(nine)) == "Adopter"
    twelve = A.raw_score(F.lit(Decimal("100.00")), F.lit(12))
    assert _one(spark, A.score(twelve)) == Decimal("101.5")


def test_exact_half_up_ratio(spark):
    assert _one(spark, ratio_half_up(F.lit(201), F.lit(200), 2)) == 1.01
    assert _one(spark, ratio_half_up(F.lit(1), F.lit(8), 2)) == 0.13
    assert _one(spark, ratio_half_up(F.lit(5), F.lit(0), 2)) is None


@pytest.mark.parametrize("event,category", [
    ("billing:paid", "AI Features"), ("email:sent", "AI Features"), ("issue:ai_summary", "Issue Management"),
    ("openai:call", "AI Features"), ("openai", "Other"), ("AI_assist:open", "Other"),
    ("Issue:Click", "Other"),
    (" issue:click", "Other"), ("xai", "Other"), ("ai\n", "AI Features"), (None, "Other"),
])
def test_classification(spark, event, category):
    assert _one(spark, classify_event(F.lit(event).cast("string"))) == category


def test_bare_system_prefix_gives_empty_org(spark):
    assert _one(spark, direct_org_id(F.lit("org-"))) == ""
    assert _one(spark, direct_org_id(F.lit("ORG-1"))) is None
