"""Customer jobs on rows made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from usagelens.operators import churn, customers
from usagelens.operators.reports import usage_concentration, usage_shifts, user_sessions
from usagelens.sources import ACCOUNTS_SCHEMA, ORGANIZATIONS_SCHEMA, RENEWALS_SCHEMA, TICKETS_SCHEMA

D = dt.date.fromisoformat
READINESS = "as_of date, org_id string, retention_risk string, arr double, health_score double"


def _account(account_id, org, arr=None):
    return (account_id, org, None, None, None, None, arr, None)


def _found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_risk_levels_against_who_left(spark):
    accounts = [_account("a1", "o1"), _account("a0", "o2"), _account("a2", "o2"), *[_account(f"b{n}", f"o{n}") for n in range(3, 8)], _account("x", None)]
    renewals = [("a1", None, D("2024-08-02")), ("a2", None, D("2024-08-02")), ("a0", None, None), ("b3", None, D("2024-08-01")),
                ("b4", None, D("2024-10-30")), ("b5", None, D("2024-10-31")), ("b6", None, None), ("x", None, None)]
    churned = customers.churn_dates(spark.createDataFrame(accounts, ACCOUNTS_SCHEMA), spark.createDataFrame(renewals, RENEWALS_SCHEMA))
    assert {r.org_id: r.churned_on for r in churned.collect()} == {
        "o1": D("2024-08-02"), "o2": None, "o3": D("2024-08-01"), "o4": D("2024-10-30"), "o5": D("2024-10-31"), "o6": None}
    rows = [(D("2024-08-01"), f"o{n}", "High" if n < 6 else "Low", 10.0 * n if n != 1 else None, 60.0) for n in range(1, 9)]
    # o1 leaves on the first day that counts and o4 on the last; o5 a day later.
    # o3 had left by the snapshot. o7 and o8 have no renewal row or no account.
    found = customers.retention_risk_outcomes(spark.createDataFrame(rows, READINESS), churned)
    assert _found(found) == [(D("2024-08-01"), "High", 4, 2, 0.5, 110.0, 40.0), (D("2024-08-01"), "Low", 1, 0, 0.0, 60.0, None)]


def test_every_renewal_counts_once(spark):
    accounts = [_account("a1", "o1", 100.0), _account("a2", "o1", None), _account("a3", "o1", 5.0), _account("a4", "o2"), _account("a5", None, 9.0),
                _account("a6", "o3", 1.0), _account("a7", "o3", 1.0), _account("a8", "o3", 1.0)]
    renewals = [("a1", D("2025-01-31"), None), ("a2", D("2025-01-01"), D("2025-01-02")), ("a3", D("2025-02-01"), None), ("a4", D("2025-04-01"), None),
                ("a5", D("2025-01-05"), None), ("a6", D("2024-12-31"), None), ("a7", D("2025-04-02"), None), ("a8", D("2025-01-09"), D("2025-01-01"))]
    organizations = [("o1", "Acme", None, None)]
    readiness = [(D("2025-01-01"), "o1", "Medium", 1.0, 71.5)]
    found = customers.renewal_pipeline(
        spark.createDataFrame(accounts, ACCOUNTS_SCHEMA), spark.createDataFrame(renewals, RENEWALS_SCHEMA),
        spark.createDataFrame(organizations, ORGANIZATIONS_SCHEMA), spark.createDataFrame(readiness, READINESS), "2025-01-01")
    assert _found(found) == [("o1", 30, "Acme", 2, D("2025-01-01"), 100.0, 71.5, "Medium"), ("o1", 60, "Acme", 1, D("2025-02-01"), 5.0, 71.5, "Medium"),
                             ("o2", 90, None, 1, D("2025-04-01"), None, None, None)]


def test_support_sentiment_replaces_the_fixed_part_of_health(spark):
    def at(text):
        return dt.datetime.fromisoformat(text)

    tickets = [("t1", "o1", at("2024-12-01 00:00:00"), at("2024-12-01 03:00:00"), 100), ("t2", "o1", at("2024-12-01 00:00:00"), at("2024-11-30 00:00:00"), 1),
               ("t3", "o1", at("2025-01-01 23:59:59"), None, None), ("t4", "o1", at("2025-01-02 00:00:00"), None, 0), ("t5", "o1", None, None, 0),
               ("t6", "o2", at("2024-10-03 00:00:00"), at("2024-10-03 01:30:00"), -1), ("t7", None, at("2024-12-01 00:00:00"), None, 5)]
    readiness = [(D("2025-01-01"), "o1", "Medium", 1.0, 71.5)]
    found = customers.support_ticket_health(spark.createDataFrame(tickets, TICKETS_SCHEMA), spark.createDataFrame(readiness, READINESS), "2025-01-01")
    # o1: a fifth of (100 + 1) / 2 is 10.1; 71.5 - 17 + 10.1 = 64.6.
    assert _found(found) == [("o1", 3, 1, 3.0, 2, 50.5, 10.1, 64.6), ("o2", 1, 0, 1.5, 0, None, 17.0, None)]


@pytest.mark.parametrize(("events", "needed"), [([5], 1), ([5, 5], 1), ([4, 3, 3], 2), ([1] * 7, 4), ([1] * 8, 4), ([9, 2, 2, 2, 2, 2], 2), ([3, 3, 2, 2, 2, 2, 1], 3)])
def test_fewest_users_for_half_of_the_events(spark, events, needed):
    rows = [("o", f"u{n}", D("2024-12-31")) for n, count in enumerate(events) for _ in range(count)]
    rows += [("o", "org-o", D("2024-12-31"))] * 50 + [("o", "u9", D("2024-12-01")), ("o", "u9", D("2025-01-02")), ("system only", "org-x", D("2024-12-31"))]
    (row,) = usage_concentration(spark.createDataFrame(rows, "org_id string, distinct_id string, activity_date date"), "2025-01-01").collect()
    assert tuple(row) == ("o", len(events), sum(events), "u0", round(max(events) / sum(events) + 1e-9, 4), needed)


def test_latest_week_against_the_twelve_before(spark):
    def weeks(org, *counts):
        """A row in the middle of each week with events, the latest week first."""
        return [(org, D("2024-12-28") - dt.timedelta(7 * n), count, 9.0) for n, count in enumerate(counts) if count]

    rows = [*weeks("steady", 5, *[5] * 12), *weeks("drop", 1, *range(2, 14)), *weeks("silent before", 0, *[8] * 11), *weeks("silent now", 0, *[8] * 12),
            *weeks("new", 3), ("new", D("2025-01-01"), 99, 9.0), ("gone", D("2024-10-01"), 99, 9.0), ("edge", D("2024-10-02"), 4, None)]
    daily = spark.createDataFrame(rows, "org_id string, activity_date date, total_event_count long, current_arr double")
    assert _found(usage_shifts(daily, "2025-01-01")) == sorted([
        ("steady", 5, 5, 5.0, 5, "steady", 9.0), ("drop", 1, 2, 7.5, 13, "drop", 9.0), ("silent before", 0, 0, 8.0, 8, "steady", 9.0),
        ("silent now", 0, 8, 8.0, 8, "drop", 9.0), ("new", 3, 0, 0.0, 0, "rise", 9.0), ("edge", 0, 0, 0.0, 4, "steady", None)])


def test_sessions_end_after_the_gap(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2024-12-{text}")

    times = ["30 23:40:00", "31 00:10:00", "31 00:39:59.999999", "31 01:10:00", "31 01:40:00.000001", "31 01:40:00.000001"]
    rows = [("u1", at(t), "AI Features" if n == 0 else "Other", "user_level") for n, t in enumerate(times)]
    rows += [("org-1", at(times[0]), "Other", "system_level"), (None, at(times[0]), "Other", "user_level"), ("u2", None, "Other", "user_level")]
    staged = spark.createDataFrame(rows, "distinct_id string, timestamp timestamp, event_category string, event_source string")
    users = spark.createDataFrame([("u1", "o2"), ("u1", "o1"), ("u1", None)], "id string, organization_id string")
    assert _found(user_sessions(staged, users)) == [
        ("u1", at("30 23:40:00"), at("31 00:39:59.999999"), "o1", 3, 1), ("u1", at("31 01:10:00"), at("31 01:10:00"), "o1", 1, 0),
        ("u1", at(times[4]), at(times[4]), "o1", 2, 0)]


@pytest.fixture(scope="module")
def known(spark):
    """600 customers, of whom the dissatisfied leave more often."""
    draw, rows = random.Random(4), []
    for n in range(600):
        mood = draw.gauss(0, 1)
        measures = [mood if c == "satisfaction" else draw.gauss(0, 1) for c in churn.FEATURES]
        rows.append((f"o{n}", draw.random() < 1 / (1 + math.exp(2 + 1.5 * mood)), *measures))
    columns = ", ".join(f"{c} double" for c in churn.FEATURES)
    return spark.createDataFrame(rows, f"org_id string, churned boolean, {columns}").coalesce(2).cache()


def test_held_out_customers_are_told_apart(known):
    quality = churn.prediction_quality(churn.cross_fitted_scores(known)).first()
    assert quality.organizations == 600 and quality.ranking > 0.65 and quality.log_loss < quality.base_log_loss


def test_an_outcome_does_not_touch_its_own_probability(known):
    def scores(rows):
        return {r.org_id: r.churn_probability for r in churn.cross_fitted_scores(rows).collect()}

    before = scores(known)
    after = scores(known.withColumn("churned", F.col("churned") != (F.col("org_id") == "o7")))
    assert after["o7"] == pytest.approx(before["o7"], abs=1e-12)
    assert sum(abs(after[o] - before[o]) > 1e-9 for o in before) > 300


def test_a_saved_model_scores_alike(known):
    model, path = churn.fit_churn_model(known), f"{tempfile.mkdtemp(prefix='churn-')}/model"
    model.save(path)
    again = churn.churn_scores(churn.PipelineModel.load(path), known)
    assert _found(again) == _found(churn.churn_scores(model, known))


@pytest.mark.parametrize("outcome", ["churned AND false", "churned OR true"])
def test_one_outcome_or_no_rows(known, outcome):
    rows = known.withColumn("churned", F.expr(outcome))
    assert churn.prediction_quality(churn.churn_scores(churn.fit_churn_model(rows), rows)).first().ranking is None
    (p,) = {r.churn_probability for r in churn.churn_scores(churn.fit_churn_model(known.limit(0)), known).collect()}
    assert p == 0.5


def test_measures_know_only_the_past(spark):
    """What happens after a day changes none of its measures."""
    def at(text):
        return dt.datetime.fromisoformat(text)

    churned = spark.createDataFrame([("o1", D("2024-10-20")), ("o2", None), ("o3", D("2024-10-02"))], "org_id string, churned_on date")
    organizations = spark.createDataFrame([("o1", None, None, at("2024-01-01 00:00:00"))], ORGANIZATIONS_SCHEMA)
    daily = [("o1", D("2024-10-01"), 5, 2, 1), ("o1", D("2024-07-20"), 3, 1, 0)]
    tickets = [("t1", "o1", at("2024-09-01 00:00:00"), at("2024-10-02 23:00:00"), 90), ("t2", "o1", at("2024-09-30 00:00:00"), None, None)]
    later = [("t3", "o1", at("2024-10-03 00:00:00"), None, None), ("t2", "o1", at("2024-09-30 00:00:00"), at("2024-10-03 00:00:00"), 10)]
    schema = "org_id string, activity_date date, total_event_count long, unique_user_count long, ai_events long"

    def measures(days, rows):
        return _found(churn.customer_measures(spark.createDataFrame(days, schema), spark.createDataFrame(rows, TICKETS_SCHEMA), organizations,
                                              churned, ["2024-10-02"]))

    first = measures(daily, tickets)
    assert [r[1] for r in first] == ["o1", "o2"] and set(first[1][3:]) == {0.0}
    assert measures([*daily, ("o1", D("2024-10-03"), 99, 9, 9)], [tickets[0], *later]) == first
