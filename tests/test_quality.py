"""Each data-quality check catches a planted violation."""

from __future__ import annotations

import datetime as dt

from usagelens.operators import quality

D = dt.date


def _report(spark, tables, as_of="2025-01-01"):
    rows = quality.quality_report(tables, quality.declared_suite(as_of), as_of).collect()
    return {(r.table_name, r.check_name, r.column_name): r.failures for r in rows}


def _tables(spark, staged, daily, adoption, readiness, users=None, orgs=None):
    users = users or [("u1",), ("u1",), (None,)]
    orgs = orgs or [("o1",), ("o2",)]
    return {
        quality.STAGED_EVENTS: spark.createDataFrame(
            staged, "uuid string, event string, activity_date date, event_source string, event_category string"),
        quality.STAGED_USERS: spark.createDataFrame(users, "user_id string"),
        quality.STAGED_ORGS: spark.createDataFrame(orgs, "org_id string"),
        quality.DAILY: spark.createDataFrame(
            daily, "org_id string, activity_date date, total_event_count long, unique_user_count long, "
                   "avg_events_per_user double"),
        quality.ADOPTION: spark.createDataFrame(
            adoption, "org_id string, effective_adoption_score double, adoption_tier string"),
        quality.READINESS: spark.createDataFrame(
            readiness, "org_id string, health_score double, reference_readiness_score double, "
                       "reference_tier string"),
    }


def test_planted_violations(spark):
    staged = [("a", "x", D(2024, 12, 1), "user_level", "Other"),
              ("a", None, None, "robot", "Misc"),
              (None, "y", D(2024, 12, 2), "user_level", "Misc")]
    daily = [("o1", D(2024, 12, 31), 5, 2, 2.5),
             ("o1", D(2024, 12, 31), 5, 2, 2.5),
             (None, D(2023, 1, 1), 2_000_000, 60_000, None),
             ("o2", None, None, None, 1.0)]
    adoption = [("o1", 101.5, "Champion"), ("o1", None, "Gold"), (None, 50.0, "Growing")]
    readiness = [("o1", 67.3, 120.0, "Tier 1"), ("o1", -1.0, 80.0, "Tier 9"), (None, 90.0, 90.0, None)]
    got = _report(spark, _tables(spark, staged, daily, adoption, readiness))
    assert len(got) == 30
    expect = {
        ("stage_product_events", "not_null", "uuid"): 1,
        ("stage_product_events", "not_null", "event"): 1,
        ("stage_product_events", "not_null", "activity_date"): 1,
        ("stage_product_events", "unique", "uuid"): 1,
        ("stage_product_events", "accepted_values", "event_source"): 1,
        ("stage_product_events", "accepted_values", "event_category"): 1,
        ("stage_users", "not_null", "user_id"): 1,
        ("stage_users", "unique", "user_id"): 1,
        ("stage_organizations", "not_null", "org_id"): 0,
        ("stage_organizations", "unique", "org_id"): 0,
        ("org_daily_activity", "not_null", "org_id"): 1,
        ("org_daily_activity", "not_null", "activity_date"): 1,
        ("org_daily_activity", "not_null", "total_event_count"): 1,
        ("org_daily_activity", "not_null", "unique_user_count"): 1,
        ("org_daily_activity", "not_null", "avg_events_per_user"): 1,
        ("org_daily_activity", "grain", "org_id,activity_date"): 1,
        ("org_daily_activity", "range", "activity_date"): 1,
        ("org_daily_activity", "range", "total_event_count"): 1,
        ("org_daily_activity", "range", "unique_user_count"): 1,
        ("org_daily_activity", "freshness", "activity_date"): 0,
        ("customer_ai_adoption_30d", "not_null", "org_id"): 1,
        ("customer_ai_adoption_30d", "not_null", "effective_adoption_score"): 1,
        ("customer_ai_adoption_30d", "unique", "org_id"): 1,
        ("customer_ai_adoption_30d", "accepted_values", "adoption_tier"): 1,
        ("customer_ai_adoption_30d", "range", "effective_adoption_score"): 1,
        ("reference_readiness_30d", "not_null", "org_id"): 1,
        ("reference_readiness_30d", "unique", "org_id"): 1,
        ("reference_readiness_30d", "accepted_values", "reference_tier"): 1,
        ("reference_readiness_30d", "range", "health_score"): 1,
        ("reference_readiness_30d", "range", "reference_readiness_score"): 1,
    }
    assert got == expect


def test_clean_tables_pass_and_stale_fails_freshness(spark):
    staged = [("a", "x", D(2024, 12, 1), "user_level", "Other")]
    daily = [("o1", D(2024, 12, 29), 5, 2, 2.5)]
    got = _report(spark, _tables(spark, staged, daily, [("o1", 50.0, "Growing")],
                                 [("o1", 80.0, 85.0, "Tier 2")], users=[("u1",)]))
    assert got.pop(("org_daily_activity", "freshness", "activity_date")) == 1
    assert set(got.values()) == {0}


def test_freshness_check_details(spark):
    daily = spark.createDataFrame([(D(2024, 12, 31),)], "activity_date date")
    row = quality.check_freshness(daily, "activity_date", "2025-01-01").collect()[0]
    assert (row.latest_date, row.days_behind, row.passed) == (D(2024, 12, 31), 1, True)
    empty = spark.createDataFrame([], "activity_date date")
    row = quality.check_freshness(empty, "activity_date", "2025-01-01").collect()[0]
    assert row.passed is False
