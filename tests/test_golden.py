"""The four models on the hand-sized fixture, checked value by value."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import AS_OF, rows, sources
from usagelens.plans.marts import Marts

D = dt.date


@pytest.fixture(scope="module")
def marts(spark):
    return Marts(spark, sources=sources(spark), as_of=AS_OF)


def test_staging_counts(marts):
    staged = {r.uuid: r for r in marts.staged.collect()}
    assert len(staged) == 11
    assert staged["e1"].event == "ai_response:generated"
    assert staged["e2"].event == "issue:ai_summary"
    assert staged["e2"].event_category == "Issue Management"
    assert staged["e3"].event_category == "AI Features"
    assert staged["e3"].org_id_direct == "o1"
    assert staged["e3"].event_source == "system_level"
    assert staged["e1"].org_id_direct is None
    assert staged["e1"].event_source == "user_level"
    assert "e11" not in staged
    assert staged["e7"].event_category == "Other"
    assert marts.resolved.count() == 9


def test_daily_mart(marts):
    got = rows(marts.daily, "org_id", "activity_date", "total_event_count", "unique_user_count",
               "distinct_event_types", "distinct_feature_categories", "top_event_type",
               "top_event_count", "avg_events_per_user", "issue_events", "ai_events",
               "frontend_events", "kb_events", "feature_categories_used", "is_paying_customer")
    expected = sorted([
        ("o1", D(2024, 1, 30), 4, 3, 4, 3, "knowledge_base:view", 1, 1.33, 1, 2, 0, 1,
         "AI Features, Issue Management, Knowledge Base", True),
        ("o2", D(2024, 1, 30), 1, 1, 1, 1, "billing:refund", 1, 1.0, 0, 0, 0, 0, "Other", True),
        ("o3", D(2024, 1, 30), 1, 1, 1, 1, "ai_search:run", 1, 1.0, 0, 1, 0, 0, "AI Features", False),
        ("o1", D(2024, 1, 2), 1, 1, 1, 1, "frontend:view", 1, 1.0, 0, 0, 1, 0,
         "Frontend/Navigation", True),
        ("o1", D(2024, 1, 1), 1, 1, 1, 1, "ai_search:run", 1, 1.0, 0, 1, 0, 0, "AI Features", True),
        ("o2", D(2023, 11, 2), 1, 1, 1, 1, "issue:click", 1, 1.0, 1, 0, 0, 0, "Issue Management", True),
    ], key=repr)
    assert got == expected
    named = {(r.org_id, r.activity_date): r for r in marts.daily.collect()}
    assert named[("o1", D(2024, 1, 30))].org_name == "Acme"
    assert named[("o2", D(2024, 1, 30))].current_arr == 150000.0
    assert named[("o3", D(2024, 1, 30))].org_name is None


def test_ai_adoption(marts):
    got = rows(marts.adoption, "org_id", "org_name", "arr", "distinct_ai_features",
               "ai_event_count", "unique_ai_users", "ai_tickets_pct", "ai_features_used",
               "is_ai_adopter", "effective_adoption_score", "adoption_tier")
    assert got == [
        ("o1", "Acme", 300000.0, 2, 2, 2, 40.0, "ai_response, email", 1, 47.5, "At-Risk"),
        ("o3", None, None, 1, 1, 1, 100.0, "ai_search", 1, 68.5, "Growing"),
    ]


def test_readiness(marts):
    got = rows(marts.readiness, "org_id", "arr", "engagement_level", "health_score",
               "reference_readiness_score", "retention_risk", "case_study_ready", "reference_tier")
    assert got == [
        ("o1", 300000.0, 3, 72.5, 89.6, "Medium", False, "Tier 2"),
        ("o2", 150000.0, 1, 77.8, 80.2, "Medium", False, "Tier 3"),
        ("o3", None, 1, 67.3, 76.6, "High", False, "Not Ready"),
    ]
    assert marts.readiness.columns == [
        "org_id", "org_name", "arr", "engagement_level", "health_score",
        "reference_readiness_score", "retention_risk", "case_study_ready", "_loaded_at",
        "reference_tier"]
