"""Monthly retention of AI features, worked out by hand."""

from __future__ import annotations

import datetime as dt

from usagelens.operators.reports import ai_feature_retention


def test_only_the_following_month_counts(spark):
    def used(org, event, *days, ai=1):
        return [(org, event, dt.date.fromisoformat(day), ai) for day in days]

    rows = [*used("o1", "ai_search:run", "2024-09-30", "2024-09-01", "2024-10-15"),
            *used("o2", "ai_search:open", "2024-09-10", "2024-11-02"),  # skips October
            *used("o3", "ai_search", "2024-09-05", "2024-10-31"),
            *used("o1", "issue:click", "2024-09-01", ai=0),
            *used("o4", "ai_search:run", "2024-12-01"),  # January isn't over
            ("o5", "ai_search:run", None, 1)]
    resolved = spark.createDataFrame(rows, "org_id string, event string, activity_date date, is_ai_event int")
    found = sorted(map(tuple, ai_feature_retention(resolved, "2025-01-01").collect()))
    assert found == [("ai_search", dt.date(2024, 9, 1), 3, 2, 0.6667), ("ai_search", dt.date(2024, 10, 1), 2, 0, 0.0),
                     ("ai_search", dt.date(2024, 11, 1), 1, 0, 0.0)]
