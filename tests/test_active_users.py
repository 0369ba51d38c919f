"""Rolling active users against sets of actors. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from usagelens.operators.active_users import ActiveUserSummaries, daily_summaries, rolling_active_users

SCHEMA = "org_id string, activity_date date, distinct_id string"
AS_OF = dt.date(2025, 1, 1)


def _events() -> list[tuple]:
    draw, rows = random.Random(8), []
    for _ in range(900):
        day = AS_OF - dt.timedelta(draw.choice([0, 1, 5, 6, 7, 27, 28, 29, 55, 90, 91, 120, -1]))
        rows.append((draw.choice(["a", "b", ""]), day, draw.choice([None, "org-a", *(f"u{n}" for n in range(40))])))
    return [*rows, ("c", dt.date(1969, 12, 30), "u1"), ("a", None, "u1")]


def _expected(events) -> list[tuple]:
    found = []
    for org in {e[0] for e in events}:
        own = [(day, actor) for o, day, actor in events if o == org and day and day <= AS_OF]
        for day in {d + dt.timedelta(n) for d, _ in own for n in range(28)}:
            if day <= AS_OF:
                inside = {n: [a for d, a in own if 0 <= (day - d).days < n] for n in (1, 7, 28)}
                found.append((org, day, len(inside[28]), *(float(len(set(inside[n]) - {None})) for n in (1, 7, 28))))
    return sorted(found)


def test_windows_equal_sets_of_actors(spark):
    events = _events()
    found = rolling_active_users(daily_summaries(spark.createDataFrame(events, SCHEMA)), AS_OF)
    assert found.columns == ["org_id", "day", "events_28d", "approx_users_1d", "approx_users_7d", "approx_users_28d"]
    assert sorted(map(tuple, found.collect())) == _expected(events)


def test_a_new_day_adds_only_its_own_summaries(spark):
    events = spark.createDataFrame(_events(), SCHEMA)
    summaries = ActiveUserSummaries(spark, tempfile.mkdtemp(prefix="summaries-"))
    new = F.coalesce(F.col("activity_date") == F.lit(AS_OF), F.lit(False))
    summaries.add(events.where(~new))
    summaries.add(events.where(new), [(AS_OF - dt.date(1970, 1, 1)).days])
    assert sorted(map(tuple, rolling_active_users(summaries.read(), AS_OF).collect())) == _expected(_events())


def test_large_numbers_stay_close(spark):
    rows = spark.range(200_000).select(F.lit("a").alias("org_id"), F.date_sub(F.lit(AS_OF), (F.col("id") % 20).cast("int")).alias("activity_date"),
                                       (F.col("id") % 60_000).cast("string").alias("distinct_id"))
    last = rolling_active_users(daily_summaries(rows), AS_OF).where(F.col("day") == F.lit(AS_OF)).first()
    assert last.events_28d == 200_000 and abs(last.approx_users_28d / 60_000 - 1) < 0.05
