"""A hot actor with a third of the rows and an id with many copies.

Results must stay exact, and the plans must combine map-side before each
shuffle so that no task receives the hot group whole. All rows are made up
for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from fixtures import GOLDEN_ACCOUNTS, GOLDEN_ORGS, GOLDEN_USERS
from usagelens.plans import reports
from usagelens.sources import ACCOUNTS_SCHEMA, EVENTS_SCHEMA, ORGANIZATIONS_SCHEMA, USERS_SCHEMA

NAMES = ["issue:click", "ai_search:run", "frontend:view", "email:sent", "knowledge_base:view"]


def _feed(n: int = 600) -> list[tuple]:
    rnd = random.Random(7)
    base = dt.datetime(2024, 12, 1, 9)
    rows = []
    for i in range(n):
        actor = "org-o1" if i % 3 == 0 else rnd.choice(["u1", "u2", "u3", "u4", "u9", None])
        ts = base + dt.timedelta(days=rnd.randint(0, 30), minutes=i)
        extracted = ts + dt.timedelta(hours=rnd.randint(1, 90))
        rows.append((f"e{i}", rnd.choice(NAMES), actor, ts, None, "t1", extracted, {"changes": None}))
    hot = rows[0]
    for k in range(60):  # one id delivered again and again, some copies exactly equal
        extracted = hot[6] + dt.timedelta(minutes=k % 7)
        changes = ["x"] if k % 5 == 0 else None
        rows.append((hot[0], NAMES[k % 5], hot[2], hot[3], None, "t1", extracted, {"changes": changes}))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def location(spark):
    folder = tempfile.mkdtemp(prefix="skewed-")
    for name, rows, schema in (("product_events", _feed(), EVENTS_SCHEMA),
                               ("app_users", GOLDEN_USERS, USERS_SCHEMA),
                               ("organizations", GOLDEN_ORGS, ORGANIZATIONS_SCHEMA),
                               ("crm_accounts", GOLDEN_ACCOUNTS, ACCOUNTS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hot_groups_combine_before_the_shuffle(spark, location):
    from usagelens.plans.marts import Marts

    plan = Marts(spark, location).daily._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count(1)" in plan
    assert "partial_sum(_actor" in plan
    # Events are read and joined with the directory once, already counted.
    assert plan.count("product_events.parquet") == plan.count("app_users.parquet") == 1
    join, counting = plan.index("_user_id"), plan.index("partial_count(1)")
    assert join < counting
    audit = reports.sync_flag_audit(spark, location)._jdf.queryExecution().executedPlan().toString()
    assert "Window [" not in audit
    assert "HashAggregate(keys=[uuid" in audit and "partial_count(" in audit
