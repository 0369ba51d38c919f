"""Staging equals a brute-force model on random feeds, whatever the row order."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from usagelens.functions.columns import CategoryRules
from usagelens.operators.staging import stage_events
from usagelens.sources import EVENTS_SCHEMA

# Made-up event names and actors, including odd spellings the feed carries.
NAMES = ["issue:click", "ai_search:run", "email:sent", "frontend:view", "knowledge_base:view",
         "Issue:Click", " issue:click", "openai", "billing:paid", "xai", None]
ACTORS = ["u1", "u2", "org-o1", "org-", "ORG-o2", " u1", None]
BASE = dt.datetime(2024, 7, 1)

version = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.sampled_from(NAMES),
    st.sampled_from(ACTORS),
    st.one_of(st.none(), st.integers(0, 5).map(lambda d: BASE + dt.timedelta(days=d, hours=12))),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(days=10, hours=h))),
    st.sampled_from(["none", "empty", "flag", "nostruct"]),
)


def _row(v):
    uuid, event, actor, ts, extracted, meta = v
    meta_value = {"none": {"changes": None}, "empty": {"changes": []}, "flag": {"changes": ["x"]},
                  "nostruct": None}[meta]
    return (uuid, event, actor, ts, None, None, extracted, meta_value)


def _like_ai(name: str) -> bool:
    return any(name[i:i + 2] == "ai" and len(name) > i + 2 for i in range(len(name)))


def _category(name):
    if name is None:
        return "Other"
    if name.startswith("issue:"):
        return "Issue Management"
    if _like_ai(name):
        return "AI Features"
    if name.startswith("frontend:"):
        return "Frontend/Navigation"
    if name.startswith("knowledge_base:"):
        return "Knowledge Base"
    return "Other"


def brute_force(rows):
    """Staging spelled out in plain Python."""
    clean = [r for r in rows if r[7] is None or r[7]["changes"] is None]
    best = {}

    def key(r):
        # Newest first, nulls last: a present value beats a missing one.
        return tuple((v is not None, v if v is not None else 0) for v in (r[6], r[3], r[1], r[2]))

    for r in clean:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    out = []
    for r in best.values():
        actor = r[2]
        system = actor is not None and actor.startswith("org-")
        out.append((r[0], r[1], actor, r[3], r[3].date() if r[3] else None,
                    actor[4:] if system else None, "system_level" if system else "user_level",
                    _category(r[1])))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=14), st.randoms())
def test_staging_matches_brute_force(spark, versions, rnd: random.Random):
    rows = [_row(v) for v in versions]
    shuffled = rows + rows[: len(rows) // 2]  # duplicate delivery changes nothing
    rnd.shuffle(shuffled)
    got = stage_events(spark.createDataFrame(shuffled, EVENTS_SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def test_custom_rules_apply_in_order(spark):
    rules = CategoryRules(rules=(("Billing", ("billing:%",)), ("AI Features", ("ai\\_%",))), fallback="Misc")
    rows = [_row(("a", "billing:paid", "u1", BASE, BASE, "none")),
            _row(("b", "ai_x:y", "u1", BASE, BASE, "none")),
            _row(("c", "email:sent", "u1", BASE, BASE, "none"))]
    got = {r.uuid: r.event_category for r in stage_events(spark.createDataFrame(rows, EVENTS_SCHEMA),
                                                           rules).collect()}
    assert got == {"a": "Billing", "b": "AI Features", "c": "Misc"}
