"""Hand-sized inputs whose expected marts are worked out by hand.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources import (
    ACCOUNTS_SCHEMA,
    EVENTS_SCHEMA,
    ORGANIZATIONS_SCHEMA,
    USERS_SCHEMA,
    SourceTables,
)

AS_OF = dt.date(2024, 2, 1)


def _at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


def event_row(uuid, version, event, actor, day, changes=None, meta=True, ts=True):
    """One raw event version; version ``v`` is extracted on 2024-01-31 at hour v."""
    extracted = _at("2024-01-31", version) if version is not None else None
    meta_value = {"changes": changes} if meta else None
    return (uuid, event, actor, _at(day) if ts else None, '{"k": 1}', "t1", extracted, meta_value)


GOLDEN_EVENTS = [
    event_row("e1", 1, "issue:click", "u1", "2024-01-30"),
    event_row("e1", 2, "ai_response:generated", "u1", "2024-01-30"),
    event_row("e2", 1, "issue:ai_summary", "u2", "2024-01-30"),
    event_row("e2", 2, "frontend:view", "u2", "2024-01-30", changes=["x"]),
    event_row("e3", 1, "email:sent", "org-o1", "2024-01-30"),
    event_row("e4", 1, "knowledge_base:view", "u1", "2024-01-30"),
    event_row("e5", 1, "frontend:view", "u1", "2024-01-02"),
    event_row("e6", 1, "ai_search:run", "u1", "2024-01-01"),
    event_row("e7", 1, "billing:refund", "u3", "2024-01-30"),
    event_row("e8", 1, "issue:click", "u4", "2024-01-30"),
    event_row("e9", 1, "issue:click", "u9", "2024-01-30"),
    event_row("e10", 1, "ai_search:run", "org-o3", "2024-01-30"),
    event_row("e11", 1, "issue:click", "u1", "2024-01-30", changes=[]),
    event_row("e12", 1, "issue:click", "u3", "2023-11-02"),
]

GOLDEN_USERS = [
    ("u1", "o1", "Ann", "ann@example.com", "active", False),
    ("u2", "o1", "Bo", "bo@example.com", "active", False),
    ("u3", "o2", "Cy", "cy@example.com", "active", False),
    ("u4", None, "Di", "di@example.com", "active", False),
    ("u5", "o1", "Ed", "ed@example.com", "inactive", True),
]

GOLDEN_ORGS = [
    ("o1", "Acme", None, None),
    ("o2", "Birch", None, None),
]

GOLDEN_ACCOUNTS = [
    ("a1", "o1", None, None, None, None, 300000.0, None),
    ("a2", "o2", None, None, None, None, 150000.0, None),
    ("a3", "o2", None, None, None, None, 999999.0, None),
]


def sources(spark: SparkSession, events=None, users=None, orgs=None, accounts=None) -> SourceTables:
    """Source tables from in-memory rows (the golden set by default)."""
    return SourceTables(
        events=spark.createDataFrame(GOLDEN_EVENTS if events is None else events, EVENTS_SCHEMA),
        users=spark.createDataFrame(GOLDEN_USERS if users is None else users, USERS_SCHEMA),
        organizations=spark.createDataFrame(GOLDEN_ORGS if orgs is None else orgs, ORGANIZATIONS_SCHEMA),
        accounts=spark.createDataFrame(GOLDEN_ACCOUNTS if accounts is None else accounts,
                                       ACCOUNTS_SCHEMA),
    )


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Sorted tuples of selected columns, for order-free comparison."""
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
