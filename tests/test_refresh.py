"""Incremental refresh of the daily mart equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fixtures import GOLDEN_EVENTS, event_row, sources
from sql_compare import normalize
from usagelens.operators.activity import DAILY_COLUMNS
from usagelens.plans.marts import Marts
from usagelens.plans.warehouse import Warehouse

CUTOFF = dt.datetime(2024, 2, 1)
COLS = [c for c in DAILY_COLUMNS if c != "_loaded_at"]


def _late(uuid, event, actor, day, changes=None, ts=True):
    """A version extracted after the cutoff (2024-02-05 at noon)."""
    row = list(event_row(uuid, 1, event, actor, day, changes, ts=ts))
    row[6] = dt.datetime(2024, 2, 5, 12)
    return tuple(row)


LATE_EVENTS = [
    _late("e5", "frontend:view", "u1", "2024-01-03"),              # moves; leaves 01-02 empty
    _late("e4", "knowledge_base:view", "u1", "2024-01-30", ["x"]),  # flagged newest: no change
    _late("e1", "issue:click", "u1", "2024-01-30", ["x"]),          # flagged newest: older survives
    _late("e13", "issue:created", "u1", "2023-01-15"),              # far older than any day so far
    _late("e12", "issue:click", "u3", "2023-11-02", ts=False),      # loses its time: null-day group
    event_row("e14", None, "ai_search:run", "u2", "2024-01-30"),    # never stamped: always new
]


def _rebuild(spark, events):
    return Marts(spark, sources=sources(spark, events=events)).daily.select(*COLS)


def test_refresh_equals_rebuild(spark):
    all_events = GOLDEN_EVENTS + LATE_EVENTS
    src = sources(spark, events=all_events)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"))
    before = F.coalesce(F.col("_airbyte_extracted_at") < F.lit(CUTOFF), F.lit(False))
    warehouse.refresh(src, src.events.where(before), "first", CUTOFF)
    first = normalize(warehouse.daily().select(*COLS).collect())
    assert first == normalize(_rebuild(spark, GOLDEN_EVENTS).collect())
    new_rows = src.events.where(~before)
    warehouse.refresh(src, new_rows, "second", CUTOFF)
    refreshed = normalize(warehouse.daily().select(*COLS).collect())
    assert refreshed == normalize(_rebuild(spark, all_events).collect())
    days = {r[4] for r in refreshed}
    assert dt.date(2024, 1, 2) not in days and dt.date(2024, 1, 3) in days and None in days
    # Absorbing the same versions again changes nothing.
    warehouse.refresh(src, new_rows, "third", CUTOFF)
    assert normalize(warehouse.daily().select(*COLS).collect()) == refreshed
    assert warehouse.daily_days.commits()[-1].days == []


def test_uncommitted_refresh_is_ignored(spark):
    src = sources(spark)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"))
    warehouse.refresh(src, src.events, "first", CUTOFF)
    before = normalize(warehouse.daily().select(*COLS).collect())
    # Data written by a run that stopped before its commit.
    Marts(spark, sources=src).daily.withColumn("day", F.lit(19752)).write.partitionBy("day").parquet(
        f"{warehouse.daily_days.data_path}/run=stopped")
    assert normalize(warehouse.daily().select(*COLS).collect()) == before
