"""Scheduled runs over a lasting store. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_EVENTS, GOLDEN_USERS, event_row, sources
from sql_compare import normalize
from usagelens.operators.activity import DAILY_COLUMNS
from usagelens.plans.marts import Marts
from usagelens.plans.warehouse import Warehouse

COLUMNS = [c for c in DAILY_COLUMNS if c != "_loaded_at"]
FIRST, SECOND, THIRD = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def _version(extracted, uuid, event, actor, day, changes=None, ts=True):
    row = list(event_row(uuid, 1, event, actor, day, changes, ts=ts))
    row[6] = extracted and dt.datetime.fromisoformat(extracted)
    return tuple(row)


EVENTS = [
    *GOLDEN_EVENTS,
    _version(None, "n1", "issue:click", "u1", "2024-01-05"),                       # never stamped: read by every run
    _version("2024-02-01 00:00:00", "e5", "frontend:view", "u1", "2024-01-03"),    # moves a day; leaves 01-02 empty
    _version("2024-02-01 23:59:59", "e1", "issue:click", "u1", "2024-01-30", ["x"]),  # flagged: changes nothing
    _version("2024-02-01 10:00:00", "e7", "billing:refund", "u3", "2024-01-30"),   # extracted again, no change
    _version("2024-02-02 00:00:00", "e13", "issue:created", "u1", "2023-01-15"),   # a late backfill
    _version("2024-02-02 01:00:00", "e12", "issue:click", "u3", "2023-11-02", ts=False),  # loses its time
    _version("2024-02-02 02:00:00", "e5", "ai_search:run", "org-o3", "2024-01-02"),  # moves back, to another organization
]


def _daily(warehouse):
    return normalize(warehouse.daily().select(*COLUMNS).collect())


def _rebuilt(spark, last, **tables):
    known = sources(spark, events=[e for e in EVENTS if e[6] is None or e[6].date() <= last], **tables)
    return normalize(Marts(spark, sources=known).daily.select(*COLUMNS).collect())


def test_every_run_equals_a_rebuild(spark):
    warehouse, tables = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-")), sources(spark, events=EVENTS)
    for day in (FIRST, SECOND, THIRD):
        warehouse.run(tables, day, scores=day != SECOND)
        assert _daily(warehouse) == _rebuilt(spark, day)
    days = [set(c.days) for c in warehouse.daily_days.commits()]
    # The second run wrote the days that e5 left and joined, and that of e7, whose newer copy has a newer rank.
    assert [(dt.date(1970, 1, 1) + dt.timedelta(d)).isoformat() for d in sorted(days[1])] == ["2024-01-02", "2024-01-03", "2024-01-30"]
    assert warehouse.resolved().count() == Marts(spark, sources=tables).resolved.count()
    assert warehouse.staged().count() == Marts(spark, sources=tables).staged.count()
    written = [(r.run_date, r.table_name) for r in warehouse.finished_runs().collect()]
    assert len(written) == len(set(written)) == 7


@pytest.mark.parametrize("stop", ["absorb", "resolved", "daily", "adoption", "record"])
def test_a_stopped_run_goes_on(spark, monkeypatch, stop):
    root, tables = tempfile.mkdtemp(prefix="warehouse-"), sources(spark, events=EVENTS)
    Warehouse(spark, root).run(tables, FIRST)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    stopped = Warehouse(spark, root)
    target = {"absorb": (stopped.versions, "write_days"), "resolved": (stopped.resolved_days, "write_days"), "daily": (stopped.daily_days, "write_days"),
              "adoption": (stopped.readiness, "write"), "record": (stopped, "daily")}[stop]
    if stop == "record":
        stopped.score = fail
    else:
        monkeypatch.setattr(*target, fail)
    with pytest.raises(RuntimeError, match="stopped"):
        stopped.run(tables, THIRD, scores=True)
    resumed = Warehouse(spark, root)
    resumed.run(tables, THIRD, scores=True)
    assert _daily(resumed) == _rebuilt(spark, THIRD)
    assert len(resumed.adoption.commits()) == len(resumed.readiness.commits()) == 1
    commits = len(resumed.daily_days.commits())
    again = Warehouse(spark, root)
    again.run(tables, THIRD, scores=True)
    assert len(again.daily_days.commits()) == commits == 2


def test_versions_are_shuffled_once_on_their_way_to_their_days(spark, monkeypatch):
    warehouse, tables = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-")), sources(spark, events=EVENTS)
    write, shuffles = warehouse.versions.write_days, []

    def record(rows, *args, cluster_by, **kwargs):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        shuffles.append(len(re.findall("Exchange (?:hash|range)partitioning", plan)) + bool(cluster_by))
        return write(rows, *args, cluster_by=cluster_by, **kwargs)

    monkeypatch.setattr(warehouse.versions, "write_days", record)
    for day in (FIRST, SECOND):
        warehouse.absorb(tables.events.where(F.col("_airbyte_extracted_at") < F.lit(day + dt.timedelta(1))), str(day), None)
    assert shuffles == [1, 1]


def test_lookup_of_few_ids_does_not_shuffle_the_whole_index(spark):
    warehouse, tables = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-")), sources(spark, events=EVENTS)
    warehouse.absorb(tables.events, "first", None)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = warehouse.index.find(spark.createDataFrame([("e1",), ("unknown",)], "uuid string"), [c.run for c in warehouse.versions.commits()])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r.uuid for r in found.collect()] == ["e1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan


def test_changed_directories_reach_old_days(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    warehouse.run(sources(spark, events=EVENTS), FIRST)
    moved = [("u1", "o2", *row[2:]) if row[0] == "u1" else row for row in GOLDEN_USERS]
    warehouse.run(sources(spark, events=EVENTS, users=moved), SECOND)
    assert _daily(warehouse) == _rebuilt(spark, SECOND, users=moved)


def test_reports_read_only_the_days_they_need(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    warehouse.run(sources(spark, events=EVENTS), FIRST)
    recent = Marts(spark, sources=sources(spark), store=warehouse.root).daily.where(F.col("activity_date") >= "2024-01-30")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.activity_date for r in recent.collect()} == {dt.date(2024, 1, 30)}
