"""Jobs over an empty event feed return no rows instead of failing; category rules by hand."""

from __future__ import annotations

import tempfile

import pytest

from fixtures import AS_OF, sources
from usagelens.functions.columns import classify_event
from usagelens.plans.marts import Marts
from usagelens.sinks.daily_store import DailyPartitionStore
from usagelens.sinks.tables import VersionedTable, replace_table


def test_daily_mart_without_events_can_be_published_and_read(spark):
    daily = Marts(spark, sources=sources(spark, events=[]), as_of=AS_OF).daily
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    back = replace_table(table, daily, partition_by="activity_date", cluster_by=["org_id"])
    assert back.count() == 0 and set(back.columns) == set(daily.columns)


def test_daily_store_without_rows_keeps_its_columns(spark):
    daily = Marts(spark, sources=sources(spark, events=[]), as_of=AS_OF).daily
    store = DailyPartitionStore(spark, tempfile.mkdtemp(prefix="ds-"))
    store.write_days(daily, None, full=True)
    assert store.read().count() == 0 and set(store.read().columns) == set(daily.columns)


@pytest.mark.parametrize("name, category", [
    ("knowledge_base:view", "Knowledge Base"), ("knowledge-base:view", "Other"), ("email:sent", "AI Features"),
    ("issue:ai_click", "Issue Management"), ("frontend:view", "Frontend/Navigation"), ("thai", "Other")])
def test_event_categories(spark, name, category):
    row = spark.createDataFrame([(name,)], "event string")
    assert row.select(classify_event(row.event)).first()[0] == category
