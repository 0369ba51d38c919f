"""Versioned tables, merges by key and column sync."""

from __future__ import annotations

import tempfile

import pytest

from usagelens.sinks.tables import VersionedTable
from usagelens.sinks.upsert import DuplicateKeyError, merge_into, sync_columns, upsert_by_key


def test_upsert_replaces_matched_and_keeps_absent(spark):
    existing = spark.createDataFrame([("o1", 1.0), ("o2", 2.0)], "org_id string, score double")
    updates = spark.createDataFrame([("o1", 9.0), ("o3", 3.0)], "org_id string, score double")
    merged = sorted(tuple(r) for r in upsert_by_key(existing, updates, ["org_id"]).collect())
    assert merged == [("o1", 9.0), ("o2", 2.0), ("o3", 3.0)]


def test_merge_is_idempotent_and_versioned(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    first = spark.createDataFrame([("o1", 1.0), ("o2", 2.0)], "org_id string, score double")
    update = spark.createDataFrame([("o1", 5.0)], "org_id string, score double")
    merge_into(table, first, ["org_id"])
    once = sorted(tuple(r) for r in merge_into(table, update, ["org_id"]).collect())
    twice = sorted(tuple(r) for r in merge_into(table, update, ["org_id"]).collect())
    assert once == twice == [("o1", 5.0), ("o2", 2.0)]
    assert [c.seq for c in table.commits()] == [1, 2, 3]


def test_merge_rejects_repeated_keys(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    dupes = spark.createDataFrame([("o1", 1.0), ("o1", 2.0)], "org_id string, score double")
    with pytest.raises(DuplicateKeyError):
        merge_into(table, dupes, ["org_id"])
    assert not table.exists()


def test_sync_columns_follows_the_updates(spark):
    old = spark.createDataFrame([("o1", 1, "gone")], "org_id string, n int, dropped string")
    new = spark.createDataFrame([("o2", 2.5, "x")], "org_id string, n double, added string")
    synced = sync_columns(old, new)
    assert synced.schema == new.schema
    assert synced.collect()[0].asDict() == {"org_id": "o1", "n": 1.0, "added": None}


def test_uncommitted_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    table = VersionedTable(spark, root)
    table.write(spark.createDataFrame([("a",)], "k string"))
    # A write that died before its commit leaves a folder no reader follows.
    spark.createDataFrame([("b",)], "k string").write.parquet(f"{root}/v000002-orphan")
    assert [r.k for r in table.read().collect()] == ["a"]
    table.write(spark.createDataFrame([("c",)], "k string"))
    assert [r.k for r in table.read().collect()] == ["c"]
