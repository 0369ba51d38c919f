"""Streaming staging and daily upkeep equal their batch counterparts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sql_compare import normalize
from usagelens.operators.activity import USAGE_COLUMNS
from usagelens.operators.staging import STAGED_EVENT_COLUMNS
from usagelens.plans.marts import Marts
from usagelens.sources import EVENTS_SCHEMA, load_sources
from usagelens.streaming.daily import DailyActivityStream
from usagelens.streaming.sources import events_stream
from usagelens.streaming.staging import StagingStream


def _split_feed(spark, location: str, parts: int) -> str:
    """Write the raw events as ``parts`` files in a scrambled order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    events = load_sources(spark, location).events
    bucket = F.pmod(F.xxhash64("uuid", "_airbyte_extracted_at", "event"), F.lit(parts))
    for i in range(parts):
        events.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part{parts - i:03d}")
    return folder


def _stream(spark, folder: str):
    return spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(
        f"{folder}/*")


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_stream_staging_equals_batch_with_restart(spark, location):
    feed = _split_feed(spark, location, 5)
    root = tempfile.mkdtemp(prefix="stream-staging-")
    # First run sees three files; the rest arrive after a stop.
    partial = tempfile.mkdtemp(prefix="feed-partial-")
    names = sorted(os.listdir(feed))
    for name in names[:3]:
        os.symlink(os.path.join(feed, name), os.path.join(partial, name))
    job = StagingStream(spark, root)
    job.run(_stream(spark, partial))
    for name in names[3:]:
        os.symlink(os.path.join(feed, name), os.path.join(partial, name))
    StagingStream(spark, root).run(_stream(spark, partial))
    got = StagingStream(spark, root).publish()
    want = Marts(spark, location).staged
    cols = list(STAGED_EVENT_COLUMNS)
    assert normalize(got.select(*cols).collect()) == normalize(want.select(*cols).collect())
    assert len(job.updates.committed()) == 5


def test_state_is_kept_in_rocksdb(spark, location):
    job = StagingStream(spark, tempfile.mkdtemp(prefix="stream-state-"))
    query = job.run(_stream(spark, _split_feed(spark, location, 1)))
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == job.table().count()
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])


def test_stream_daily_equals_rebuild(spark, location):
    feed = _split_feed(spark, location, 4)
    root = tempfile.mkdtemp(prefix="stream-daily-")
    sources = load_sources(spark, location)
    job = DailyActivityStream(spark, root, sources)
    job.run(_stream(spark, feed))
    # A restart with nothing new changes nothing.
    DailyActivityStream(spark, root, sources).run(_stream(spark, feed))
    cols = [*USAGE_COLUMNS, "org_name", "current_arr", "is_paying_customer"]
    got = job.table().select(*cols)
    want = Marts(spark, location).daily.select(*cols)
    assert normalize(got.collect()) == normalize(want.collect())


def test_events_stream_reads_one_table_of_a_folder(spark, location):
    stream = events_stream(spark, location, "product_events.parquet")
    assert stream.isStreaming
    assert stream.schema == EVENTS_SCHEMA


def test_stream_job_reads_a_folder_of_parts(spark, location):
    from usagelens.plans import streams

    folder = tempfile.mkdtemp(prefix="landed-")
    src = load_sources(spark, location)
    src.events.repartition(3).write.parquet(f"{folder}/product_events.parquet")
    for name, df in (("app_users", src.users), ("organizations", src.organizations),
                     ("crm_accounts", src.accounts)):
        df.write.parquet(f"{folder}/{name}.parquet")
    got = streams.stream_stage_events(spark, folder)
    assert got.count() == Marts(spark, location).staged.count()
