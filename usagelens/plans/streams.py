"""Streaming jobs over the landed event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.activity import USAGE_COLUMNS
from usagelens.session import fresh_dir
from usagelens.sources import EVENTS_SCHEMA, load_sources, table_path
from usagelens.streaming.daily import DailyActivityStream
from usagelens.streaming.sources import events_stream
from usagelens.streaming.staging import StagingStream

EVENTS_FILE = "product_events.parquet"
STREAM_DAILY_COLUMNS = (*USAGE_COLUMNS, "org_name", "current_arr", "is_paying_customer")


def _event_feed(spark: SparkSession, location: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the landed event table, whether it is one file or a folder of parts."""
    path = table_path(location, "product_events")
    files = spark.read.schema(EVENTS_SCHEMA).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + EVENTS_FILE)
    if single:
        return events_stream(spark, location, EVENTS_FILE, max_files_per_trigger)
    return events_stream(spark, path, None, max_files_per_trigger)


def stream_stage_events(spark: SparkSession, location: str, store: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage the event feed as a stream and publish the staged table."""
    job = StagingStream(spark, store or fresh_dir(spark, "stream-staging"))
    job.run(_event_feed(spark, location, max_files_per_trigger))
    return job.publish()


def stream_org_daily_activity(spark: SparkSession, location: str, store: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily mart current from the event stream; returns the table."""
    job = DailyActivityStream(spark, store or fresh_dir(spark, "stream-daily"),
                              load_sources(spark, location))
    job.run(_event_feed(spark, location, max_files_per_trigger))
    return job.table().select(*STREAM_DAILY_COLUMNS)
