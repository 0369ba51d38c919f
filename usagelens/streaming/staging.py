"""Continuous staging: the newest clean version per event id, kept current."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators.staging import STAGED_EVENT_COLUMNS
from usagelens.sinks.batch_log import BatchLog
from usagelens.sinks.daily_store import DailyPartitionStore
from usagelens.streaming.sources import start_batches
from usagelens.streaming.state import UPDATE_SCHEMA, kept_version_updates, staged_rows

STAGED_SCHEMA = "uuid string, event string, distinct_id string, timestamp timestamp, " \
                "activity_date date, org_id_direct string, event_source string, event_category string"


class StagingStream:
    """Stages an event stream into a day-partitioned table under ``root``.

    Spark's state store keeps each id's kept version (``streaming.state``).
    Every micro-batch lands its changed ids in a batch log (exactly once per
    batch id), then rewrites only the days those ids' versions touch: the
    current rows of those days minus the changed ids, plus their new kept
    versions. A batch therefore reads the days it touches, never the whole
    history. ``after_days`` lets a subclass rebuild what depends on them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.updates = BatchLog(spark, f"{self.root}/updates", UPDATE_SCHEMA)
        self.staged = DailyPartitionStore(spark, f"{self.root}/staged")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.append(batch.select(*UPDATE_SCHEMA.fieldNames()), batch_id)
        changed = self.updates.read([batch_id])
        days = sorted(r.day for r in changed.select(F.explode("days").alias("day")).distinct().collect())
        prefix = f"batch{batch_id:010d}-"
        if not self.staged.has_run(prefix):
            current = self.staged.read(days, schema=STAGED_SCHEMA)
            kept = current.join(changed.select("uuid"), "uuid", "left_anti").unionByName(
                staged_rows(changed))
            self.staged.write_days(kept, days, run=prefix + uuid.uuid4().hex[:8], cluster_by=("uuid",))
        self.after_days(batch_id, days)

    def after_days(self, batch_id: int, days: list[int]) -> None:
        """Hook run once the staged rows of ``days`` are current."""

    def run(self, stream: DataFrame, processing_time: str | None = None):
        """Consume the stream, restartable from the checkpoint; by default
        everything available, then stop."""
        return start_batches(kept_version_updates(stream).writeStream.outputMode("update"),
                             self._absorb, self.checkpoint, processing_time)

    def table(self) -> DataFrame:
        """The staged events as of the last completed batch."""
        return self.staged.read(schema=STAGED_SCHEMA).select(*STAGED_EVENT_COLUMNS)

    def publish(self, name: str = "stage_product_events") -> DataFrame:
        table = self.table()
        table.createOrReplaceTempView(name)
        return table
