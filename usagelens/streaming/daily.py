"""Continuous upkeep of the daily mart from the event stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.activity import org_daily_activity
from usagelens.operators.staging import resolve_orgs
from usagelens.sinks.daily_store import DailyPartitionStore
from usagelens.sources import SourceTables
from usagelens.streaming.staging import STAGED_SCHEMA, StagingStream


class DailyActivityStream(StagingStream):
    """Keeps a day-partitioned daily mart equal to a rebuild over all events seen.

    On top of streaming staging, each batch rebuilds the daily rows of the
    days it touched (including days its events moved away from) from the
    staged rows of just those days, and commits them with one store commit
    per batch. A batch replayed after a restart finds its commit and does
    nothing. The dimensions are read as they stand at each batch.
    """

    def __init__(self, spark: SparkSession, root: str, sources: SourceTables):
        super().__init__(spark, root)
        self.sources = sources
        self.daily = DailyPartitionStore(spark, f"{self.root}/daily")

    def after_days(self, batch_id: int, days: list[int]) -> None:
        prefix = f"batch{batch_id:010d}-"
        if self.daily.has_run(prefix):
            return
        staged = self.staged.read(days, schema=STAGED_SCHEMA)
        resolved = resolve_orgs(staged, self.sources.users)
        rows = org_daily_activity(resolved, self.sources.organizations, self.sources.accounts)
        self.daily.write_days(rows, days, run=prefix + uuid.uuid4().hex[:8])

    def table(self) -> DataFrame:
        """The daily mart as of the last completed batch."""
        return self.daily.read()
