"""Exactly-once landing of micro-batches on plain Parquet.

Each batch is written to a fresh folder and then committed with its batch
id. A batch id that is already committed is skipped, so a replayed batch
after a restart is neither lost nor counted twice, and a folder whose
commit never happened is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens.sinks.tables import append_json_log, read_json_log

BATCH_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class BatchLog:
    """Append-only table of committed micro-batches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def committed(self) -> dict[int, str]:
        rows = read_json_log(self.spark, f"{self.root}/_commits", BATCH_COMMIT_SCHEMA)
        out: dict[int, str] = {}
        for row in sorted(rows, key=lambda r: r.committed_at):
            out.setdefault(row.batch_id, row.folder)
        return out

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Land one batch; returns False when that batch id was already committed."""
        if batch_id in self.committed():
            return False
        folder = f"batch={batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{folder}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_json_log(self.spark, f"{self.root}/_commits", [(batch_id, folder, now)],
                        BATCH_COMMIT_SCHEMA)
        return True

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        folders = self.committed()
        chosen = [f for b, f in sorted(folders.items()) if batch_ids is None or b in batch_ids]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in chosen])
