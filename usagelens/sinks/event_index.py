"""Where each event's kept version lies: its day, and what decides between versions.

An update appends the entries it changes; the newest entry of an id holds. So a
refresh finds the days that new versions touch from a narrow table, without
reading the events of other days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.columns import day_key, utc_date
from usagelens.operators.staging import version_rank

ENTRY_COLUMNS = ("uuid", "day", "rank", "version")

# Up to this many ids are looked up by sending their hashes (8 bytes each) to every task.
SENT_IDS = 1_000_000


def index_entries(versions: DataFrame) -> DataFrame:
    """One entry per version: its id, day, rank among versions and a hash that tells equal ranks apart."""
    return versions.select("uuid", day_key(utc_date(F.col("timestamp"))).alias("day"), version_rank().alias("rank"),
                           F.xxhash64("event", "distinct_id").alias("version"))


class EventIndex:
    """Append-only entries under ``root``, a folder per run. The caller knows which runs are complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType.fromDDL(
            "uuid string, day int, rank struct<extracted: timestamp, at: timestamp>, version long")

    def append(self, versions: DataFrame, run: str) -> None:
        index_entries(versions).write.parquet(f"{self.root}/run={run}")

    def find(self, ids: DataFrame, runs: Iterable[str]) -> DataFrame:
        """The newest entry of each of ``ids`` (``uuid``) in ``runs``; unknown ids have none."""
        folders = [f"{self.root}/run={run}" for run in runs]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        entries = self.spark.read.schema(self.schema).parquet(*folders)
        if ids.count() <= SENT_IDS:
            # Hashes of the ids reach every task, so only entries that may match are moved.
            hashes = ids.select(F.xxhash64("uuid").alias("_hash")).distinct()
            entries = entries.join(F.broadcast(hashes), F.xxhash64("uuid") == F.col("_hash"), "left_semi")
        entries = entries.join(ids.select("uuid"), "uuid", "left_semi")
        newest = F.max(F.struct("rank", "day", "version")).alias("newest")
        return entries.groupBy("uuid").agg(newest).select("uuid", "newest.day", "newest.rank", "newest.version")

    def newer(self, versions: DataFrame, runs: Iterable[str]) -> DataFrame:
        """Those ``versions`` that differ from the entry of their id in ``runs`` and aren't older, with its day as ``day_before``."""
        old = self.find(versions, runs).select("uuid", F.col("day").alias("day_before"), F.col("rank").alias("_rank"),
                                               F.col("version").alias("_version"))
        rank = version_rank()
        same = (rank == F.col("_rank")) & (F.xxhash64("event", "distinct_id") == F.col("_version"))
        return (versions.join(old, "uuid", "left").where(F.col("_rank").isNull() | (rank >= F.col("_rank")) & ~same)
                .drop("_rank", "_version"))
