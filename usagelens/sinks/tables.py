"""Publishing and versioned writes on plain Parquet.

Parquet has no transactions, and overwriting a path that the same job reads
fails and leaves the folder empty. A ``VersionedTable`` therefore writes each
version to a new folder and only then appends one commit record; readers
follow the newest commit. A job that dies mid-write leaves an uncommitted
folder that no reader ever sees, and a rerun simply writes a new version.
Single writer per table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.session import fresh_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("schema", T.StringType()),
])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name for later SQL in the session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stamp_loaded_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add the audit column ``_loaded_at`` (the run time unless pinned)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("_loaded_at", stamp)


def write_tasks(spark: SparkSession) -> int:
    """Tasks of a clustered write: ``usagelens.write.tasks``, else four per core.

    An explicit count keeps adaptive execution from merging a small write
    into one task, which would then open every day's file in sequence; four
    tasks per core keep each task's share of day files small while every
    task still covers a contiguous (day, org) range.
    """
    configured = spark.conf.get("usagelens.write.tasks", None)
    if configured:
        return int(configured)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               4 * spark.sparkContext.defaultParallelism)


def clustered(df: DataFrame, order: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each task by it.

    Each task gets a contiguous slice, so a large day is split over several
    tasks (the bounds come from sampling) and every file holds a narrow org
    range whose row-group statistics let readers skip.
    """
    n = tasks or write_tasks(df.sparkSession)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_partitioned(df: DataFrame, path: str, partition_by: str | None = None,
                      cluster_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet, optionally partitioned by one column and clustered by others."""
    writer_df = df
    order = ([partition_by] if partition_by else []) + list(cluster_by)
    if order:
        writer_df = clustered(df, order)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_json_log(spark: SparkSession, path: str, schema: T.StructType) -> list:
    """Rows of a small append-only JSON log, or none when it does not exist yet."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return []
        raise


def append_json_log(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append records to a JSON log; the committer publishes them atomically.

    The records go to Spark as an Arrow table, which takes no Python worker.
    """
    columns = [[v.astimezone() if isinstance(v, dt.datetime) else v for v in column] for column in zip(*rows)]
    records = spark.createDataFrame(pa.table(columns, names=schema.names), schema)
    records.coalesce(1).write.mode("append").json(path)


def read_written(spark: SparkSession, path: str, schema_json: str | None) -> DataFrame:
    """Read a written folder; a partitioned write of no rows leaves no file, so its recorded schema serves."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if schema_json is None or "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], T.StructType.fromJson(json.loads(schema_json)))


class VersionedTable:
    """A table whose every write is a new version, switched to by a commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """Committed versions, oldest first. Read once; as the single writer
        this object appends its own commits to the copy it holds."""
        if self._log is None:
            self._log = sorted(read_json_log(self.spark, self.log_path, COMMIT_SCHEMA),
                               key=lambda r: r.seq)
        return list(self._log)

    def current_version(self) -> str | None:
        log = self.commits()
        return log[-1].version if log else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        path = f"{self.root}/{version}"
        if schema is not None:
            return self.spark.read.schema(schema).parquet(path)
        return read_written(self.spark, path, self.commits()[-1].schema)

    def write(self, df: DataFrame, partition_by: str | None = None, cluster_by: Sequence[str] = (),
              note: str | None = None, check=None) -> str:
        """Write a new version and commit it; returns the version name.

        ``check`` receives the written version as a DataFrame before the
        commit; if it raises, the version stays uncommitted and unread.
        """
        log = self.commits()
        seq = (log[-1].seq + 1) if log else 1
        version = f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
        write_partitioned(df, f"{self.root}/{version}", partition_by, cluster_by)
        # Reading gives the partition column last.
        schema = df.select(*[c for c in df.columns if c != partition_by], *[partition_by] * bool(partition_by)).schema.json()
        if check is not None:
            check(read_written(self.spark, f"{self.root}/{version}", schema))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_json_log(self.spark, self.log_path, [(seq, version, now, note, schema)], COMMIT_SCHEMA)
        self._log = log + [T.Row(seq=seq, version=version, committed_at=now, note=note, schema=schema)]
        return version


def replace_table(table: VersionedTable, df: DataFrame, partition_by: str | None = None,
                  cluster_by: Sequence[str] = ()) -> DataFrame:
    """Rebuild a table in full as its next version; returns the read-back."""
    table.write(df, partition_by, cluster_by, note="replace")
    return table.read()


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in the shared working folder.

    Later stages read the written Parquet back, so the lineage is cut and a
    lost executor costs a re-read, not a recomputation from the raw events.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
