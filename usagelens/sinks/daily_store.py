"""A day-partitioned table whose days are replaced independently.

Each run writes the days it rebuilt under its own folder
(``data/run=<id>/day=<key>``) and then appends one commit naming those days,
emptied ones included. A day is served by the newest commit that names it,
or that rebuilt everything; a run folder without a commit is never read.
Readers list only the folders of the serving (run, day) pairs, so the cost of
a read grows with the number of days, not with the number of refreshes. Nothing is
deleted or overwritten, a stopped run loses nothing, and a rerun of the
same refresh gives the same table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.columns import day_from_key, day_key
from usagelens.sinks.tables import append_json_log, clustered, read_json_log, read_written

DAY_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("days", T.ArrayType(T.IntegerType())),
    T.StructField("written", T.ArrayType(T.IntegerType())),
    T.StructField("full", T.BooleanType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema", T.StringType()),
])


class DailyPartitionStore:
    """Day-partitioned table with per-day replacement (single writer)."""

    def __init__(self, spark: SparkSession, root: str, date_column: str = "activity_date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_column = date_column
        self._log: list | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def commits(self) -> list:
        """Commits, oldest first. Read once; as the single writer this object
        adds its own to the copy it holds."""
        if self._log is None:
            self._log = sorted(read_json_log(self.spark, self.log_path, DAY_COMMIT_SCHEMA), key=lambda r: r.seq)
        return list(self._log)

    def watermark(self) -> dt.datetime | None:
        """Extraction time up to which the table has absorbed the feed."""
        marks = [c.watermark for c in self.commits() if c.watermark is not None]
        return max(marks) if marks else None

    def run_commit(self, prefix: str) -> T.Row | None:
        """The commit of the run whose name starts with ``prefix``, if there is one."""
        return next((c for c in self.commits() if c.run.startswith(prefix)), None)

    def has_run(self, prefix: str) -> bool:
        """Whether a committed run name starts with ``prefix``."""
        return self.run_commit(prefix) is not None

    def current_days(self) -> dict[int, str | None]:
        """Day key -> run serving it, or None for a day replaced by no rows."""
        served: dict[int, str | None] = {}
        for commit in self.commits():
            if commit.full:
                served = {}
            present = set(commit.written or [])
            for day in commit.days or []:
                served[day] = commit.run if day in present else None
        return served

    def live_paths(self) -> list[str]:
        """Folders of the serving (run, day) pairs, one per day with rows."""
        return [f"{self.data_path}/run={run}/day={day}"
                for day, run in sorted(self.current_days().items()) if run is not None]

    def read(self, days: Iterable[int] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The table, or only the given day keys (reading just their folders).

        ``schema`` (without the day key) gives an empty result the right
        columns when nothing is committed or no requested day has rows.
        """
        if not self.commits():
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise FileNotFoundError(f"nothing committed under {self.root}")
        paths = self.live_paths()
        if days is not None:
            wanted = {f"/day={d}" for d in days}
            paths = [p for p in paths if p[p.rindex("/"):] in wanted]
        if not paths and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not paths:
            first = self.commits()[0]
            return read_written(self.spark, f"{self.data_path}/run={first.run}", first.schema).drop("day").limit(0)
        # The date comes from the folder, so a filter on it skips whole days.
        # The recorded schema saves opening files to infer it.
        columns = T.StructType.fromJson(json.loads(self.commits()[-1].schema))
        data = self.spark.read.schema(columns).option("basePath", self.data_path).parquet(*paths)
        return data.select(*[day_from_key(F.col("day")).alias(c) if c == self.date_column else c
                             for c in data.columns if c not in ("run", "day")])

    def written_days(self, run: str) -> list[int]:
        """Day keys present in a run folder, from its file paths (no scan)."""
        try:
            files = self.spark.read.schema("day int").parquet(f"{self.data_path}/run={run}").inputFiles()
        except AnalysisException:
            return []
        found = set()
        for path in files:
            for part in path.split("/"):
                if part.startswith("day="):
                    found.add(int(part[4:]))
        return sorted(found)

    def write_days(self, rows: DataFrame, days: Iterable[int] | None, full: bool = False,
                   watermark: dt.datetime | None = None, run: str | None = None,
                   cluster_by: tuple[str, ...] = ("org_id",)) -> str:
        """Write the rows of ``days`` (all of them, even those left empty) and commit.

        With ``days=None`` (a full rebuild) the committed days are those the
        run wrote, read from its partition folders. The commit's day list has
        one entry per calendar day, so it stays small however large the days
        are. With an empty ``cluster_by`` the rows have their ``day`` key and
        are written as they are arranged.
        """
        run = run or f"r{uuid.uuid4().hex[:12]}"
        if cluster_by:
            rows = clustered(rows.withColumn("day", day_key(F.col(self.date_column))), ["day", *cluster_by])
        rows.write.partitionBy("day").parquet(f"{self.data_path}/run={run}")
        written = self.written_days(run)
        if days is None:
            days = written
        log = self.commits()
        seq = (log[-1].seq + 1) if log else 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if watermark is not None and watermark.tzinfo is not None:
            watermark = watermark.astimezone().replace(tzinfo=None)  # as the log gives it back
        commit = (seq, run, sorted(set(days)), written, full, watermark, now, rows.drop("day").schema.json())
        append_json_log(self.spark, self.log_path, [commit], DAY_COMMIT_SCHEMA)
        self._log = [*log, T.Row(**dict(zip(DAY_COMMIT_SCHEMA.names, commit)))]
        return run
