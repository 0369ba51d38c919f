"""A lasting store of all marts, brought up to date by scheduled runs.

Every run absorbs the event versions that arrived since the last one: an index
tells which days they touch, and only those days of the staged events, the
resolved events and the daily mart are written again. Scores are built from the
stored tables. Each step commits under the run's name, so a run that was stopped
goes on where it stopped, and a finished run is not repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.columns import as_date, day_from_key, day_key, utc_date
from usagelens.operators import quality
from usagelens.operators.activity import DAILY_COLUMNS, org_daily_activity
from usagelens.operators.adoption import customer_ai_adoption
from usagelens.operators.readiness import reference_readiness
from usagelens.operators.relational import latest_by_key
from usagelens.operators.staging import (
    RESOLVED_EVENT_COLUMNS,
    classify,
    drop_flagged,
    latest_versions,
    resolve_orgs,
    version_order,
)
from usagelens.sinks.daily_store import DailyPartitionStore
from usagelens.sinks.event_index import EventIndex
from usagelens.sinks.tables import VersionedTable, append_json_log, keep, read_json_log, write_tasks
from usagelens.sinks.upsert import merge_into
from usagelens.sources import SourceTables

Day = dt.date | str

VERSION_SCHEMA = ("uuid string, event string, distinct_id string, timestamp timestamp, "
                  "_airbyte_extracted_at timestamp, activity_date date")
RESOLVED_SCHEMA = ("org_id string, activity_date date, distinct_id string, event string, event_category string, "
                   "is_ai_event int")

RUN_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("org_count", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("failed_checks", T.ArrayType(T.StringType())),
    T.StructField("dimensions", T.StringType()),
])


def dimensions_state(sources: SourceTables) -> str:
    """A short text that changes when users, organizations or accounts do."""
    parts = []
    for table in (sources.users.select("id", "organization_id"), sources.organizations, sources.accounts):
        row = table.select(F.xxhash64(*table.columns).alias("h")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("total")).first()
        parts.append(f"{row.n}:{row.total}")
    return " ".join(parts)


def replace_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The kept versions of each day after ``incoming`` ones replace or join the ``stored`` ones, arranged by day and id.

    An event that changes its day (``day_before`` to ``day``) also goes to the
    day it leaves, where it supersedes the old version and is then dropped. So
    every day is settled by itself, and the rows move once, to where they are written.
    """
    left = (incoming.where(F.col("day_before") != F.col("day"))
            .withColumn("activity_date", day_from_key(F.col("day_before"))).withColumn("left", F.lit(True)))
    rows = (stored.unionByName(incoming.drop("day", "day_before")).withColumn("left", F.lit(False))
            .unionByName(left.drop("day", "day_before")).withColumn("day", day_key(F.col("activity_date"))))
    arranged = rows.repartitionByRange(write_tasks(rows.sparkSession), "day", "uuid")
    return latest_by_key(arranged, ["day", "uuid"], version_order()).where(~F.col("left")).drop("left")


class Warehouse:
    """The stored tables under ``root`` and the runs that keep them (single writer)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = DailyPartitionStore(spark, f"{self.root}/event_versions")
        self.index = EventIndex(spark, f"{self.root}/event_index")
        self.resolved_days = DailyPartitionStore(spark, f"{self.root}/resolve_event_orgs")
        self.daily_days = DailyPartitionStore(spark, f"{self.root}/{quality.DAILY}")
        self.adoption = VersionedTable(spark, f"{self.root}/{quality.ADOPTION}")
        self.readiness = VersionedTable(spark, f"{self.root}/{quality.READINESS}")

    def staged(self) -> DataFrame:
        """The staged events."""
        return classify(self.versions.read(schema=VERSION_SCHEMA))

    def resolved(self) -> DataFrame:
        """The resolved events. A filter on ``activity_date`` reads only those days."""
        return self.resolved_days.read(schema=RESOLVED_SCHEMA).select(*RESOLVED_EVENT_COLUMNS)

    def daily(self) -> DataFrame:
        """The daily mart. A filter on ``activity_date`` reads only those days."""
        return self.daily_days.read().select(*DAILY_COLUMNS)

    def finished_runs(self) -> DataFrame:
        """One row per run and table that it wrote."""
        return self.spark.createDataFrame(self._run_rows(), RUN_SCHEMA)

    def _run_rows(self) -> list:
        return read_json_log(self.spark, f"{self.root}/runs", RUN_SCHEMA)

    def absorb(self, new_rows: DataFrame, run: str, watermark: dt.datetime) -> list[int]:
        """Store the kept versions that ``new_rows`` change; returns the days they touch.

        An event's kept version is the newest clean one, so it changes only when
        a newer clean one arrives. It may then move to another day, which
        touches both days.
        """
        done = self.versions.run_commit(f"{run}-")
        if done is not None:
            return list(done.days)
        name = f"{run}-{uuid.uuid4().hex[:8]}"
        changed = keep(latest_versions(drop_flagged(new_rows)), "arrived-versions").withColumn("day_before", F.lit(None).cast("int"))
        committed = [c.run for c in self.versions.commits()]
        if committed:
            changed = keep(self.index.newer(changed.drop("day_before"), committed), "changed-versions")
        incoming = changed.withColumn("activity_date", utc_date(F.col("timestamp"))).withColumn("day", day_key(F.col("activity_date")))
        touched = incoming.select(F.explode(F.array("day", "day_before")).alias("day")).where("day is not null")
        days = sorted(r.day for r in touched.distinct().collect())
        self.index.append(changed, name)
        if committed:
            kept = replace_versions(self.versions.read(days, schema=VERSION_SCHEMA), incoming)
            self.versions.write_days(kept, days, watermark=watermark, run=name, cluster_by=())
        else:
            self.versions.write_days(incoming.drop("day", "day_before"), days, watermark=watermark, run=name, cluster_by=("uuid",))
        return days

    def refresh(self, sources: SourceTables, new_rows: DataFrame, run: str, watermark: dt.datetime,
                rebuild: bool = False, keep_resolved: bool = True) -> None:
        """Bring staged events, resolved events and the daily mart up to date with ``new_rows``.

        ``rebuild`` derives all days again from the staged events, for changed
        dimensions. Without ``keep_resolved`` the resolved events are not stored.
        """
        days = self.absorb(new_rows, run, watermark)
        if rebuild:
            days = sorted(self.versions.current_days())
        name = f"{run}-{uuid.uuid4().hex[:8]}"
        resolved = resolve_orgs(classify(self.versions.read(days, schema=VERSION_SCHEMA)), sources.users)
        if keep_resolved:
            if not self.resolved_days.has_run(f"{run}-"):
                self.resolved_days.write_days(resolved, days, run=name)
            resolved = self.resolved_days.read(days, schema=RESOLVED_SCHEMA)
        if not self.daily_days.has_run(f"{run}-"):
            self.daily_days.write_days(org_daily_activity(resolved, sources.organizations, sources.accounts), days, run=name)

    def score(self, sources: SourceTables, as_of: Day, run: str) -> None:
        """Merge the adoption scores and replace the readiness table, both from the stored tables."""
        if run not in {c.note for c in self.adoption.commits()}:
            scores = customer_ai_adoption(self.resolved(), self.daily(), sources.accounts, as_of,
                                          organizations=sources.organizations)
            merge_into(self.adoption, scores, ["org_id"], note=run)
        if run not in {c.note for c in self.readiness.commits()}:
            self.readiness.write(reference_readiness(self.daily(), sources.users, sources.accounts, as_of), note=run)

    def run(self, sources: SourceTables, run_date: Day, scores: bool = False) -> None:
        """One scheduled run over all event versions extracted by the end of ``run_date`` (UTC), or never stamped.

        ``scores`` also builds the weekly scores as of that date. At the end, the
        run's row counts and failed checks are recorded.
        """
        day = as_date(run_date)
        runs = self._run_rows()
        if day in {r.run_date for r in runs}:
            return
        name, end = f"run-{day}", dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        state = dimensions_state(sources)
        known = max(runs, key=lambda r: r.run_date).dimensions if runs else state
        extracted = F.col("_airbyte_extracted_at")
        arrived = extracted < F.lit(end)
        before = [c.watermark for c in self.versions.commits() if not c.run.startswith(f"{name}-")]
        if before:
            arrived = arrived & (extracted >= F.lit(max(before)))
        self.refresh(sources, sources.events.where(extracted.isNull() | arrived), name, end, rebuild=state != known)
        written = {quality.DAILY: (self.daily(), "total_event_count")}
        if scores:
            self.score(sources, day, name)
            written |= {quality.ADOPTION: (self.adoption.read(), "ai_event_count"), quality.READINESS: (self.readiness.read(), None)}
        suite = [check for check in quality.declared_suite(day) if check.table in written]
        report = quality.quality_report({table: df for table, (df, _) in written.items()}, suite, day)
        failed = report.where(~F.col("passed")).collect()
        rows = []
        for table, (df, events) in written.items():
            total = F.coalesce(F.sum(events), F.lit(0)) if events else F.lit(None).cast("long")
            counts = df.agg(F.count(F.lit(1)), F.count_distinct("org_id"), total).first()
            rows.append((day, table, *counts, [f"{r.check_name} {r.column_name}" for r in failed if r.table_name == table], state))
        append_json_log(self.spark, f"{self.root}/runs", rows, RUN_SCHEMA)
