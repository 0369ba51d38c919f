"""Snapshot series and replayed weekly merges of the score marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date
from usagelens.operators.adoption import ADOPTION_COLUMNS, ai_adoption_snapshots
from usagelens.operators.readiness import READINESS_COLUMNS, readiness_snapshots
from usagelens.operators.relational import weekly_dates
from usagelens.plans.marts import DEFAULT_AS_OF, Marts
from usagelens.session import fresh_dir
from usagelens.sinks.tables import VersionedTable, keep
from usagelens.sinks.upsert import merge_into

Day = dt.date | str
REPLAY_FIRST = "2024-10-30"


def ai_adoption_weekly_history(spark: SparkSession, location: str, first: Day = "2024-08-07",
                               last: Day = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Adoption snapshots every 7 days with windows closed at each date."""
    marts = Marts(spark, location)
    snaps = ai_adoption_snapshots(*marts.ai_inputs, marts.sources.accounts,
                                  weekly_dates(first, last), days, bounded=True,
                                  organizations=marts.sources.organizations)
    return snaps.select("as_of", *ADOPTION_COLUMNS)


def readiness_weekly_history(spark: SparkSession, location: str, first: Day = "2024-10-02",
                             last: Day = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Readiness snapshots every 7 days with windows closed at each date."""
    marts = Marts(spark, location)
    snaps = readiness_snapshots(marts.daily, marts.sources.users, marts.sources.accounts,
                                weekly_dates(first, last), days, bounded=True)
    return snaps.select("as_of", *READINESS_COLUMNS, "reference_tier")


def _run_note(as_of: dt.date) -> str:
    return f"run {as_of.isoformat()}"


def replay_weekly_adoption(spark: SparkSession, location: str, table: VersionedTable,
                           first: Day = REPLAY_FIRST, last: Day = DEFAULT_AS_OF,
                           days: int = 30) -> DataFrame:
    """Apply the weekly adoption merges in order, one table version per run.

    Runs already committed to ``table`` are skipped, so a stopped replay
    resumes after its last completed run. All pending snapshots are built
    in one pass over the events and kept; each run then merges its slice.
    """
    done = {c.note for c in table.commits()}
    pending = [d for d in weekly_dates(first, last) if _run_note(d) not in done]
    if pending:
        marts = Marts(spark, location)
        snaps = keep(ai_adoption_snapshots(*marts.ai_inputs, marts.sources.accounts,
                                           pending, days, organizations=marts.sources.organizations),
                     "adoption-snapshots")
        for as_of in pending:
            updates = (snaps.where(F.col("as_of") == F.lit(as_of))
                       .select(*ADOPTION_COLUMNS, F.col("as_of").alias("as_of_run")))
            merge_into(table, updates, ["org_id"], note=_run_note(as_of), verify_keys=False)
    return table.read()


def ai_adoption_table_after_weekly_runs(spark: SparkSession, location: str, first: Day = REPLAY_FIRST,
                                        last: Day = DEFAULT_AS_OF,
                                        store: str | None = None) -> DataFrame:
    """The adoption table after ten weekly merges; orgs that stopped using AI keep their last row."""
    table = VersionedTable(spark, store or fresh_dir(spark, "adoption-replay"))
    return replay_weekly_adoption(spark, location, table, first, last)


def stale_adoption_rows(spark: SparkSession, location: str, first: Day = REPLAY_FIRST,
                        last: Day = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Rows of the replayed table not refreshed by the latest run."""
    final = ai_adoption_table_after_weekly_runs(spark, location, first, last, store)
    end = F.lit(as_date(last))
    return final.where(F.col("as_of_run") < end).select(
        "org_id", "as_of_run", "adoption_tier", "effective_adoption_score",
        F.floor(F.datediff(end, F.col("as_of_run")) / 7).cast("int").alias("weeks_stale"))


def ai_adoption_upsert(spark: SparkSession, location: str, existing_as_of: Day = "2024-12-01",
                       as_of: Day = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Merge the snapshot at ``as_of`` into a table holding the one at ``existing_as_of``."""
    table = VersionedTable(spark, store or fresh_dir(spark, "adoption-upsert"))
    if not table.exists():
        merge_into(table, Marts(spark, location, as_of=existing_as_of).adoption, ["org_id"])
    return merge_into(table, Marts(spark, location, as_of=as_of).adoption, ["org_id"])
