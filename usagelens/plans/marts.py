"""Lazy builder of the staged tables and marts for one source location."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.activity import org_daily_activity
from usagelens.operators.adoption import customer_ai_adoption
from usagelens.operators.readiness import reference_readiness
from usagelens.operators.staging import count_events, resolve_orgs, stage_events
from usagelens.plans.warehouse import Warehouse
from usagelens.sinks.tables import keep
from usagelens.sources import SourceTables, load_sources

# Snapshot date the score jobs use unless told otherwise.
DEFAULT_AS_OF = "2025-01-01"


class Marts:
    """Builds each table once, on first use, from one set of sources.

    With ``store`` (by default the session's ``usagelens.store``), staged and
    resolved events and the daily mart are those that the scheduled runs keep
    there, as far as they exist, so a report reads no raw events. With
    ``materialize`` they are written to the shared working folder and read back,
    the way the daily run publishes them: every later mart then starts from
    Parquet instead of re-running deduplication over the raw events.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 as_of: dt.date | str = DEFAULT_AS_OF, materialize: bool = False,
                 sources: SourceTables | None = None, store: str | None = None):
        self.spark = spark
        self.sources = sources if sources is not None else load_sources(spark, location)
        self.as_of = as_of
        self.materialize = materialize
        store = store or spark.conf.get("usagelens.store", None)
        self.stored = Warehouse(spark, store) if store else None

    @cached_property
    def staged(self) -> DataFrame:
        if self.stored and self.stored.versions.commits():
            return self.stored.staged()
        staged = stage_events(self.sources.events)
        return keep(staged, "staged-events") if self.materialize else staged

    @cached_property
    def resolved(self) -> DataFrame:
        if self.stored and self.stored.resolved_days.commits():
            return self.stored.resolved()
        resolved = resolve_orgs(self.staged, self.sources.users)
        return keep(resolved, "resolved-events") if self.materialize else resolved

    @cached_property
    def counted(self) -> DataFrame:
        """Resolved events per actor, day and event name, counted before their attribution."""
        return resolve_orgs(count_events(self.staged), self.sources.users)

    @cached_property
    def daily(self) -> DataFrame:
        if self.stored and self.stored.daily_days.commits():
            return self.stored.daily()
        resolved = self.resolved if self.materialize or self.stored else self.counted
        daily = org_daily_activity(resolved, self.sources.organizations, self.sources.accounts)
        return keep(daily, "daily-activity") if self.materialize else daily

    @property
    def ai_inputs(self) -> tuple[DataFrame, DataFrame | None]:
        """What AI adoption is counted from: stored events and daily rows, else all events in one pass."""
        return (self.resolved, self.daily) if self.materialize or self.stored else (self.counted, None)

    @cached_property
    def adoption(self) -> DataFrame:
        return customer_ai_adoption(*self.ai_inputs, self.sources.accounts, self.as_of,
                                    organizations=self.sources.organizations)

    @cached_property
    def readiness(self) -> DataFrame:
        return reference_readiness(self.daily, self.sources.users, self.sources.accounts, self.as_of)
