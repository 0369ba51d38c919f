"""Scheduled entry points: the daily build, the weekly scores, the incremental refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import quality
from usagelens.operators.activity import USAGE_COLUMNS, org_daily_activity
from usagelens.operators.adoption import customer_ai_adoption
from usagelens.operators.readiness import reference_readiness
from usagelens.operators.relational import weekly_dates
from usagelens.operators.staging import (
    resolve_orgs,
    stage_accounts,
    stage_events,
    stage_organizations,
    stage_users,
)
from usagelens.plans.marts import DEFAULT_AS_OF
from usagelens.plans.warehouse import Warehouse
from usagelens.session import fresh_dir
from usagelens.sinks.tables import VersionedTable, publish_view, replace_table
from usagelens.sinks.upsert import merge_into
from usagelens.sources import SourceTables, load_sources

Day = dt.date | str

REFRESH_COLUMNS = (*USAGE_COLUMNS, "current_arr", "is_paying_customer")


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_daily(spark: SparkSession, sources: SourceTables, root: str,
                as_of: Day = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publish the staged tables and replace the daily mart under ``root``.

    Each table is written as a new version and read back before the next
    step uses it, so a failed run leaves the last good versions in place and
    a rerun writes fresh ones without duplicating any table. The staging
    and daily checks are recorded under ``root/checks``.
    """
    def publish(name: str, df: DataFrame, **layout) -> DataFrame:
        written = replace_table(VersionedTable(spark, f"{root}/{name}"), df, **layout)
        return publish_view(written, name)

    staged = publish("stage_product_events", stage_events(sources.events))
    users = publish("stage_users", stage_users(sources.users))
    orgs = publish("stage_organizations", stage_organizations(sources.organizations))
    accounts = publish("stage_crm_accounts", stage_accounts(sources.accounts))
    resolved = publish("resolve_event_orgs", resolve_orgs(staged, sources.users))
    daily = publish("org_daily_activity",
                    org_daily_activity(resolved, sources.organizations, sources.accounts),
                    partition_by="activity_date", cluster_by=["org_id"])
    tables = {"stage_product_events": staged, "stage_users": users, "stage_organizations": orgs,
              "stage_crm_accounts": accounts, "resolve_event_orgs": resolved,
              "org_daily_activity": daily}
    checked = {quality.STAGED_EVENTS, quality.STAGED_USERS, quality.STAGED_ORGS, quality.DAILY}
    suite = [c for c in quality.declared_suite(as_of) if c.table in checked]
    report = quality.quality_report(tables, suite, as_of)
    replace_table(VersionedTable(spark, f"{root}/checks"), report)
    return tables


def daily_build_run(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                    store: str | None = None) -> DataFrame:
    """The daily run: staged tables, resolved events, the daily mart and their checks."""
    root = store or fresh_dir(spark, "daily-build")
    tables = build_daily(spark, load_sources(spark, location), root, as_of)
    return _row_counts(spark, tables)


def weekly_scores_run(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                      store: str | None = None, daily_store: str | None = None) -> DataFrame:
    """The weekly run: merge the adoption snapshot, replace readiness, check both.

    Reads the daily mart and resolved events published by a daily run under
    ``daily_store``; without one it first builds and publishes just those two.
    """
    root = store or fresh_dir(spark, "weekly-scores")
    sources = load_sources(spark, location)
    if daily_store is None:
        daily_store = f"{root}/daily"
        resolved = replace_table(VersionedTable(spark, f"{daily_store}/resolve_event_orgs"),
                                 resolve_orgs(stage_events(sources.events), sources.users))
        replace_table(VersionedTable(spark, f"{daily_store}/org_daily_activity"),
                      org_daily_activity(resolved, sources.organizations, sources.accounts),
                      partition_by="activity_date", cluster_by=["org_id"])
    resolved = VersionedTable(spark, f"{daily_store}/resolve_event_orgs").read()
    daily = VersionedTable(spark, f"{daily_store}/org_daily_activity").read()
    adoption = merge_into(VersionedTable(spark, f"{root}/customer_ai_adoption_30d"),
                          customer_ai_adoption(resolved, daily, sources.accounts, as_of,
                                               organizations=sources.organizations), ["org_id"])
    readiness = replace_table(VersionedTable(spark, f"{root}/reference_readiness_30d"),
                              reference_readiness(daily, sources.users, sources.accounts, as_of))
    tables = {quality.ADOPTION: adoption, quality.READINESS: readiness}
    suite = [c for c in quality.declared_suite(as_of) if c.table in tables]
    replace_table(VersionedTable(spark, f"{root}/checks"), quality.quality_report(tables, suite, as_of))
    return _row_counts(spark, tables)


def daily_activity_incremental_refresh(spark: SparkSession, location: str,
                                       since: dt.datetime | str = "2024-12-15 00:00:00",
                                       store: str | None = None) -> DataFrame:
    """Build the mart from versions extracted before ``since``, then refresh it
    with everything extracted since (or never stamped); equals a rebuild."""
    cutoff = dt.datetime.fromisoformat(str(since)).replace(tzinfo=dt.timezone.utc)
    sources, warehouse = load_sources(spark, location), Warehouse(spark, store or fresh_dir(spark, "daily-incremental"))
    before = F.coalesce(F.col("_airbyte_extracted_at") < F.lit(cutoff), F.lit(False))
    warehouse.refresh(sources, sources.events.where(before), "first", cutoff, keep_resolved=False)
    warehouse.refresh(sources, sources.events.where(~before), "refresh", dt.datetime.now(dt.timezone.utc), keep_resolved=False)
    return warehouse.daily().select(*REFRESH_COLUMNS)


def scheduled_warehouse_runs(spark: SparkSession, location: str, first: Day = "2024-12-25", last: Day = DEFAULT_AS_OF,
                             store: str | None = None) -> DataFrame:
    """Replay daily runs over one lasting store, with scores every seventh day from the first.

    Each run sees what had been extracted by the end of its day. Repeating the
    job on the same store runs only what is missing. Returns the size of every
    table that a run wrote.
    """
    warehouse, sources = Warehouse(spark, store or fresh_dir(spark, "warehouse")), load_sources(spark, location)
    scored = weekly_dates(first, last)
    for day in weekly_dates(first, last, step_days=1):
        warehouse.run(sources, day, scores=day in scored)
    return warehouse.finished_runs().select("run_date", "table_name", "row_count", "org_count", "events")
