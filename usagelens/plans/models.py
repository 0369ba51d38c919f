"""The published models: staging, attribution, the daily mart and the score marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.activity import DAILY_COLUMNS
from usagelens.operators.readiness import rank_by_readiness
from usagelens.operators.staging import stage_accounts as _stage_accounts
from usagelens.operators.staging import stage_organizations as _stage_organizations
from usagelens.operators.staging import stage_users as _stage_users
from usagelens.plans.marts import DEFAULT_AS_OF, Marts
from usagelens.plans.warehouse import Warehouse
from usagelens.session import fresh_dir
from usagelens.sinks.tables import VersionedTable, keep, publish_view, replace_table
from usagelens.sinks.upsert import merge_into
from usagelens.sources import load_sources


def stage_product_events(spark: SparkSession, location: str) -> DataFrame:
    """Staged events, published as the view ``stage_product_events``."""
    return publish_view(Marts(spark, location).staged, "stage_product_events")


def stage_users(spark: SparkSession, location: str) -> DataFrame:
    """User directory under published names."""
    return _stage_users(load_sources(spark, location).users)


def stage_organizations(spark: SparkSession, location: str) -> DataFrame:
    """Organization dimension keyed by ``org_id``."""
    return _stage_organizations(load_sources(spark, location).organizations)


def stage_crm_accounts(spark: SparkSession, location: str) -> DataFrame:
    """CRM accounts with published names."""
    return _stage_accounts(load_sources(spark, location).accounts)


def resolve_event_orgs(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Events attributed to organizations, kept as a table for the marts.

    With ``store``, marts and reports on that store are built from them; without
    one they are only written and read back.
    """
    resolved = Marts(spark, location).resolved
    if store is None:
        return keep(resolved, "resolved-events")
    warehouse = Warehouse(spark, store)
    warehouse.resolved_days.write_days(resolved, None, full=True)
    return warehouse.resolved()


def org_daily_activity(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Build the daily mart and replace its table, partitioned by day and
    clustered by org; returns the table as written."""
    table = VersionedTable(spark, store or fresh_dir(spark, "org-daily-activity"))
    written = replace_table(table, Marts(spark, location).daily, partition_by="activity_date",
                            cluster_by=["org_id"])
    return written.select(*DAILY_COLUMNS)


def customer_ai_adoption_30d(spark: SparkSession, location: str,
                             as_of: dt.date | str = DEFAULT_AS_OF,
                             store: str | None = None) -> DataFrame:
    """Score AI adoption over the trailing 30 days and merge it into the
    adoption table by ``org_id``; returns the merged table."""
    table = VersionedTable(spark, store or fresh_dir(spark, "customer-ai-adoption"))
    return merge_into(table, Marts(spark, location, as_of=as_of).adoption, ["org_id"])


def reference_readiness_30d(spark: SparkSession, location: str,
                            as_of: dt.date | str = DEFAULT_AS_OF,
                            store: str | None = None) -> DataFrame:
    """Score health and readiness over the trailing 90 days, replace the
    readiness table and return it strongest first."""
    table = VersionedTable(spark, store or fresh_dir(spark, "reference-readiness"))
    return rank_by_readiness(replace_table(table, Marts(spark, location, as_of=as_of).readiness))
