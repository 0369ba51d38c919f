"""Report, audit and quality jobs over one source location.

Each job builds only the tables it needs (through ``Marts``) and returns a
DataFrame; defaults are the snapshot date and windows of the weekly review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import active_users, approx, audits, quality, reports
from usagelens.operators.active_users import ActiveUserSummaries
from usagelens.operators.activity import daily_usage
from usagelens.operators.readiness import readiness_snapshots
from usagelens.operators.staging import drop_flagged, latest_versions
from usagelens.plans.marts import DEFAULT_AS_OF, Marts
from usagelens.session import fresh_dir
from usagelens.sinks.tables import VersionedTable
from usagelens.sources import load_sources

Day = dt.date | str


def org_activity_window_summary(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                                days: int = 30) -> DataFrame:
    """Each organization's activity over a window, for account reviews."""
    return reports.org_activity_window_summary(Marts(spark, location).daily, as_of, days)


def feature_category_breakdown(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                               days: int = 30) -> DataFrame:
    """Category mix of each organization's events in a window."""
    return reports.feature_category_breakdown(Marts(spark, location).resolved, as_of, days)


def paying_orgs_without_activity(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                                 days: int = 30) -> DataFrame:
    """Paying customers with no product activity in the window."""
    marts = Marts(spark, location)
    return reports.paying_orgs_without_activity(marts.sources.organizations, marts.sources.accounts,
                                                marts.daily, as_of, days)


def top_orgs_by_events(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF, days: int = 30,
                       k: int = 20) -> DataFrame:
    """The k most active organizations in a window."""
    return reports.top_orgs_by_events(Marts(spark, location).daily, as_of, days, k)


def daily_platform_totals(spark: SparkSession, location: str) -> DataFrame:
    """Platform activity per day with active orgs and the category split."""
    return reports.daily_platform_totals(Marts(spark, location).resolved)


def segment_activity_summary(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                             days: int = 30) -> DataFrame:
    """Activity and revenue per CRM segment and industry over a window."""
    return reports.segment_activity_summary(Marts(spark, location).daily, as_of, days)


def ai_feature_usage(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Reach and volume of each AI feature over a window."""
    return reports.ai_feature_usage(Marts(spark, location).resolved, as_of, days)


def ai_feature_retention(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """How many organizations return to an AI feature in the month after they used it."""
    return reports.ai_feature_retention(Marts(spark, location).resolved, as_of)


def adoption_tier_distribution(spark: SparkSession, location: str,
                               as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Organizations and ARR per AI adoption tier."""
    return reports.adoption_tier_distribution(Marts(spark, location, as_of=as_of).adoption)


def health_score_matrix(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Organizations per usage band and engagement band of the health score."""
    marts = Marts(spark, location, as_of=as_of)
    snaps = readiness_snapshots(marts.daily, marts.sources.users, marts.sources.accounts, [as_of])
    return reports.health_score_matrix(snaps)


def case_study_candidates(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Case-study-ready organizations, strongest first, with their AI tier."""
    marts = Marts(spark, location, as_of=as_of, materialize=True)
    return reports.case_study_candidates(marts.readiness, marts.adoption)


def top_reference_candidates(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                             k: int = 10) -> DataFrame:
    """The k organizations with the highest reference readiness."""
    return reports.top_reference_candidates(Marts(spark, location, as_of=as_of).readiness, k)


def seat_utilization_report(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Seats, deactivated seats, active days and utilization per recent org."""
    marts = Marts(spark, location, as_of=as_of)
    return reports.seat_utilization_report(marts.daily, marts.sources.users, as_of)


def tier_changes_between_snapshots(spark: SparkSession, location: str,
                                   from_as_of: Day = "2024-12-01",
                                   to_as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Organizations whose readiness tier or retention risk changed."""
    marts = Marts(spark, location)
    snaps = readiness_snapshots(marts.daily, marts.sources.users, marts.sources.accounts,
                                [from_as_of, to_as_of], bounded=True)
    return reports.tier_changes(snaps, from_as_of, to_as_of)


def org_first_last_activity(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """First and last active day per organization."""
    return reports.org_first_last_activity(Marts(spark, location).daily, as_of)


def weekly_org_activity(spark: SparkSession, location: str) -> DataFrame:
    """Organization-week rollup of the daily mart."""
    return reports.weekly_org_activity(Marts(spark, location).daily)


def monthly_org_activity(spark: SparkSession, location: str) -> DataFrame:
    """Organization-month rollup of the daily mart."""
    return reports.monthly_org_activity(Marts(spark, location).daily)


def system_vs_user_activity(spark: SparkSession, location: str) -> DataFrame:
    """System-level versus user-level events per organization-day."""
    return reports.system_vs_user_activity(Marts(spark, location).resolved)


def customer_scorecard(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Health, readiness and AI adoption in one row per organization."""
    marts = Marts(spark, location, as_of=as_of, materialize=True)
    return reports.customer_scorecard(marts.readiness, marts.adoption)


def activity_from_deactivated_users(spark: SparkSession, location: str) -> DataFrame:
    """Organizations with events from users marked deactivated."""
    marts = Marts(spark, location)
    return reports.activity_from_deactivated_users(marts.resolved, marts.sources.users)


def retention_risk_by_segment(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Organizations and ARR by CRM segment and retention risk."""
    marts = Marts(spark, location, as_of=as_of)
    return reports.retention_risk_by_segment(marts.readiness, marts.sources.accounts)


def org_activity_percentile_rank(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                                 days: int = 30) -> DataFrame:
    """Each organization's window activity on a percentile scale."""
    return reports.org_activity_percentile_rank(Marts(spark, location).daily, as_of, days)


def ai_share_daily_trend(spark: SparkSession, location: str) -> DataFrame:
    """Platform share of AI events per day."""
    return reports.ai_share_daily_trend(Marts(spark, location).daily)


def new_active_orgs_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Activation cohorts: organizations by week of first activity."""
    return reports.new_active_orgs_by_week(Marts(spark, location).daily)


def daily_mart_slice(spark: SparkSession, location: str, start: Day = "2024-12-01",
                     end: Day = "2024-12-31", store: str | None = None) -> DataFrame:
    """A date range of the published daily table, newest day first.

    Reads the table written partitioned by day, so only the requested
    partitions are scanned; without ``store`` it first publishes the mart.
    """
    table = VersionedTable(spark, store or fresh_dir(spark, "org-daily-activity"))
    if not table.exists():
        table.write(Marts(spark, location).daily, partition_by="activity_date", cluster_by=["org_id"])
    return reports.daily_mart_slice(table.read(), start, end)


def daily_activity_account_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Daily rows joined to every CRM account of the organization."""
    marts = Marts(spark, location)
    return reports.daily_activity_account_fanout(daily_usage(marts.resolved), marts.sources.accounts)


def approx_daily_unique_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct actors per organization-day."""
    return approx.approx_daily_unique_users(Marts(spark, location).resolved)


def approx_platform_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated platform-wide daily active actors."""
    return approx.approx_platform_daily_active_users(Marts(spark, location).staged)


def events_per_user_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated quantiles of events per user across orgs, per day."""
    return approx.events_per_user_percentiles(Marts(spark, location).daily)


def approx_ai_feature_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimated organizations and actors per AI feature over all history."""
    return approx.approx_ai_feature_reach(Marts(spark, location).resolved)


def event_catalog_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every staged event name with category, volume, actors and span."""
    return audits.event_catalog_audit(Marts(spark, location).staged)


def event_lateness_profile(spark: SparkSession, location: str) -> DataFrame:
    """How late kept versions arrive, per event day."""
    events = load_sources(spark, location).events
    return audits.event_lateness_profile(latest_versions(drop_flagged(events)))


def sync_flag_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every raw row accounted for: flagged, empty changes, superseded or kept."""
    return audits.sync_flag_audit(load_sources(spark, location).events)


def moved_events_audit(spark: SparkSession, location: str) -> DataFrame:
    """Events whose clean versions fall on different days."""
    return audits.moved_events_audit(load_sources(spark, location).events)


def unresolved_events_audit(spark: SparkSession, location: str) -> DataFrame:
    """Staged events without an organization, by reason."""
    marts = Marts(spark, location)
    return audits.unresolved_events_audit(marts.staged, marts.sources.users)


def wildcard_ai_matches(spark: SparkSession, location: str) -> DataFrame:
    """Event names classed as AI only through the single-character wildcard."""
    marts = Marts(spark, location)
    return audits.wildcard_ai_matches(marts.staged, marts.resolved)


def multi_account_orgs(spark: SparkSession, location: str) -> DataFrame:
    """Organizations linked to several CRM accounts."""
    src = load_sources(spark, location)
    return audits.multi_account_orgs(src.accounts, src.organizations)


def orgs_missing_from_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """Org ids with events but no organization record or CRM account."""
    marts = Marts(spark, location)
    return audits.orgs_missing_from_dimensions(marts.resolved, marts.sources.organizations,
                                               marts.sources.accounts)


def user_id_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """User ids repeated in the directory, with their versions."""
    return audits.user_id_duplicates(load_sources(spark, location).users)


def staged_event_null_violations(spark: SparkSession, location: str,
                                 store: str | None = None) -> DataFrame:
    """Staged events failing the not-null checks, written to a quarantine table."""
    table = VersionedTable(spark, store or fresh_dir(spark, "staged-event-quarantine"))
    table.write(audits.staged_null_violations(Marts(spark, location).staged), note="quarantine")
    return table.read()


def daily_grain_check(spark: SparkSession, location: str) -> DataFrame:
    """Organization-days occurring more than once in the daily mart."""
    return quality.check_grain(Marts(spark, location).daily, ["org_id", "activity_date"])


def daily_freshness_check(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Latest day of the daily mart and whether it is today or yesterday."""
    fresh = quality.check_freshness(Marts(spark, location).daily, "activity_date", as_of)
    return fresh.select("latest_date", F.col("days_behind").cast("int"), "passed")


def daily_null_org_count(spark: SparkSession, location: str) -> DataFrame:
    """Daily mart rows without an organization id."""
    return quality.null_count(Marts(spark, location).daily, "org_id", "null_org_count")


def score_range_violations(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Score-mart rows with scores outside 0-100."""
    marts = Marts(spark, location, as_of=as_of, materialize=True)
    parts = [(quality.ADOPTION, marts.adoption, "effective_adoption_score"),
             (quality.READINESS, marts.readiness, "health_score"),
             (quality.READINESS, marts.readiness, "reference_readiness_score")]
    out = None
    for table, df, column in parts:
        rows = quality.check_range(df, column, 0, 100).select(
            F.lit(table).alias("table_name"), "org_id", F.lit(column).alias("column_name"),
            F.col(column).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def daily_range_violations(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Daily rows too old, in the future, or over the declared ceilings."""
    low, high = quality.date_bounds(as_of, 365)
    daily = Marts(spark, location).daily
    failing = F.array(
        F.when(quality.out_of_range("activity_date", low, high), F.lit("date_range")),
        F.when(quality.out_of_range("total_event_count", 0, 1_000_000), F.lit("event_ceiling")),
        F.when(quality.out_of_range("unique_user_count", 0, 50_000), F.lit("user_ceiling")))
    return daily.select("org_id", "activity_date",
                        F.explode(F.filter(failing, lambda c: c.isNotNull())).alias("check_name"))


def quality_tables(marts: Marts) -> dict[str, DataFrame]:
    """The checked tables of the declared suite, by name."""
    from usagelens.operators.staging import stage_organizations, stage_users

    return {
        quality.STAGED_EVENTS: marts.staged,
        quality.STAGED_USERS: stage_users(marts.sources.users),
        quality.STAGED_ORGS: stage_organizations(marts.sources.organizations),
        quality.DAILY: marts.daily,
        quality.ADOPTION: marts.adoption,
        quality.READINESS: marts.readiness,
    }


def data_quality_report(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Every declared check with its failure count, over tables built at as_of."""
    marts = Marts(spark, location, as_of=as_of, materialize=True)
    return quality.quality_report(quality_tables(marts), quality.declared_suite(as_of), as_of)


def customer_health_with_support_and_renewal(spark: SparkSession, location: str,
                                             as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Customer health with measured support experience and renewal timing."""
    from usagelens.operators.readiness import health_with_support_and_renewal

    marts = Marts(spark, location, as_of=as_of)
    return health_with_support_and_renewal(marts.daily, marts.resolved, marts.sources.users,
                                           marts.sources.organizations, as_of)


def measured_ai_engagement_score(spark: SparkSession, location: str,
                                 as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """AI adoption scored with the measured share of actors using AI."""
    from usagelens.operators.adoption import measured_ai_engagement

    marts = Marts(spark, location, as_of=as_of)
    return measured_ai_engagement(marts.resolved, marts.daily, marts.sources.accounts, as_of,
                                  organizations=marts.sources.organizations)


def seat_activity_30d(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Directory users per organization and how many acted in the window."""
    marts = Marts(spark, location)
    return reports.seat_activity(marts.resolved, marts.sources.users, as_of, days)


def ai_adoption_by_segment(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """AI adoption tiers and mean score per CRM segment."""
    marts = Marts(spark, location, as_of=as_of)
    return reports.ai_adoption_by_segment(marts.adoption, marts.sources.accounts)


def usage_concentration(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Whether each organization's usage rests on one power user or spreads across the team."""
    return reports.usage_concentration(Marts(spark, location).resolved, as_of, days)


def rolling_active_users(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users per organization and day, from stored daily summaries.

    An empty ``store`` is filled first; a later run on it reads no events.
    """
    summaries = ActiveUserSummaries(spark, store or fresh_dir(spark, "active-users"))
    if not summaries.store.commits():
        summaries.add(Marts(spark, location).resolved)
    return active_users.rolling_active_users(summaries.read(), as_of)


def usage_shift_monitor(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Sudden drops and rises of each organization's latest week against its previous twelve."""
    return reports.usage_shifts(Marts(spark, location).daily, as_of)


def user_sessions(spark: SparkSession, location: str) -> DataFrame:
    """How often and how long people work in the product, and whether they use AI there."""
    marts = Marts(spark, location)
    return reports.user_sessions(marts.staged, marts.sources.users)
