"""Readiness mart: health, reference readiness and retention risk per organization."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import utc_date
from usagelens.functions.scores import DEFAULT_READINESS, ReadinessScoring, dec
from usagelens.operators.adoption import org_arr
from usagelens.operators.relational import snapshot_rows

READINESS_COLUMNS = ("org_id", "org_name", "arr", "engagement_level", "health_score",
                     "reference_readiness_score", "retention_risk", "case_study_ready")


def seat_counts(users: DataFrame) -> DataFrame:
    """Seats per organization: its user rows, deactivated ones included."""
    return (users.where(F.col("organization_id").isNotNull())
            .groupBy(F.col("organization_id").alias("org_id"))
            .agg(F.count("id").alias("seats"),
                 F.count_if(F.col("is_deactivated")).alias("deactivated_seats")))


def org_activity(recent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: name, active days, daily rows, actor-days and peak actors."""
    return recent.groupBy(*keys).agg(
        F.max("org_name").alias("org_name"),
        F.count_distinct("activity_date").alias("active_days"),
        F.count(F.lit(1)).alias("row_days"),
        F.sum("unique_user_count").alias("actor_days"),
        F.max("unique_user_count").alias("engagement_level"))


def health_components(activity: DataFrame, seats: DataFrame,
                      scoring: ReadinessScoring = DEFAULT_READINESS) -> DataFrame:
    """Adds seats and the usage, engagement and health columns (decimals)."""
    out = activity.join(seats.select("org_id", "seats"), "org_id", "left")
    usage = scoring.usage_component(F.col("active_days"))
    engagement = scoring.engagement_component(F.col("actor_days"), F.col("row_days"), F.col("seats"))
    return (out.withColumn("usage_component", usage)
            .withColumn("engagement_component", engagement)
            .withColumn("_health", scoring.health(F.col("usage_component"),
                                                  F.col("engagement_component"))))


def readiness_snapshots(daily: DataFrame, users: DataFrame, accounts: DataFrame,
                        as_of_dates: Sequence[dt.date | str], days: int = 90,
                        bounded: bool = False,
                        scoring: ReadinessScoring = DEFAULT_READINESS) -> DataFrame:
    """Readiness per ``(as_of, org_id)`` for each snapshot date."""
    keys = ["as_of", "org_id"]
    activity = org_activity(snapshot_rows(daily, as_of_dates, days, bounded), keys)
    health = health_components(activity, seat_counts(users), scoring).join(
        org_arr(accounts), "org_id", "left")
    h = F.col("_health")
    score = scoring.readiness(h, F.col("arr"), F.col("as_of"))
    return health.select(
        *keys, "org_name", "arr",
        F.col("engagement_level").cast("long").alias("engagement_level"),
        h.cast("double").alias("health_score"),
        score.cast("double").alias("reference_readiness_score"),
        scoring.retention_risk(h).alias("retention_risk"),
        scoring.case_study_ready(F.col("arr"), h).alias("case_study_ready"),
        scoring.reference_tier(score).alias("reference_tier"),
        F.col("usage_component").cast("double").alias("usage_component"),
        F.col("engagement_component").cast("double").alias("engagement_component"),
    )


def reference_readiness(daily: DataFrame, users: DataFrame, accounts: DataFrame,
                        as_of: dt.date | str, days: int = 90, bounded: bool = False,
                        scoring: ReadinessScoring = DEFAULT_READINESS,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """The readiness mart at one date: orgs with daily rows in the window."""
    snap = readiness_snapshots(daily, users, accounts, [as_of], days, bounded, scoring)
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return snap.select(*READINESS_COLUMNS, stamp.alias("_loaded_at"), "reference_tier")


def rank_by_readiness(readiness: DataFrame) -> DataFrame:
    """Highest readiness first; ties by org id."""
    return readiness.orderBy(F.col("reference_readiness_score").desc_nulls_last(),
                             F.col("org_id").asc())


# Support experience from the feed: SLA breaches per created issue in the
# window, at most 2%, 5%, 10% give 95, 85, 70 points, else 50; an org with
# no created issues keeps the fixed 85. Renewal timing from the yearly
# anniversary of the organization's creation: more than 180, 90, 30 days
# away give 10, 7, 4 points, else 0; an unknown creation date keeps 10.
SUPPORT_BANDS = ((Decimal("0.02"), 95), (Decimal("0.05"), 85), (Decimal("0.10"), 70))
SUPPORT_FALLBACK = 50
SUPPORT_UNKNOWN = 85
RENEWAL_BANDS = ((180, 10), (90, 7), (30, 4))
RENEWAL_FALLBACK = 0
RENEWAL_UNKNOWN = 10
ISSUE_CREATED = "issue:created"
SLA_BREACHED = "sla:breached"


def days_to_anniversary(created: Column, as_of: Column) -> Column:
    """Days from ``as_of`` to the next yearly anniversary of ``created`` (0 on the day)."""
    years = F.year(as_of) - F.year(created)
    this_year = F.add_months(F.to_date(created), years * 12)
    upcoming = F.when(this_year >= as_of, this_year).otherwise(F.add_months(this_year, 12))
    return F.datediff(upcoming, as_of)


def health_with_support_and_renewal(daily: DataFrame, resolved: DataFrame, users: DataFrame,
                                    organizations: DataFrame, as_of: dt.date | str, days: int = 90,
                                    scoring: ReadinessScoring = DEFAULT_READINESS) -> DataFrame:
    """Customer health from usage, engagement, support experience and renewal timing.

    Usage and engagement are those of the readiness mart; the fixed support
    and renewal terms are replaced by the measured ones described above.
    """
    keys = ["as_of", "org_id"]
    activity = org_activity(snapshot_rows(daily, [as_of], days), keys)
    base = health_components(activity, seat_counts(users), scoring)
    issues = (snapshot_rows(resolved.where(F.col("event").isin(ISSUE_CREATED, SLA_BREACHED)), [as_of], days)
              .groupBy(*keys).agg(F.count_if(F.col("event") == ISSUE_CREATED).alias("issues_created"),
                                  F.count_if(F.col("event") == SLA_BREACHED).alias("sla_breaches")))
    created = organizations.select(F.col("id").alias("org_id"), utc_date(F.col("created_at")).alias("_created"))
    out = base.join(issues, keys, "left").join(created, "org_id", "left")
    made = F.coalesce(F.col("issues_created"), F.lit(0))
    breaches = F.coalesce(F.col("sla_breaches"), F.lit(0))
    support_pts = F.when((made == 0) & (breaches == 0), F.lit(SUPPORT_UNKNOWN))
    for threshold, points in SUPPORT_BANDS:
        cond = breaches.cast("decimal(20,0)") <= made.cast("decimal(20,0)") * dec(threshold)
        support_pts = support_pts.when(cond, F.lit(points))
    support_pts = support_pts.otherwise(F.lit(SUPPORT_FALLBACK))
    to_renewal = days_to_anniversary(F.col("_created"), F.col("as_of"))
    renewal = F.when(to_renewal.isNull(), F.lit(RENEWAL_UNKNOWN))
    for threshold, points in RENEWAL_BANDS:
        renewal = renewal.when(to_renewal > threshold, F.lit(points))
    renewal = renewal.otherwise(F.lit(RENEWAL_FALLBACK))
    support = F.round(support_pts.cast("decimal(10,0)") * dec(scoring.support_weight), 1)
    health = F.col("usage_component") + F.col("engagement_component") + support + renewal.cast("decimal(10,0)")
    return out.select(
        "org_id", "org_name",
        F.col("usage_component").cast("double").alias("usage_component"),
        F.col("engagement_component").cast("double").alias("engagement_component"),
        made.alias("issues_created"), breaches.alias("sla_breaches"),
        support.cast("double").alias("support_component"),
        to_renewal.alias("days_to_renewal"),
        renewal.cast("double").alias("renewal_component"),
        health.cast("double").alias("health_score"),
        scoring.retention_risk(health).alias("retention_risk"))
