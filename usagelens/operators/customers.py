"""Customer contracts and support: renewals, churn outcomes, tickets and their part in health."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date, decimal_ratio_half_up, ratio_half_up, utc_date
from usagelens.functions.scores import DEFAULT_READINESS, ReadinessScoring, dec
from usagelens.operators.activity import primary_accounts
from usagelens.operators.staging import stage_accounts

Day = dt.date | str

MICROS_PER_HOUR = 3_600_000_000
RENEWAL_HORIZONS = (30, 60, 90)


def churn_dates(accounts: DataFrame, renewals: DataFrame) -> DataFrame:
    """``churned_on`` per organization (null while it stays), from its primary
    account. Organizations whose primary account has no renewal row are left out."""
    primary = primary_accounts(stage_accounts(accounts))
    return primary.join(renewals, primary["id"] == renewals["account_id"]).select(
        F.col("organization_id").alias("org_id"), "churned_on")


def at_risk(as_of: Column, churned_on: Column) -> Column:
    """Still a customer at the end of ``as_of``."""
    return churned_on.isNull() | (churned_on > as_of)


def churned_within(as_of: Column, churned_on: Column, days: int) -> Column:
    """Left in the ``days`` days after ``as_of``; false without a churn date."""
    return F.coalesce((churned_on > as_of) & (churned_on <= F.date_add(as_of, days)), F.lit(False))


def retention_risk_outcomes(readiness: DataFrame, churn: DataFrame, days: int = 90) -> DataFrame:
    """Organizations and ARR per risk level and date, and how many left in the next ``days`` days.

    ``readiness`` holds snapshots (``as_of``, ``org_id``, ``retention_risk``,
    ``arr``), ``churn`` the dates of ``churn_dates``. Organizations that had
    left by the snapshot, or whose outcome is unknown, don't count.
    """
    rows = (readiness.join(churn, "org_id").where(at_risk(F.col("as_of"), F.col("churned_on")))
            .withColumn("churned", churned_within(F.col("as_of"), F.col("churned_on"), days)))
    counts = rows.groupBy("as_of", "retention_risk").agg(
        F.count(F.lit(1)).alias("orgs"), F.count_if("churned").alias("churned_orgs"),
        F.sum("arr").alias("arr"), F.sum(F.when(F.col("churned"), F.col("arr"))).alias("churned_arr"))
    return counts.select("as_of", "retention_risk", "orgs", "churned_orgs",
                         ratio_half_up(F.col("churned_orgs"), F.col("orgs"), 4).alias("churn_rate"), "arr", "churned_arr")


def renewal_pipeline(accounts: DataFrame, renewals: DataFrame, organizations: DataFrame, readiness: DataFrame,
                     as_of: Day, horizons: Sequence[int] = RENEWAL_HORIZONS) -> DataFrame:
    """Renewals due per organization and horizon, with the organization's health and risk.

    Every account that renews counts once, under the first horizon (in days)
    that holds its date. Accounts that have left, or belong to no
    organization, are left out; organizations without recent activity keep a
    null health.
    """
    today = F.lit(as_date(as_of))
    ahead = F.datediff("renewal_date", today)
    horizon = F.array_min(F.filter(F.array(*[F.lit(h) for h in horizons]), lambda h: ahead <= h))
    due = (stage_accounts(accounts).where(F.col("organization_id").isNotNull())
           .join(renewals.withColumnRenamed("account_id", "id"), "id")
           .where((ahead >= 0) & at_risk(today, F.col("churned_on")))
           .withColumn("horizon_days", horizon).where(F.col("horizon_days").isNotNull()))
    pipeline = due.groupBy(F.col("organization_id").alias("org_id"), "horizon_days").agg(
        F.count(F.lit(1)).alias("renewing_accounts"), F.min("renewal_date").alias("next_renewal_date"),
        F.sum("current_arr").alias("renewing_arr"))
    names = organizations.select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    return (pipeline.join(names, "org_id", "left")
            .join(readiness.select("org_id", "health_score", "retention_risk"), "org_id", "left")
            .select("org_id", "horizon_days", "org_name", "renewing_accounts", "next_renewal_date", "renewing_arr",
                    "health_score", "retention_risk"))


def rating(satisfaction: Column) -> Column:
    """A ticket's rating from 0 to 100; other values are none."""
    return F.when(satisfaction.between(0, 100), satisfaction)


def resolution_hours(created: Column, resolved: Column) -> Column:
    """Hours until a ticket was resolved; null while open, or when the clocks disagree."""
    micros = F.unix_micros(resolved) - F.unix_micros(created)
    return F.when(micros >= 0, micros / F.lit(MICROS_PER_HOUR))


def support_ticket_health(tickets: DataFrame, readiness: DataFrame, as_of: Day, days: int = 90,
                          scoring: ReadinessScoring = DEFAULT_READINESS) -> DataFrame:
    """Tickets per organization opened in the window, and its health with measured support sentiment.

    The support component is the mean rating times its weight in the health
    score; without ratings it stays at the fixed value that ``readiness`` has.
    """
    end = as_date(as_of)
    opened = utc_date(F.col("created_at"))
    rows = tickets.where(F.col("org_id").isNotNull() & opened.between(F.lit(end - dt.timedelta(days=days)), F.lit(end)))
    stars = rating(F.col("satisfaction"))
    counts = rows.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("resolved_at").isNull()).alias("open_tickets"),
        F.avg(resolution_hours(F.col("created_at"), F.col("resolved_at"))).alias("mean_resolution_hours"),
        F.count(stars).alias("rated_tickets"), F.avg(stars).alias("mean_satisfaction"), F.sum(stars).alias("_stars"))
    # weight * stars / tickets as one exact quotient of whole numbers.
    top, bottom = scoring.support_weight.as_integer_ratio()
    fixed = dec(scoring.support_score * scoring.support_weight)
    measured = decimal_ratio_half_up(F.col("_stars") * top, F.col("rated_tickets") * bottom, 1)
    support = F.coalesce(measured, fixed)
    health = F.col("health_score").cast("decimal(10,1)") - fixed + support
    return counts.join(readiness.select("org_id", "health_score"), "org_id", "left").select(
        "org_id", "tickets", "open_tickets", "mean_resolution_hours", "rated_tickets", "mean_satisfaction",
        support.cast("double").alias("support_component"), health.cast("double").alias("health_score"))
