"""Reports over the marts: window summaries, rollups, rankings and mixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import (
    AI_FEATURES,
    FRONTEND_NAVIGATION,
    ISSUE_MANAGEMENT,
    KNOWLEDGE_BASE,
    SYSTEM_ACTOR_PREFIX,
    USER_LEVEL,
    as_date,
    day_from_key,
    day_key,
    feature_of,
    month_start,
    ratio_half_up,
    week_start,
    window_start,
)
from usagelens.operators.activity import primary_accounts
from usagelens.operators.relational import top_k, trailing_window, with_position
from usagelens.operators.staging import stage_accounts, stage_organizations


def in_window(df: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Rows dated from ``as_of - days`` through ``as_of``, both inclusive."""
    return trailing_window(df, as_of, days, bounded=True)


def org_activity_window_summary(daily: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Per organization with daily rows in the window: activity and AI share."""
    agg = in_window(daily, as_of, days).groupBy("org_id").agg(
        F.max("org_name").alias("org_name"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("total_event_count").alias("total_events"),
        F.max("unique_user_count").alias("peak_users"),
        F.sum("ai_events").alias("ai_events"),
        F.max("current_arr").alias("current_arr"),
        F.max("is_paying_customer").alias("is_paying_customer"))
    return agg.select(
        "org_id", "org_name", "active_days", "total_events", "peak_users", "ai_events",
        ratio_half_up(F.col("ai_events"), F.col("total_events"), 4).alias("ai_share"),
        "current_arr", "is_paying_customer")


def feature_category_breakdown(resolved: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Events, actors and share of each category per organization in the window."""
    per_cat = in_window(resolved, as_of, days).groupBy("org_id", "event_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("distinct_id").alias("users"))
    org_total = F.sum("events").over(Window.partitionBy("org_id"))
    return per_cat.select("org_id", "event_category", "events", "users",
                          ratio_half_up(F.col("events"), org_total, 4).alias("share"))


def paying_orgs_without_activity(organizations: DataFrame, accounts: DataFrame, daily: DataFrame,
                                 as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Paying organizations with no daily row in the window, and when they were last active."""
    start = window_start(as_of, days)
    paying = (primary_accounts(stage_accounts(accounts))
              .where(F.col("current_arr") > 0)
              .select(F.col("organization_id").alias("org_id"), F.col("id").alias("account_id"),
                      "current_arr"))
    orgs = stage_organizations(organizations).select("org_id", F.col("name").alias("org_name"))
    active = in_window(daily, as_of, days).select("org_id")
    last_seen = (daily.where(F.col("activity_date") < F.lit(start)).groupBy("org_id")
                 .agg(F.max("activity_date").alias("last_active_date")))
    return (orgs.join(paying, "org_id")
            .join(active, "org_id", "left_anti")
            .join(last_seen, "org_id", "left")
            .select("org_id", "org_name", "account_id", "current_arr", "last_active_date"))


def top_orgs_by_events(daily: DataFrame, as_of: dt.date | str, days: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` organizations with most events in the window."""
    totals = in_window(daily, as_of, days).groupBy("org_id").agg(
        F.max("org_name").alias("org_name"), F.sum("total_event_count").alias("total_events"))
    ranked = top_k(totals, k, [F.col("total_events").desc(), F.col("org_id").asc()])
    return ranked.select("rank", "org_id", "org_name", "total_events")


def daily_platform_totals(resolved: DataFrame) -> DataFrame:
    """Platform-wide events, active orgs, actors and category split per day."""
    keyed = resolved.withColumn("_day", day_key(F.col("activity_date")))
    labels = ((ISSUE_MANAGEMENT, "issue_events"), (AI_FEATURES, "ai_events"),
              (FRONTEND_NAVIGATION, "frontend_events"), (KNOWLEDGE_BASE, "kb_events"))
    per_org = keyed.groupBy("_day", "org_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("event_category") == F.lit(label)).alias(name) for label, name in labels])
    totals = per_org.groupBy("_day").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("active_orgs"),
        *[F.sum(name).alias(name) for _, name in labels])
    actors = keyed.groupBy("_day").agg(F.count_distinct("distinct_id").alias("actors"))
    out = totals.join(actors, "_day", "left")
    other = F.col("events") - sum((F.col(name) for _, name in labels), F.lit(0))
    return out.select(
        day_from_key(F.col("_day")).alias("activity_date"),
        F.col("events").cast("long").alias("events"), F.col("active_orgs").cast("long").alias("active_orgs"),
        F.coalesce(F.col("actors"), F.lit(0)).cast("long").alias("actors"),
        *[F.col(name).cast("long").alias(name) for _, name in labels],
        other.cast("long").alias("other_events"))


def segment_activity_summary(daily: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Activity and ARR per CRM segment and industry, as stored."""
    keys = ["account_segment", "industry"]
    per_org = in_window(daily, as_of, days).groupBy(*keys, "org_id").agg(
        F.sum("total_event_count").alias("_events"), F.count(F.lit(1)).alias("_rows"),
        F.max("current_arr").alias("_arr"))
    return per_org.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orgs"), F.sum("_events").alias("events"),
        F.sum("_rows").alias("org_days"), F.sum("_arr").alias("arr"))


def ai_feature_usage(resolved: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Reach and volume of each AI feature in the window."""
    ai = (in_window(resolved, as_of, days).where(F.col("is_ai_event") == 1)
          .withColumn("feature", feature_of(F.col("event"))))
    per_org = ai.groupBy("feature", "org_id").agg(F.count(F.lit(1)).alias("_n"))
    usage = per_org.groupBy("feature").agg(F.count(F.lit(1)).alias("orgs"), F.sum("_n").alias("events"))
    actors = ai.groupBy("feature").agg(F.count_distinct("distinct_id").alias("users"))
    return usage.join(actors, "feature", "left").select(
        "feature", "orgs", F.coalesce(F.col("users"), F.lit(0)).alias("users"), "events",
        ratio_half_up(F.col("events"), F.col("orgs"), 2).alias("events_per_org"))


def ai_feature_retention(resolved: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of organizations using an AI feature in a month that use it again the next.

    Covers months whose following month ended before ``as_of``. A return in a
    later month doesn't count.
    """
    used = (resolved.where((F.col("is_ai_event") == 1) & F.col("activity_date").isNotNull())
            .select(feature_of(F.col("event")).alias("feature"), "org_id", month_start(F.col("activity_date")).alias("month_start"))
            .distinct())
    months = Window.partitionBy("feature", "org_id").orderBy("month_start")
    again = F.lead("month_start").over(months) == F.add_months("month_start", 1)
    return (used.withColumn("_again", F.coalesce(again, F.lit(False)))
            .where(F.add_months("month_start", 2) <= as_date(as_of))
            .groupBy("feature", "month_start")
            .agg(F.count(F.lit(1)).alias("orgs"), F.count_if("_again").alias("retained_orgs"))
            .withColumn("retention", ratio_half_up(F.col("retained_orgs"), F.col("orgs"), 4)))


def adoption_tier_distribution(adoption: DataFrame) -> DataFrame:
    """Organizations, ARR and mean score per AI adoption tier."""
    tenths = F.round(F.col("effective_adoption_score") * 10).cast("long")
    agg = adoption.groupBy("adoption_tier").agg(
        F.count(F.lit(1)).alias("orgs"), F.sum("arr").alias("arr"),
        F.sum(tenths).alias("_tenths"), F.count("effective_adoption_score").alias("_scored"))
    return agg.select("adoption_tier", "orgs", "arr",
                      ratio_half_up(F.col("_tenths"), F.col("_scored") * 10, 2).alias("avg_score"))


def health_score_matrix(readiness: DataFrame) -> DataFrame:
    """Organizations per (usage band, engagement band) cell and the cell's health."""
    return readiness.groupBy("usage_component", "engagement_component").agg(
        F.count(F.lit(1)).alias("orgs"), F.max("health_score").alias("health_score"))


def case_study_candidates(readiness: DataFrame, adoption: DataFrame) -> DataFrame:
    """Case-study-ready organizations, strongest first, with their AI tier."""
    ready = readiness.where(F.col("case_study_ready"))
    tiers = adoption.select("org_id", "adoption_tier")
    ranked = with_position(ready.join(tiers, "org_id", "left"),
                           [F.col("reference_readiness_score").desc_nulls_last(), F.col("org_id").asc()],
                           "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "org_id", "org_name", "arr",
                         "health_score", "reference_readiness_score", "adoption_tier")


def top_reference_candidates(readiness: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organizations with the highest readiness score."""
    ranked = top_k(readiness, k, [F.col("reference_readiness_score").desc_nulls_last(),
                                  F.col("org_id").asc()])
    return ranked.select("rank", "org_id", "org_name", "reference_readiness_score",
                         "reference_tier", "retention_risk")


def seat_utilization_report(daily: DataFrame, users: DataFrame, as_of: dt.date | str,
                            days: int = 90) -> DataFrame:
    """Seats, deactivated seats, active days and mean seat utilization."""
    from usagelens.operators.readiness import seat_counts

    recent = trailing_window(daily, as_of, days).groupBy("org_id").agg(
        F.count_distinct("activity_date").alias("active_days"),
        F.count(F.lit(1)).alias("_rows"), F.sum("unique_user_count").alias("_actor_days"))
    out = recent.join(seat_counts(users), "org_id", "left")
    seats = F.coalesce(F.col("seats"), F.lit(0))
    return out.select(
        "org_id", seats.alias("seats"),
        F.coalesce(F.col("deactivated_seats"), F.lit(0)).alias("deactivated_seats"),
        "active_days",
        ratio_half_up(F.col("_actor_days"), F.col("_rows") * seats, 4).alias("utilization"))


def tier_changes(snapshots: DataFrame, from_as_of: dt.date | str, to_as_of: dt.date | str) -> DataFrame:
    """Organizations whose tier or risk differs between two snapshots (absent = null)."""
    old, new = F.lit(as_date(from_as_of)), F.lit(as_date(to_as_of))

    def pick(day, col):
        return F.max(F.when(F.col("as_of") == day, F.col(col)))

    pivot = snapshots.groupBy("org_id").agg(
        pick(old, "reference_tier").alias("old_tier"), pick(new, "reference_tier").alias("new_tier"),
        pick(old, "retention_risk").alias("old_risk"), pick(new, "retention_risk").alias("new_risk"))
    changed = ~F.col("old_tier").eqNullSafe(F.col("new_tier")) | ~F.col("old_risk").eqNullSafe(
        F.col("new_risk"))
    return pivot.where(changed).select("org_id", "old_tier", "new_tier", "old_risk", "new_risk")


def org_first_last_activity(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """First and last active day, active days and days since the last one."""
    agg = daily.where(F.col("activity_date").isNotNull()).groupBy("org_id").agg(
        F.min("activity_date").alias("first_date"), F.max("activity_date").alias("last_date"),
        F.count_distinct("activity_date").alias("active_days"))
    return agg.withColumn("days_since_last",
                          F.datediff(F.lit(as_date(as_of)), F.col("last_date")).cast("int"))


def _half_up_mean_of_hundredths(column: str) -> F.Column:
    hundredths = F.sum(F.round(F.col(column) * 100).cast("long"))
    return ratio_half_up(hundredths, F.count(column) * 100, 2)


def weekly_org_activity(daily: DataFrame) -> DataFrame:
    """Organization-weeks (Monday start) for trend charts."""
    dated = daily.where(F.col("activity_date").isNotNull())
    return dated.groupBy("org_id", week_start(F.col("activity_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("total_event_count").alias("events"),
        F.max("unique_user_count").alias("peak_users"), F.sum("ai_events").alias("ai_events"),
        _half_up_mean_of_hundredths("avg_events_per_user").alias("avg_events_per_user_day"))


def monthly_org_activity(daily: DataFrame) -> DataFrame:
    """Organization-months for quarterly reviews."""
    dated = daily.where(F.col("activity_date").isNotNull())
    return dated.groupBy("org_id", month_start(F.col("activity_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("total_event_count").alias("events"),
        F.max("unique_user_count").alias("peak_users"), F.sum("ai_events").alias("ai_events"),
        F.sum("issue_events").alias("issue_events"))


def system_vs_user_activity(resolved: DataFrame, prefix: str = SYSTEM_ACTOR_PREFIX) -> DataFrame:
    """System-level and user-level events per organization-day."""
    system = F.coalesce(F.col("distinct_id").startswith(prefix), F.lit(False))
    agg = resolved.groupBy("org_id", "activity_date").agg(
        F.count_if(system).alias("system_events"), F.count(F.lit(1)).alias("_all"))
    return agg.select("org_id", "activity_date", "system_events",
                      (F.col("_all") - F.col("system_events")).alias("user_events"),
                      ratio_half_up(F.col("system_events"), F.col("_all"), 4).alias("system_share"))


def customer_scorecard(readiness: DataFrame, adoption: DataFrame) -> DataFrame:
    """Health, readiness and AI adoption side by side per organization."""
    r = readiness.select("org_id", F.col("org_name").alias("_r_name"), F.col("arr").alias("_r_arr"),
                         "health_score", "retention_risk", "reference_readiness_score",
                         "reference_tier", F.lit(True).alias("_in_r"))
    a = adoption.select("org_id", F.col("org_name").alias("_a_name"), F.col("arr").alias("_a_arr"),
                        "effective_adoption_score", "adoption_tier")
    both = r.join(a, "org_id", "full")
    in_r = F.coalesce(F.col("_in_r"), F.lit(False))
    return both.select(
        "org_id",
        F.when(in_r, F.col("_r_name")).otherwise(F.col("_a_name")).alias("org_name"),
        F.when(in_r, F.col("_r_arr")).otherwise(F.col("_a_arr")).alias("arr"),
        "health_score", "retention_risk", "reference_readiness_score", "reference_tier",
        "effective_adoption_score", "adoption_tier")


def activity_from_deactivated_users(resolved: DataFrame, users: DataFrame) -> DataFrame:
    """Organizations with events from actors marked deactivated in the directory."""
    deactivated = users.where(F.col("is_deactivated")).select(F.col("id").alias("distinct_id")).distinct()
    hits = resolved.join(deactivated, "distinct_id", "left_semi")
    return hits.groupBy("org_id").agg(
        F.count_distinct("distinct_id").alias("deactivated_actors"),
        F.count(F.lit(1)).alias("events"), F.max("activity_date").alias("last_date"))


def retention_risk_by_segment(readiness: DataFrame, accounts: DataFrame) -> DataFrame:
    """Organizations and ARR per CRM segment and retention risk."""
    segments = primary_accounts(stage_accounts(accounts)).select(
        F.col("organization_id").alias("org_id"), "segment")
    joined = readiness.join(segments, "org_id", "left")
    return joined.groupBy("segment", "retention_risk").agg(
        F.count(F.lit(1)).alias("orgs"), F.sum("arr").alias("arr"),
        F.count_if(F.col("case_study_ready")).alias("case_study_ready"))


def org_activity_percentile_rank(daily: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Each org's window total on a 0-1 scale: the share of other orgs below it.

    Positions come from ``with_position`` (no single-task window); the count
    of orgs strictly below a total is the first position of that total - 1.
    """
    totals = in_window(daily, as_of, days).groupBy("org_id").agg(
        F.sum("total_event_count").alias("total_events"))
    positioned = with_position(totals, [F.col("total_events").asc(), F.col("org_id").asc()], "_pos")
    below = positioned.groupBy("total_events").agg((F.min("_pos") - 1).alias("_below"))
    n = positioned.count()
    out = positioned.join(below, "total_events")
    pct = F.lit(0.0) if n <= 1 else ratio_half_up(F.col("_below"), F.lit(n - 1), 4)
    return out.select("org_id", "total_events", pct.alias("percentile"))


def ai_share_daily_trend(daily: DataFrame) -> DataFrame:
    """Platform share of AI events per day and the orgs using AI that day."""
    agg = daily.where(F.col("activity_date").isNotNull()).groupBy("activity_date").agg(
        F.sum("total_event_count").alias("events"), F.sum("ai_events").alias("ai_events"),
        F.count_if(F.col("ai_events") > 0).alias("ai_orgs"), F.count(F.lit(1)).alias("orgs"))
    return agg.select("activity_date", "events", "ai_events",
                      ratio_half_up(F.col("ai_events"), F.col("events"), 4).alias("ai_share"),
                      "ai_orgs", "orgs")


def new_active_orgs_by_week(daily: DataFrame) -> DataFrame:
    """Organizations by the week of their first active day."""
    first = daily.where(F.col("activity_date").isNotNull()).groupBy("org_id").agg(
        F.min("activity_date").alias("_first"), F.max("is_paying_customer").alias("_paying"))
    return first.groupBy(week_start(F.col("_first")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_orgs"),
        F.count_if(F.coalesce(F.col("_paying"), F.lit(False))).alias("new_paying_orgs"))


def date_range(daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily rows from ``start`` through ``end``; literal bounds prune day partitions."""
    return daily.where((F.col("activity_date") >= F.lit(as_date(start)))
                       & (F.col("activity_date") <= F.lit(as_date(end))))


def daily_mart_slice(daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily rows of a date range in published order, with their position."""
    rows = date_range(daily, start, end)
    positioned = with_position(
        rows.select("org_id", "activity_date", "total_event_count", "unique_user_count",
                    "top_event_type"),
        [F.col("activity_date").desc(), F.col("org_id").asc()])
    return positioned.select("position", "org_id", "activity_date", "total_event_count",
                             "unique_user_count", "top_event_type").orderBy("position")


def daily_activity_account_fanout(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rows joined to every CRM account of the organization."""
    accts = stage_accounts(accounts).where(F.col("organization_id").isNotNull()).select(
        F.col("organization_id").alias("_acct_org"), F.col("id").alias("account_id"), "current_arr")
    joined = usage.join(accts, usage["org_id"] == accts["_acct_org"], "left")
    return joined.select("org_id", "activity_date", "account_id", "total_event_count", "current_arr",
                         F.coalesce(F.col("current_arr") > 0, F.lit(False)).alias("is_paying_customer"))



def seat_activity(resolved: DataFrame, users: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Directory users per organization and how many of them acted in the window.

    A user counts as active when one of the organization's resolved events
    in the window has that user's id as its actor. Distinct pairs are
    combined map-side before the join, so a hot actor costs one row per task.
    """
    directory = users.where(F.col("organization_id").isNotNull() & F.col("id").isNotNull())
    seats = directory.groupBy(F.col("organization_id").alias("org_id")).agg(
        F.count(F.lit(1)).alias("seats"), F.count_distinct("id").alias("distinct_users"))
    acting = in_window(resolved, as_of, days).select("org_id", "distinct_id").distinct()
    members = directory.select(F.col("organization_id").alias("org_id"),
                               F.col("id").alias("distinct_id")).distinct()
    active = acting.join(members, ["org_id", "distinct_id"]).groupBy("org_id").agg(
        F.count(F.lit(1)).alias("active_users"))
    out = seats.join(active, "org_id", "left")
    act = F.coalesce(F.col("active_users"), F.lit(0))
    return out.select("org_id", "seats", "distinct_users", act.alias("active_users"),
                      (F.col("distinct_users") - act).alias("inactive_users"),
                      ratio_half_up(act, F.col("distinct_users"), 4).alias("active_share"))


def ai_adoption_by_segment(adoption: DataFrame, accounts: DataFrame) -> DataFrame:
    """AI adoption tiers, mean score and ARR per CRM segment (as stored)."""
    segments = primary_accounts(stage_accounts(accounts)).select(
        F.col("organization_id").alias("org_id"), "segment")
    joined = adoption.join(segments, "org_id", "left")
    tenths = F.round(F.col("effective_adoption_score") * 10).cast("long")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orgs"),
        *[F.count_if(F.col("adoption_tier") == F.lit(t)).alias(c) for t, c in (
            ("Champion", "champions"), ("Adopter", "adopters"), ("Growing", "growing"),
            ("At-Risk", "at_risk"))],
        F.sum(tenths).alias("_tenths"), F.count("effective_adoption_score").alias("_scored"),
        F.sum("arr").alias("arr"))
    return agg.select("segment", "orgs", "champions", "adopters", "growing", "at_risk",
                      ratio_half_up(F.col("_tenths"), F.col("_scored") * 10, 2).alias("avg_score"), "arr")


def usage_concentration(resolved: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Whether an organization's usage rests on one person or spreads over the team.

    ``users_for_half`` is the fewest people who made at least half of the events.
    It comes from each organization's histogram of events per person: its rows
    are distinct counts, whose number grows at most with the root of the events,
    so no window holds all people of a large organization. System actors don't count.
    """
    people = in_window(resolved, as_of, days).where(~F.col("distinct_id").startswith(SYSTEM_ACTOR_PREFIX))
    per_person = people.groupBy("org_id", "distinct_id").agg(F.count(F.lit(1)).alias("n"))
    histogram = per_person.groupBy("org_id", "n").agg(F.count(F.lit(1)).alias("people"), F.min("distinct_id").alias("first_id"))
    most_first = Window.partitionBy("org_id").orderBy(F.col("n").desc())
    before = most_first.rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("people") * F.col("n")
    steps = histogram.select(
        "*", F.sum(made).over(Window.partitionBy("org_id")).alias("events"),
        F.coalesce(F.sum(made).over(before), F.lit(0)).alias("events_before"),
        F.coalesce(F.sum("people").over(before), F.lit(0)).alias("people_before"))
    missing = F.ceil(F.col("events") / 2) - F.col("events_before")
    reached = F.when((missing > 0) & (missing <= made), F.col("people_before") + F.ceil(missing / F.col("n")))
    top = F.max(F.struct("n", "first_id"))
    return steps.groupBy("org_id").agg(
        F.sum("people").alias("users"), F.max("events").alias("events"), top.alias("top"), F.max(reached).alias("users_for_half")).select(
        "org_id", "users", "events", F.col("top.first_id").alias("top_user_id"),
        ratio_half_up(F.col("top.n"), F.col("events"), 4).alias("top_user_share"), "users_for_half")


def usage_shifts(daily: DataFrame, as_of: dt.date | str, weeks: int = 12) -> DataFrame:
    """Each organization's latest week against the range of its own ``weeks`` before it.

    Weeks are the runs of seven days that end the day before ``as_of``; silent
    weeks count as 0. A latest week below all others is a ``drop``, one above all a ``rise``.
    """
    ago = F.datediff(F.lit(as_date(as_of)), "activity_date") - 1
    recent = trailing_window(daily, as_of, 7 * (weeks + 1)).where(ago >= 0)
    sums = [F.sum(F.when(F.floor(ago / 7) == week, F.col("total_event_count")).otherwise(0)) for week in range(weeks + 1)]
    found = recent.groupBy("org_id").agg(sums[0].alias("latest_events"), F.sort_array(F.array(*sums[1:])).alias("weeks"),
                                         F.max("current_arr").alias("current_arr"))
    latest, low, high = F.col("latest_events"), F.col("weeks")[0], F.col("weeks")[weeks - 1]
    median = (F.col("weeks")[(weeks - 1) // 2] + F.col("weeks")[weeks // 2]) / 2
    return found.select("org_id", "latest_events", low.alias("lowest_events"), median.alias("median_events"), high.alias("highest_events"),
                        F.when(latest < low, "drop").when(latest > high, "rise").otherwise("steady").alias("shift"), "current_arr")


def user_sessions(staged: DataFrame, users: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """People's visits: events with at most ``gap`` between one and the next.

    Events in the same slot of ``gap`` length always share a session, so they are
    folded before any sorting. What is sorted per person then grows with the
    calendar, not with the person's events.
    """
    length = int(gap / dt.timedelta(microseconds=1))
    at = F.unix_micros("timestamp")
    people = staged.where((F.col("event_source") == USER_LEVEL) & F.col("distinct_id").isNotNull() & F.col("timestamp").isNotNull())
    slots = people.groupBy("distinct_id", ((at - F.pmod(at, F.lit(length))) / length).cast("long").alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_category") == AI_FEATURES).alias("ai_events"))
    in_time = Window.partitionBy("distinct_id").orderBy("first")
    starts = F.when(F.col("first") - F.lag("last").over(in_time) <= length, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_time))
    sessions = numbered.groupBy("distinct_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("ai_events").alias("ai_events"))
    orgs = users.groupBy(F.col("id").alias("distinct_id")).agg(F.min("organization_id").alias("org_id"))
    return sessions.join(orgs, "distinct_id", "left").select("distinct_id", "session_start", "session_end", "org_id", "events", "ai_events")
