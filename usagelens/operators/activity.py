"""The daily activity mart: one row per organization per active day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import (
    AI_FEATURES,
    FRONTEND_NAVIGATION,
    ISSUE_MANAGEMENT,
    KNOWLEDGE_BASE,
    day_from_key,
    day_key,
    is_paying,
    ratio_half_up,
)
from usagelens.operators.relational import distinct_sorted_list, first_per_key
from usagelens.operators.staging import stage_accounts, stage_organizations

# Published per-category count columns and the category each one counts.
CATEGORY_COUNT_COLUMNS = (
    ("issue_events", ISSUE_MANAGEMENT),
    ("ai_events", AI_FEATURES),
    ("frontend_events", FRONTEND_NAVIGATION),
    ("kb_events", KNOWLEDGE_BASE),
)

USAGE_COLUMNS = ("org_id", "activity_date", "total_event_count", "unique_user_count",
                 "distinct_event_types", "distinct_feature_categories", "top_event_type",
                 "top_event_count", "avg_events_per_user", "issue_events", "ai_events",
                 "frontend_events", "kb_events", "feature_categories_used")

DAILY_COLUMNS = ("org_id", "org_name", "org_domain", "org_created_date", "activity_date",
                 "total_event_count", "unique_user_count", "distinct_event_types",
                 "distinct_feature_categories", "top_event_type", "top_event_count",
                 "avg_events_per_user", "issue_events", "ai_events", "frontend_events",
                 "kb_events", "feature_categories_used", "salesforce_account_name", "industry",
                 "account_segment", "seat_tier", "current_arr", "annualrevenue",
                 "is_paying_customer", "_loaded_at")


def daily_usage(resolved: DataFrame) -> DataFrame:
    """Usage counts per ``(org_id, activity_date)``; a null date is its own group.

    Takes resolved events, or counted ones with their ``event_count``. Every
    event gives two rows, one for its name and one for its actor, so the events
    are attributed and read once. Both kinds fold to one row per name or actor
    of the day before they move, and again by day, so no task gets all events
    of a hot organization or actor.
    """
    keys, names = ["org_id", "_day"], ["event", "event_category"]
    count = F.col("event_count") if "event_count" in resolved.columns else F.lit(1)
    of_name = F.struct("event", "event_category", F.lit(None).cast("string").alias("actor"), count.cast("long").alias("n"))
    of_actor = F.struct(F.lit(None).cast("string").alias("event"), F.lit(None).cast("string").alias("event_category"),
                        F.col("distinct_id").alias("actor"), F.lit(0).cast("long").alias("n"))
    counted = resolved.select("org_id", day_key(F.col("activity_date")).alias("_day"), F.inline(F.array(of_name, of_actor)))
    folded = counted.groupBy(*keys, *names, "actor").agg(F.sum("n").alias("_n"))
    folded = folded.withColumn("_actor", F.when(F.col("actor").isNotNull(), 1).otherwise(0))
    top = F.max(F.when(F.col("event").isNotNull(),
                       F.struct(F.col("_n").alias("n"), F.col("event").alias("name"))))
    usage = folded.groupBy(*keys).agg(
        F.sum("_n").alias("total_event_count"),
        F.sum("_actor").alias("unique_user_count"),
        F.count("event").alias("distinct_event_types"),
        F.size(F.collect_set("event_category")).cast("long").alias("distinct_feature_categories"),
        top.alias("_top"),
        *[F.sum(F.when(F.col("event_category") == F.lit(label), F.col("_n")).otherwise(F.lit(0)))
          .cast("long").alias(name) for name, label in CATEGORY_COUNT_COLUMNS],
        distinct_sorted_list("event_category").alias("feature_categories_used"),
    )
    return usage.select(
        "org_id",
        day_from_key(F.col("_day")).alias("activity_date"),
        "total_event_count", "unique_user_count", "distinct_event_types",
        "distinct_feature_categories",
        F.col("_top.name").alias("top_event_type"),
        F.col("_top.n").cast("long").alias("top_event_count"),
        ratio_half_up(F.col("total_event_count"), F.col("unique_user_count"), 2).alias("avg_events_per_user"),
        *[name for name, _ in CATEGORY_COUNT_COLUMNS],
        "feature_categories_used",
    )


def primary_accounts(accounts: DataFrame) -> DataFrame:
    """The account each organization's marts use: its smallest CRM id.

    ``accounts`` are staged accounts (``organization_id``, ``segment``, ...).
    """
    linked = accounts.where(F.col("organization_id").isNotNull())
    return first_per_key(linked, ["organization_id"], ["id"])


def with_org_context(daily: DataFrame, organizations: DataFrame) -> DataFrame:
    """Adds name, domain and creation time; unknown orgs keep nulls."""
    orgs = stage_organizations(organizations).select(
        F.col("org_id").alias("_org_key"),
        F.col("name").alias("org_name"),
        F.col("domain").alias("org_domain"),
        F.col("created_at").alias("org_created_date"))
    return daily.join(orgs, daily["org_id"] == orgs["_org_key"], "left").drop("_org_key")


def with_account_context(daily: DataFrame, accounts: DataFrame, one_per_org: bool = True) -> DataFrame:
    """Adds the CRM context. ``one_per_org=False`` joins every account of the
    organization, fanning out org-days with several accounts."""
    staged = stage_accounts(accounts)
    chosen = primary_accounts(staged) if one_per_org else staged.where(
        F.col("organization_id").isNotNull())
    ctx = chosen.select(
        F.col("organization_id").alias("_acct_org"),
        F.col("id").alias("account_id"),
        F.col("name").alias("salesforce_account_name"),
        "industry",
        F.col("segment").alias("account_segment"),
        "seat_tier", "current_arr", "annualrevenue")
    out = daily.join(ctx, daily["org_id"] == ctx["_acct_org"], "left").drop("_acct_org")
    return out.withColumn("is_paying_customer", is_paying(F.col("current_arr")))


def org_daily_activity(resolved: DataFrame, organizations: DataFrame, accounts: DataFrame,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """The daily mart with its 25 published columns.

    Aggregates first and enriches after, so the dimension joins see one row
    per org-day rather than one per event.
    """
    daily = with_account_context(with_org_context(daily_usage(resolved), organizations), accounts)
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return daily.withColumn("_loaded_at", stamp).select(*DAILY_COLUMNS)


def order_daily(daily: DataFrame) -> DataFrame:
    """Published order: newest day first, then organization."""
    return daily.orderBy(F.col("activity_date").desc_nulls_last(), F.col("org_id").asc())
