"""AI adoption mart: AI usage, share, score and tier per organization."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date, decimal_ratio_half_up, feature_of, window_start
from usagelens.functions.scores import DEFAULT_ADOPTION, AdoptionScoring
from usagelens.operators.activity import primary_accounts
from usagelens.operators.relational import distinct_sorted_list, snapshot_rows
from usagelens.operators.staging import stage_accounts

ADOPTION_COLUMNS = ("org_id", "org_name", "arr", "distinct_ai_features", "ai_event_count",
                    "unique_ai_users", "ai_tickets_pct", "ai_features_used", "is_ai_adopter",
                    "effective_adoption_score", "adoption_tier")


def ai_event_counts(resolved: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Events ``n`` per organization and day: AI events by ``feature`` and ``actor``, all others in one row.

    With the daily mart at hand, only AI events are read from ``resolved`` (single
    events, or counted ones with their ``event_count``).
    """
    is_ai = F.col("is_ai_event") == 1
    n = F.sum("event_count") if "event_count" in resolved.columns else F.count(F.lit(1))
    counts = (resolved if daily is None else resolved.where(is_ai)).groupBy(
        "org_id", "activity_date", F.when(is_ai, feature_of(F.col("event"))).alias("feature"),
        F.when(is_ai, F.col("distinct_id")).alias("actor")).agg(n.alias("n"))
    if daily is None:
        return counts
    others = F.col("total_event_count") - F.col("ai_events")
    return counts.union(daily.select("org_id", "activity_date", F.lit(None), F.lit(None), others))


def ai_usage_in_windows(counts: DataFrame, as_of_dates: Sequence[dt.date | str], days: int, bounded: bool = False) -> DataFrame:
    """AI usage per ``(as_of, org_id)`` over the trailing window of each snapshot date.

    A day lies in the windows of a run of consecutive snapshots. Its counts are
    added where that run begins and taken off after its end, and running sums
    give each snapshot's total, so nothing is copied into overlapping windows. An
    actor counts once per snapshot: of each active day, only the snapshots that
    no earlier day of the actor reaches.
    """
    dates = sorted({as_date(d) for d in as_of_dates})
    snapshots, day = F.array(*[F.lit(d) for d in dates]), F.col("activity_date")
    first = F.size(F.filter(snapshots, lambda s: s < day)) if bounded else F.lit(0)
    last = F.size(F.filter(snapshots, lambda s: s <= F.date_add(day, days))) - 1
    by_actor = Window.partitionBy("org_id", "actor").orderBy("activity_date", "feature").rowsBetween(Window.unboundedPreceding, -1)
    # The literal bound reaches the scan.
    ranges = (counts.where(day >= F.lit(window_start(dates[0], days))).withColumns({"first": first, "last": last})
              .where(F.col("first") <= F.col("last"))
              .withColumn("new", F.greatest("first", F.coalesce(F.max("last").over(by_actor), F.lit(-1)) + 1)))

    def change(at: str | Column, events: Column, actors: int) -> Column:
        return F.struct((F.col(at) if isinstance(at, str) else at).alias("at"), events.cast("long").alias("events"), F.lit(actors).alias("actors"))

    n, after = F.col("n"), F.col("last") + 1
    counted = F.array(change("first", n, 0), change(after, -n, 0))
    is_new = F.col("actor").isNotNull() & (F.col("new") <= F.col("last"))
    changes = F.when(is_new, F.concat(counted, F.array(change("new", F.lit(0), 1), change(after, F.lit(0), -1)))).otherwise(counted)
    steps = (ranges.select("org_id", "feature", F.inline(changes)).groupBy("org_id", "feature", "at")
             .agg(F.sum("events").alias("events"), F.sum("actors").alias("actors")))
    in_order = Window.partitionBy("org_id", "feature").orderBy("at")
    levels = steps.select("org_id", "feature", "at", F.sum("events").over(in_order).alias("events"), F.sum("actors").over(in_order).alias("actors"),
                          F.lead("at", 1, len(dates)).over(in_order).alias("until")).where((F.col("events") > 0) & (F.col("at") < len(dates)))
    held = F.slice(snapshots, F.col("at") + 1, F.least("until", F.lit(len(dates))) - F.col("at"))
    by_feature = levels.select(F.explode(held).alias("as_of"), "org_id", "feature", "events", "actors")
    usage = by_feature.groupBy("as_of", "org_id").agg(
        F.count("feature").alias("distinct_ai_features"),
        F.sum(F.when(F.col("feature").isNotNull(), F.col("events"))).alias("ai_event_count"),
        distinct_sorted_list("feature").alias("ai_features_used"),
        F.sum("actors").alias("unique_ai_users"), F.sum("events").alias("_window_events"))
    return usage.where(F.col("distinct_ai_features") > 0)


def adoption_scores(usage: DataFrame, names: DataFrame, arr: DataFrame,
                    keys: Sequence[str], scoring: AdoptionScoring = DEFAULT_ADOPTION,
                    engagement: Column | None = None) -> DataFrame:
    """Joins the name and ARR, then scores.

    ``ai_tickets_pct`` is 100 x AI events / all events in the window, rounded
    half up to 2 places; the score uses that rounded share, and the tier the
    unrounded score.
    """
    keys = list(keys)
    out = usage.join(names, "org_id", "left").join(arr, "org_id", "left")
    pct = decimal_ratio_half_up(F.col("ai_event_count"), F.col("_window_events"), 2, scale=100)
    raw = scoring.raw_score(pct, F.col("distinct_ai_features"), engagement)
    return out.select(
        *keys,
        "org_name", "arr",
        F.col("distinct_ai_features").cast("long").alias("distinct_ai_features"),
        F.col("ai_event_count").cast("long").alias("ai_event_count"),
        "unique_ai_users",
        pct.cast("double").alias("ai_tickets_pct"),
        "ai_features_used",
        F.when(F.col("ai_event_count") > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_ai_adopter"),
        scoring.score(raw).cast("double").alias("effective_adoption_score"),
        scoring.tier(raw).alias("adoption_tier"),
    )


def org_names(daily: DataFrame | None, organizations: DataFrame | None = None) -> DataFrame:
    """Greatest organization name over all of an org's daily rows.

    Daily rows take their name from the organization directory, whose ids
    are unique, so with the directory at hand the same name is read from
    it directly instead of aggregating the whole daily history.
    """
    if organizations is not None:
        return organizations.select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    return daily.groupBy("org_id").agg(F.max("org_name").alias("org_name"))


def org_arr(accounts: DataFrame) -> DataFrame:
    """ARR of each organization's primary (smallest-id) CRM account."""
    return primary_accounts(stage_accounts(accounts)).select(
        F.col("organization_id").alias("org_id"), F.col("current_arr").alias("arr"))


def ai_adoption_snapshots(resolved: DataFrame, daily: DataFrame | None, accounts: DataFrame,
                          as_of_dates: Sequence[dt.date | str], days: int = 30,
                          bounded: bool = False,
                          scoring: AdoptionScoring = DEFAULT_ADOPTION,
                          organizations: DataFrame | None = None) -> DataFrame:
    """AI adoption per ``(as_of, org_id)`` for each snapshot date.

    The window totals come from ``daily`` or, without it, from ``resolved``,
    which then holds all events; a series costs one pass either way.
    """
    usage = ai_usage_in_windows(ai_event_counts(resolved, daily), as_of_dates, days, bounded)
    return adoption_scores(usage, org_names(daily, organizations), org_arr(accounts), ["as_of", "org_id"], scoring)


def customer_ai_adoption(resolved: DataFrame, daily: DataFrame | None, accounts: DataFrame,
                         as_of: dt.date | str, days: int = 30, bounded: bool = False,
                         scoring: AdoptionScoring = DEFAULT_ADOPTION,
                         loaded_at: dt.datetime | None = None,
                         organizations: DataFrame | None = None) -> DataFrame:
    """The adoption mart at one date: orgs with an AI event in the window."""
    snap = ai_adoption_snapshots(resolved, daily, accounts, [as_of], days, bounded, scoring,
                                 organizations)
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return snap.select(*ADOPTION_COLUMNS, stamp.alias("_loaded_at"))


def measured_ai_engagement(resolved: DataFrame, daily: DataFrame, accounts: DataFrame,
                           as_of: dt.date | str, days: int = 30,
                           scoring: AdoptionScoring = DEFAULT_ADOPTION,
                           organizations: DataFrame | None = None) -> DataFrame:
    """AI adoption with a measured engagement term instead of the fixed 85.

    Engagement is the share of the organization's active actors in the
    window who used an AI feature there, in percent, half up to 2 places
    (100 when every active actor used AI). Weights and tiers are those of
    the standard score, which is kept alongside for comparison.
    """
    from usagelens.functions.columns import decimal_ratio_half_up

    keys = ["as_of", "org_id"]
    standard = ai_adoption_snapshots(resolved, daily, accounts, [as_of], days, False, scoring,
                                     organizations)
    actors = (snapshot_rows(resolved.where(F.col("distinct_id").isNotNull()), [as_of], days)
              .groupBy(*keys).agg(F.count_distinct("distinct_id").alias("active_users")))
    out = standard.join(actors, keys, "left")
    share = decimal_ratio_half_up(F.col("unique_ai_users"), F.col("active_users"), 2, scale=100)
    pct = F.col("ai_tickets_pct").cast("decimal(10,2)")
    raw = scoring.raw_score(pct, F.col("distinct_ai_features"), share)
    return out.select(
        "org_id", "org_name", "arr", "ai_tickets_pct", "distinct_ai_features", "unique_ai_users",
        F.coalesce(F.col("active_users"), F.lit(0)).alias("active_users"),
        share.cast("double").alias("ai_user_share"),
        F.col("effective_adoption_score").alias("fixed_engagement_score"),
        F.col("adoption_tier").alias("fixed_engagement_tier"),
        scoring.score(raw).cast("double").alias("measured_adoption_score"),
        scoring.tier(raw).alias("measured_adoption_tier"))
