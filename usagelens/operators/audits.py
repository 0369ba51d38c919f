"""Audits of the raw feed, staging and attribution, for review and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import AI_FEATURES, SYSTEM_LEVEL, utc_date
from usagelens.operators.staging import VERSION_ORDER_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def event_catalog_audit(staged: DataFrame) -> DataFrame:
    """Every staged event name with its category, volume, system share and span."""
    return staged.groupBy("event").agg(
        F.max("event_category").alias("event_category"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_source") == F.lit(SYSTEM_LEVEL)).alias("system_events"),
        F.count_distinct("distinct_id").alias("actors"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"))


def event_lateness_profile(kept_versions: DataFrame) -> DataFrame:
    """Per event day: how many kept versions arrived over one and seven days late.

    ``kept_versions`` are the selected versions with ``timestamp`` and
    ``_airbyte_extracted_at`` (``staging.latest_versions``).
    """
    lateness = F.unix_micros("_airbyte_extracted_at") - F.unix_micros("timestamp")
    dated = kept_versions.select(utc_date(F.col("timestamp")).alias("activity_date"),
                                 lateness.alias("_late"))
    agg = dated.where(F.col("activity_date").isNotNull()).groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late") > F.lit(_MICROS_PER_DAY)).alias("late_1d"),
        F.count_if(F.col("_late") > F.lit(7 * _MICROS_PER_DAY)).alias("late_7d"),
        F.max("_late").alias("_max_late"))
    return agg.select("activity_date", "events", "late_1d", "late_7d",
                      (F.col("_max_late") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lateness_hours"))


def sync_flag_audit(events: DataFrame) -> DataFrame:
    """Raw rows and distinct ids per staging outcome; rows sum to the table.

    Outcomes: ``flagged`` (non-empty change list), ``empty_changes`` (empty
    list), ``kept`` (the one clean version staging selects per id, even among
    exact repeats) and ``superseded`` (every other clean version). Only the
    counts are reported, so each id needs just its counts of clean, flagged
    and empty rows: one map-side-combined aggregate per id, however many
    copies of one id arrive, and no ranking of its rows.
    """
    changes = F.col("_airbyte_meta.changes")
    flagged = changes.isNotNull() & (F.size(changes) > 0)
    empty = changes.isNotNull() & (F.size(changes) == 0)
    per_id = events.groupBy("uuid").agg(
        F.count_if(changes.isNull()).alias("_clean"),
        F.count_if(flagged).alias("_flagged"),
        F.count_if(empty).alias("_empty"))
    totals = per_id.agg(
        F.sum("_flagged").alias("flagged_rows"), F.count_if(F.col("_flagged") > 0).alias("flagged_ids"),
        F.sum("_empty").alias("empty_rows"), F.count_if(F.col("_empty") > 0).alias("empty_ids"),
        F.count_if(F.col("_clean") > 0).alias("kept_rows"),
        F.sum(F.greatest(F.col("_clean") - 1, F.lit(0))).alias("superseded_rows"),
        F.count_if(F.col("_clean") > 1).alias("superseded_ids"))
    def outcome(name: str, rows: str, ids: str):
        return F.struct(F.lit(name).alias("outcome"), F.col(rows).cast("long").alias("rows"),
                        F.col(ids).cast("long").alias("uuids"))

    outcomes = F.array(outcome("flagged", "flagged_rows", "flagged_ids"),
                       outcome("empty_changes", "empty_rows", "empty_ids"),
                       outcome("kept", "kept_rows", "kept_rows"),
                       outcome("superseded", "superseded_rows", "superseded_ids"))
    stacked = totals.select(F.explode(outcomes).alias("o")).select("o.*")
    return stacked.where(F.col("rows") > 0).select(
        "outcome", F.col("rows").cast("long").alias("rows"), F.col("uuids").cast("long").alias("uuids"))


def moved_events_audit(events: DataFrame) -> DataFrame:
    """Event ids whose clean versions fall on two or more days, with the kept day.

    One aggregate per id: the kept day is the day of the version staging
    keeps, found with ``max_by`` over the same newest-first order (a null
    sorts lowest, so it loses, as in staging).
    """
    clean = events.where(F.col("_airbyte_meta.changes").isNull())
    day = utc_date(F.col("timestamp"))
    order = F.struct(*[F.col(c) for c in VERSION_ORDER_COLUMNS])
    agg = clean.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(day).alias("distinct_dates"),
        F.max_by(day, order).alias("kept_date"))
    return agg.where(F.col("distinct_dates") >= 2)


def unresolved_events_audit(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Staged events no organization can be attributed to, by reason."""
    directory = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_uid")).agg(
        F.max(F.col("organization_id").isNotNull()).alias("_has_org"))
    candidates = staged.where(F.col("org_id_direct").isNull())
    joined = candidates.join(directory, candidates["distinct_id"] == directory["_uid"], "left")
    reason = (F.when(F.col("distinct_id").isNull(), F.lit("null_actor"))
              .when(F.col("_uid").isNull(), F.lit("unknown_user"))
              .when(~F.col("_has_org"), F.lit("user_without_org")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("events"),
                                   F.count_distinct("distinct_id").alias("actors")))


def wildcard_ai_matches(staged: DataFrame, resolved: DataFrame) -> DataFrame:
    """AI-classed names without a literal ``ai_``: matched only by the wildcard."""
    wild = (F.col("event_category") == F.lit(AI_FEATURES)) & ~F.col("event").contains("ai_")
    events = staged.where(wild).groupBy("event").agg(F.count(F.lit(1)).alias("events"))
    orgs = resolved.where(wild).groupBy("event").agg(F.count_distinct("org_id").alias("orgs"))
    return events.join(orgs, "event", "left").select(
        "event", "events", F.coalesce(F.col("orgs"), F.lit(0)).alias("orgs"))


def multi_account_orgs(accounts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Organizations linked to several CRM accounts, with the one the marts use."""
    linked = accounts.where(F.col("organization_id__c").isNotNull())
    agg = linked.groupBy(F.col("organization_id__c").alias("org_id")).agg(
        F.count(F.lit(1)).alias("account_count"),
        F.min("id").alias("chosen_account_id"),
        F.min_by("current_arr__c", "id").alias("chosen_arr"),
        F.max("current_arr__c").alias("max_arr"))
    known = organizations.select(F.col("id").alias("org_id"), F.lit(True).alias("_known")).distinct()
    return (agg.where(F.col("account_count") >= 2).join(known, "org_id", "left")
            .select("org_id", "account_count", "chosen_account_id", "chosen_arr", "max_arr",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_org")))


def orgs_missing_from_dimensions(resolved: DataFrame, organizations: DataFrame,
                                 accounts: DataFrame) -> DataFrame:
    """Org ids with events but no organization record or no CRM account."""
    per_org = resolved.groupBy("org_id").agg(F.count(F.lit(1)).alias("events"))
    orgs = organizations.select(F.col("id").alias("org_id"), F.lit(True).alias("_org")).distinct()
    accts = accounts.select(F.col("organization_id__c").alias("org_id"),
                            F.lit(True).alias("_acct")).distinct()
    out = per_org.join(orgs, "org_id", "left").join(accts, "org_id", "left")
    in_orgs = F.coalesce(F.col("_org"), F.lit(False))
    has_acct = F.coalesce(F.col("_acct"), F.lit(False))
    return out.where(~in_orgs | ~has_acct).select(
        "org_id", "events", in_orgs.alias("in_organizations"), has_acct.alias("has_account"))


def user_id_duplicates(users: DataFrame) -> DataFrame:
    """User ids found in several directory rows, with their distinct versions."""
    cols = users.columns
    versions = users.where(F.col("id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = versions.groupBy(F.col("id").alias("user_id")).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions"),
        F.size(F.collect_set(F.struct("organization_id"))).alias("_orgs"))
    return agg.where(F.col("row_count") >= 2).select(
        "user_id", "row_count", "versions", (F.col("_orgs") == 1).alias("same_org"))


def staged_null_violations(staged: DataFrame) -> DataFrame:
    """One row per staged event and failed not-null check."""
    reasons = F.array(F.when(F.col("event").isNull(), F.lit("null_event")),
                      F.when(F.col("activity_date").isNull(), F.lit("null_activity_date")))
    exploded = staged.where(F.col("event").isNull() | F.col("activity_date").isNull()).select(
        "uuid", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "event", "distinct_id")
    return exploded
