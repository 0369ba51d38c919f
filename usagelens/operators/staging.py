"""Staging: clean versions of events, dimension renames, and org attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import (
    DEFAULT_RULES,
    SYSTEM_ACTOR_PREFIX,
    CategoryRules,
    ai_flag,
    classify_event,
    direct_org_id,
    event_source,
    utc_date,
)
from usagelens.operators.relational import latest_by_key

STAGED_EVENT_COLUMNS = ("uuid", "event", "distinct_id", "timestamp", "activity_date",
                        "org_id_direct", "event_source", "event_category")
RESOLVED_EVENT_COLUMNS = ("org_id", "activity_date", "distinct_id", "event", "event_category",
                          "is_ai_event")

# Newest extraction first; ties by event time, name and actor, all descending,
# and a missing value always sorts last.
VERSION_ORDER_COLUMNS = ("_airbyte_extracted_at", "timestamp", "event", "distinct_id")


def version_order() -> list[Column]:
    """Sort order of versions of one event id, newest first."""
    return [F.col(c).desc_nulls_last() for c in VERSION_ORDER_COLUMNS]


def version_rank() -> Column:
    """The part of the version order that fits an index: greater is newer, and a missing time is oldest."""
    return F.struct(F.col("_airbyte_extracted_at").alias("extracted"), F.col("timestamp").alias("at"))


def is_flagged(empty_is_clean: bool = False) -> Column:
    """True for versions the sync marked deleted or damaged.

    A non-null ``changes`` list flags the row, an empty list included; a null
    metadata struct does not. ``empty_is_clean`` treats ``[]`` as clean for
    feeds that write it on every row.
    """
    changes = F.col("_airbyte_meta.changes")
    if empty_is_clean:
        return changes.isNotNull() & (F.size(changes) > 0)
    return changes.isNotNull()


def drop_flagged(events: DataFrame, empty_is_clean: bool = False) -> DataFrame:
    """Keep unflagged versions. Runs before deduplication, so a flagged newest
    version lets the newest clean one survive."""
    return events.where(~is_flagged(empty_is_clean))


def latest_versions(events: DataFrame) -> DataFrame:
    """The newest clean version of every event id (one shuffle on ``uuid``)."""
    cols = ["uuid", "event", "distinct_id", "timestamp", "_airbyte_extracted_at"]
    return latest_by_key(events.select(*cols), ["uuid"], version_order())


def classify(events: DataFrame, rules: CategoryRules = DEFAULT_RULES,
             prefix: str = SYSTEM_ACTOR_PREFIX) -> DataFrame:
    """Derived staging columns: date, direct org id, actor level, category."""
    actor = F.col("distinct_id")
    return events.select(
        "uuid", "event", "distinct_id", "timestamp",
        utc_date(F.col("timestamp")).alias("activity_date"),
        direct_org_id(actor, prefix).alias("org_id_direct"),
        event_source(actor, prefix).alias("event_source"),
        classify_event(F.col("event"), rules).alias("event_category"),
    )


def stage_events(events: DataFrame, rules: CategoryRules = DEFAULT_RULES,
                 prefix: str = SYSTEM_ACTOR_PREFIX, empty_is_clean: bool = False) -> DataFrame:
    """Staged events: one row per kept event id with derived columns."""
    return classify(latest_versions(drop_flagged(events, empty_is_clean)), rules, prefix)


def stage_users(users: DataFrame) -> DataFrame:
    """User dimension under published names; every row kept."""
    return users.select(F.col("id").alias("user_id"), "organization_id", "name", "email",
                        "status", "is_deactivated")


def stage_organizations(organizations: DataFrame) -> DataFrame:
    """Organization dimension keyed by ``org_id``."""
    return organizations.select(F.col("id").alias("org_id"), "name", "domain", "created_at")


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """CRM accounts with the custom fields renamed; every account kept."""
    return accounts.select(
        "id",
        F.col("organization_id__c").alias("organization_id"),
        "name", "industry",
        F.col("segment__c").alias("segment"),
        F.col("seat_tier__c").alias("seat_tier"),
        F.col("current_arr__c").alias("current_arr"),
        "annualrevenue",
    )


def count_events(staged: DataFrame) -> DataFrame:
    """Staged events folded to one row per actor, day and event name, with their ``event_count``.

    Attributing these instead of single events sends far fewer rows to the join
    with the directory, above all those of a hot actor.
    """
    return (staged.groupBy("distinct_id", "org_id_direct", "activity_date", "event", "event_category")
            .agg(F.count(F.lit(1)).alias("event_count")))


def resolve_orgs(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Attribute staged events to organizations and flag AI events.

    The direct org id of a system actor wins over the acting user's
    organization. An event matching several user rows yields one row per
    match (the directory is joined as it is). Events without an org are
    dropped; the empty-string org is kept. Counted events keep their
    ``event_count``, once per match.

    The join lets Spark pick the strategy: a broadcast while the directory
    is under the broadcast threshold, else a sort-merge join whose hot actor
    partitions adaptive execution splits.
    """
    directory = users.select(F.col("id").alias("_user_id"),
                             F.col("organization_id").alias("_user_org"))
    joined = staged.join(directory, staged["distinct_id"] == directory["_user_id"], "left")
    org_id = F.coalesce(F.col("org_id_direct"), F.col("_user_org"))
    counts = ["event_count"] if "event_count" in staged.columns else []
    return (joined
            .select(org_id.alias("org_id"), "activity_date", "distinct_id", "event",
                    "event_category", ai_flag(F.col("event_category")).alias("is_ai_event"), *counts)
            .where(F.col("org_id").isNotNull()))
