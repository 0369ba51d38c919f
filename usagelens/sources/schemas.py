"""Declared schemas of the landed tables.

Reading with a declared schema skips inference, fixes the types the marts
rely on, and lets Parquet prune every column a job does not use (the long
``properties`` text above all).
"""

from pyspark.sql import types as T

# Product event log as landed by the sync tool; one event id may arrive in
# several extracted versions.
EVENTS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("distinct_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("properties", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("_airbyte_extracted_at", T.TimestampType()),
    T.StructField("_airbyte_meta", T.StructType([
        T.StructField("changes", T.ArrayType(T.StringType())),
    ])),
])

# Application user directory; ``id`` is the actor id of that user's events.
USERS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_deactivated", T.BooleanType()),
])

# Organization directory, one row per organization id.
ORGANIZATIONS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# CRM accounts with their custom fields (suffix ``__c``).
ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("organization_id__c", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("segment__c", T.StringType()),
    T.StructField("seat_tier__c", T.StringType()),
    T.StructField("current_arr__c", T.DoubleType()),
    T.StructField("annualrevenue", T.DoubleType()),
])

# Contract renewals, one row per CRM account; ``churned_on`` is null while it stays.
RENEWALS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("renewal_date", T.DateType()),
    T.StructField("churned_on", T.DateType()),
])

# Support tickets; a satisfaction outside 0 to 100 is no rating.
TICKETS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("resolved_at", T.TimestampType()),
    T.StructField("satisfaction", T.LongType()),
])
