"""Scans of the landed tables (events, users, organizations, CRM accounts, renewals, support tickets)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources.schemas import (
    ACCOUNTS_SCHEMA,
    EVENTS_SCHEMA,
    ORGANIZATIONS_SCHEMA,
    RENEWALS_SCHEMA,
    TICKETS_SCHEMA,
    USERS_SCHEMA,
)

# Table names of the landing layout ``<location>/<name>.parquet``.
EVENTS_TABLE = "product_events"
USERS_TABLE = "app_users"
ORGANIZATIONS_TABLE = "organizations"
ACCOUNTS_TABLE = "crm_accounts"
RENEWALS_TABLE = "crm_renewals"
TICKETS_TABLE = "support_tickets"


def table_path(location: str, name: str) -> str:
    """Path of one landed table under a location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw product events with sync metadata."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user directory."""
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def read_organizations(spark: SparkSession, path: str) -> DataFrame:
    """The organization directory."""
    return spark.read.schema(ORGANIZATIONS_SCHEMA).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """CRM accounts, with the CRM's own column names."""
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(path)


def read_renewals(spark: SparkSession, location: str) -> DataFrame:
    """Renewal and churn dates of CRM accounts, landed under ``location``."""
    return spark.read.schema(RENEWALS_SCHEMA).parquet(table_path(location, RENEWALS_TABLE))


def read_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Support tickets, landed under ``location``."""
    return spark.read.schema(TICKETS_SCHEMA).parquet(table_path(location, TICKETS_TABLE))


@dataclass(frozen=True)
class SourceTables:
    """The four inputs of the marts."""

    events: DataFrame
    users: DataFrame
    organizations: DataFrame
    accounts: DataFrame


def load_sources(spark: SparkSession, location: str) -> SourceTables:
    """Read all four landed tables under one location."""
    return SourceTables(
        events=read_events(spark, table_path(location, EVENTS_TABLE)),
        users=read_users(spark, table_path(location, USERS_TABLE)),
        organizations=read_organizations(spark, table_path(location, ORGANIZATIONS_TABLE)),
        accounts=read_accounts(spark, table_path(location, ACCOUNTS_TABLE)),
    )
