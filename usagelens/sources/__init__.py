"""Typed readers for the landed source tables."""

from usagelens.sources.readers import (
    SourceTables,
    load_sources,
    read_accounts,
    read_events,
    read_organizations,
    read_renewals,
    read_tickets,
    read_users,
    table_path,
)
from usagelens.sources.schemas import (
    ACCOUNTS_SCHEMA,
    EVENTS_SCHEMA,
    ORGANIZATIONS_SCHEMA,
    RENEWALS_SCHEMA,
    TICKETS_SCHEMA,
    USERS_SCHEMA,
)

__all__ = [
    "ACCOUNTS_SCHEMA", "EVENTS_SCHEMA", "ORGANIZATIONS_SCHEMA", "RENEWALS_SCHEMA", "TICKETS_SCHEMA",
    "USERS_SCHEMA",
    "SourceTables", "load_sources", "read_accounts", "read_events",
    "read_organizations", "read_renewals", "read_tickets", "read_users", "table_path",
]
