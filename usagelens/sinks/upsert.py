"""Merge by key on Parquet: replace matched keys, insert new, keep absent ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sinks.tables import VersionedTable


class DuplicateKeyError(ValueError):
    """The updates repeat a key, so a merge would be ambiguous."""


def sync_columns(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Reshape existing rows to the updates' columns and types.

    A column only in the existing rows is dropped, a new column is null in
    them, and kept columns are cast to the updates' types.
    """
    have = set(existing.columns)
    cols = []
    for field in updates.schema.fields:
        source = F.col(field.name) if field.name in have else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return existing.select(*cols)


def check_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` when any key occurs twice in the updates."""
    repeated = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"updates repeat key {[repeated[0][k] for k in keys]}")


def upsert_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every update row plus every existing row whose key the updates lack."""
    kept = sync_columns(existing, updates).join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def merge_into(table: VersionedTable, updates: DataFrame, keys: Sequence[str],
               note: str | None = None, verify_keys: bool = True) -> DataFrame:
    """Merge updates into a versioned table as its next version.

    The merge reads the current version and writes a new one, so it never
    overwrites what it reads. An empty table just takes the updates.
    Rerunning the same merge gives the same rows.

    Repeated keys are rejected after the write, on the written Parquet, so
    the updates are computed once; the rejected version is never committed.
    Kept rows have unique keys already, so a repeat can only come from the
    updates. ``verify_keys=False`` skips the check for updates grouped by
    the key, unique by construction.
    """
    merged = upsert_by_key(table.read(), updates, keys) if table.exists() else updates
    check = (lambda written: check_unique_keys(written, keys)) if verify_keys else None
    table.write(merged, note=note or "merge", check=check)
    return table.read()
