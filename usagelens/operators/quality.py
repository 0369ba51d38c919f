"""Data-quality checks. Each listing returns violations; empty means passed.

``quality_report`` evaluates a whole suite with one aggregate per table for
the row-level checks and one grouped aggregate per key check, so only the
small report reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import CATEGORIES, SYSTEM_LEVEL, USER_LEVEL, as_date
from usagelens.functions.scores import ADOPTION_TIERS, REFERENCE_TIERS

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "failures", "passed")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-null values with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once; nulls group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-null values outside the accepted set, with counts."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))


def out_of_range(column: str, low=None, high=None) -> Column:
    """True for non-null values outside the inclusive bounds."""
    col = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (col < F.lit(low))
    if high is not None:
        cond = cond | (col > F.lit(high))
    return col.isNotNull() & cond


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose value falls outside ``[low, high]``; nulls pass."""
    return df.where(out_of_range(column, low, high))


def date_bounds(as_of: dt.date | str, days: int = 365) -> tuple[dt.date, dt.date]:
    day = as_date(as_of)
    return day - dt.timedelta(days=days), day


def check_date_range(df: DataFrame, column: str, as_of: dt.date | str, days: int = 365) -> DataFrame:
    """Dates in the future or more than ``days`` before ``as_of``."""
    low, high = date_bounds(as_of, days)
    return check_range(df, column, low, high)


def freshness_passed(latest: Column, as_of: dt.date | str) -> Column:
    """Latest date is ``as_of`` or the day before; an empty table fails."""
    day = as_date(as_of)
    return F.coalesce(latest.isin(day, day - dt.timedelta(days=1)), F.lit(False))


def check_freshness(df: DataFrame, column: str, as_of: dt.date | str) -> DataFrame:
    """One row: latest date, days behind ``as_of`` and whether it is fresh."""
    latest = F.max(F.col(column))
    return df.agg(
        latest.alias("latest_date"),
        F.datediff(F.lit(as_date(as_of)), latest).alias("days_behind"),
        freshness_passed(latest, as_of).alias("passed"))


def null_count(df: DataFrame, column: str, alias: str = "null_count") -> DataFrame:
    """One row: how many rows have a null key."""
    return df.agg(F.count_if(F.col(column).isNull()).alias(alias))


@dataclass(frozen=True)
class Check:
    """One declared test on one table."""

    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    low: object = None
    high: object = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


STAGED_EVENTS = "stage_product_events"
STAGED_USERS = "stage_users"
STAGED_ORGS = "stage_organizations"
DAILY = "org_daily_activity"
ADOPTION = "customer_ai_adoption_30d"
READINESS = "reference_readiness_30d"


def declared_suite(as_of: dt.date | str) -> list[Check]:
    """The declared tests of the staged tables and marts (30 checks)."""
    low, high = date_bounds(as_of, 365)
    return [
        Check(STAGED_EVENTS, "not_null", ("uuid",)),
        Check(STAGED_EVENTS, "not_null", ("event",)),
        Check(STAGED_EVENTS, "not_null", ("activity_date",)),
        Check(STAGED_EVENTS, "unique", ("uuid",)),
        Check(STAGED_EVENTS, "accepted_values", ("event_source",), (SYSTEM_LEVEL, USER_LEVEL)),
        Check(STAGED_EVENTS, "accepted_values", ("event_category",), CATEGORIES),
        Check(STAGED_USERS, "not_null", ("user_id",)),
        Check(STAGED_USERS, "unique", ("user_id",)),
        Check(STAGED_ORGS, "not_null", ("org_id",)),
        Check(STAGED_ORGS, "unique", ("org_id",)),
        Check(DAILY, "not_null", ("org_id",)),
        Check(DAILY, "not_null", ("activity_date",)),
        Check(DAILY, "not_null", ("total_event_count",)),
        Check(DAILY, "not_null", ("unique_user_count",)),
        Check(DAILY, "not_null", ("avg_events_per_user",)),
        Check(DAILY, "grain", ("org_id", "activity_date")),
        Check(DAILY, "range", ("activity_date",), low=low, high=high),
        Check(DAILY, "range", ("total_event_count",), low=0, high=1_000_000),
        Check(DAILY, "range", ("unique_user_count",), low=0, high=50_000),
        Check(DAILY, "freshness", ("activity_date",)),
        Check(ADOPTION, "not_null", ("org_id",)),
        Check(ADOPTION, "not_null", ("effective_adoption_score",)),
        Check(ADOPTION, "unique", ("org_id",)),
        Check(ADOPTION, "accepted_values", ("adoption_tier",), ADOPTION_TIERS),
        Check(ADOPTION, "range", ("effective_adoption_score",), low=0, high=100),
        Check(READINESS, "not_null", ("org_id",)),
        Check(READINESS, "unique", ("org_id",)),
        Check(READINESS, "accepted_values", ("reference_tier",), REFERENCE_TIERS),
        Check(READINESS, "range", ("health_score",), low=0, high=100),
        Check(READINESS, "range", ("reference_readiness_score",), low=0, high=100),
    ]


def _row_level(check: Check, as_of) -> Column:
    """Aggregate counting a row-level check's failures."""
    column = check.columns[0]
    if check.kind == "not_null":
        return F.count_if(F.col(column).isNull())
    if check.kind == "range":
        return F.count_if(out_of_range(column, check.low, check.high))
    if check.kind == "freshness":
        return F.when(freshness_passed(F.max(F.col(column)), as_of), F.lit(0)).otherwise(F.lit(1))
    raise ValueError(check.kind)


def _grouped(df: DataFrame, check: Check) -> DataFrame:
    """Number of offending groups of a key check, as a one-row frame."""
    if check.kind == "unique":
        offenders = check_unique(df, check.columns[0])
    elif check.kind == "grain":
        offenders = check_grain(df, check.columns)
    elif check.kind == "accepted_values":
        offenders = check_accepted_values(df, check.columns[0], check.values)
    else:
        raise ValueError(check.kind)
    return offenders.agg(F.count(F.lit(1)).alias("failures"))


def _labelled(frame: DataFrame, check: Check) -> DataFrame:
    return frame.select(F.lit(check.table).alias("table_name"), F.lit(check.kind).alias("check_name"),
                        F.lit(check.column_name).alias("column_name"),
                        F.col("failures").cast("long").alias("failures"))


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check],
                   as_of: dt.date | str) -> DataFrame:
    """One row per check with its failure count; every check is reported."""
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        mine = [c for c in checks if c.table == table]
        row_checks = [c for c in mine if c.kind in ("not_null", "range", "freshness")]
        if row_checks:
            agg = df.agg(*[_row_level(c, as_of).cast("long").alias(f"_c{i}")
                           for i, c in enumerate(row_checks)])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(c.table).alias("table_name"), F.lit(c.kind).alias("check_name"),
                         F.lit(c.column_name).alias("column_name"),
                         F.col(f"_c{i}").alias("failures"))
                for i, c in enumerate(row_checks)])).alias("r")).select("r.*")
            parts.append(stacked)
        for check in mine:
            if check.kind not in ("not_null", "range", "freshness"):
                parts.append(_labelled(_grouped(df, check), check))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)
