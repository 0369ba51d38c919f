"""Active users over any trailing window, from stored daily summaries.

A summary holds an organization's events of one day and a sketch of its actors.
Sketches merge, so a window of any length is counted without reading events, and
a new day only adds its own summaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from usagelens.functions.columns import as_date
from usagelens.sinks.daily_store import DailyPartitionStore

# Sketches of 2**13 registers: a standard error of 1.2%, and nearly exact up to about a thousand actors.
SKETCH_BITS = 13
SUMMARY_SCHEMA = "org_id string, activity_date date, events long, actors binary"


def daily_summaries(resolved: DataFrame) -> DataFrame:
    """Events and a sketch of actors per organization and day; undated events are left out."""
    return resolved.where(F.col("activity_date").isNotNull()).groupBy("org_id", "activity_date").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("distinct_id", SKETCH_BITS).alias("actors"))


class ActiveUserSummaries:
    """Day-partitioned summaries under ``root`` (single writer)."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = DailyPartitionStore(spark, root)

    def add(self, resolved: DataFrame, days: Sequence[int] | None = None) -> None:
        """Store the summaries of some days' resolved events, replacing those of the same days.

        ``days`` (day keys) also names days that have no events any more.
        """
        self.store.write_days(daily_summaries(resolved), days)

    def read(self) -> DataFrame:
        return self.store.read(schema=SUMMARY_SCHEMA)


def _running_union(days: WindowSpec) -> Column:
    """The union of the sketches so far; null before the first."""
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.count("actors").over(so_far) > 0, F.hll_union_agg("actors").over(so_far))


def _merged(one: Column, other: Column) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def rolling_active_users(summaries: DataFrame, as_of: dt.date | str, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per organization and calendar day: events in the longest window, and estimated actors in each.

    Days without activity appear too, until the longest window is silent. For a
    window of n days, time is cut into blocks of n. Any window is the end of one
    block and the start of the next, so two running unions per day give all
    windows, and no sketch is copied into the windows that hold it.
    """
    longest, last_day = max(windows), F.unix_date(F.lit(as_date(as_of)))
    known = summaries.select("org_id", F.unix_date("activity_date").alias("day"), "events", "actors").where(F.col("day") <= last_day)
    around = F.sequence(F.col("day") - (longest - 1), F.col("day") + (longest - 1))
    days = known.select("org_id", F.explode(around).alias("day")).distinct().join(known, ["org_id", "day"], "left")
    recent = Window.partitionBy("org_id").orderBy("day").rangeBetween(1 - longest, 0)
    found = days.withColumn("total", F.sum("events").over(recent))
    for n in windows:
        block = Window.partitionBy("org_id", F.floor(F.col("day") / n))
        found = (found.withColumn(f"upto_{n}", _running_union(block.orderBy("day")))
                 .withColumn(f"since_{n}", _running_union(block.orderBy(F.col("day").desc()))))
        # The window's first day, n - 1 days back. In the same block, that is the whole window.
        back = Window.partitionBy("org_id").orderBy("day").rangeBetween(1 - n, 1 - n)
        found = found.withColumn(f"since_{n}", F.when(F.pmod("day", F.lit(n)) != n - 1, F.first(f"since_{n}").over(back)))
    users = [F.coalesce(F.hll_sketch_estimate(_merged(F.col(f"upto_{n}"), F.col(f"since_{n}"))), F.lit(0)).cast("double").alias(f"approx_users_{n}d")
             for n in windows]
    return found.where((F.col("total") > 0) & (F.col("day") <= last_day)).select(
        "org_id", F.date_from_unix_date("day").alias("day"), F.col("total").alias(f"events_{longest}d"), *users)
