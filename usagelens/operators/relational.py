"""Generic relational building blocks used by the marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date, window_start


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order_by``.

    Catalyst turns the ``row_number() = 1`` filter into a partial top-1 before
    the shuffle and a final one after it, so each task ships at most one row
    per key and partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The deterministic ``LIMIT 1`` per key: ascending ``order_by``."""
    cols = [F.col(c).asc() if isinstance(c, str) else c for c in order_by]
    return latest_by_key(df, keys, cols)


def trailing_window(df: DataFrame, as_of: dt.date | str, days: int, column: str = "activity_date",
                    bounded: bool = False) -> DataFrame:
    """Rows dated ``as_of - days`` or later; with ``bounded`` also not after ``as_of``.

    The bound is a literal date, so the filter reaches Parquet scans and
    prunes date partitions.
    """
    start = window_start(as_of, days)
    cond = F.col(column) >= F.lit(start)
    if bounded:
        cond = cond & (F.col(column) <= F.lit(as_date(as_of)))
    return df.where(cond)


def distinct_sorted_list(column: str | Column, separator: str = ", ") -> Column:
    """Aggregate: distinct non-null values in code-point order, joined."""
    col = F.col(column) if isinstance(column, str) else column
    return F.array_join(F.array_sort(F.collect_set(col)), separator)


def weekly_dates(first: dt.date | str, last: dt.date | str, step_days: int = 7) -> list[dt.date]:
    """Dates from ``first`` every ``step_days`` through ``last``."""
    start, end = as_date(first), as_date(last)
    out = []
    while start <= end:
        out.append(start)
        start += dt.timedelta(days=step_days)
    return out


def snapshot_rows(df: DataFrame, as_of_dates: Sequence[dt.date | str], days: int,
                  bounded: bool = False, column: str = "activity_date") -> DataFrame:
    """Tag each row with every snapshot date whose trailing window holds it.

    A row dated ``d`` belongs to snapshot ``s`` when ``d >= s - days`` (and
    ``d <= s`` when ``bounded``). Rows are copied once per snapshot that
    holds them, never joined against the date list, and a literal lower bound
    on the earliest window still reaches the scan.
    """
    dates = sorted(as_date(d) for d in as_of_dates)
    earliest = window_start(dates[0], days)
    value = F.col(column)
    cond = value >= F.lit(earliest)
    if bounded:
        cond = cond & (value <= F.lit(dates[-1]))
    candidates = F.array(*[F.lit(d) for d in dates])

    def holds(s: Column) -> Column:
        inside = value >= F.date_sub(s, days)
        return inside & (value <= s) if bounded else inside

    return df.where(cond).withColumn("as_of", F.explode(F.filter(candidates, holds)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add consecutive 1-based positions in a total order.

    A global ``row_number()`` window would pull every row into one task.
    Instead the rows are range-sorted across tasks and tagged with Spark's
    monotonically increasing id (task index in the high bits, row index in
    the low 33 bits), the tagged rows are written to the working folder so
    the ids stay fixed, and each task's offset is the running count of the
    tasks before it. The offsets table has one row per sort task, a bound
    set by the shuffle partition count, so broadcasting it is safe.
    ``order`` must be a total order (end with a unique key).
    """
    from usagelens.sinks.tables import keep

    tagged = keep(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "positioned")
    task = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), task == F.col("_task"))
    local = F.col("_mid") - F.shiftleft(F.col("_task"), 33)
    return joined.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_mid", "_task", "_offset")


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with ranks 1..k.

    ``orderBy().limit(k)`` plans as a per-task top-k merged on one task, so
    at most ``k`` rows per task move; the rank window then sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
