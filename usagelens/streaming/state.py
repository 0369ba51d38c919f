"""Per-event state of the feed, kept by Structured Streaming.

A streaming aggregation keyed by event id holds, in Spark's state store,
the kept version (the maximum under the newest-first version order, so a
later-arriving older version never wins and flagged versions never enter)
and the set of days its clean versions fell on. In update mode each batch
emits only the ids it changed. The maximum is associative, so the state
after any split of the feed into batches equals staging the whole feed.
No watermark is set: nothing may be dropped for lateness, so state is kept
for every id; the day set is bounded by the calendar however many copies
of an id arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.columns import day_key, utc_date
from usagelens.operators.staging import VERSION_ORDER_COLUMNS, classify, drop_flagged
from usagelens.sources.schemas import EVENTS_SCHEMA

KEPT_FIELDS = VERSION_ORDER_COLUMNS  # extraction time, event time, name, actor

UPDATE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("kept", T.StructType([EVENTS_SCHEMA[c] for c in KEPT_FIELDS])),
    T.StructField("days", T.ArrayType(T.IntegerType())),
])


def kept_version_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per event id, the kept version and its version days."""
    clean = drop_flagged(stream)
    version = F.struct(*[F.col(c) for c in KEPT_FIELDS])
    return clean.groupBy("uuid").agg(
        F.max(version).alias("kept"),
        F.collect_set(day_key(utc_date(F.col("timestamp")))).alias("days"))


def staged_rows(updates: DataFrame) -> DataFrame:
    """Staged rows of the kept versions in a batch of updates."""
    return classify(updates.select("uuid", "kept.event", "kept.distinct_id", "kept.timestamp"))
