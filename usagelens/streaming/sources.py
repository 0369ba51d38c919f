"""Streaming reads of the event feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usagelens.sources.schemas import EVENTS_SCHEMA


def events_stream(spark: SparkSession, directory: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Event versions as they land in ``directory`` (optionally only matching files)."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def start_batches(stream, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, with progress kept in ``checkpoint``.

    ``stream`` is a streaming DataFrame or an already configured writer.
    Without ``processing_time`` the query consumes what is available and
    returns once it has stopped; otherwise it keeps running on that trigger.
    """
    writer = stream.writeStream if isinstance(stream, DataFrame) else stream
    writer = writer.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()
