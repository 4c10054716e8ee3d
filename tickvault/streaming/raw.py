"""Raw archive: every message with all its fields, as compact JSON arrays.

Each micro-batch is one flush.  When it comes is up to the source:

* size: ``minOffsetsPerTrigger`` (Kafka) or ``waiting_stream`` (a topic folder)
  waits until enough records are available;
* time: ``maxTriggerDelay`` or the same source bounds the wait;
* idle stop: :func:`stop_when_idle` stops the query after a quiet period;
* resume: the checkpoint holds the committed position of each partition.

A flush is written as arrays of at most ``max_per_array`` records, so that no
single task gathers an unbounded batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators import topic_stats
from tickvault.session import join_path
from tickvault.sinks import files
from tickvault.sources.tables import spread

RAW_SCHEMA = "topic string, partition int, offset bigint, raw string, is_json boolean, top_type string"

# Flush policy of the buffering consumer: records per flush, seconds between flushes, idle stop.
FLUSH_RECORDS = 100
FLUSH_SECONDS = 10
IDLE_SECONDS = 20


def kafka_flush_options(records: int = FLUSH_RECORDS, seconds: int = FLUSH_SECONDS) -> dict:
    """Kafka source options that reproduce the size-or-time flush rule."""
    return {"minOffsetsPerTrigger": records, "maxTriggerDelay": f"{seconds}s"}


def start_raw_archive(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      max_per_array: int = 1000, large_splits: bool = False) -> StreamingQuery:
    """Write each micro-batch of raw messages as JSON array files under ``batch_id=<id>``.

    With ``large_splits``, as when a backlog of large files is read, the
    messages are dealt to more tasks than the source has splits.
    """

    def flush(batch: DataFrame, batch_id: int) -> None:
        batch = topic_stats.raw_messages(spread(batch) if large_splits else batch).persist()
        try:
            if batch.isEmpty():
                return
            files.write_json_arrays(batch, join_path(path, f"batch_id={batch_id}"), max_per_array)
        finally:
            batch.unpersist()

    writer = (
        stream.select("topic", "partition", "offset", "value").where("value is not null")
        .writeStream.foreachBatch(flush)
        .option("checkpointLocation", checkpoint)
        .queryName("raw-archive")
        .trigger(**(trigger or {"processingTime": f"{FLUSH_SECONDS} seconds"}))
    )
    return writer.start()


def stop_when_idle(query: StreamingQuery, idle_seconds: float = IDLE_SECONDS, poll: float = 0.2) -> None:
    """Stop ``query`` once no input arrived for ``idle_seconds`` (or when it ends by itself).

    A batch that runs is not idle time, however long it takes.  All input that
    is there when the quiet period ends is archived before the stop.
    """
    quiet_since, batch = time.monotonic(), None
    while query.isActive:
        status, progress = query.status, query.lastProgress
        last = progress["batchId"] if progress and progress["numInputRows"] else batch
        if status["isTriggerActive"] or status["isDataAvailable"] or last != batch:
            quiet_since, batch = time.monotonic(), last
        if time.monotonic() - quiet_since >= idle_seconds:
            query.processAllAvailable()
            query.stop()
            break
        time.sleep(poll)


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json_arrays(spark, join_path(path, "batch_id=*"), RAW_SCHEMA)
