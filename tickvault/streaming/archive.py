"""Archive the bar topic as JSON Lines and Parquet, safely across restarts.

Each micro-batch is written twice (JSON, then Parquet) from one cached copy.
The batch clock is ``current_timestamp()`` evaluated in the streaming plan:
Spark records it with the batch in the offset log and reuses it when the
batch is replayed, so a replay lands in the same hour folder.  Output
folders are named ``batch={consumer}-{batch_id}`` and rewritten with dynamic
partition overwrite, so a replayed batch replaces its own files and the
checkpoint guarantees no record is lost or written twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions import wire
from tickvault.session import join_path
from tickvault.sinks import files
from tickvault.sources.tables import balanced


@dataclass
class ArchiveTarget:
    """Where one named consumer archives: a folder for each copy, and a batch log."""

    base: str
    consumer: str
    json_prefix: str = "json"
    parquet_prefix: str = "parquet"

    @property
    def json_path(self) -> str:
        return join_path(self.base, self.json_prefix)

    @property
    def parquet_path(self) -> str:
        return join_path(self.base, self.parquet_prefix)

    @property
    def batch_log(self) -> str:
        return join_path(self.base, "batches")


def with_batch_clock(stream: DataFrame) -> DataFrame:
    """Message bytes, the record's own time and the micro-batch clock, fixed in the streaming plan."""
    return stream.select("value", F.col("timestamp").alias("sent_ts"), F.current_timestamp().alias("batch_clock"))


def observed(stream: DataFrame, name: str = "archive") -> DataFrame:
    """Count rows and null values per micro-batch as observed metrics.

    The counts appear in each progress report (``observedMetrics``) without
    an extra action on the batch.
    """
    return stream.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )


def archive_columns(batch: DataFrame) -> DataFrame:
    """The eight wire fields as text plus the record's time and the batch clock, one row per record."""
    text = batch.select(wire.message_text(F.col("value")).alias("raw"), "sent_ts", "batch_clock")
    parsed = wire.with_wire_text(text, "m", F.col("raw"))
    return parsed.select(*wire.decode_wire_text(F.col("m")), "sent_ts", "batch_clock")


def _writer(target: ArchiveTarget, layout: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = archive_columns(balanced(batch)).persist()
        try:
            rows = batch.count()
            if rows == 0:
                return
            tag = f"{target.consumer}-{batch_id}"
            out = batch.select(*files.ARCHIVE_TEXT_SCHEMA_COLUMNS, "sent_ts", *files.hour_parts(F.col("batch_clock")),
                               F.lit(tag).alias("batch"))
            if layout == "hourly":
                parts = [*files.HOUR_PARTS, "batch"]
                files.write_partitions(out, target.json_path, parts, "json", {"ignoreNullFields": "false"})
                files.write_partitions(out, target.parquet_path, parts, "parquet")
            else:
                files.write_partitions(out.drop(*files.HOUR_PARTS), target.parquet_path, ["batch"], "parquet")
            log = batch.sparkSession.createDataFrame(
                [(target.consumer, batch_id, rows)], "consumer string, batch_id bigint, rows bigint"
            ).withColumn("batch", F.lit(tag))
            files.write_partitions(log, target.batch_log, ["batch"], "json")
        finally:
            batch.unpersist()

    return write_batch


def start_archive(stream: DataFrame, target: ArchiveTarget, checkpoint: str, layout: str = "hourly",
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the archive query.  ``layout`` is ``hourly`` (JSON and Parquet by write hour)
    or ``batch`` (one Parquet folder per micro-batch).  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}``)."""
    writer = (
        with_batch_clock(observed(stream, f"archive-{target.consumer}"))
        .writeStream.foreachBatch(_writer(target, layout))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"archive-{target.consumer}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stop_after_batch(query: StreamingQuery, poll: float = 0.1) -> None:
    """Stop a query between two batches, so that none has to be repeated by the next start."""
    done = lambda: (query.lastProgress or {"batchId": None})["batchId"]
    running = done()
    while query.isActive and query.status["isTriggerActive"] and done() == running:
        time.sleep(poll)
    query.stop()


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an archive copy back with an explicit schema (partition values stay text)."""
    schema = files.ARCHIVE_TEXT_SCHEMA + ", sent_ts timestamp, year string, month string, day string, hour string, batch string"
    if fmt == "parquet":
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    return spark.read.schema(schema).option("basePath", path).json(path)


def read_batch_log(spark: SparkSession, target: ArchiveTarget) -> DataFrame:
    return spark.read.schema("consumer string, batch_id bigint, rows bigint, batch string").json(target.batch_log)
