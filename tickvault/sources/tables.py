"""Read the recorded input tables stored as Parquet below one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.session import join_path

TABLES = (
    "quote_topic",
    "listing_pages",
    "listing_snapshots",
    "watchlist",
    "ledger_lines",
    "chart_responses",
    "fetch_requests",
    "provider_frames",
)


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load ``{base_dir}/{name}.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


#: Tasks that share what one split of a scan holds: packed columns take many times their stored size once they are rows.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan to tasks whose number grows with the scan, and which use all cores at least.

    For rows that are cached or parsed: a task then holds a small share of one
    split, however large the input is and however few cores there are.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SPLIT * df.rdd.getNumPartitions()))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    A few large files (or one row group) give one task per split; parsing
    JSON in a single task would leave the other cores idle.  On a cluster
    reading many files the scan already has more splits than cores, and the
    DataFrame is returned unchanged (no extra shuffle).
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if splits < target:
        return df.repartition(target)
    return df
