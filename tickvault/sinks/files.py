"""File and object-store writers shared by the batch and streaming jobs.

Every writer takes a base URI (``s3a://bucket/prefix`` or ``file:///...``);
credentials for object stores come from the Hadoop/Spark configuration of
the environment, never from code.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ARCHIVE_TEXT_SCHEMA = (
    "Open string, High string, Low string, Close string, Volume string, "
    "symbol string, timestamp string, datetime string"
)
ARCHIVE_TEXT_SCHEMA_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "symbol", "timestamp", "datetime"]
HOUR_PARTS = ["year", "month", "day", "hour"]


def hour_parts(clock: Column) -> list[Column]:
    """year=, month=, day=, hour= partition values of a UTC instant, zero-padded."""
    return [
        F.date_format(clock, "yyyy").alias("year"),
        F.date_format(clock, "MM").alias("month"),
        F.date_format(clock, "dd").alias("day"),
        F.date_format(clock, "HH").alias("hour"),
    ]


def write_partitions(df: DataFrame, path: str, parts: list[str], fmt: str, options: dict | None = None) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rewriting the same rows therefore replaces them instead of adding copies,
    and partitions without new rows are never touched.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


#: Bytes of JSON text in a file of arrays, about, before it is packed.
ARRAY_FILE_BYTES = 64 << 20


def write_json_arrays(df: DataFrame, path: str, max_per_array: int = 1000) -> None:
    """Write rows as compact JSON arrays of at most ``max_per_array`` rows, one array on each line of gzip files.

    Each task makes the arrays of its own rows, so nothing is shuffled.  The
    size of the text tells how many files it needs; tasks are joined to that
    number.  ``df`` is read twice for this and should be cached.
    """
    text = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    size = text.agg(F.sum(F.octet_length("value"))).first()[0] or 0

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_pylist()
            lines = ["[" + ",".join(rows[i:i + max_per_array]) + "]" for i in range(0, len(rows), max_per_array)]
            yield pa.RecordBatch.from_pydict({"value": lines})

    packed = text.coalesce(1 + size // ARRAY_FILE_BYTES).mapInArrow(arrays, "value string")
    packed.write.mode("overwrite").text(path, compression="gzip")


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back files written by :func:`write_json_arrays`."""
    lines = spark.read.text(path)
    return lines.select(F.inline(F.from_json("value", f"array<struct<{schema}>>")))


def with_row_index(df: DataFrame, order_by: list[str], name: str = "index") -> DataFrame:
    """0-based position of every row in ``order_by`` order, computed without a single-task sort.

    Rows are range-partitioned on the ordering, numbered inside each
    partition, and shifted by the sizes of the partitions before them (a
    running sum over one row per partition).  The partitioned rows are saved
    first: range boundaries are sampled anew each time a plan runs, and rows
    and sizes must come from the same ones.
    """
    from pyspark.sql import Window

    from tickvault.session import fresh_dir

    path = fresh_dir(df.sparkSession, "row-index")
    df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    spread = df.sparkSession.read.parquet(path)
    numbered = spread.withColumn("_i", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)) - 1)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_s"),
    )
    return numbered.join(starts, "_part").select(
        (F.col("_s") + F.col("_i")).cast("bigint").alias(name), *df.columns
    )


def write_csv_with_index(df: DataFrame, path: str, order_by: list[str]) -> None:
    """One CSV file: a header whose first name is empty, then a 0-based row index and the columns.

    Text holding commas, quotes or line breaks is quoted; null and empty text
    are both written as an empty cell.
    """
    indexed = with_row_index(df, order_by, "_index").orderBy("_index").withColumnRenamed("_index", "")
    (
        indexed.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_with_index(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by :func:`write_csv_with_index`; empty cells read back as null."""
    return (
        spark.read.schema("index bigint, " + schema)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
