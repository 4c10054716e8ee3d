"""Helpers shared by the corpus operators: saved tables, words, row numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import fresh_dir, ship_package

#: ASCII white space, which separates words; every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks it ran, and
    later steps read the stored rows instead of computing them again.  The
    folder is new for each call and is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A saved table of narrow rows, marked for broadcast if it has at most ``most_rows``.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def n_words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of a table, with a number for each row in ``_row``.

    Ids may repeat or be null, so decisions about single rows refer to this
    number.  It holds for one reading only: the next one may split the files
    differently.  To join decisions back to their rows, start from ``numbered``.
    """
    return docs.select(F.monotonically_increasing_id().alias("_row"), *columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows as ``doc``, a struct of all their columns, with a number in ``_row`` that every reading sees.

    In a table read from Parquet files, a row's file and its place there make
    the number, so nothing is copied.  Any other table is stored first.  The
    struct keeps all columns apart from those that operators add.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    steps = re.findall(r"^[\s:+-]*(\w+)", docs._jdf.queryExecution().analyzed().toString(), re.MULTILINE)
    if not set(steps) <= {"Project", "Filter", "SubqueryAlias", "Relation"} or steps.count("Relation") != 1:
        return saved(docs.select(F.monotonically_increasing_id().alias("_row"), doc), "numbered-rows")
    place = docs.metadataColumn("_metadata")
    files = docs.select(place["file_path"].alias("file")).distinct()
    files = saved(files.withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long")), "files")
    rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("at"), doc)
    return rows.join(sized(files), "file").select((F.shiftleft("number", 40) + F.col("at")).alias("_row"), "doc")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The table behind ``numbered`` rows without those that the saved table ``gone`` lists by ``_row``."""
    return rows.join(sized(gone), "_row", "left_anti").select("doc.*")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the columns of the result."""
    ship_package(df.sparkSession)
    target = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) if not isinstance(out[f.name], pa.Array) else out[f.name]
                     for f in target], schema=target)

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
