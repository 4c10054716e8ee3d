"""Streaming jobs: results equal their batch counterparts, restarts and replays change nothing."""

import glob
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules as ref
from tests.compare import assert_same_rows, rows_of
from tickvault import jobs
from tickvault.operators import records
from tickvault.session import fresh_dir, join_path
from tickvault.sources.tables import read_table, table_path
from tickvault.streaming import archive


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_archive_bars_equals_decoded_topic(spark, base):
    got = rows_of(jobs.archive_bars(spark, base))
    want = rows_of(records.type_wire_text(records.decode_messages(read_table(spark, base, "quote_topic"))))
    assert_same_rows(got, want)


def test_empty_batch_writes_nothing(spark, base):
    out = fresh_dir(spark, "t-empty")
    target = archive.ArchiveTarget(out, "empty")
    empty = archive.with_batch_clock(read_table(spark, base, "quote_topic").limit(0))
    archive._writer(target, "hourly")(empty, 7)
    assert not os.path.exists(target.parquet_path.replace("file:", ""))


def test_batch_keyed_and_resume(spark, base):
    n = pq.read_table(table_path(base, "quote_topic")).num_rows
    assert jobs.archive_batch_keyed(spark, base).count() == n
    row = jobs.archive_resume(spark, base).first()
    assert row.archived_rows == row.json_rows == row.topic_records == n


def test_stream_typed_and_dead_letters(spark, base):
    topic = read_table(spark, base, "quote_topic")
    assert_same_rows(rows_of(jobs.stream_typed_bars(spark, base)), rows_of(records.typed_bars(topic)))
    got = rows_of(jobs.stream_quarantine(spark, base))
    assert_same_rows(got, rows_of(records.quarantine(topic, with_raw=True)))


def test_stream_hour_counts(spark, base):
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    want = {}
    for r in ref.typed_rows(rows):
        k = (r["symbol"], r["bar_ts"].replace(minute=0, second=0, microsecond=0))
        o = want.setdefault(k, [0, set()])
        o[0] += 1
        o[1].add(r["bar_ts"])
    expected = [{"symbol": k[0], "bar_hour": k[1], "records": v[0], "bars": len(v[1])} for k, v in want.items()]
    assert_same_rows(rows_of(jobs.stream_symbol_hour_counts(spark, base)), expected)


def test_raw_archive_keeps_every_message(spark, base):
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    got = rows_of(jobs.archive_raw(spark, base))
    shapes = {(r["topic"], r["partition"], r["offset"]): r for r in ref.any_json(rows)}
    want = [{"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "raw": r["value"].decode("utf-8"),
             "is_json": shapes[(r["topic"], r["partition"], r["offset"])]["is_json"],
             "top_type": shapes[(r["topic"], r["partition"], r["offset"])]["top_type"]}
            for r in rows if r["value"] is not None]
    assert_same_rows(got, want)


def test_preview_is_untruncated_text(spark, base):
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    want = [{"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
             "key_text": None if r["key"] is None else r["key"].decode("utf-8"),
             "value_text": None if r["value"] is None else r["value"].decode("utf-8")} for r in rows]
    assert_same_rows(rows_of(jobs.preview_topic(spark, base)), want)


def test_console_preview_prints_whole_values(tmp_path):
    """The console belongs to the session's process, so a process of its own prints a made-up long value."""
    value = "made-up " * 400 + "end"
    code = f"""
from tickvault.session import build_session
from tickvault.sources import topic
from tickvault.streaming import bars
from pyspark.sql import functions as F
spark = build_session("local[1]")
row = spark.range(1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
    F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), F.lit("k1").cast("binary").alias("key"),
    F.lit({value!r}).cast("binary").alias("value"))
row.write.parquet({str(tmp_path / "topic")!r})
bars.start_preview(topic.file_stream(spark, {str(tmp_path / "topic")!r}), {{"availableNow": True}}).awaitTermination()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=180)
    assert value in found.stdout and "k1" in found.stdout, found.stderr[-2000:]


def test_raw_arrays_are_packed_into_few_files(spark):
    from tickvault.sinks import files

    path = join_path(fresh_dir(spark, "t-arrays"), "arrays")
    files.write_json_arrays(spark.range(0, 100_000, 1, 8).selectExpr("id", "concat('made-up ', id) AS raw"), path)
    assert len(glob.glob(os.path.join(path.replace("file:", ""), "part-*"))) <= 4
    sizes = [r.n for r in spark.read.text(path).select(F.json_array_length("value").alias("n")).collect()]
    assert sum(sizes) == 100_000 and max(sizes) <= 1000
    assert files.read_json_arrays(spark, path, "id long, raw string").distinct().count() == 100_000
