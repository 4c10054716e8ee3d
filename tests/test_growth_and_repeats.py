"""Jobs keep every row on larger inputs, odd messages and repeated runs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickvault.functions import timefmt, wire
from tickvault.operators import history, records
from tickvault.sinks import files


def test_row_index_of_many_rows(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"))
    got = files.with_row_index(rows, ["key"]).agg(
        F.count("*"), F.countDistinct("index"), F.min("index"), F.max("index")).first()
    assert tuple(got) == (300_000, 300_000, 0, 299_999)
    assert files.with_row_index(rows, ["key"]).orderBy("key").limit(5).select("index").collect() == [(i,) for i in range(5)]


def test_only_one_complete_value_is_json(spark):
    bar = json.dumps({"symbol": "INFY", "Open": 1.5, "warnings": 'x\\" ' * 3_000})
    texts = {'{"a":1}': True, "1,2]": False, '{"symbol":"A"},{"b":1}]': False, "{},{}]": False, "[1,2]": True, "7": True,
             '"x"': True, "null": True, "": False, bar: True, '{"a":+INF}': False, '{"a":1,"a":2}': True}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in frame.select("t", wire.is_json_value(F.col("t")).alias("ok")).collect()}
    assert got == texts
    parsed = wire.with_wire_text(frame, "m", F.col("t")).select("t", "m.symbol").collect()
    assert {r.t: r.symbol for r in parsed if r.symbol} == {bar: "INFY"}


def test_string_symbol_beside_repeated_names(spark):
    texts = ['{"symbol":"123","x":{"a":1,"a":2}}', '{"symbol":123}']
    frame = wire.with_wire_text(spark.createDataFrame([(t,) for t in texts], "t string"), "m", F.col("t"))
    assert [r[0] for r in frame.select(wire.string_field(F.col("m"), F.col("t"), "symbol")).collect()] == ["123", None]


def test_short_iso_times(spark):
    texts = ["2025-06-03T11:30-04:00", "2025-06-03T11:30:00-0400", "2025-06-03T15:30Z", "2025-06-03T11:30:00.5-04", "2025-06-03T11:30:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_millis(timefmt.parse_iso_instant(F.col("t")))).collect()]
    assert got == [1748964600000, 1748964600000, 1748964600000, 1748964600500, None]


def test_text_after_a_history_document_is_an_error(spark):
    values = {f: [1.0] for f in history.QUOTE_FIELDS}
    good = json.dumps({"chart": {"result": [{"timestamp": [1], "indicators": {"quote": [values]}}]}})
    rows = [(i, i, "A", dt.datetime(2025, 1, 1), 200, body, None) for i, body in enumerate([good, good + "<html>err", None])]
    frame = spark.createDataFrame(rows, "response_id long, run_id long, symbol string, requested_at timestamp, "
                                        "http_status int, body string, error string")
    got = {r.response_id: r.status for r in history.fetch_outcome(frame).collect()}
    assert got == {0: "ok", 1: "error", 2: "error"}
