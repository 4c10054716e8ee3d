"""CSV exports, history summaries, publishing and targeted lookups."""

import csv
import datetime as dt
import glob
import io
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rules as ref
from tests.compare import assert_same_rows, rows_of
from tickvault import jobs
from tickvault.operators import records
from tickvault.plans import backfill as backfill_plan
from tickvault.session import fresh_dir, join_path
from tickvault.sinks import files
from tickvault.sources.tables import read_table, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    names = ["listing_pages", "ledger_lines", "chart_responses", "quote_topic", "watchlist"]
    return base, {n: pq.read_table(table_path(base, n)).to_pylist() for n in names}


def test_history_coverage_and_reconcile(spark, tables):
    base, t = tables
    history = ref.backfill(t["listing_pages"], t["ledger_lines"], t["chart_responses"])
    per = {}
    for b in history:
        o = per.setdefault(b["symbol"], [])
        o.append(b)
    want = []
    for s, bs in per.items():
        nulls = [sum(b[v] is None for v in ref.VALS) for b in bs]
        want.append({"symbol": s, "first_bar_ts": min(b["bar_ts"] for b in bs), "last_bar_ts": max(b["bar_ts"] for b in bs),
                     "bars": len(bs), "null_bars": sum(n == 5 for n in nulls), "partial_bars": sum(0 < n < 5 for n in nulls)})
    assert_same_rows(rows_of(jobs.history_coverage(spark, base)), want)

    archive = ref.dedupe(ref.typed_rows(t["quote_topic"]))
    h_by = {(b["symbol"], b["bar_ts"]): b for b in history}
    a_by = {(b["symbol"], b["bar_ts"]): b for b in archive}
    out = []
    for s in {k[0] for k in h_by} & {k[0] for k in a_by}:
        hs = [k[1] for k in h_by if k[0] == s]
        as_ = [k[1] for k in a_by if k[0] == s]
        lo, hi = max(min(hs), min(as_)), min(max(hs), max(as_))
        counts = {"equal": 0, "differ": 0, "history_only": 0, "archive_only": 0}
        for ts in {x for x in hs + as_ if lo <= x <= hi}:
            h, a = h_by.get((s, ts)), a_by.get((s, ts))
            if h and a:
                counts["equal" if all(ref._near(h[v], a[v]) for v in ref.VALS) else "differ"] += 1
            elif h:
                counts["history_only"] += 1
            else:
                counts["archive_only"] += 1
        out.append({"symbol": s, **counts})
    assert_same_rows(rows_of(jobs.history_archive_reconcile(spark, base)), out)


def test_symbol_csv_files(spark, tables):
    base, t = tables
    history = ref.backfill(t["listing_pages"], t["ledger_lines"], t["chart_responses"])
    got = rows_of(jobs.symbol_csv_export(spark, base))
    want = []
    for s in {b["symbol"] for b in history}:
        for i, b in enumerate(sorted((b for b in history if b["symbol"] == s), key=lambda b: b["bar_ts"]), start=1):
            want.append({"symbol": s, "line": i, "timestamp": b["bar_ts"].strftime("%Y-%m-%d %H:%M:%S"),
                         **{v: b[v] for v in ref.VALS}})
    assert_same_rows(got, want)


def test_symbol_csv_layout_and_rewrite(spark, data_dir):
    # made-up bars for two symbols; one symbol is written again with fewer rows
    rows = [("AAA", dt.datetime(2025, 6, 2, 13, 30), 1.5, 2.0, 1.0, 1.75, 100),
            ("AAA", dt.datetime(2025, 6, 2, 14, 30), None, None, None, None, None),
            ("BB-B", dt.datetime(2025, 6, 2, 13, 30), 10.0, 11.0, 9.0, 10.5, 7)]
    schema = "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume bigint"
    out = join_path(fresh_dir(spark, "t-csv"), "csv")
    backfill_plan.write_symbol_csvs(spark.createDataFrame(rows, schema), out)
    backfill_plan.write_symbol_csvs(spark.createDataFrame(rows[:1], schema), out)
    path = out.replace("file:", "")
    aaa = glob.glob(os.path.join(path, "symbol=AAA", "*.csv"))
    assert len(aaa) == 1
    lines = open(aaa[0]).read().splitlines()
    assert lines[0] == "timestamp,open,high,low,close,volume"
    assert lines[1:] == ["2025-06-02 13:30:00,1.5,2.0,1.0,1.75,100"]
    assert len(glob.glob(os.path.join(path, "symbol=BB-B", "*.csv"))) == 1


def test_csv_export_with_index(spark, tables):
    base, t = tables
    got = rows_of(jobs.csv_export(spark, base))
    ordered = sorted(t["watchlist"], key=lambda w: w["entry_id"])
    want = [{"index": i, **{k: (None if w[k] == "" else w[k]) for k in ["entry_id", "list_name", "pos", "symbol"]}}
            for i, w in enumerate(ordered)]
    assert_same_rows(got, want)


def test_csv_header_quotes_and_nulls(spark):
    # made-up rows with a comma, a quote, a line break, an empty text and a null
    rows = [(2, "a,b"), (1, 'say "hi"'), (3, "two\nlines"), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "k bigint, text string")
    out = join_path(fresh_dir(spark, "t-csv-index"), "t")
    files.write_csv_with_index(df, out, ["k"])
    (part,) = glob.glob(os.path.join(out.replace("file:", ""), "*.csv"))
    parsed = list(csv.reader(io.StringIO(open(part).read())))
    assert parsed[0] == ["", "k", "text"]
    assert parsed[1:] == [["0", "1", 'say "hi"'], ["1", "2", "a,b"], ["2", "3", "two\nlines"], ["3", "4", ""], ["4", "5", ""]]
    back = files.read_csv_with_index(spark, out, "k bigint, text string").orderBy("index").collect()
    assert [r.text for r in back] == ['say "hi"', "a,b", "two\nlines", None, None]


def test_publish_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    msgs = jobs.publish_bars(spark, base)
    rows = rows_of(msgs)
    assert len({r["ingest_ts"] for r in rows}) == 1
    for r in rows:
        m = json.loads(r["value"])
        assert list(m) == ["Open", "High", "Low", "Close", "Volume", "symbol", "timestamp", "datetime"]
        assert m["symbol"] == r["symbol"]
        assert m["datetime"] == r["bar_ts"].strftime("%Y-%m-%dT%H:%M:%S+00:00")
        for k, v in zip(["Open", "High", "Low", "Close", "Volume"], ref.VALS):
            assert m[k] == r[v]
        assert abs(m["timestamp"] - r["ingest_ts"].replace(tzinfo=dt.timezone.utc).timestamp()) < 1e-6
        assert "NaN" not in r["value"]
    long = ref.provider_long(pq.read_table(table_path(base, "provider_frames")).to_pylist(),
                             pq.read_table(table_path(base, "fetch_requests")).to_pylist())
    assert_same_rows(rows, ref.non_empty(long), ["fetch_id", "symbol", "bar_ts", *ref.VALS])
    decoded = records.typed_bars(
        msgs.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                    F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    )
    assert_same_rows(rows_of(decoded), rows, ["symbol", "bar_ts", "ingest_ts", *ref.VALS])


def test_symbol_lookup_upper_cases_the_request_only(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    decoded = ref.decode_text(rows)
    want = [r for r in decoded if r["symbol"] == "KXQ"]
    got = jobs.symbol_lookup(spark, base, "kxq")
    assert got.count() == len(want)
    assert got.where(F.col("symbol") != "KXQ").count() == 0


def test_replay_offset_range(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    part0 = sorted(r["offset"] for r in rows if r["partition"] == 0)
    lo, hi = part0[10], part0[60]
    got = rows_of(jobs.replay_offset_range(spark, base, {("market-bars", 0): (lo, hi)}))
    want = [r for r in ref.typed_rows(rows) if r["partition"] == 0 and lo <= r["offset"] < hi]
    assert_same_rows(got, want, ["topic", "partition", "offset", "symbol", "bar_ts", "ingest_ts", *ref.VALS])
    assert jobs.replay_offset_range(spark, base, {}).count() == 0
    assert jobs.replay_offset_range(spark, base, {("market-bars", 0): (lo, lo)}).count() == 0
    assert jobs.replay_offset_range(spark, base).count() == len(ref.typed_rows(rows))


def test_backfill_run_writes_files_ledger_and_report(spark, tables):
    base, t = tables
    state = fresh_dir(spark, "t-backfill")
    bars = backfill_plan.save_history(
        spark, read_table(spark, base, "listing_pages"), read_table(spark, base, "ledger_lines"),
        read_table(spark, base, "chart_responses"), state,
    )
    history = ref.backfill(t["listing_pages"], t["ledger_lines"], t["chart_responses"])
    assert bars.count() == len(history)
    path = state.replace("file:", "")
    saved = {os.path.basename(p)[len("symbol="):] for p in glob.glob(os.path.join(path, "csv", "symbol=*"))}
    assert saved == {b["symbol"] for b in history}
    appended = [l.rstrip("\n") for f in sorted(glob.glob(os.path.join(path, "ledger", "run=all", "*.txt"))) for l in open(f)]
    chosen = ref.saved(t["listing_pages"], t["ledger_lines"], t["chart_responses"])
    order = [r["symbol"] for r in sorted(chosen.values(), key=lambda r: (ref.naive(r["requested_at"]), r["response_id"]))]
    assert appended == order
    report = spark.read.json(os.path.join(path, "report")).collect()
    assert {r.outcome for r in report} <= {"skipped", "saved", "no_data"}
    assert len(report) == len(ref.listed(t["listing_pages"]))
