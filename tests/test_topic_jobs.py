"""Topic jobs against plain-Python statements of their rules, on small and odd inputs."""

import pyarrow.parquet as pq
import pytest

from tests import rules as ref
from tests.compare import assert_same_rows, rows_of
from tickvault import jobs
from tickvault.sources.tables import table_path

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    rows = pq.read_table(table_path(base, "quote_topic")).to_pylist()
    return base, rows, ref.typed_rows(rows)


def test_dedupe_and_latest(spark, case):
    base, _rows, typed = case
    deduped = ref.dedupe(typed)
    assert_same_rows(rows_of(jobs.dedupe_bars(spark, base)), deduped)
    assert_same_rows(rows_of(jobs.latest_bar_per_symbol(spark, base)), ref.latest_bar(deduped))


def test_coverage_conflicts_hours(spark, case):
    base, _rows, typed = case
    assert_same_rows(rows_of(jobs.symbol_coverage(spark, base)), ref.coverage(typed))
    assert_same_rows(rows_of(jobs.conflicting_versions(spark, base)), ref.conflicts(typed))
    assert_same_rows(rows_of(jobs.bars_per_hour(spark, base)), ref.bars_per_hour(typed))
    assert_same_rows(rows_of(jobs.invalid_bars(spark, base)), ref.invalid(typed))


def test_ingest_lag(spark, case):
    base, _rows, typed = case
    assert_same_rows(rows_of(jobs.ingest_lag(spark, base)), ref.ingest_lag(typed))


def test_record_views(spark, case):
    base, rows, _typed = case
    assert_same_rows(rows_of(jobs.partition_offsets(spark, base)), ref.partition_offsets(rows))
    assert_same_rows(rows_of(jobs.hourly_key(spark, base)), ref.hourly_key(rows))
    assert_same_rows(rows_of(jobs.retry_copies(spark, base)), ref.retry_copies(rows))
    assert_same_rows(rows_of(jobs.symbol_variants(spark, base)), ref.symbol_variants(rows))


def test_json_shapes(spark, case):
    base, rows, _typed = case
    assert_same_rows(rows_of(jobs.field_census(spark, base)), ref.field_census(rows))
    assert_same_rows(rows_of(jobs.decode_any_json(spark, base)), ref.any_json(rows))


def test_decode_messages(spark, case):
    base, rows, _typed = case
    got = rows_of(jobs.decode_messages(spark, base))
    numeric = {"Open", "High", "Low", "Close", "Volume", "timestamp"}

    def as_value(r):
        out = {}
        for k, v in r.items():
            if k in numeric and isinstance(v, str):
                try:
                    v = float(v)
                except ValueError:
                    pass
            out[k] = v
        return out

    assert_same_rows([as_value(r) for r in got], [as_value(r) for r in ref.decode_text(rows)])


def test_approximate_jobs_within_bounds(spark, case):
    import math

    base, _rows, typed = case
    n = len(typed)
    exact = {}
    for r in typed:
        exact[r["symbol"]] = exact.get(r["symbol"], 0) + 1
    hot = {r.symbol: r.est_records for r in jobs.approx_hot_symbols(spark, base).collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in hot
        if c < 0.009 * n:
            assert s not in hot
    for s, est in hot.items():
        assert abs(est - exact[s]) <= 0.001 * n

    per_hour = {r["bar_hour"]: r["symbols"] for r in ref.bars_per_hour(typed)}
    for r in jobs.approx_distinct_symbols_hourly(spark, base).collect():
        h = r.bar_hour.replace(tzinfo=None)
        assert abs(r.est_symbols - per_hour[h]) <= 0.05 * per_hour[h]
    assert len(per_hour) == jobs.approx_distinct_symbols_hourly(spark, base).count()

    lags = {}
    for r in typed:
        if r["ingest_ts"] is not None:
            lags.setdefault(r["ingest_ts"].date(), []).append(ref.lag_seconds(r))
    for r in jobs.approx_lag_quantiles(spark, base).collect():
        day = sorted(lags[r.ingest_date])
        assert r.records == len(day)
        for q, got in ((0.5, r.p50_lag_seconds), (0.99, r.p99_lag_seconds)):
            target = math.ceil(q * len(day))
            ranks = [i + 1 for i, x in enumerate(day) if abs(x - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(day) + 1e-9


def test_offset_gaps_small_blocks(spark):
    from tickvault.operators import topic_stats
    from pyspark.sql import functions as F

    # made-up offsets: holes inside blocks, across block edges, and a repeated offset
    offsets = [0, 1, 2, 5, 6, 9, 10, 10, 30, 31, 32, 47]
    rows = [("t", 1, o) for o in offsets] + [("t", 2, o) for o in (100, 101, 102)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in topic_stats.offset_gaps(df, block=8).collect())
    assert got == [(1, 3, 4, 2), (1, 7, 8, 2), (1, 11, 29, 19), (1, 33, 46, 14)]


def test_offset_gaps_add_up(spark, case):
    base, rows, _typed = case
    total = sum(p["gaps"] for p in ref.partition_offsets(rows))
    got = jobs.offset_gaps(spark, base).agg({"missing": "sum"}).first()[0] or 0
    assert got == total


def test_universe_archive_gaps(spark, case, data_dir):
    base, _rows, typed = case
    pages = pq.read_table(f"{base}/listing_pages.parquet").to_pylist()
    listed = set(ref.listed(pages))
    archived = {}
    for r in typed:
        a = archived.setdefault(r["symbol"], [0, None])
        a[0] += 1
        a[1] = r["bar_ts"] if a[1] is None or r["bar_ts"] > a[1] else a[1]
    want = [{"symbol": s, "listed": True, "records": 0, "last_bar_ts": None, "gap": "no_bars"} for s in listed if s not in archived]
    want += [{"symbol": s, "listed": False, "records": a[0], "last_bar_ts": a[1], "gap": "not_listed"}
             for s, a in archived.items() if s not in listed]
    assert_same_rows(rows_of(jobs.universe_archive_gaps(spark, base)), want)
