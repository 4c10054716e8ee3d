"""Listing, watchlist, provider and history jobs against plain-Python statements of their rules."""

import pyarrow.parquet as pq
import pytest

from tests import rules as ref
from tests.compare import assert_same_rows, rows_of
from tickvault import jobs
from tickvault.sources.tables import table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    names = ["listing_pages", "watchlist", "ledger_lines", "chart_responses", "fetch_requests", "provider_frames", "quote_topic"]
    return base, {n: pq.read_table(table_path(base, n)).to_pylist() for n in names}


def test_listing_and_watchlists(spark, tables):
    base, t = tables
    pages, watch, lines = t["listing_pages"], t["watchlist"], t["ledger_lines"]
    assert_same_rows(rows_of(jobs.constituents_table(spark, base)), ref.constituents(pages))
    cells = ref.symbol_cells(pages)
    assert_same_rows(rows_of(jobs.symbol_universe(spark, base)), [{"pos": i, "symbol": s} for i, s in enumerate(cells)])
    assert_same_rows(
        rows_of(jobs.normalize_symbol(spark, base)),
        [{"entry_id": w["entry_id"], "symbol": None if w["symbol"] is None else w["symbol"].replace(".", "-")} for w in watch],
    )
    ranked = ref.distinct_watch(watch)
    assert_same_rows(rows_of(jobs.distinct_symbols(spark, base)), ranked)
    assert_same_rows(rows_of(jobs.symbol_chunks(spark, base)), ref.chunks(ranked))
    assert_same_rows(rows_of(jobs.chunk_request(spark, base)), ref.chunk_requests(ref.chunks(ranked)))
    assert_same_rows(rows_of(jobs.universe_chunks(spark, base)), ref.universe_chunks(pages))
    listed = ref.listed(pages)
    done = ref.ledger(lines)
    assert_same_rows(rows_of(jobs.ledger_read(spark, base)), [{"symbol": s} for s in done])
    assert_same_rows(rows_of(jobs.pending_symbols(spark, base)),
                     [{"symbol": s, "pos": i} for i, s in enumerate(listed) if s not in done])
    assert_same_rows(rows_of(jobs.watchlist_unknown_symbols(spark, base)), ref.watchlist_unknown(watch, pages))


def test_watchlist_universe_in_test_mode(spark, tables):
    base, t = tables
    want = [w for w in sorted(t["watchlist"], key=lambda w: w["pos"]) if w["list_name"] == "default" and w["symbol"] is not None]
    got = rows_of(jobs.symbol_universe(spark, base, list_name="default"))
    assert [r["symbol"] for r in sorted(got, key=lambda r: r["pos"])] == [w["symbol"] for w in want]
    assert sorted(r["pos"] for r in got) == list(range(len(want)))


def test_provider_jobs(spark, tables):
    base, t = tables
    long = ref.provider_long(t["provider_frames"], t["fetch_requests"])
    assert_same_rows(rows_of(jobs.provider_wide_to_long(spark, base)), long)
    assert_same_rows(rows_of(jobs.drop_empty_bars(spark, base)), ref.non_empty(long))
    assert_same_rows(rows_of(jobs.latest_fetch(spark, base)), ref.latest_fetch(long, t["fetch_requests"]))
    assert_same_rows(rows_of(jobs.missing_symbols(spark, base)), ref.missing(t["fetch_requests"], long))
    assert_same_rows(rows_of(jobs.fetch_counts(spark, base)), ref.fetch_counts(t["fetch_requests"], long))
    assert_same_rows(rows_of(jobs.provider_conflicts(spark, base)), ref.provider_conflicts(long))
    typed = ref.typed_rows(t["quote_topic"])
    assert_same_rows(rows_of(jobs.publish_audit(spark, base)), ref.publish_audit(long, typed))


def test_history_jobs(spark, tables):
    base, t = tables
    pages, lines, resp = t["listing_pages"], t["ledger_lines"], t["chart_responses"]
    outcome = [{"response_id": r["response_id"], "symbol": r["symbol"], "status": ref.chart_status(r)[0],
                "n_bars": len(ref.chart_status(r)[1][0]) if ref.chart_status(r)[0] == "ok" else 0} for r in resp]
    assert_same_rows(rows_of(jobs.fetch_outcome(spark, base)), outcome)
    assert_same_rows(rows_of(jobs.chart_to_bars(spark, base)), ref.chart_bars(resp))
    history = ref.backfill(pages, lines, resp)
    assert_same_rows(rows_of(jobs.backfill_history(spark, base)), history)
    chosen = ref.saved(pages, lines, resp)
    order = sorted(chosen.values(), key=lambda r: (ref.naive(r["requested_at"]), r["response_id"]))
    assert_same_rows(rows_of(jobs.ledger_append(spark, base)),
                     [{"seq": i + 1, "line": r["symbol"]} for i, r in enumerate(order)])
    assert_same_rows(rows_of(jobs.backfill_until_complete(spark, base)), ref.until_complete(pages, lines, resp))
    first_run = min(r["run_id"] for r in resp)
    assert_same_rows(rows_of(jobs.backfill_progress(spark, base)), ref.progress(pages, lines, resp, first_run))
