"""Daily prices, bar versions, stray bars, returns and memberships against plain statements of their rules."""

import bisect
import collections
import datetime as dt
import statistics

import pytest
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, rows_of
from tickvault import jobs
from tickvault.functions.html_table import table_records

VALUES = ["open", "high", "low", "close", "volume"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def archive(spark, base):
    return rows_of(jobs.dedupe_bars(spark, base))


def plain_daily(history, archive):
    days = collections.defaultdict(list)
    for source, rows in (("history", history), ("archive", archive)):
        for r in rows:
            if any(r[v] is not None for v in VALUES):
                days[r["symbol"], r["bar_ts"].date(), source].append(r)
    out = []
    for (symbol, day, source), rows in days.items():
        if source == "archive" and (symbol, day, "history") in days:
            continue
        rows.sort(key=lambda r: r["bar_ts"])
        known = {v: [r[v] for r in rows if r[v] is not None] for v in VALUES}
        out.append({"symbol": symbol, "day": day, "open": next(iter(known["open"]), None), "high": max(known["high"], default=None),
                    "low": min(known["low"], default=None), "close": next(reversed(known["close"]), None),
                    "volume": sum(known["volume"]) if known["volume"] else None, "bars": len(rows), "source": source})
    return out


def plain_strays(archive):
    series, out = collections.defaultdict(list), []
    for r in archive:
        if r["close"] is not None and r["close"] > 0:
            series[r["symbol"]].append((r["bar_ts"], r["close"]))
    for symbol, bars in series.items():
        bars.sort()
        for i, (at, close) in enumerate(bars):
            near = [c for t, c in bars[max(0, i - 5):i] + bars[i + 1:i + 6] if abs(t - at) <= dt.timedelta(days=7)]
            if len(near) >= 3 and abs(close - statistics.median(near)) > 0.2 * statistics.median(near):
                out.append({"symbol": symbol, "bar_ts": at, "close": close, "reference": statistics.median(near)})
    return out


def plain_returns(closes):
    series, out = collections.defaultdict(list), {}
    for symbol, day, close in sorted(closes):
        if series[symbol] and series[symbol][-1]:
            out[symbol, day] = close / series[symbol][-1] - 1
        series[symbol].append(close)
    return out


def plain_spans(base):
    fetches = collections.defaultdict(dict)
    for r in sorted(pq.read_table(f"{base}/listing_snapshots.parquet").to_pylist(), key=lambda r: r["snapshot_id"]):
        members = {c["Symbol"].replace(".", "-") for _, c in table_records(r["html"]) if c.get("Symbol")}
        if members:
            fetches[r["url"]][r["fetched_at"]] = members
    out = []
    for url, found in fetches.items():
        times = sorted(found)
        for symbol in set().union(*found.values()):
            start = None
            for at in [*times, None]:
                held = at is not None and symbol in found[at]
                if held and start is None:
                    start = at
                if not held and start is not None:
                    out.append({"url": url, "symbol": symbol, "member_from": start, "member_to": at})
                    start = None
    return out


def test_daily_prices_and_strays(spark, base, archive):
    history = rows_of(jobs._history(spark, base))
    assert_same_rows(rows_of(jobs.daily_price_table(spark, base)), plain_daily(history, archive))
    assert_same_rows(rows_of(jobs.stray_bars(spark, base)), plain_strays(archive), ["symbol", "bar_ts", "close", "reference"])


def test_members_and_index(spark, base, archive):
    spans = plain_spans(base)
    assert_same_rows(rows_of(jobs.membership_history(spark, base)), spans)
    stray = {(r["symbol"], r["bar_ts"]) for r in plain_strays(archive)}
    days = plain_daily(rows_of(jobs._history(spark, base)), [r for r in archive if (r["symbol"], r["bar_ts"]) not in stray])
    returns = plain_returns((r["symbol"], r["day"], r["close"]) for r in days if r["close"] is not None and r["close"] > 0)
    held = collections.defaultdict(list)
    for s in spans:
        for (symbol, day), change in returns.items():
            midnight = dt.datetime.combine(day, dt.time(), s["member_from"].tzinfo)
            if symbol == s["symbol"] and s["member_from"] <= midnight and (s["member_to"] is None or midnight < s["member_to"]):
                held[s["url"], day].append(change)
    want, level = [], collections.defaultdict(lambda: 100.0)
    for (url, day), changes in sorted(held.items()):
        level[url] *= 1 + statistics.fmean(changes)
        want.append({"url": url, "day": day, "symbols": len(changes), "mean_return": statistics.fmean(changes), "level": level[url]})
    assert_same_rows(rows_of(jobs.index_levels(spark, base)), want)


def test_versions(spark, base, archive):
    records = collections.defaultdict(list)
    for r in rows_of(jobs.typed_archive_bars(spark, base)):
        order = (r["ingest_ts"] is not None, r["ingest_ts"] or r["sent_ts"], r["sent_ts"], r["partition"], r["offset"])
        records[r["symbol"], r["bar_ts"]].append((r["sent_ts"], order, tuple(r[v] for v in VALUES)))
    want = []
    for (symbol, bar_ts), versions in records.items():
        spans = []
        for at in sorted({v[0] for v in versions}):
            values = max((v for v in versions if v[0] <= at), key=lambda v: v[1])[2]
            if not spans or spans[-1]["values"] != values:
                if spans:
                    spans[-1]["known_to"] = at
                spans.append({"known_from": at, "known_to": None, "values": values})
        want += [{"symbol": symbol, "bar_ts": bar_ts, "known_from": s["known_from"], "known_to": s["known_to"], **dict(zip(VALUES, s["values"]))}
                 for s in spans]
    got = rows_of(jobs.point_in_time_bars(spark, base))
    assert_same_rows(got, want)
    assert_same_rows([r for r in got if r["known_to"] is None], archive, ["symbol", "bar_ts", *VALUES])


def test_changes_sectors_and_refetch(spark, base, archive):
    bars, days = collections.defaultdict(set), collections.defaultdict(list)
    for r in archive:
        bars[r["symbol"]].add(r["bar_ts"])
        if r["close"] is not None:
            days[r["symbol"], r["bar_ts"].date()].append((r["bar_ts"], r["close"]))
    pages = sorted(pq.read_table(f"{base}/listing_pages.parquet").to_pylist(), key=lambda r: r["page_id"])
    changes, sector = set(), {}
    for r in pages + pq.read_table(f"{base}/listing_snapshots.parquet").to_pylist():
        for _, cells in table_records(r["html"], 1):
            try:
                day = dt.datetime.strptime(cells.get("Date") or "", "%Y-%m-%d").date()
            except ValueError:
                continue
            changes |= {(cells[k].replace(".", "-"), day, name) for k, name in (("Symbol", "added"), ("Removed", "removed")) if cells.get(k)}
    want = []
    for symbol, day, change in changes:
        own = sorted(bars[symbol])
        before = bisect.bisect_left([t.date() for t in own], day)
        want.append({"symbol": symbol, "change_date": day, "change": change, "first_bar_ts": own[0] if own else None,
                     "last_bar_ts": own[-1] if own else None, "bars_before": before, "bars_after": len(own) - before})
    assert changes
    assert_same_rows(rows_of(jobs.bars_by_listing_change(spark, base)), want)

    listed = []
    for r in pages:
        for _, cells in table_records(r["html"]):
            if cells.get("Symbol"):
                symbol = cells["Symbol"].replace(".", "-")
                sector.setdefault(symbol, cells.get("Sector"))
                listed += [symbol] * (symbol not in listed)
    sums = collections.defaultdict(list)
    for (symbol, day), change in plain_returns((s, d, max(c)[1]) for (s, d), c in days.items()).items():
        if sector.get(symbol):
            sums[sector[symbol], day].append(change)
    assert_same_rows(rows_of(jobs.sector_daily_returns(spark, base)),
                     [{"sector": s, "day": d, "symbols": len(c), "mean_return": statistics.fmean(c)} for (s, d), c in sums.items()])
    market = {t.date() for own in bars.values() for t in own}
    plan = []
    for day in market:
        missing = [s for s in listed if day not in {t.date() for t in bars[s]} and (not bars[s] or day > min(bars[s]).date())]
        plan += [{"day": day, "request_no": i // 50, "tickers": " ".join(missing[i:i + 50]), "n_symbols": len(missing[i:i + 50])}
                 for i in range(0, len(missing), 50)]
    assert_same_rows(rows_of(jobs.refetch_plan(spark, base)), plan)
