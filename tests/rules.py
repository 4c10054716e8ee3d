"""Plain-Python statements of the decoding rules, used as brute-force checks.

They run on a handful of rows collected from small test inputs and say
record by record what the Spark jobs must produce.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WIRE = ["Open", "High", "Low", "Close", "Volume", "symbol", "timestamp", "datetime"]
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def load(value: bytes | None):
    """(ok, parsed) with Python's json rules (NaN and Infinity accepted)."""
    if value is None:
        return False, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and DECIMAL.match(v):
        f = float(v)
    else:
        return None
    return f if math.isfinite(f) else None


def whole(v):
    f = number(v)
    return None if f is None else int(f)


def iso(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def epoch(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        if not DECIMAL.match(v):
            return None
    elif not isinstance(v, (int, float)):
        return None
    from decimal import Decimal, ROUND_HALF_UP

    d = Decimal(str(v).strip())
    if not d.is_finite():
        return None
    micros = int((d * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def strip(s: str) -> str:
    return s.strip()


def reason(value: bytes | None):
    if value is None:
        return "null_value"
    ok, obj = load(value)
    if not ok:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    sym = obj.get("symbol")
    if not isinstance(sym, str) or strip(sym) == "":
        return "no_symbol"
    if iso(obj.get("datetime")) is None:
        return "bad_bar_time"
    if all(number(obj.get(f)) is None for f in ["Open", "High", "Low", "Close"]) and whole(obj.get("Volume")) is None:
        return "no_values"
    return None


def typed(value: bytes):
    obj = json.loads(value.decode("utf-8"))
    return {
        "symbol": strip(obj["symbol"]).replace(".", "-"),
        "bar_ts": iso(obj.get("datetime")),
        "ingest_ts": epoch(obj.get("timestamp")),
        "open": number(obj.get("Open")),
        "high": number(obj.get("High")),
        "low": number(obj.get("Low")),
        "close": number(obj.get("Close")),
        "volume": whole(obj.get("Volume")),
    }


# --- whole-query statements over collected rows ------------------------------------

def typed_rows(topic_rows):
    out = []
    for r in topic_rows:
        if reason(r["value"]) is None:
            t = typed(r["value"])
            t.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], sent_ts=naive(r["timestamp"]))
            out.append(t)
    return out


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


VALS = ["open", "high", "low", "close", "volume"]


def dedupe(trows):
    groups = {}
    for r in trows:
        groups.setdefault((r["symbol"], r["bar_ts"]), []).append(r)
    out = []
    for (sym, bts), rs in groups.items():
        def key(r):
            return (r["ingest_ts"] is not None, r["ingest_ts"] or dt.datetime.min, r["sent_ts"], r["partition"], r["offset"])
        w = max(rs, key=key)
        row = {"symbol": sym, "bar_ts": bts, "ingest_ts": w["ingest_ts"], "versions": len(rs)}
        row.update({v: w[v] for v in VALS})
        out.append(row)
    return out


def latest_bar(deduped):
    best = {}
    for r in deduped:
        if r["symbol"] not in best or r["bar_ts"] > best[r["symbol"]]["bar_ts"]:
            best[r["symbol"]] = r
    return [{"symbol": s, "bar_ts": r["bar_ts"], "close": r["close"], "volume": r["volume"], "ingest_ts": r["ingest_ts"]}
            for s, r in best.items()]


def coverage(trows):
    out = {}
    for r in trows:
        o = out.setdefault(r["symbol"], {"symbol": r["symbol"], "bts": set(), "records": 0, "ing": []})
        o["bts"].add(r["bar_ts"])
        o["records"] += 1
        if r["ingest_ts"] is not None:
            o["ing"].append(r["ingest_ts"])
    return [{"symbol": s, "first_bar_ts": min(o["bts"]), "last_bar_ts": max(o["bts"]), "bars": len(o["bts"]),
             "records": o["records"], "first_ingest_ts": min(o["ing"]) if o["ing"] else None,
             "last_ingest_ts": max(o["ing"]) if o["ing"] else None} for s, o in out.items()]


def conflicts(trows):
    groups = {}
    for r in trows:
        groups.setdefault((r["symbol"], r["bar_ts"]), []).append(tuple(r[v] for v in VALS))
    return [{"symbol": k[0], "bar_ts": k[1], "versions": len(set(v)), "records": len(v)}
            for k, v in groups.items() if len(set(v)) >= 2]


def lag_seconds(r):
    d = r["ingest_ts"] - r["bar_ts"]
    return d.days * 86400 + d.seconds + d.microseconds / 1e6


def ingest_lag(trows, late_after=86400.0):
    days = {}
    for r in trows:
        if r["ingest_ts"] is None:
            continue
        days.setdefault(r["ingest_ts"].date(), []).append(lag_seconds(r))
    return [{"ingest_date": d, "records": len(l), "late_records": sum(1 for x in l if x > late_after),
             "max_lag_seconds": max(l), "mean_lag_seconds": sum(l) / len(l)} for d, l in days.items()]


def bars_per_hour(trows):
    hours = {}
    for r in trows:
        h = r["bar_ts"].replace(minute=0, second=0, microsecond=0)
        o = hours.setdefault(h, [0, set(), set()])
        o[0] += 1
        o[1].add((r["symbol"], r["bar_ts"]))
        o[2].add(r["symbol"])
    return [{"bar_hour": h, "records": o[0], "bars": len(o[1]), "symbols": len(o[2])} for h, o in hours.items()]


def invalid(trows):
    out = []
    for r in trows:
        o, h, l, c, v = (r[x] for x in VALS)

        def lt(a, b):
            return a is not None and b is not None and a < b
        if any(lt(x, 0) for x in (o, h, l, c, v)):
            rule = "negative"
        elif lt(h, l):
            rule = "low_above_high"
        elif lt(o, l) or lt(h, o):
            rule = "open_outside"
        elif lt(c, l) or lt(h, c):
            rule = "close_outside"
        else:
            continue
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "symbol": r["symbol"],
                    "bar_ts": r["bar_ts"], "rule": rule})
    return out


def partition_offsets(topic_rows):
    parts = {}
    for r in topic_rows:
        parts.setdefault((r["topic"], r["partition"]), []).append(r)
    out = []
    for (t, p), rs in parts.items():
        offs = [r["offset"] for r in rs]
        ts = [naive(r["timestamp"]) for r in rs]
        out.append({"topic": t, "partition": p, "records": len(rs), "first_offset": min(offs), "last_offset": max(offs),
                    "gaps": max(offs) - min(offs) + 1 - len(rs), "first_ts": min(ts), "last_ts": max(ts)})
    return out


def hourly_key(topic_rows, prefix="json", ext="json"):
    out = []
    for r in topic_rows:
        t = naive(r["timestamp"])
        key = f"{prefix}/{t:%Y/%m/%d/%H}/data_{t:%Y-%m-%dT%H-%M-%S}.{ext}"
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "key": key})
    return out


def retry_copies(topic_rows):
    groups = {}
    for r in topic_rows:
        ok, obj = load(r["value"])
        if ok and isinstance(obj, dict):
            groups.setdefault(r["value"], []).append(r)
    out = []
    for rs in groups.values():
        orig = min(rs, key=lambda r: (naive(r["timestamp"]), r["partition"], r["offset"]))
        for r in rs:
            if r is not orig:
                out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                            "orig_partition": orig["partition"], "orig_offset": orig["offset"]})
    return out


def symbol_variants(topic_rows):
    canon = {}
    for r in topic_rows:
        ok, obj = load(r["value"])
        if ok and isinstance(obj, dict) and isinstance(obj.get("symbol"), str):
            raw = obj["symbol"]
            c = raw.strip().upper().replace(".", "-")
            o = canon.setdefault(c, [set(), 0])
            o[0].add(raw)
            o[1] += 1
    return [{"canonical": c, "spellings": sorted(o[0]), "records": o[1]} for c, o in canon.items() if len(o[0]) >= 2]


class _Nan(float):
    pass


def _load_marking_nan(text):
    return json.loads(text, parse_constant=lambda s: _Nan("nan") if s == "NaN" else float(s))


def field_census(topic_rows):
    out = {}
    for r in topic_rows:
        ok, _ = load(r["value"])
        if not ok:
            continue
        obj = _load_marking_nan(r["value"].decode("utf-8"))
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            o = out.setdefault(k, {"field": k, "records": 0, "null_values": 0, "nan_values": 0, "string_values": 0})
            o["records"] += 1
            o["null_values"] += v is None
            o["nan_values"] += isinstance(v, _Nan)
            o["string_values"] += isinstance(v, str)
    return list(out.values())


def any_json(topic_rows):
    out = []
    for r in topic_rows:
        if r["value"] is None:
            continue
        ok, obj = load(r["value"])
        if ok:
            if isinstance(obj, dict):
                top = "object"
            elif isinstance(obj, list):
                top = "array"
            elif isinstance(obj, str):
                top = "string"
            elif isinstance(obj, bool):
                top = "boolean"
            elif obj is None:
                top = "null"
            else:
                top = "number"
        else:
            top = None
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "is_json": ok,
                    "top_type": top, "field_names": sorted(set(obj)) if top == "object" else None,
                    "n_elements": len(obj) if top == "array" else None})
    return out


def decode_text(topic_rows):
    """Eight text fields per record; numbers as floats for comparison by value."""
    out = []
    for r in topic_rows:
        ok, obj = load(r["value"])
        row = {f: None for f in WIRE}
        if ok and isinstance(obj, dict):
            for f in WIRE:
                v = obj.get(f)
                if v is None or (isinstance(v, float) and math.isnan(v)):
                    row[f] = None
                elif isinstance(v, bool):
                    row[f] = "true" if v else "false"
                elif isinstance(v, str):
                    row[f] = v
                elif isinstance(v, (int, float)):
                    row[f] = float(v)
                else:
                    row[f] = json.dumps(v, separators=(",", ":"))
        out.append(row)
    return out


# --- listing pages, watchlists, ledger (regular-expression reading of the pages) ----------

import html as _html

_TABLE = re.compile(r"<table\b.*?</table>", re.S | re.I)
_ROW = re.compile(r"<tr\b[^>]*>(.*?)(?=<tr\b|</table>|$)", re.S | re.I)
_CELL = re.compile(r"<t[dh]\b[^>]*>(.*?)(?=<t[dh]\b|</tr>|$)", re.S | re.I)


def _cell_text(fragment):
    fragment = re.sub(r"<br\s*/?>", " ", fragment, flags=re.I)
    text = _html.unescape(re.sub(r"<[^>]+>", "", fragment))
    return re.sub(r"\s+", " ", text).strip()


def page_rows(page_html):
    m = _TABLE.search(page_html or "")
    if not m:
        return []
    rows = [[_cell_text(c) for c in _CELL.findall(r)] for r in _ROW.findall(m.group(0))]
    if not rows:
        return []
    header = rows[0]
    out = []
    for pos, cells in enumerate(rows[1:]):
        mapping = {}
        for h, c in zip(header, cells):
            mapping.setdefault(h, c)
        out.append((pos, mapping))
    return out


def constituents(pages):
    return [{"page_id": p["page_id"], "pos": pos, "cells": cells}
            for p in pages for pos, cells in page_rows(p["html"])]


def symbol_cells(pages):
    out = []
    for p in sorted(pages, key=lambda p: p["page_id"]):
        for pos, cells in page_rows(p["html"]):
            if "Symbol" in cells:
                out.append(cells["Symbol"])
    return out


def listed(pages):
    seen = []
    for s in symbol_cells(pages):
        s = s.replace(".", "-")
        if s and s not in seen:
            seen.append(s)
    return seen


def ledger(lines):
    return {l["line"].strip() for l in lines if l["line"].strip()}


def distinct_watch(watch):
    out = []
    for name in {w["list_name"] for w in watch}:
        firsts = {}
        for w in sorted((w for w in watch if w["list_name"] == name), key=lambda w: w["pos"]):
            s = w["symbol"]
            if s is None:
                continue
            s = s.replace(".", "-")
            if s == "":
                continue
            firsts.setdefault(s, w["pos"])
        for rank, (s, p) in enumerate(sorted(firsts.items(), key=lambda kv: kv[1])):
            out.append({"list_name": name, "symbol": s, "first_pos": p, "rank": rank})
    return out


def chunks(ranked, size=50):
    return [{"list_name": r["list_name"], "symbol": r["symbol"], "chunk_no": r["rank"] // size, "slot": r["rank"] % size}
            for r in ranked]


def chunk_requests(chunk_rows):
    groups = {}
    for r in chunk_rows:
        groups.setdefault((r["list_name"], r["chunk_no"]), []).append(r)
    return [{"list_name": k[0], "chunk_no": k[1], "tickers": " ".join(r["symbol"] for r in sorted(v, key=lambda r: r["slot"])),
             "n_symbols": len(v)} for k, v in groups.items()]


def universe_chunks(pages, size=50):
    syms = listed(pages)
    out = []
    for i, s in enumerate(syms):
        c = i // size
        out.append({"symbol": s, "chunk_no": c, "slot": i % size, "tickers": " ".join(syms[c * size:(c + 1) * size])})
    return out


def watchlist_unknown(watch, pages):
    known = {s.strip().upper().replace(".", "-") for s in symbol_cells(pages)}
    out = []
    for w in watch:
        s = w["symbol"]
        if s is None or s.strip() == "":
            out.append({"entry_id": w["entry_id"], "list_name": w["list_name"], "symbol": s, "reason": "empty"})
        elif s.strip().upper().replace(".", "-") not in known:
            out.append({"entry_id": w["entry_id"], "list_name": w["list_name"], "symbol": s, "reason": "unknown"})
    return out


# --- provider answers ----------------------------------------------------------------

def _nan_none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def provider_long(frames, requests):
    first = {r["fetch_id"]: (r["tickers"].split() or [None])[0] for r in requests}
    out = []
    for f in frames:
        for q in f["quotes"] or []:
            vol = _nan_none(q["Volume"])
            out.append({"fetch_id": f["fetch_id"], "symbol": q["symbol"] if q["symbol"] is not None else first.get(f["fetch_id"]),
                        "bar_ts": naive(f["bar_ts"]), "open": _nan_none(q["Open"]), "high": _nan_none(q["High"]),
                        "low": _nan_none(q["Low"]), "close": _nan_none(q["Close"]),
                        "volume": None if vol is None else int(vol)})
    return out


def non_empty(bars):
    return [b for b in bars if any(b[v] is not None for v in VALS)]


def latest_fetch(bars, requests):
    req_at = {r["fetch_id"]: naive(r["requested_at"]) for r in requests}
    best = {}
    for b in bars:
        k = (req_at[b["fetch_id"]], b["fetch_id"])
        if b["symbol"] not in best or k > best[b["symbol"]]:
            best[b["symbol"]] = k
    return [b for b in bars if (req_at[b["fetch_id"]], b["fetch_id"]) == best[b["symbol"]]]


def missing(requests, bars):
    got = {(b["fetch_id"], b["symbol"]) for b in bars}
    out = set()
    for r in requests:
        for s in r["tickers"].split(" "):
            if s and (r["fetch_id"], s) not in got:
                out.add((r["fetch_id"], s))
    return [{"fetch_id": f, "symbol": s} for f, s in out]


def fetch_counts(requests, bars):
    out = []
    for r in requests:
        mine = [b for b in bars if b["fetch_id"] == r["fetch_id"]]
        out.append({"fetch_id": r["fetch_id"], "requested": len({s for s in r["tickers"].split(" ") if s}),
                    "returned": len({b["symbol"] for b in mine}), "bars": len(mine), "non_empty_bars": len(non_empty(mine))})
    return out


def provider_conflicts(bars):
    groups = {}
    for b in non_empty(bars):
        g = groups.setdefault((b["symbol"], b["bar_ts"]), [set(), set()])
        g[0].add(tuple(b[v] for v in VALS))
        g[1].add(b["fetch_id"])
    return [{"symbol": k[0], "bar_ts": k[1], "versions": len(g[0]), "fetches": len(g[1])} for k, g in groups.items()
            if len(g[0]) >= 2]


def _near(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or abs(a - b) <= 1e-6 * max(abs(a), abs(b))


def publish_audit(bars, trows):
    topic = {}
    for t in trows:
        topic.setdefault((t["symbol"], t["bar_ts"]), []).append(t)
    out = {}
    for b in non_empty(bars):
        key = (b["fetch_id"], b["symbol"], b["bar_ts"])
        cands = topic.get((b["symbol"], b["bar_ts"]), [])
        if any(all(_near(b[v], t[v]) for v in VALS) for t in cands):
            st = "found"
        elif cands:
            st = "stale"
        else:
            st = "absent"
        if out.get(key) != "found":
            out[key] = st
    return [{"fetch_id": k[0], "symbol": k[1], "bar_ts": k[2], "status": s} for k, s in out.items()]


# --- history responses -----------------------------------------------------------------

def chart_status(r):
    if r["http_status"] != 200 or r["body"] is None:
        return "error", None
    try:
        doc = json.loads(r["body"])
    except ValueError:
        return "error", None
    try:
        res = doc["chart"]["result"]
        if not isinstance(res, list) or not res:
            return "error", None
        first = res[0]
        ts = first["timestamp"]
        q = first["indicators"]["quote"][0]
        arrays = [ts] + [q[f] for f in ["open", "high", "low", "close", "volume"]]
    except (KeyError, IndexError, TypeError):
        return "error", None
    if any(not isinstance(a, list) for a in arrays) or len({len(a) for a in arrays}) != 1:
        return "error", None
    if len(ts) == 0:
        return "empty", None
    return "ok", arrays


def chart_bars(responses):
    out = []
    for r in responses:
        st, arrays = chart_status(r)
        if st != "ok":
            continue
        ts, o, h, l, c, v = arrays
        for i in range(len(ts)):
            out.append({"response_id": r["response_id"], "pos": i, "symbol": r["symbol"],
                        "bar_ts": dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts[i]), "open": o[i], "high": h[i],
                        "low": l[i], "close": c[i], "volume": None if v[i] is None else int(v[i])})
    return out


def saved(pages, lines, responses):
    done = ledger(lines)
    todo = [s for s in listed(pages) if s not in done]
    chosen = {}
    for r in sorted(responses, key=lambda r: (naive(r["requested_at"]), r["response_id"])):
        if r["symbol"] in todo and r["symbol"] not in chosen and chart_status(r)[0] == "ok":
            chosen[r["symbol"]] = r
    return chosen


def backfill(pages, lines, responses):
    chosen = saved(pages, lines, responses)
    bars = chart_bars(list(chosen.values()))
    return [{k: b[k] for k in ["symbol", "bar_ts", *VALS]} for b in bars]


def until_complete(pages, lines, responses):
    done = ledger(lines)
    state = {s: ("ledger", None) if s in done else ("pending", None) for s in listed(pages)}
    for r in sorted(responses, key=lambda r: (r["run_id"], naive(r["requested_at"]), r["response_id"])):
        s = r["symbol"]
        if s in state and state[s][0] == "pending" and chart_status(r)[0] == "ok":
            state[s] = ("saved", r["run_id"])
    return [{"symbol": s, "state": v[0], "run_id": v[1]} for s, v in state.items()]


def progress(pages, lines, responses, run_id):
    done = ledger(lines)
    syms = listed(pages)
    ok_runs = {}
    for r in responses:
        if chart_status(r)[0] == "ok":
            ok_runs.setdefault(r["symbol"], set()).add(r["run_id"])
    out = []
    for i, s in enumerate(syms, start=1):
        runs = ok_runs.get(s, set())
        if s in done or any(x < run_id for x in runs):
            o = "skipped"
        elif run_id in runs:
            o = "saved"
        else:
            o = "no_data"
        out.append({"i": i, "n": len(syms), "symbol": s, "outcome": o})
    return out
