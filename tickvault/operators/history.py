"""History backfill: classify recorded chart responses, decode them, pick what to save.

A chart response body is one JSON document holding parallel arrays
(timestamps and one array per quote field).  It is parsed once with a fixed
schema inside the JVM; arrays are zipped by position with ``arrays_zip`` after
a length check, because ``arrays_zip`` would silently pad unequal arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import wire
from tickvault.operators import universe
from tickvault.sinks import files

# Quote arrays read from indicators.quote[0], lower-case as the endpoint sends them.
QUOTE_FIELDS = ["open", "high", "low", "close", "volume"]
VALUES = ["open", "high", "low", "close", "volume"]

CHART_SCHEMA = (
    "struct<chart: struct<result: array<struct<timestamp: array<double>, "
    "indicators: struct<quote: array<struct<"
    + ", ".join(f"{f}: array<double>" for f in QUOTE_FIELDS)
    + ">>>>>>>"
)


def parse_chart(responses: DataFrame) -> DataFrame:
    """Add ``ts`` and one array per quote field from ``chart.result[0]`` (null when absent)."""
    responses, doc = wire.with_parsed(responses, "_doc", F.col("body"), CHART_SCHEMA), F.col("_doc")
    first = F.get(doc["chart"]["result"], 0)
    quote = F.get(first["indicators"]["quote"], 0)
    return responses.select(
        "response_id", "symbol", "requested_at", "run_id", "http_status",
        F.size(doc["chart"]["result"]).alias("n_results"),
        first["timestamp"].alias("ts"),
        *[quote[f].alias(f"q_{f}") for f in QUOTE_FIELDS],
    )


def _status() -> Column:
    arrays = [F.col("ts")] + [F.col(f"q_{f}") for f in QUOTE_FIELDS]
    all_present = F.lit(True)
    for a in arrays:
        all_present = all_present & a.isNotNull()
    n = F.size(F.col("ts"))
    same_len = F.lit(True)
    for a in arrays[1:]:
        same_len = same_len & (F.size(a) == n)
    usable = (F.col("http_status") == 200) & (F.col("n_results") > 0) & all_present & same_len
    return F.when(usable & (n > 0), "ok").when(usable & (n == 0), "empty").otherwise("error")


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``status`` (ok, empty, error) and ``n_bars`` to parsed responses."""
    with_status = parsed.withColumn("status", _status())
    return with_status.withColumn(
        "n_bars", F.when(F.col("status") == "ok", F.size("ts")).otherwise(0).cast("bigint")
    )


def fetch_outcome(responses: DataFrame) -> DataFrame:
    """Every response classified; one bad response never affects another row."""
    return classify(parse_chart(responses)).select("response_id", "symbol", "status", "n_bars")


def zip_bars(classified: DataFrame) -> DataFrame:
    """One row per array position of ok responses: (response_id, pos, symbol, bar_ts, values)."""
    ok = classified.where(F.col("status") == "ok")
    zipped = F.arrays_zip(F.col("ts").alias("t"), *[F.col(f"q_{f}").alias(f) for f in QUOTE_FIELDS])
    exploded = ok.select("response_id", "symbol", F.posexplode(zipped).alias("pos", "z"))
    return exploded.select(
        "response_id", F.col("pos").cast("bigint").alias("pos"), "symbol",
        F.timestamp_seconds(F.col("z.t")).alias("bar_ts"),
        *[F.col(f"z.{f}").alias(f) for f in ["open", "high", "low", "close"]],
        F.col("z.volume").cast("bigint").alias("volume"),
    )


def chart_to_bars(responses: DataFrame) -> DataFrame:
    """Decode every ok response into time-stamped bar rows."""
    return zip_bars(classify(parse_chart(responses)))


def outcomes(responses: DataFrame) -> DataFrame:
    """Narrow outcome table: one row per response with its status; bodies are not kept."""
    return classify(parse_chart(responses)).select(
        "response_id", "run_id", "symbol", "requested_at", "status", "n_bars"
    )


def first_ok_per_symbol(outcome: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate symbol's first ok response in (requested_at, response_id) order."""
    ok = outcome.where(F.col("status") == "ok").join(candidates.select("symbol"), "symbol", "left_semi")
    first = ok.groupBy("symbol").agg(F.min(F.struct("requested_at", "response_id", "run_id")).alias("f"))
    return first.select(
        "symbol", F.col("f.requested_at").alias("requested_at"),
        F.col("f.response_id").alias("response_id"), F.col("f.run_id").alias("run_id"),
    )


def saved_responses(pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """(symbol, response_id, requested_at, run_id) the backfill saves: listed, unfinished, first ok."""
    pending = universe.pending_symbols(pages, ledger_lines)
    return first_ok_per_symbol(outcomes(responses), pending)


def backfill_history(pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Bars of every listed, unfinished symbol from its first ok response.

    Only the chosen responses are decoded to rows: their ids are a small
    semi-join filter applied to the responses before the arrays are zipped.
    """
    chosen = saved_responses(pages, ledger_lines, responses).select("response_id")
    picked = responses.join(chosen, "response_id", "left_semi")
    return chart_to_bars(picked).select("symbol", "bar_ts", *VALUES)


def history_coverage(history: DataFrame) -> DataFrame:
    """Per saved symbol: span, bar count, all-null bars and partly-null bars."""
    n_null = sum((F.col(v).isNull().cast("int") for v in VALUES), F.lit(0))
    return history.groupBy("symbol").agg(
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(n_null == len(VALUES), 1)).alias("null_bars"),
        F.count(F.when((n_null > 0) & (n_null < len(VALUES)), 1)).alias("partial_bars"),
    )


def ledger_append(pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """New ledger lines in save order (first ok response order), numbered from 1."""
    saved = saved_responses(pages, ledger_lines, responses).select("requested_at", "response_id", "symbol")
    numbered = files.with_row_index(saved, ["requested_at", "response_id"])
    return numbered.select((F.col("index") + 1).alias("seq"), F.col("symbol").alias("line"))


def backfill_progress(pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame, run_id: int) -> DataFrame:
    """One run's report over the listed symbols: i of n, and skipped, saved or no_data."""
    listed = universe.listed_symbols(pages)
    finished = universe.ledger_symbols(ledger_lines).withColumn("in_ledger", F.lit(True))
    out = outcomes(responses).where(F.col("status") == "ok")
    earlier = out.where(F.col("run_id") < run_id).select("symbol").distinct().withColumn("earlier_ok", F.lit(True))
    this_run = out.where(F.col("run_id") == run_id).select("symbol").distinct().withColumn("run_ok", F.lit(True))
    n = listed.agg(F.count(F.lit(1))).scalar()
    joined = listed.join(finished, "symbol", "left").join(earlier, "symbol", "left").join(this_run, "symbol", "left")
    outcome = (
        F.when(F.coalesce(F.col("in_ledger"), F.lit(False)) | F.coalesce(F.col("earlier_ok"), F.lit(False)), "skipped")
        .when(F.coalesce(F.col("run_ok"), F.lit(False)), "saved")
        .otherwise("no_data")
    )
    return joined.select(
        (F.col("pos") + 1).cast("bigint").alias("i"), n.cast("bigint").alias("n"), "symbol", outcome.alias("outcome")
    )


def _near(a: Column, b: Column, rel: float = 1e-6) -> Column:
    a = a.cast("double")
    b = b.cast("double")
    close = (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def reconcile(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Per symbol on both sides: equal, differ, history_only and archive_only bars over the common span.

    One full outer join on (symbol, bar_ts) reads each side once.  The common
    span per symbol (later first bar to earlier last bar) is a partial
    aggregate over that join's output, and only the per-symbol spans are
    joined back, so both consumers share the join's shuffles.
    """
    h = history.select("symbol", "bar_ts", F.lit(True).alias("h_present"), *[F.col(v).alias(f"h_{v}") for v in VALUES])
    a = archive.select("symbol", "bar_ts", F.lit(True).alias("a_present"), *[F.col(v).alias(f"a_{v}") for v in VALUES])
    both = h.join(a, ["symbol", "bar_ts"], "full_outer")
    has_h = F.coalesce(F.col("h_present"), F.lit(False))
    has_a = F.coalesce(F.col("a_present"), F.lit(False))
    spans = (
        both.groupBy("symbol")
        .agg(
            F.min(F.when(has_h, F.col("bar_ts"))).alias("h_lo"), F.max(F.when(has_h, F.col("bar_ts"))).alias("h_hi"),
            F.min(F.when(has_a, F.col("bar_ts"))).alias("a_lo"), F.max(F.when(has_a, F.col("bar_ts"))).alias("a_hi"),
        )
        .where(F.col("h_lo").isNotNull() & F.col("a_lo").isNotNull())
        .select("symbol", F.greatest("h_lo", "a_lo").alias("lo"), F.least("h_hi", "a_hi").alias("hi"))
    )
    same = F.lit(True)
    for v in VALUES:
        same = same & _near(F.col(f"h_{v}"), F.col(f"a_{v}"))
    kind = F.when(has_h & has_a, F.when(same, "equal").otherwise("differ")).when(has_h, "history_only").otherwise("archive_only")
    inside = both.join(spans, "symbol").where((F.col("bar_ts") >= F.col("lo")) & (F.col("bar_ts") <= F.col("hi")))
    counts = inside.select("symbol", kind.alias("kind")).groupBy("symbol").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("equal", "differ", "history_only", "archive_only")]
    )
    result = spans.select("symbol").join(counts, "symbol", "left")
    return result.select(
        "symbol", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("equal", "differ", "history_only", "archive_only")]
    )
