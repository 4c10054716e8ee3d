"""Analytics over typed bars: deduplication, coverage, lag, validity, sketches.

All aggregations here group by keys that include the bar time or a calendar
bucket, or they aggregate partially before the shuffle, so a symbol that
holds a large share of the records (one-minute bars of a hot symbol) never
lands in a single task with all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import timefmt

VALUES = ["open", "high", "low", "close", "volume"]


def dedupe_bars(typed: DataFrame) -> DataFrame:
    """One current version per (symbol, bar_ts): the most recently ingested record wins.

    Ordering: greatest ingest_ts (null is older than any value), then
    sent_ts, partition, offset.  ``max`` over a struct is a partial
    aggregate, so each task combines its own copies before the shuffle.
    """
    winner = F.max(
        F.struct(
            F.col("ingest_ts").isNotNull().alias("has_ingest"),
            "ingest_ts", "sent_ts", "partition", "offset", *VALUES,
        )
    )
    agg = typed.groupBy("symbol", "bar_ts").agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "symbol", "bar_ts", F.col("w.ingest_ts").alias("ingest_ts"),
        *[F.col(f"w.{v}").alias(v) for v in VALUES], "versions",
    )


def latest_bar_per_symbol(deduped: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest bar_ts, whatever its values."""
    last = F.max(F.struct("bar_ts", "close", "volume", "ingest_ts"))
    return deduped.groupBy("symbol").agg(last.alias("l")).select(
        "symbol", "l.bar_ts", "l.close", "l.volume", "l.ingest_ts"
    )


def symbol_coverage(typed: DataFrame) -> DataFrame:
    """Per symbol: bar and ingest spans, distinct bars and record count."""
    per_bar = typed.groupBy("symbol", "bar_ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingest_ts").alias("i_min"),
        F.max("ingest_ts").alias("i_max"),
    )
    return per_bar.groupBy("symbol").agg(
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("n").alias("records"),
        F.min("i_min").alias("first_ingest_ts"),
        F.max("i_max").alias("last_ingest_ts"),
    )


def conflicting_versions(typed: DataFrame) -> DataFrame:
    """(symbol, bar_ts) groups whose records carry two or more distinct value tuples.

    Grouping treats null as equal to null, which is the comparison wanted.
    """
    per_version = typed.groupBy("symbol", "bar_ts", *VALUES).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("symbol", "bar_ts")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("records"))
        .where(F.col("versions") >= 2)
    )


def _lag_seconds() -> Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("bar_ts")) / F.lit(1e6)


def ingest_lag(typed: DataFrame, late_after: float = 86400.0) -> DataFrame:
    """Per UTC ingest date: records, late records, largest and mean lag in seconds."""
    lagged = typed.where(F.col("ingest_ts").isNotNull()).select(
        F.to_date("ingest_ts").alias("ingest_date"), _lag_seconds().alias("lag")
    )
    return lagged.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > F.lit(float(late_after)), 1)).alias("late_records"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


def bars_per_hour(typed: DataFrame) -> DataFrame:
    """Per UTC bar hour: records, distinct (symbol, bar_ts) and distinct symbols.

    Counted in stages (per bar, then per symbol, then per hour) instead of
    several DISTINCT aggregates, which would replicate every input row.
    """
    per_bar = typed.groupBy(timefmt.hour_of(F.col("bar_ts")).alias("bar_hour"), "symbol", "bar_ts").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_symbol = per_bar.groupBy("bar_hour", "symbol").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("bars")
    )
    return per_symbol.groupBy("bar_hour").agg(
        F.sum("n").alias("records"), F.sum("bars").alias("bars"), F.count(F.lit(1)).alias("symbols")
    )


def _gt(a: Column, b: Column) -> Column:
    return F.coalesce(a > b, F.lit(False))


def invalid_bars(typed: DataFrame) -> DataFrame:
    """Records whose values contradict each other, with the first failed rule.

    Rules in order: negative, low_above_high, open_outside, close_outside.
    A comparison that involves a null is not tested.
    """
    o, h, l, c, v = (F.col(x) for x in VALUES)
    zero = F.lit(0)
    negative = _gt(zero, o) | _gt(zero, h) | _gt(zero, l) | _gt(zero, c) | _gt(zero, v)
    rule = (
        F.when(negative, "negative")
        .when(_gt(l, h), "low_above_high")
        .when(_gt(l, o) | _gt(o, h), "open_outside")
        .when(_gt(l, c) | _gt(c, h), "close_outside")
    )
    return (
        typed.select("topic", "partition", "offset", "symbol", "bar_ts", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def approx_distinct_symbols_hourly(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per exact UTC bar hour.

    rsd=0.01 puts a 5 % error bound at five standard errors; the sketch is a
    fixed-size partial aggregate, so memory does not grow with the data.
    """
    return typed.groupBy(timefmt.hour_of(F.col("bar_ts")).alias("bar_hour")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("est_symbols")
    )


def approx_lag_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC ingest date: exact record count and approximate p50 / p99 of the lag.

    ``percentile_approx`` returns values that occur in the data with rank
    error at most n / accuracy (0.01 % here), well inside a 1 % budget.
    """
    lagged = typed.where(F.col("ingest_ts").isNotNull()).select(
        F.to_date("ingest_ts").alias("ingest_date"), _lag_seconds().alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return lagged.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "ingest_date", "records",
        F.col("q")[0].alias("p50_lag_seconds"), F.col("q")[1].alias("p99_lag_seconds"),
    )


def approx_hot_symbols(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all records, with their counts.

    Counting per symbol is a partial aggregate whose output has one row per
    symbol, so it is cheaper than a frequency sketch and exact; the total is
    a one-row aggregate of that small table.
    """
    counts = typed.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= total * F.lit(share))


def symbol_lookup(archive_rows: DataFrame, symbol: str) -> DataFrame:
    """Archived rows whose stored symbol equals the requested one upper-cased."""
    return archive_rows.where(F.col("symbol") == F.upper(F.lit(symbol))).select(
        "symbol", "bar_ts", "ingest_ts", *VALUES
    )
