"""Per-record decoding of the bar topic.

Every topic-based job starts here.  A record is identified by
``(topic, partition, offset)``; decoding is a narrow, map-only projection, so
it never shuffles and keeps the Parquet scan pruned to the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import numbers, symbols, timefmt, wire

RECORD_KEY = ["topic", "partition", "offset"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def with_bar(topic: DataFrame) -> DataFrame:
    """Add ``raw`` (value as text), ``bar`` (parsed text fields), ``t`` (typed fields) and ``reason``.

    Each stage is materialised once per row, so the typed values computed for
    the reason are the same ones the typed output returns.
    """
    text = wire.message_text(F.col("value"))
    staged = topic.select(
        *RECORD_KEY,
        F.col("timestamp").alias("sent_ts"),
        F.col("value").isNull().alias("value_is_null"),
        text.alias("raw"),
    )
    parsed = wire.with_wire_text(staged, "bar", F.col("raw"))
    with_sym = wire.with_computed(parsed, "sym", wire.string_field(F.col("bar"), F.col("raw"), "symbol"))
    bar = F.col("bar")
    typed = wire.with_computed(
        with_sym,
        "t",
        F.struct(
            symbols.clean_symbol(F.col("sym")).alias("symbol"),
            timefmt.parse_iso_instant(bar["datetime"]).alias("bar_ts"),
            numbers.epoch_text_to_timestamp(bar["timestamp"]).alias("ingest_ts"),
            *wire.typed_values(bar),
        ),
    )
    return typed.withColumn("reason", _reason())


def _reason() -> Column:
    """First reason a record cannot become a bar, or null for a usable bar.

    Order: null_value, not_json, not_object, no_symbol, bad_bar_time, no_values.
    """
    bar, t = F.col("bar"), F.col("t")
    no_values = F.lit(True)
    for v in VALUE_COLUMNS:
        no_values = no_values & t[v].isNull()
    return (
        F.when(F.col("value_is_null"), F.lit("null_value"))
        .when(bar.isNull() & ~wire.is_json_value(F.col("raw")), F.lit("not_json"))
        .when(bar.isNull(), F.lit("not_object"))
        .when(t["symbol"].isNull() | (t["symbol"] == ""), F.lit("no_symbol"))
        .when(t["bar_ts"].isNull(), F.lit("bad_bar_time"))
        .when(no_values, F.lit("no_values"))
    )


TYPED_FIELDS = ["symbol", "bar_ts", "ingest_ts", *VALUE_COLUMNS]


def typed_bars(topic: DataFrame) -> DataFrame:
    """One typed bar per usable record; repeated and late bars all stay.

    symbol is stripped with dots as dashes (case kept), bar_ts is the ISO
    bar start as an instant, ingest_ts the epoch-second ingest time, prices
    finite doubles and volume a whole number; unreadable values are null.
    """
    decoded = with_bar(topic).where(F.col("reason").isNull())
    return decoded.select(*RECORD_KEY, "sent_ts", *[F.col(f"t.{c}").alias(c) for c in TYPED_FIELDS])


def quarantine(topic: DataFrame, with_raw: bool = False) -> DataFrame:
    """Records that cannot become a bar, each with the first reason that applies."""
    decoded = with_bar(topic).where(F.col("reason").isNotNull())
    cols = [*RECORD_KEY, "reason"] + (["raw"] if with_raw else [])
    return decoded.select(*cols)



def decode_messages(topic: DataFrame) -> DataFrame:
    """The eight wire fields as text, exactly one row per record.

    Strings give their content, numbers text denoting the same number,
    objects and arrays compact JSON, null / absent / bare NaN give null.
    Records that are null, not JSON or not an object give eight nulls.
    """
    text = topic.select(wire.message_text(F.col("value")).alias("raw"))
    parsed = wire.with_wire_text(text, "m", F.col("raw"))
    return parsed.select(*wire.decode_wire_text(F.col("m")))


def type_wire_text(decoded: DataFrame) -> DataFrame:
    """Typed archive row from the eight text fields (symbol kept as sent)."""
    return decoded.select(
        numbers.to_finite_double(F.col("Open")).alias("open"),
        numbers.to_finite_double(F.col("High")).alias("high"),
        numbers.to_finite_double(F.col("Low")).alias("low"),
        numbers.to_finite_double(F.col("Close")).alias("close"),
        numbers.to_whole(F.col("Volume")).alias("volume"),
        F.col("symbol"),
        numbers.epoch_text_to_timestamp(F.col("timestamp")).alias("ingest_ts"),
        timefmt.parse_iso_instant(F.col("datetime")).alias("bar_ts"),
    )


def replay_offset_range(topic: DataFrame, ranges: dict[tuple[str, int], tuple[int, int]]) -> DataFrame:
    """Typed bars of chosen offset ranges only: ``{(topic, partition): (start, end_exclusive)}``.

    The range predicate is applied before decoding so it reaches the scan
    (row-group statistics on partition and offset skip the rest).
    """
    if not ranges:
        return typed_bars(topic.limit(0))
    cond = None
    for (tp, part), (start, end) in ranges.items():
        c = (F.col("topic") == tp) & (F.col("partition") == part) & (F.col("offset") >= start) & (F.col("offset") < end)
        cond = c if cond is None else (cond | c)
    return typed_bars(topic.where(cond))


def may_carry_symbol(topic: DataFrame, symbol: str) -> DataFrame:
    """Cheap, exact pre-filter: drop records whose bytes cannot hold ``"symbol": "<symbol>"``.

    A JSON string equal to ``symbol`` appears literally in the message unless
    the message uses ``\\u`` escapes, so records with neither are skipped
    before any parsing.  Symbols with characters JSON may escape otherwise
    (quote, backslash, slash, control characters) disable the filter.
    """
    if any(c in symbol for c in '"\\/') or any(ord(c) < 0x20 for c in symbol):
        return topic
    text = F.col("value").cast("string")
    return topic.where(text.contains(f'"{symbol}"') | text.contains("\\u"))
