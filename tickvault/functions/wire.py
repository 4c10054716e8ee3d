"""Bar messages on the wire: JSON text to fields, and fields to JSON text.

A message is normally one JSON object with the fields
``Open, High, Low, Close, Volume, symbol, timestamp, datetime``.  Real topics
also carry truncated text, arrays, heartbeats, bare ``NaN`` and numbers as
strings, so decoding is explicit about each case.

Parsing happens once per message inside the JVM with ``from_json``.  The text
is wrapped as ``[<text>,<end>]`` and parsed as a two-element array whose second
element must be the end marker.  The marker holds a hash of the message, so a
message that closes the array early cannot supply it: trailing garbage, empty
text and truncated objects are rejected, while a message that is a JSON
``null`` yields a null first element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import numbers, timefmt

# Field names of a bar message, in wire order (case-sensitive).
WIRE_FIELDS = ["Open", "High", "Low", "Close", "Volume", "symbol", "timestamp", "datetime"]
PRICE_FIELDS = ["Open", "High", "Low", "Close"]
VALUE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]

# Jackson options: double quotes only; NaN/Infinity tokens stay accepted.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_TEXT_STRUCT = "struct<" + ", ".join(f"`{f}`: string" for f in WIRE_FIELDS) + ">"


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    Catalyst inlines a projected expression into every later reference (and
    into filters pushed below the projection).  For a JSON parse that would
    mean one parse per field read, so the value is produced by a generator
    over a one-element array, which the optimizer never inlines.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_parsed(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add column ``name``: ``text`` parsed as one JSON value of ``schema``, or null.

    The wrapped array is materialised once (see :func:`with_computed`), then
    its size check and first element are read from that column.
    """
    tmp = f"_{name}_wrapped"
    staged = with_computed(df, tmp, _wrapped_array(text, schema))
    return staged.withColumn(name, F.when(_single(F.col(tmp), text, schema), F.get(F.col(tmp), 0))).drop(tmp)


def with_wire_text(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the eight wire fields as text (struct column ``name``), parsing each message once."""
    return with_parsed(df, name, text, _TEXT_STRUCT)


def message_text(value: Column) -> Column:
    """Kafka ``value`` bytes as UTF-8 text."""
    return value.cast("string")


# Field that carries the end marker where the schema is an object.
_END = "_end"


def _end_value(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrapped_array(text: Column, schema: str) -> Column:
    quoted = F.concat(F.lit('"'), _end_value(text), F.lit('"'))
    if schema.startswith("struct<"):
        schema = f"struct<`{_END}`: string, " + schema.removeprefix("struct<")
    if schema.startswith(("struct<", "map<")):
        quoted = F.concat(F.lit('{"%s":' % _END), quoted, F.lit("}"))
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), quoted, F.lit("]")), f"array<{schema}>", JSON_OPTIONS)


# Jackson accepts these spellings of infinite numbers; standard JSON does not
# (only NaN, Infinity and -Infinity are allowed as non-finite numbers).
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NONSTANDARD_NUMBER = r"[+-]INF|\+Infinity"


def _nonstandard_number(text: Column) -> Column:
    """True when the text uses +INF, -INF or +Infinity outside string literals.

    A substring test gates the check, so ordinary messages never run the
    regular expressions.
    """
    suspicious = text.contains("INF") | text.contains("+Infinity")
    outside_strings = F.regexp_replace(text, _STRING_LITERAL, '""')
    return F.when(suspicious, outside_strings.rlike(_NONSTANDARD_NUMBER)).otherwise(F.lit(False))


def _single(arr: Column, text: Column, schema: str) -> Column:
    end = F.get(arr, 1)
    if schema.startswith(("struct<", "map<")):
        end = end[_END].try_cast("string") if schema != "map<string,variant>" else F.try_variant_get(end[_END], "$", "string")
    elif schema == "variant":
        end = F.try_variant_get(end, "$", "string")
    ended = F.coalesce(end == _end_value(text), F.lit(False))
    return (F.size(arr) == 2) & ended & F.is_valid_utf8(text) & ~_nonstandard_number(text)


def _wrapped(text: Column, schema: str) -> Column:
    arr = _wrapped_array(text, schema)
    return F.when(_single(arr, text, schema), F.get(arr, 0))


def parse_object_map(text: Column) -> Column:
    """Top-level fields of a JSON-object message as ``map<string, variant>``, else null."""
    return _wrapped(text, "map<string,variant>")


def parse_object_text_map(text: Column) -> Column:
    """Top-level fields as ``map<string, string>`` (repeated names kept), else null."""
    return _wrapped(text, "map<string,string>")


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value (bare NaN and Infinity count as numbers).

    The variant parse rejects objects with repeated names, which are still
    valid JSON, so only rows it rejects are parsed again as plain text.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(_single(_wrapped_array(text, "variant"), text, "variant"), F.lit(True))
        .otherwise(F.coalesce(_single(_wrapped_array(text, "string"), text, "string"), F.lit(False)))
    )


def json_top_type(text: Column) -> Column:
    """object, array, string, number, boolean or null from the first character of valid JSON."""
    first = F.substring(F.ltrim(F.regexp_replace(text, r"^[ \t\r\n]+", "")), 1, 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def text_field(raw: Column) -> Column:
    """A wire field as the archive consumer reads it: bare NaN becomes null."""
    return F.when(raw != F.lit('"NaN"'), F.regexp_replace(raw, r'^"(-?Infinity)"$', "$1"))


def decode_wire_text(parsed: Column) -> list[Column]:
    """The eight wire fields as text from a parsed object (null parse gives eight nulls)."""
    return [text_field(parsed[f]).alias(f) for f in WIRE_FIELDS]


def variant_string(v: Column) -> Column:
    """The content of a JSON string held in a variant; other JSON types give null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


# Field text that may come from a non-string JSON value (number, literal, object,
# array, or the quoted marker of a bare NaN/Infinity).
NOT_SURELY_STRING = r'^(-?[0-9].*|true|false|null|[\[{"].*|NaN|-?Infinity)$'


def string_field(parsed: Column, text: Column, name: str) -> Column:
    """Content of field ``name`` when its JSON value is a string, else null.

    The text parse cannot tell ``"123"`` from ``123``; only values whose text
    could be a non-string are checked against a variant parse of the
    message, so ordinary rows pay for one parse.
    """
    raw = parsed[name]
    ambiguous = raw.rlike(NOT_SURELY_STRING)
    checked = variant_string(_wrapped(text, f"struct<`{name}`: variant>")[name])
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(~ambiguous, raw).otherwise(checked)


def typed_values(fields: Column) -> list[Column]:
    """open, high, low, close (finite doubles) and volume (whole number) from text fields."""
    cols = [numbers.to_finite_double(fields[f]).alias(f.lower()) for f in PRICE_FIELDS]
    cols.append(numbers.to_whole(fields["Volume"]).alias("volume"))
    return cols


def encode_bar_message(symbol: Column, bar_ts: Column, ingest_ts: Column,
                       open_: Column, high: Column, low: Column, close: Column,
                       volume: Column) -> Column:
    """One bar as a wire message: exactly the eight fields, missing values as JSON null."""
    return F.to_json(
        F.struct(
            open_.alias("Open"), high.alias("High"), low.alias("Low"), close.alias("Close"),
            volume.alias("Volume"), symbol.alias("symbol"),
            timefmt.epoch_seconds(ingest_ts).alias("timestamp"),
            timefmt.iso_utc(bar_ts).alias("datetime"),
        ),
        {"ignoreNullFields": "false"},
    )
