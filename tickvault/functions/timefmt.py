"""Time parsing and formatting for bar messages and archive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an offset or Z; the second form leaves out the seconds or the offset's colon.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_SHORT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or Z to an instant; anything else gives null."""
    seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    full = F.regexp_replace(F.regexp_replace(seconds, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    return (F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
            .when(text.rlike(ISO_SHORT), full.try_cast("timestamp")))


def iso_utc(ts: Column) -> Column:
    """Bar time as ISO-8601 in UTC with an explicit +00:00 offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")


def epoch_seconds(ts: Column) -> Column:
    """Timestamp to fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1e6)


def hour_of(ts: Column) -> Column:
    """Truncate to the UTC hour (the session zone is pinned to UTC)."""
    return F.date_trunc("hour", ts)


def hourly_object_key(ts: Column, prefix: str = "json", ext: str = "json") -> Column:
    """``{prefix}/yyyy/MM/dd/HH/data_yyyy-MM-dd'T'HH-mm-ss.{ext}`` of a write time."""
    return F.concat(
        F.lit(prefix + "/"),
        F.date_format(ts, "yyyy/MM/dd/HH"),
        F.lit("/data_"),
        F.date_format(ts, "yyyy-MM-dd'T'HH-mm-ss"),
        F.lit("." + ext),
    )
