"""Time expressions: epoch buckets, ISO text and hour-minute-second durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
EPOCH = "1970-01-01 00:00:00"


def iso_seconds(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ssZ in UTC."""
    return F.date_format(ts, ISO_SECONDS)


def iso_micros(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSSSSSZ in UTC."""
    return F.date_format(ts, ISO_MICROS)


def hms(seconds: Column) -> Column:
    """HH:MM:SS with hours not wrapping at 24; negative values get a leading '-'."""
    mag = F.abs(seconds)
    text = F.format_string("%02d:%02d:%02d", (mag / 3600).cast("long"),
                           ((mag % 3600) / 60).cast("long"), (mag % 60).cast("long"))
    return F.when(seconds < 0, F.concat(F.lit("-"), text)).otherwise(text)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds of later − earlier, rounded toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(1_000_000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds of later − earlier."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text ending in Z, with an optional fraction; null when it does not parse."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(shaped, parsed)
