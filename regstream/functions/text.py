"""Column functions that turn message bytes and text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the topics carry it: date, 'T' or a space, time with
# optional fraction, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def utf8_text(raw: Column | str) -> Column:
    """Bytes read as UTF-8 text; NULL for NULL or invalid UTF-8, '' for empty bytes."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_validate_utf8(raw.cast("string"))


def latin1_text(raw: Column | str) -> Column:
    """Bytes read as ISO-8859-1, each byte one character; never fails."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.decode(raw, "ISO-8859-1")


def has_high_byte(raw: Column | str) -> Column:
    """True when the bytes hold at least one byte of 0x80 or above."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    # Latin-1 maps every byte to the code point of the same value, so a
    # non-ASCII character in that reading is exactly a high byte.
    return latin1_text(raw).rlike("[^\\x00-\\x7F]")


def iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else, or an impossible date, is NULL.

    One regular expression checks the shape; Spark's own timestamp cast then
    does the parsing, with 'Z' added when the text names no zone so that it is
    read as UTC whatever the session time zone. Impossible dates and times
    (Feb 30, hour 25, second 60) fail the cast and give NULL. Fractions beyond
    microseconds are cut, not rounded.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to the whole second (the fraction is dropped, never rounded)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_time(ts: Column | str, micros: int) -> Column:
    """Floor a timestamp to a multiple of `micros` since the epoch (UTC-aligned)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def timestamp_literal(value) -> Column:
    """A timestamp literal from a datetime (naive means UTC) or ISO-8601 text."""
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def duration_micros(value) -> int:
    """Microseconds in a timedelta or in text such as '24 hours', '30 days', '1 minute'."""
    import datetime as dt

    if isinstance(value, dt.timedelta):
        return value // dt.timedelta(microseconds=1)
    amount, unit = str(value).split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)
