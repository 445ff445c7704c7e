"""Date and time helpers that do not depend on the session time zone.

Instants are converted through epoch seconds, so a session in any zone gets
the same UTC days, noons and slots.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_noon(day: Column) -> Column:
    """Instant at 12:00 UTC of a calendar day."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + 43200)


def compact_day_to_date(text: Column) -> Column:
    """``yyyyMMdd`` text (extra trailing characters ignored) to a date, null when invalid."""
    return F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")


def compact_stamp_to_utc(text: Column) -> Column:
    """``yyyyMMddHHmmss`` text read as a UTC instant, null when invalid."""
    return F.try_to_timestamp(F.concat(F.substring(text, 1, 14), F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 instant text with an offset (``2024-08-12T12:00:00+00:00``), null when invalid."""
    return F.trim(text).try_cast("timestamp")


def iso_date(text: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date, null when invalid."""
    return F.try_to_date(F.trim(text), "yyyy-MM-dd")


def compact_day(day: Column) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(day, "yyyyMMdd")


def compact_utc_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` text of an instant in UTC."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lpad((sod / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((sod % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((sod % 60).cast("string"), 2, "0"),
    )
