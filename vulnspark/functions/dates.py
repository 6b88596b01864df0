"""Date and time column expressions.

Every expression here gives the same answer whatever the session time zone
is: date strings are read as UTC when they carry no zone, and calendar parts
(year, month, day) are taken in UTC from the epoch, not through the session
zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A date string carries its own zone when a time part ends in Z or a numeric
# offset such as -05:00 or +0530.
_HAS_ZONE = r"(?i)[T ][0-9:.]*(z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# ISO-8601 calendar date, optionally with a time (minutes, seconds and a
# fraction optional) and a zone.  Strings of any other shape are unparseable,
# even where Spark's cast would accept them (a bare year, single-digit months).
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# Month abbreviations used in reports, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def parse_timestamp(value: Column) -> Column:
    """ISO-8601 string -> TIMESTAMP; null when missing, unparseable or impossible.

    An offset is applied; a string without a zone is read as UTC.  Spaces around
    the string don't matter.  Only the extended form with separators is read:
    20240501T000000Z, week dates and ordinal dates are unparseable.
    """
    text = F.trim(value.cast("string"))
    zoned = text.try_cast("timestamp")
    # Wall-clock time without a zone: count microseconds from the epoch as UTC.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    local = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, text.try_cast("timestamp_ntz")))
    return F.when(text.rlike(_ISO_SHAPE), F.when(text.rlike(_HAS_ZONE), zoned).otherwise(local))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    whole_days = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((whole_days.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_days_between(end: Column, start: Column) -> Column:
    """Calendar days between the UTC dates of two timestamps (23:59 to 00:01 is one)."""
    return F.datediff(utc_date(end), utc_date(start))


def year_start(year: int) -> Column:
    return F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))


def in_utc_year(ts: Column, year: int) -> Column:
    """Range test on the timestamp itself, so parquet statistics can prune it."""
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def month_label(month: Column) -> Column:
    """1..12 -> Jan..Dec; null otherwise."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.when(month.between(1, 12), F.element_at(labels, month.cast("int")))


def season_label(month: Column) -> Column:
    """Meteorological season of a month number; anything else, null included, is Fall."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


SEASON_ORDER = ["Winter", "Spring", "Summer", "Fall"]
