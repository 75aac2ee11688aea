"""Wall-clock parsing of exported time text, independent of the session time zone.

Exports write local wall-clock times without a zone, in formats that changed over the
years. Parsing here extracts the fields with regular expressions and builds
``TIMESTAMP_NTZ`` values with ``try_make_timestamp_ntz``, so results never depend on
``spark.sql.session.timeZone`` and malformed text gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export formats understood, in the order they are tried.
WALL_CLOCK_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.f",  # 1 to 9 fraction digits
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy H:mm",
)

# ISO form with optional fraction (first two formats), and US form with optional seconds
# (last two formats). Within each pair the forms are mutually exclusive.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.([0-9]{1,9}))?\z"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-5][0-9]))?\z"
# A date prefix yyyy[-M[-d]] followed by nothing, a blank or 'T' and anything.
_DATE_PREFIX = r"^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$"

US_FALLBACK_FORMATS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _seconds(whole: Column, fraction: Column) -> Column:
    """Seconds with up to microsecond fraction as decimal(8,6); extra digits are cut."""
    frac = F.substring(F.concat(fraction, F.lit("000000")), 1, 6)
    return F.concat(whole, F.lit("."), frac).try_cast("decimal(8,6)")


def _iso_timestamp(t: Column) -> Column:
    # The ISO form has fixed field positions once its pattern has matched.
    return F.try_make_timestamp_ntz(
        _int(F.substring(t, 1, 4)), _int(F.substring(t, 6, 2)), _int(F.substring(t, 9, 2)),
        _int(F.substring(t, 12, 2)), _int(F.substring(t, 15, 2)),
        _seconds(F.substring(t, 18, 2), F.substring(t, 21, 9)),
    )


def _us_timestamp(t: Column) -> Column:
    # M/d/yyyy H:mm[:ss] split on its separators: month, day, year, hour, minute, second.
    parts = F.split(t, "[/ :]")
    secs = F.coalesce(F.get(parts, 5), F.lit("00"))
    return F.try_make_timestamp_ntz(
        _int(F.get(parts, 2)), _int(F.get(parts, 0)), _int(F.get(parts, 1)),
        _int(F.get(parts, 3)), _int(F.get(parts, 4)),
        _seconds(secs, F.lit("")),
    )


def parse_wall_clock(c) -> Column:
    """TIMESTAMP_NTZ of trimmed text by the first matching export format, else NULL.

    Formats: ``yyyy-MM-dd HH:mm:ss``, the same with a 1-9 digit fraction,
    ``M/d/yyyy H:mm:ss`` and ``M/d/yyyy H:mm``; the whole text must match.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_ISO), _iso_timestamp(t))
        .when(t.rlike(_US), _us_timestamp(t))
    )


def date_prefix_year(c) -> Column:
    """Year of the date the trimmed text begins with, in the form ``yyyy[-M[-d]]``.

    The date may be followed by nothing, a blank or ``T`` and anything; the rest is
    ignored, so a zone offset never moves the year. Any other text (for example
    ``M/d/yyyy``) or an impossible date gives NULL.
    """
    t = F.trim(_col(c))
    date_part = F.split(F.split(t, "[ T]", 2).getItem(0), "-")
    month = F.coalesce(_int(F.get(date_part, 1)), F.lit(1))
    day = F.coalesce(_int(F.get(date_part, 2)), F.lit(1))
    date = F.try_make_timestamp_ntz(
        _int(F.get(date_part, 0)), month, day, F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(t.rlike(_DATE_PREFIX), F.year(date))


def year_with_us_fallback(c) -> Column:
    """``date_prefix_year``, else the year of the first matching US export format."""
    t = F.trim(_col(c))
    us = F.when(t.rlike(_US), F.year(_us_timestamp(t)))
    return F.coalesce(date_prefix_year(c), us)


def wall_clock_year(c) -> Column:
    """Calendar year of ``parse_wall_clock``."""
    return F.year(parse_wall_clock(c))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def epoch_micros_of_instant(ts) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def epoch_micros_of_date(d) -> Column:
    """Microseconds since the epoch of midnight UTC starting a DATE."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000_000)


def ntz_micros(ts) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00 on the same wall clock.

    Built from the calendar fields, so no session time zone (and no daylight-saving
    shift) is involved.
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60) * F.lit(1_000_000)
    secs = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return day + clock + secs


def wall_clock_from_micros(micros) -> Column:
    """TIMESTAMP_NTZ of a wall-clock reading given as microseconds since 1970-01-01."""
    m = _col(micros)
    days = F.floor(m / F.lit(86_400_000_000)).cast("int")
    date = F.date_from_unix_date(days)
    rest = m - days.cast("bigint") * F.lit(86_400_000_000)
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second)


def instant_of_wall_clock(ts) -> Column:
    """The TIMESTAMP (instant) that reads as the given wall clock in UTC.

    Event-time operators such as watermarks need TIMESTAMP; reading wall clocks as UTC
    keeps hour windows aligned to wall-clock hours with no daylight-saving gaps.
    """
    return F.timestamp_micros(ntz_micros(ts))


def wall_clock_of_instant(ts) -> Column:
    """The UTC wall-clock reading (TIMESTAMP_NTZ) of an instant."""
    return wall_clock_from_micros(F.unix_micros(_col(ts)))
