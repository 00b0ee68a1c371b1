"""ISO-8601 instants at millisecond precision, independent of the session
time zone.

Accepted text is ``yyyy-MM-ddTHH:mm:ss``, an optional fraction of 1 to 9
digits, then ``Z``. The fraction is cut to milliseconds by keeping its first
three digits, which floors the instant as ``Instant.truncatedTo(MILLIS)`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z\z"

_DAY_MILLIS = 86_400_000


def millis_text(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` of an accepted instant, NULL otherwise."""
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        F.concat(
            F.regexp_extract(text, ISO_INSTANT_PATTERN, 1),
            F.lit("."),
            F.rpad(F.regexp_extract(text, ISO_INSTANT_PATTERN, 2), 3, "0"),
        ),
    )


def instant_millis(text: Column) -> Column:
    """The instant as a UTC ``TIMESTAMP`` cut to milliseconds; NULL when the
    text is not of the accepted form or names no real date."""
    return F.concat(millis_text(text), F.lit("Z")).try_cast("timestamp")


def epoch_millis(instant: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(instant)


def format_epoch_millis(millis: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, with a zero fraction ``.000`` left out.

    Built from the calendar date and the millisecond of the day with integer
    arithmetic, so no session time zone (and no daylight-saving gap) is
    involved."""
    of_day = F.pmod(millis, F.lit(_DAY_MILLIS))
    days = ((millis - of_day) / F.lit(_DAY_MILLIS)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    seconds = (of_day / F.lit(1000)).cast("int")
    text = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (seconds / F.lit(3600)).cast("int"),
        F.pmod((seconds / F.lit(60)).cast("int"), F.lit(60)),
        F.pmod(seconds, F.lit(60)),
    )
    fraction = F.pmod(of_day, F.lit(1000))
    return F.concat(
        text,
        F.when(fraction == 0, F.lit("Z")).otherwise(F.format_string(".%03dZ", fraction.cast("int"))),
    )


def utc_day(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(instant) / F.lit(_DAY_MILLIS)).cast("int"))
