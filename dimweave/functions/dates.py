"""Date and time expressions.

Web events carry their time as text.  A time is valid in two layouts:
``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits, or the same
with ``T`` for the space and a trailing ``Z``.  Both are UTC.  Anything else,
including impossible calendar values, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of a web event time, as one regular expression.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z)$"

# Topic hits use one layout only: ISO 8601 with exactly three fraction digits.
HIT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _utc_instant(text: Column) -> Column:
    """Instant of validated ISO text, read as UTC whatever the session zone.

    The layout was checked by a regular expression already, so a plain cast
    (with an explicit ``Z`` zone) reads it; impossible calendar values give NULL.
    """
    zoned = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def event_timestamp(text: Column) -> Column:
    """Instant of a web event time, NULL when the text is not a valid time."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), _utc_instant(text))


def event_date(text: Column) -> Column:
    """UTC date of a web event time, NULL when the text is not a valid time.

    The date is read from the text rather than from the instant, so it does not
    depend on the session time zone.
    """
    return F.when(event_timestamp(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def hit_timestamp(text: Column) -> Column:
    """Instant of a topic hit time ``yyyy-MM-ddTHH:mm:ss.SSSZ``, else NULL."""
    return F.when(text.rlike(HIT_TIME_PATTERN), _utc_instant(text))


def yyyymmdd(d: Column) -> Column:
    """Date as the integer yyyymmdd."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def datelist_int(dates: Column) -> Column:
    """Ascending yyyymmdd integers of a date array; repeats kept, NULL gives []."""
    return F.transform(F.array_sort(F.coalesce(dates, F.array().cast("array<date>"))), yyyymmdd)


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(d, "month")


def end_of_day(d: Column) -> Column:
    """Midnight after date ``d``, as a UTC timestamp."""
    nxt = F.date_add(d, 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.dayofmonth(nxt),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
