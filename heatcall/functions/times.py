"""Wall-clock time parsing and snapping.

All times are ``TIMESTAMP_NTZ``: the inputs carry no zone, and keys must not
move when a session runs in a zone with daylight-saving changes.  Parsing
validates the layout with one regular expression, splits out the fields and
builds the timestamp with ``try_make_timestamp_ntz``, so an invalid date such
as 30 February gives null instead of an error, and the result never depends
on the session zone.  Snapping rebuilds the timestamp from its fields for the
same reason: interval arithmetic across zones would shift keys at clock
changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unpadded month/day/two-digit year and hour:minute:second, nothing else.
ARRIVAL_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"
# Year-month-day, months and days possibly unpadded.
READING_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Hour and minute at the start of the time text; anything after is ignored.
READING_CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})"


def _fields(text: Column, separators: str) -> Column:
    return F.split(text, separators)


def _int(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).try_cast("int")


def parse_arrival(date_text: Column, time_text: Column) -> Column:
    """Arrival timestamp from ``M/d/yy`` and ``H:m:s`` text; anything else is null.

    Two-digit years are read as 20yy.  A four-digit year, trailing text or an
    impossible date gives null.  The layout check gates only the year, so
    the split stays outside any conditional branch and Spark evaluates it
    once per row (common subexpressions inside ``CASE`` branches are not
    shared).
    """
    text = F.concat(date_text, F.lit(" "), time_text)
    parts = _fields(text, "[/ :]")
    year = F.when(text.rlike(ARRIVAL_PATTERN), _int(parts, 3) + F.lit(2000))
    return F.try_make_timestamp_ntz(year, _int(parts, 1), _int(parts, 2), _int(parts, 4), _int(parts, 5), _int(parts, 6))


def parse_reading_time(date_text: Column, time_text: Column) -> Column:
    """Reading timestamp from ``yyyy-M-d`` and the ``H:m`` at the start of the time.

    Seconds or other text after the minute are ignored, so ``18:05:54`` keys
    as 18:05.  A date in another layout gives null.
    """
    ok = date_text.rlike(READING_DATE_PATTERN) & time_text.rlike(READING_CLOCK_PATTERN)
    day = _fields(date_text, "-")
    clock = _fields(time_text, ":")
    minute = F.substring(F.try_element_at(clock, F.lit(2)), 1, 2).try_cast("int")
    return F.try_make_timestamp_ntz(
        F.when(ok, _int(day, 1)), _int(day, 2), _int(day, 3), _int(clock, 1), minute, F.lit(0)
    )


def with_minute(ts: Column, minute: int) -> Column:
    """The same hour as ``ts`` at the given minute and second zero."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(minute), F.lit(0)
    )


def snap_nearest(ts: Column, reading_minute: int = 54, switch_minute: int = 24) -> Column:
    """Time of the reading nearest to ``ts`` on an hourly grid at ``reading_minute``.

    With readings at minute 54, a call from 10:24:00 to 11:23:59 maps to
    10:54, so no call is more than 30 minutes from its reading.
    """
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(switch_minute), F.lit(0))
    return with_minute(shifted, reading_minute)


def snap_legacy(ts: Column, reading_minute: int = 54, switch_minute: int = 24) -> Column:
    """The historical snapping rule: before ``switch_minute`` it steps back a whole day.

    From minute 24 on, a call maps to the same hour's reading.  Before minute
    24 it maps to the same hour on the previous day, so 10:10 on 4 July keys
    as 10:54 on 3 July.  Kept so that published figures can be reproduced.
    """
    back = F.when(F.minute(ts) < switch_minute, F.lit(1)).otherwise(F.lit(0))
    return with_minute(ts, reading_minute) - F.make_dt_interval(back, F.lit(0), F.lit(0), F.lit(0))
