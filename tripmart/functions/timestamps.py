"""Column expressions that read the mixed time formats of trip exports.

Three text forms are understood, and everything else is unreadable:

* slash dates, month first: ``4/5/2026 20:13`` or ``4/5/2026`` (midnight);
  anything after the minutes is ignored;
* clock strings with the date lost, anchored on the run date:
  ``50:18.4`` is minutes and seconds, ``23:00`` is hours and minutes (hours
  may pass 23 and roll into the next day), ``19:24:30`` is hours, minutes
  and seconds;
* full values ``YYYY-MM-DD HH:MM[:SS[.ffffff]]`` with an optional trailing
  UTC offset, which is ignored (the result is wall-clock time).

Out-of-range fields (month 13, February 30, minutes or seconds above 59)
make a value unreadable.  Nothing is trimmed.  A cheap look at single characters
tells which form a value can have, so each value meets one regular expression at most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH_DATE = r"(?s)^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}:\d{1,2}))?.*"
CLOCK = r"^\d{1,6}:\d{1,2}(?:[.:]\d+)?\z"
FULL_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:[+-]\d{2}(?::?\d{2})?)?\z"

FORM_SLASH = "slash"
FORM_CLOCK = "clock"
FORM_FULL = "full"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text_form(c: Column | str) -> Column:
    """Which readable form a time text has: 'slash', 'clock', 'full', or NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(SLASH_DATE), F.lit(FORM_SLASH))
        .when(c.rlike(CLOCK), F.lit(FORM_CLOCK))
        .when(c.rlike(FULL_TIMESTAMP), F.lit(FORM_FULL))
    )


def _clock_time(c: Column, run_date: _dt.date | str) -> Column:
    """``A:B.C`` is minutes and seconds, ``A:B`` hours and minutes, ``A:B:C`` all three."""
    first = F.substring_index(c, ":", 1).cast("int")
    rest = F.substring_index(c, ":", -1).try_cast("decimal(38,12)").cast("decimal(18,6)")
    second_part = F.split_part(c, F.lit(":"), F.lit(2))
    zero = F.lit(0)

    def on_run_date(hour: Column, minute: Column, second: Column) -> Column:
        start = F.lit(str(run_date)).cast("date").cast("timestamp_ntz")
        return F.when((minute <= 59) & (second < 60), start + F.make_dt_interval(zero, hour, minute, second))

    return (
        F.when(F.instr(c, ".") > 0, on_run_date(zero, first, rest))
        .when(F.split_part(c, F.lit(":"), F.lit(3)) != "", on_run_date(first, second_part.cast("int"), rest))
        .otherwise(on_run_date(first, second_part.cast("int"), F.lit(0).cast("decimal(18,6)")))
    )


def parse_trip_time(c: Column | str, run_date: _dt.date | str) -> Column:
    """Parse one time text column to timestamp_ntz; NULL when NULL or unreadable."""
    c = _col(c)
    return (
        F.when(
            F.instr(c, "/").between(2, 3), F.regexp_replace(c, SLASH_DATE, "$3-$1-$2 $4").try_cast("timestamp_ntz")
        )
        .when(F.substring(c, 5, 1) == "-", F.regexp_extract(c, FULL_TIMESTAMP, 1).try_cast("timestamp_ntz"))
        .when(c.rlike(CLOCK), _clock_time(c, run_date))
    )
