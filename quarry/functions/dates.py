"""Date and time column transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column

_DAY_NUMBER = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4,
               "thursday": 5, "friday": 6, "saturday": 7}


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(as_column(col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def week_start(col: Column | str, first_day: str = "sunday") -> Column:
    """The first day of the week containing a date (Sunday by default)."""
    d = as_column(col).cast("date")
    first = _DAY_NUMBER[first_day.lower()]
    back = F.pmod(F.dayofweek(d) - F.lit(first), F.lit(7))
    return F.date_sub(d, back)
