"""Period keys for time series: day, Monday-based week, month and quarter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(c) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def quarter_key(c) -> Column:
    """'YYYYQn' of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def monday_week_key(c) -> Column:
    """'YYYY-WW' with a Monday-based week number; days before the first Monday are week 00.

    WW = (day of year + 6 - weekday) div 7 with Monday = 0, the numbering of strftime's %W.
    This is not the ISO week.
    """
    d = F.col(c) if isinstance(c, str) else c
    weekday_mon0 = F.weekday(d)
    week = F.floor((F.dayofyear(d) + F.lit(6) - weekday_mon0) / F.lit(7)).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))
