"""Calendar helpers on zoneless timestamps.

``trunc`` keeps months as dates, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def date_key(ts: Column | str) -> Column:
    """yyyymmdd of the calendar day as an int."""
    d = F.to_date(_c(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday, as bigint."""
    return (F.dayofweek(F.to_date(_c(ts))) - 1).cast("bigint")
