"""Calendar parts and 0/1 calendar flags of a date column.

Weekdays count from Monday = 0; ``weekofyear`` is the ISO-8601 week.
All of these are native expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = (
    "year", "month", "day", "dayofweek", "dayofyear", "weekofyear", "quarter",
    "is_weekend", "is_month_start", "is_month_end", "is_payday",
)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def calendar_columns(date: str = "date") -> list[Column]:
    """The eleven calendar columns of ``date``, in their standard order."""
    d = F.col(date)
    month_end = d == F.last_day(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("dayofweek"),
        F.dayofyear(d).alias("dayofyear"),
        F.weekofyear(d).alias("weekofyear"),
        F.quarter(d).alias("quarter"),
        _flag(F.weekday(d) >= 5).alias("is_weekend"),
        _flag(F.dayofmonth(d) == 1).alias("is_month_start"),
        _flag(month_end).alias("is_month_end"),
        _flag((F.dayofmonth(d) == 15) | month_end).alias("is_payday"),
    ]
