"""Row-level forecast expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significant(col):
    """The value to 12 significant digits, so that rounding noise of sums makes no order."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNotNull(), F.format_string("%.11e", col.cast("double")).try_cast("double"))


def clip_nonnegative(c: Column | str) -> Column:
    """Floor a prediction at 0, keeping NULL (a failed forecast) visible."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def pct_error(actual: Column | str, pred: Column | str) -> Column:
    """100 * |y - p| / y; NULL when y is 0 or either side is NULL."""
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(y != 0, F.lit(100.0) * F.abs(y - p) / y)
