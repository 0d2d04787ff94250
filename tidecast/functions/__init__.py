"""Column expressions: calendar parts, clipping and error measures."""

from tidecast.functions.calendar import calendar_columns, CALENDAR_COLUMNS
from tidecast.functions.metrics import clip_nonnegative, pct_error

__all__ = ["calendar_columns", "CALENDAR_COLUMNS", "clip_nonnegative", "pct_error"]
