"""Column conventions of a panel of daily time series."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names the series key, the time column and the target of a panel."""

    keys: tuple[str, ...] = ("store_nbr", "family")
    time: str = "date"
    target: str = "sales"

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.time]


SERIES = PanelSpec()

# Nine features of the per-series linear model (calendar, promotion, lags).
LINEAR_FEATURES = (
    "dayofweek", "day", "month", "is_weekend", "is_holiday", "has_promotion",
    "sales_lag_7", "sales_lag_14", "sales_rolling_mean_7",
)

# Twenty-six features of the boosted-tree and neural models: calendar columns
# except year, the four lags, the six rolling columns, then the row covariates.
MODEL_FEATURES = (
    "month", "day", "dayofweek", "dayofyear", "weekofyear", "quarter",
    "is_weekend", "is_month_start", "is_month_end", "is_payday",
    "sales_lag_1", "sales_lag_7", "sales_lag_14", "sales_lag_30",
    "sales_rolling_mean_7", "sales_rolling_std_7",
    "sales_rolling_mean_14", "sales_rolling_std_14",
    "sales_rolling_mean_30", "sales_rolling_std_30",
    "is_holiday", "has_promotion", "onpromotion", "cluster", "transactions",
    "type_encoded",
)

LAGS = (1, 7, 14, 30)
WINDOWS = (7, 14, 30)
HOLDOUT_SIZE = 30
