"""tidecast: daily retail demand analytics and forecasting on Spark.

The library turns a raw daily sales feed (store x product family x day), its
side tables (stores, store traffic, oil prices, holiday calendar) and a
forecast horizon into profiles, model features, backtests of many
forecasters over every series at once, tuned boosted-tree models and
horizon predictions.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and nothing is pulled to the
Spark driver.
"""

from tidecast.spec import PanelSpec, SERIES

__all__ = ["PanelSpec", "SERIES"]
