"""Rows are shuffled while they are narrow, and not again once they are clustered by series."""

from __future__ import annotations

import re
from pathlib import Path

from conftest import data_dir
from tidecast.operators import features as feat
from tidecast.operators import history as hist
from tidecast.plans import features
from tidecast.sources.tables import read_input


def shuffled(df) -> list[tuple[str, str]]:
    """The keys and the columns of every shuffle by key in the plan."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(r"\) Exchange.*\nInput[^:]*: (\[.*\])\nArguments: hashpartitioning\((.*)\)", plan)
    assert found
    return [(keys, columns) for columns, keys in found]


def test_traffic_is_joined_before_the_window_columns(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if traffic were too large to broadcast
    try:
        names = ("daily_sales", "stores", "oil_prices", "holiday_events", "store_traffic")
        rows = feat.training_features(*(read_input(spark, data_dir("sf0.001"), n) for n in names))
        by_day = [c for keys, c in shuffled(rows) if re.match(r"date#\d+, store_nbr#\d+L, \d+", keys)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert by_day and not any("sales_rolling" in c or "_w" in c for c in by_day)


def without_broadcasts(spark, query) -> list[tuple[str, str]]:
    """The shuffles that carry sales, with every side table too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return [(keys, columns) for keys, columns in shuffled(query()) if "sales#" in columns]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_feed_is_shuffled_once_for_reports_windows_and_traffic(spark):
    names = ("daily_sales", "oil_prices", "holiday_events", "store_traffic")
    raw, oil, events, traffic = (read_input(spark, data_dir("sf0.001"), n) for n in names)
    found = without_broadcasts(spark, lambda: feat.with_traffic(
        feat.clustered_history(raw).select("*", *feat.lag_columns(), *feat.rolling_columns()), traffic))
    assert [keys.split("#")[0] for keys, _ in found] == ["store_nbr"]


def test_accepted_rows_are_shuffled_once_by_id(spark):
    raw, stores = (read_input(spark, data_dir("sf0.001"), n) for n in ("daily_sales", "stores"))
    accepted, _ = hist.validate_sales(raw, stores)
    assert [keys.split("#")[0] for keys, columns in shuffled(accepted) if columns.count("#") > 1] == ["id"]


def test_the_matrix_needs_no_stored_feature_table(spark, small):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.glob("training-features-*"))
    assert features.feature_matrix(spark, small).columns == ["id", "features", "label"]
    assert set(shared.glob("training-features-*")) == before
