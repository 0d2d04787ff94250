"""Sales ranges, missing periods and feature drift: SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same, data_dir
from tidecast.operators import drift, missing_sales, ordering, sales_ranges
from tidecast.plans import backtest, features, profiling

HISTORY = "store_nbr long, family string, date date, sales double"
HORIZON = "id long, store_nbr long, family string, date date"
MONDAY = dt.date(2024, 1, 1)


def day(n):
    return MONDAY + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (backtest.forecast_sales_ranges, backtest.FORECAST_SALES_RANGES_SQL),
    (profiling.missing_sales_report, profiling.MISSING_SALES_REPORT_SQL),
    (features.horizon_feature_drift, features.HORIZON_FEATURE_DRIFT_SQL)], ids=["ranges", "missing", "drift"])
def test_jobs_equal_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder), rel=1e-6)


def test_missing_days_add_up_to_those_of_the_inventory(spark, small):
    told = profiling.missing_sales_report(spark, small).groupBy("store_nbr", "family").sum("n_days").collect()
    want = profiling.series_inventory(spark, small).filter("missing_days > 0").select(
        "store_nbr", "family", "missing_days").collect()
    assert sorted(map(tuple, told)) == sorted(map(tuple, want)) and told


def test_ranges_come_from_errors_of_the_same_reach(spark):
    sales = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 90.0]
    history = spark.createDataFrame(
        [(1, "A", day(i), x) for i, x in enumerate(sales)] + [(2, "A", day(i), 9.0 - i) for i in range(10)], HISTORY)
    horizon = spark.createDataFrame(
        [(i, 1, "A", day(20 + i)) for i in range(1, 9)] + [(20, 2, "A", day(30)), (30, 3, "A", day(30))], HORIZON)
    got = {r["id"]: tuple(r)[4:] for r in sales_ranges.sales_ranges(history, horizon).collect()}
    assert got[1] == (20.0, 100.0, 100.0, 1) and got[7] == (90.0, 170.0, 170.0, 1)
    # The eighth row repeats the second of 8 rows, none of which has one 14 rows before; store 3 has no history.
    assert got[8] == (20.0, None, None, 0) and got[30] == (None, None, None, 0)
    # A forecast of 6 that has always been 7 too high: the range ends at 0.
    assert got[20] == (6.0, 0.0, 0.0, 3)
    assert sales_ranges.sales_ranges(history.limit(0), horizon).filter("forecast is null").count() == 10


def test_periods_end_where_the_cause_changes(spark):
    gone = {("A", 9), ("A", 10), ("A", 11), ("B", 10), ("B", 11), ("B", 20)}
    history = spark.createDataFrame([(1, f, day(i), float(i)) for f in "AB" for i in range(22) if (f, i) not in gone]
                                    + [(2, "A", day(0), 1.0), (2, "A", day(2), 1.0)], HISTORY)
    got = sorted(tuple(r) for r in missing_sales.missing_periods(history).collect())
    assert got == [
        (1, "A", day(9), day(9), "report_missing", 1, 9.0),
        (1, "A", day(10), day(11), "store_closed", 2, 21.0),
        (1, "B", day(10), day(11), "store_closed", 2, 21.0),
        (1, "B", day(20), day(20), "report_missing", 1, 9.5),
        (2, "A", day(1), day(1), "store_closed", 1, None)]
    assert missing_sales.missing_periods(history.limit(0)).count() == 0


def test_drift_is_the_largest_gap_between_distributions(spark):
    train = spark.createDataFrame([(1.0, 5, 0), (2.0, 5, None), (3.0, 5, 0), (4.0, 5, 2)], "a double, b int, c int")
    horizon = spark.createDataFrame([(4.0, 5, 7), (4.0, 5, 7)], "a double, b int, c int")
    got = [tuple(r) for r in drift.feature_drift(train, horizon, ["a", "b", "c"]).orderBy("rank").collect()]
    assert got == [("c", 0.5, 7.0, 0.75, 0.0, 1.0, 1), ("a", 2.5, 4.0, 0.0, 0.0, 0.75, 2), ("b", 5.0, 5.0, 0.0, 0.0, 0.0, 3)]


def test_running_totals_span_many_ranges(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'x', 'y') g", "id v", "id % 5 n")
    total, want = {"x": 0, "y": 0}, {}
    for v in range(3000):
        g = "y" if v % 3 else "x"
        total[g] += v % 5
        want[v] = total[g]
    got = ordering.running_totals(rows.repartition(5), "g", "v", ["n"])
    assert {r["v"]: r["n_upto"] for r in got.collect()} == want


def test_drift_looks_between_the_edges_and_shuffles_few_values(spark, monkeypatch):
    draw = np.random.default_rng(5)
    sides = {"t": [draw.normal(size=4000), draw.integers(0, 9, 4000), draw.normal(size=4000)],
             "h": [draw.normal(0.3, 1, 700), draw.integers(0, 7, 700), draw.normal(size=700)]}
    sides = {k: np.round(np.column_stack(v).astype(float), 7) for k, v in sides.items()}
    sides["h"][:9, 0] = sides["t"][:9, 0]
    train, horizon = (spark.createDataFrame(sides[k].tolist(), "a double, b double, c double") for k in "th")
    want = {}
    for i, name in enumerate("abc"):
        at = np.unique(np.concatenate([sides["t"][:, i], sides["h"][:, i]]))
        upto = [np.searchsorted(np.sort(s[:, i]), at, side="right") / len(s) for s in (sides["t"], sides["h"])]
        want[name] = np.abs(upto[0] - upto[1]).max()
    looked_at = []
    totals = drift.running_totals
    monkeypatch.setattr(drift, "running_totals", lambda rows, *a, **b: looked_at.append(rows.count()) or totals(rows, *a, **b))
    for edges in (200, 3):
        monkeypatch.setattr(drift, "EDGES", edges)
        got = {r["feature"]: r["distance"] for r in drift.feature_drift(train, horizon, ["a", "b", "c"]).collect()}
        assert got == pytest.approx(want, abs=1e-12)
    assert 0 < looked_at[0] < 4700  # of about 9,400 different values
