"""Event impact, backtests on what was known, and the ordered panel: SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, data_dir
from tidecast.operators import as_known, events, ordering
from tidecast.plans import backtest, profiling

HISTORY = "store_nbr long, family string, date date, sales double"
FEED = "store_nbr long, family string, date date, recorded_at timestamp, id long, sales double"
MONDAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (profiling.holiday_impact, profiling.HOLIDAY_IMPACT_SQL), (profiling.sort_panel, profiling.SORT_PANEL_SQL),
    (backtest.backtest_as_known, backtest.BACKTEST_AS_KNOWN_SQL)], ids=["impact", "panel", "as_known"])
def test_jobs_equal_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_events_apply_by_place_and_are_measured_against_the_same_weekday(spark):
    days = [MONDAY + dt.timedelta(days=7 * i) for i in range(8)]
    sales = [10.0, 20.0, 30.0, 100.0, 40.0, 50.0, 60.0, 900.0]
    history = spark.createDataFrame([(s, f, d, x / 2) for s in (1, 2) for f in "AB" for d, x in zip(days, sales)]
                                    + [(1, "A", days[3] + dt.timedelta(days=1), 7.0)], HISTORY)
    stores = spark.createDataFrame([(1, "Quito ", "North"), (2, None, "South")],
                                   "store_nbr long, city string, state string")
    calendar = spark.createDataFrame(
        [(days[3], "Holiday", "Local", " QUITO"), (days[3], "Holiday", "Local", "quito"),
         (days[3], "Event", "Regional", "nowhere"), (days[7], "Bridge", "Regional", "south"),
         (days[3] + dt.timedelta(days=1), "Event", "National", "Land")],
        "date date, type string, locale string, locale_name string")
    got = {r[:2]: r[2:] for r in map(tuple, events.holiday_impact(history, stores, calendar).collect())}
    # Store 1 on its fourth Monday: the Mondays at most 28 days away, but not the event itself.
    near = (10 + 20 + 30 + 40 + 50 + 60 + 900) / 7
    assert got[("Local", "Holiday")] == pytest.approx((1, 100.0, near, 100 * (100 - near) / near))
    # Store 2 on its last Monday; the national event's Tuesday has no ordinary one near it.
    assert got[("Regional", "Bridge")][:3] == pytest.approx((1, 900.0, (100 + 40 + 50 + 60) / 4))
    assert set(got) == {("Local", "Holiday"), ("Regional", "Bridge")}


def feed(spark, late):
    """Made-up sales of 10 a day in January, 20 in February; one January report is corrected or late."""
    rows = [(1, "A", MONDAY + dt.timedelta(days=i), dt.datetime(2024, 1, 2) + dt.timedelta(days=i), i,
             10.0 if i < 31 else 20.0) for i in range(50)]
    return spark.createDataFrame(rows + late + rows[:3], FEED)


def test_forecasts_know_only_reports_of_the_time(spark):
    last = dt.date(2024, 1, 31)
    got = {r["model"]: r for r in as_known.backtest_as_known(
        feed(spark, [(1, "A", last, dt.datetime(2024, 2, 3), 99, 20.0)])).collect()}
    # The last day's report of 10 came after midnight, so the 30th's is the last known; its correction to 20 is right.
    assert (got["last"]["rmse"], got["last"]["hindsight_rmse"], got["last"]["n_rows"]) == (10.0, 0.0, 16)
    assert got["mean"]["mape"] == pytest.approx(50.0)


def test_both_errors_agree_if_everything_arrives_in_time(spark):
    rows = feed(spark, []).collect()
    rows = [(*r[:3], dt.datetime.combine(r[2], dt.time(20)), *r[4:]) for r in rows]
    for r in as_known.backtest_as_known(spark.createDataFrame(rows, FEED)).collect():
        assert r["rmse"] == r["hindsight_rmse"]


def test_positions_have_no_gaps_whatever_the_order_and_groups(spark):
    rows = [(g, v) for g in (None, "a", "b") for v in (None, *range(200 if g == "b" else 3))]
    df = spark.createDataFrame(rows[::-1], "g string, v int").repartition(7)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    got = sorted(ordering.number_rows(df, "g", "v").collect(), key=lambda r: r["position"])
    assert [(r["g"], r["v"]) for r in got] == want and [r["position"] for r in got] == list(range(1, len(rows) + 1))
    within = ordering.number_within(df, "g", "v").collect()
    assert all(r["position"] == (1 if r["v"] is None else r["v"] + 2) for r in within) and len(within) == len(rows)
    assert ordering.number_rows(df.limit(0), "g", "v").count() == 0
