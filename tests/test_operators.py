"""Hand-worked cases and properties of single operators on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidecast.operators import features as feat
from tidecast.operators import forecast as fc
from tidecast.operators import history as hist
from tidecast.operators.profile import sample_rows
from tidecast.operators.splits import holdout_split
from tidecast.operators.stats import (exact_median, kth_smallest, order_statistics,
                                      summary_with_median)

D0 = dt.date(2024, 1, 1)


def _series(spark, values, store=1, family="A", start=D0):
    rows = [(i + 1, start + dt.timedelta(days=i), store, family, float(v), 0,
             dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "id long, date date, store_nbr long, family string, sales double, "
              "onpromotion int, recorded_at timestamp")


def test_lags_and_rolling_worked_example(spark):
    df = _series(spark, [10, 20, 30, 40])
    out = df.select("date", *feat.lag_columns((1,)), *feat.rolling_columns((3,))).orderBy("date")
    rows = out.collect()
    assert [r["sales_lag_1"] for r in rows] == [0, 10, 20, 30]
    assert [r["sales_rolling_mean_3"] for r in rows] == [0, 10, 15, 20]
    assert [round(r["sales_rolling_std_3"], 4) for r in rows] == [0, 0, 7.0711, 10]


def test_horizon_windows_use_only_history(spark):
    hist_rows = _series(spark, [10, 20, 30, 40])
    horizon = spark.createDataFrame(
        [(100 + i, D0 + dt.timedelta(days=4 + i), 1, "A", 0) for i in range(4)],
        "id long, date date, store_nbr long, family string, onpromotion int")
    out = (feat.horizon_window_features(hist_rows, horizon).orderBy("id")
           .select("sales_lag_1", "sales_rolling_mean_7").collect())
    assert [r[0] for r in out] == [40, 0, 0, 0]
    assert [r[1] for r in out] == [25, 25, 25, 25]


def test_latest_report_wins_and_repeats_change_nothing(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)
    rows = [(1, D0, 1, "A", 5.0, 0, t1), (1, D0, 1, "A", 5.0, 0, t1),
            (2, D0, 1, "A", 0.0, 0, t2), (3, D0, 1, "a", 7.0, None, t1)]
    df = spark.createDataFrame(rows, "id long, date date, store_nbr long, family string, "
                                     "sales double, onpromotion int, recorded_at timestamp")
    cur = {(r["family"], r["id"]) for r in hist.current_history(df).collect()}
    assert cur == {("A", 2), ("a", 3)}
    merged_twice = hist.merge_reports(hist.current_history(df), df)
    assert {(r["family"], r["id"]) for r in merged_twice.collect()} == cur


def test_quarantine_reasons(spark):
    # Made-up feed rows for the test: a blank family, an unknown store and a conflicting id.
    t = dt.datetime(2024, 1, 2)
    rows = [(1, D0, 1, "A", 1.0, 0, t), (2, D0, 1, "  ", 1.0, 0, t), (3, D0, 9, "A", 1.0, 0, t),
            (4, D0, 1, "B", 1.0, 0, t), (4, D0, 1, "B", 2.0, 0, t), (5, D0, 1, "C", None, 0, t)]
    df = spark.createDataFrame(rows, "id long, date date, store_nbr long, family string, "
                                     "sales double, onpromotion int, recorded_at timestamp")
    stores = spark.createDataFrame([(1, "x", "y", "A", 1)],
                                   "store_nbr long, city string, state string, type string, cluster int")
    ok, bad = hist.validate_sales(df, stores)
    assert [r["id"] for r in ok.collect()] == [1]
    reasons = {(r["id"], r["reason"]) for r in bad.collect()}
    assert reasons == {(2, "empty_family"), (3, "unknown_store"), (4, "conflicting_id"),
                       (5, "missing_required")}


def test_seasonal_naive_hold_and_cycle(spark):
    df = _series(spark, list(range(1, 11)) + [0] * 10)
    split = holdout_split(df, size=10)
    hold = fc.naive_forecasts(split, 7, "hold", models=("seasonal_naive",)).orderBy("h")
    cycle = fc.naive_forecasts(split, 7, "cycle", models=("seasonal_naive",)).orderBy("h")
    assert [r["prediction"] for r in hold.collect()] == [4, 5, 6, 7, 8, 9, 10, 4, 4, 4]
    assert [r["prediction"] for r in cycle.collect()][-3:] == [4, 5, 6]
    short = holdout_split(_series(spark, [2, 4, 6] + [1] * 10), size=10)
    assert {r["prediction"] for r in fc.naive_forecasts(short, 7, models=("seasonal_naive",))
            .collect()} == {4.0}


def test_holdout_of_short_series_is_all_test(spark):
    out = holdout_split(_series(spark, [1, 2, 3]), size=30).orderBy("date").collect()
    assert [r["split"] for r in out] == ["test"] * 3
    assert [r["h"] for r in out] == [1, 2, 3]


def test_kth_smallest_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=3000), np.zeros(2000)]).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    s = np.sort(values)
    for k in (0, 1234, 2500, 4999):
        assert kth_smallest(df, "v", k) == s[k]
    assert exact_median(df, "v") == float(np.median(values))


def test_order_statistics_narrow_through_hot_values(spark):
    # A third of the values share 0.0 and many share 1.5; a small final size
    # forces several narrowing passes before the last sort.
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=4000).round(2), np.zeros(3000),
                             np.full(1500, 1.5), [None] * 10])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    s = np.sort(np.array([v for v in values if v is not None], dtype=float))
    ranks = [0, 1, 3000, 4249, 4250, 6100, 8000, len(s) - 1, len(s)]
    got = order_statistics(df, "v", ranks)
    assert got == {k: s[k] for k in ranks if k < len(s)}
    assert kth_smallest(df, "v", 4250) == s[4250]
    stats = summary_with_median(df, "v")
    assert stats["median"] == float(np.median(s))
    assert math.isclose(stats["total"], float(s.sum()), rel_tol=1e-9)
    assert stats["max"] == s[-1] and stats["min"] == s[0]


def test_sample_rows_exact_and_repeatable(spark):
    df = _series(spark, list(range(500)))
    a = {r["id"] for r in sample_rows(df, 50, 42).collect()}
    b = {r["id"] for r in sample_rows(df, 50, 42).collect()}
    c = {r["id"] for r in sample_rows(df, 50, 7).collect()}
    assert len(a) == 50 and a == b and a != c
    assert sample_rows(df, 10_000, 42).count() == 500


def test_label_codes_sort_by_code_point(spark):
    h = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "B")], "store_nbr long, family string")
    stores = spark.createDataFrame([(1, None, "s", "A", 1)],
                                   "store_nbr long, city string, state string, type string, cluster int")
    codes = {(r["column_name"], r["value"]): r["code"]
             for r in feat.fit_label_codes(h, stores).collect()}
    assert codes[("family", "B")] == 0 and codes[("family", "a")] == 1 and codes[("family", "b")] == 2
    assert ("city", None) not in codes


def test_unseen_label_fails(spark):
    codes = spark.createDataFrame([("family", "A", 0)], "column_name string, value string, code int")
    rows = spark.createDataFrame([("Z",)], "family string")
    with pytest.raises(Exception):
        feat.apply_label_codes(rows, codes, cols=("family",)).collect()


def test_row_folds_match_positions_in_the_sorted_panel(spark):
    from tidecast.operators.splits import row_folds, series_offsets

    # Series of uneven lengths, one of a single row and one much longer than the rest.
    lengths = {(1, "A"): 1, (1, "B"): 40, (2, "A"): 7, (3, "C"): 13, (3, "D"): 2,
               (4, "A"): 25, (5, "E"): 3, (6, "B"): 9, (7, "A"): 11, (8, "F"): 5}
    rows, rid = [], 0
    for (store, fam), n in lengths.items():
        for i in range(n):
            rid += 1
            rows.append((rid, D0 + dt.timedelta(days=i), store, fam, float(i), 0,
                         dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "id long, date date, store_nbr long, family string, "
                                     "sales double, onpromotion int, recorded_at timestamp")
    k = 3
    ordered = sorted(rows, key=lambda r: (r[2], r[3], r[1]))
    n, t = len(ordered), len(ordered) // (k + 1)
    want = set()
    for fold in range(1, k + 1):
        first = n - (k - fold + 1) * t
        for pos, r in enumerate(ordered):
            if pos < first:
                want.add((r[0], fold, "train"))
            elif pos < first + t:
                want.add((r[0], fold, "validate"))
    got = {(r["id"], r["fold"], r["role"]) for r in row_folds(df, k, partitions=4).collect()}
    assert got == want
    sizes = spark.createDataFrame([(s, f, m) for (s, f), m in lengths.items()],
                                  "store_nbr long, family string, _size long")
    keys = sorted(lengths)
    starts = {key: sum(lengths[j] for j in keys[:i]) for i, key in enumerate(keys)}
    offsets = series_offsets(sizes, ["store_nbr", "family"], partitions=4).collect()
    assert {(r["store_nbr"], r["family"]): r["_offset"] for r in offsets} == starts
    assert {r["_n"] for r in offsets} == {n}
