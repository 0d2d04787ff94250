"""Worked examples on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tidecast.functions.calendar import calendar_columns
from tidecast.operators import features as feat
from tidecast.operators import profile as prof

D0 = dt.date(2024, 3, 1)


def _h(spark, rows):
    return spark.createDataFrame(
        [(i + 1, D0 + dt.timedelta(days=i), s, f, float(v), p) for i, (s, f, v, p) in enumerate(rows)],
        "id long, date date, store_nbr long, family string, sales double, onpromotion int")


def test_top_series_combines_separate_winners(spark):
    h = _h(spark, [(1, "A", 10, 0), (2, "A", 1, 0), (2, "B", 6, 0), (2, "C", 6, 0)])
    r = prof.top_series(h).first()
    assert (r["store_nbr"], r["family"], r["n_rows"], r["series_sales"]) == (2, "A", 1, 1.0)


def test_top_series_when_store_lacks_family(spark):
    h = _h(spark, [(1, "A", 10, 0), (2, "B", 6, 0), (2, "C", 6, 0), (1, "Z", 0, 0)])
    r = prof.top_series(h).first()
    assert (r["store_nbr"], r["family"], r["n_rows"], r["series_sales"]) == (2, "A", 0, 0.0)


def test_summary_and_negative_share(spark):
    h = _h(spark, [(1, "A", v, None) for v in (-1, 0, 2, 7)])
    s = prof.sales_summary(spark, h).first()
    assert (s["total"], s["mean"], s["median"], s["max"], s["min"]) == (8, 2, 1, 7, -1)
    n = prof.negative_sales_share(h).first()
    assert (n["negative_rows"], n["negative_pct"]) == (1, 25.0)


def test_promotion_flag_treats_missing_as_no_promotion(spark):
    h = _h(spark, [(1, "A", 1, None), (1, "A", 3, 0), (1, "A", 5, 2)])
    got = {r["has_promotion"]: (r["mean_sales"], r["n_rows"]) for r in prof.promotion_impact(h).collect()}
    assert got == {0: (2.0, 2), 1: (5.0, 1)}


def test_oil_fill_example(spark):
    oil = spark.createDataFrame([(D0 + dt.timedelta(days=i), v) for i, v in
                                 enumerate([None, 5.0, None, 7.0, None])], "date date, dcoilwtico double")
    got = [r["dcoilwtico"] for r in feat.fill_forward_backward(oil).orderBy("date").collect()]
    assert got == [5, 5, 5, 7, 7]


def test_calendar_examples(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2016, 2, 29),), (dt.date(2016, 2, 28),)],
                               "date date")
    rows = {r["date"]: r for r in df.select("date", *calendar_columns()).collect()}
    a = rows[dt.date(2017, 1, 1)]
    assert (a["dayofweek"], a["weekofyear"], a["is_weekend"], a["is_month_start"]) == (6, 52, 1, 1)
    assert rows[dt.date(2016, 2, 29)]["is_payday"] == 1 and rows[dt.date(2016, 2, 28)]["is_payday"] == 0


def test_family_names_compare_as_stored(spark):
    # Made-up family labels that differ only by case, accents or a trailing space.
    h = _h(spark, [(1, "CAFÉ Y TÉ", 1, 0), (1, "CAFE Y TE", 1, 0), (1, "café y té", 1, 0),
                   (1, "CAFÉ Y TÉ ", 1, 0)])
    assert prof.dataset_overview(h).first()["n_families"] == 4


def test_approximate_quartiles_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.exponential(5, 20000), np.zeros(5000)]).round(2)
    h = spark.createDataFrame([(1, "A", float(v)) for v in values], "store_nbr long, family string, sales double")
    r = prof.sales_quantiles_by_family(h).first()
    s = np.sort(values)
    n = len(s)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        target = math.ceil(q * n)
        lo, hi = s[max(0, target - 1 - n // 100)], s[min(n - 1, target - 1 + n // 100)]
        assert lo <= r[col] <= hi
    assert r["n_rows"] == n
