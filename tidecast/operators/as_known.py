"""Backtests that train only on reports that had arrived by the forecast's date.

A report holds from its arrival until a later one replaces it, so each month's
start sees its own version of the past.  A series' reports are bounded by the
date span; they are brought together once and serve all months there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.spec import SERIES

NAIVE = ("mean", "last", "seasonal_naive")
SCORED_DAYS = 16
_DAY = 86_400_000_000
_SUMS = "origin date, model string, n long, squares double, size double, ratio double, n_ratio long, hindsight double"


def naive_steps(known: np.ndarray, steps: int, period: int = 7) -> np.ndarray:
    """Mean, last and seasonal naive forecasts, one row each, of the steps after the ``known`` values."""
    mean = known.mean()
    if len(known) < period:
        season = np.full(steps, mean)
    else:
        season = known[np.where(np.arange(steps) < period, np.arange(steps), 0) - period]
    return np.vstack([np.full(steps, mean), np.full(steps, known[-1]), season])


def _current(days: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the last chosen report of each day; reports are in order of day and arrival."""
    at = np.flatnonzero(chosen)
    return at[np.append(days[at][1:] != days[at][:-1], True)] if len(at) else at


def _series_errors(reports: pd.DataFrame) -> pd.DataFrame:
    """Error sums per month's start and model over one series' reports."""
    reports = reports.sort_values(["day", "arrived", "id"])
    days, arrived, sales = (reports[c].to_numpy() for c in ("day", "arrived", "sales"))
    final = _current(days, np.ones(len(days), bool))
    starts = np.unique(days[final].astype("datetime64[D]").astype("datetime64[M]")).astype("datetime64[D]").astype(int)
    out = []
    for start in starts:
        known = _current(days, (days < start) & (arrived < start * _DAY))
        scored = final[(days[final] >= start) & (days[final] < start + SCORED_DAYS)]
        if not len(known) or not len(scored):
            continue
        actual = sales[scored]
        error = actual - naive_steps(sales[known], len(scored))
        hindsight = actual - naive_steps(sales[final[days[final] < start]], len(scored))
        large = actual >= 1
        for i, model in enumerate(NAIVE):
            out.append((np.datetime64(int(start), "D").item(), model, len(scored), (error[i] ** 2).sum(),
                        abs(error[i]).sum(), (abs(error[i][large]) / actual[large]).sum(), int(large.sum()),
                        (hindsight[i] ** 2).sum()))
    return pd.DataFrame(out, columns=[c.split()[0] for c in _SUMS.split(", ")])


def backtest_as_known(reports: DataFrame) -> DataFrame:
    """Per month's start and naive model, the errors of forecasts from what was known then.

    ``reports`` is the raw feed.  Scored are the current sales of the month's first
    16 days in series that had reports by then.  ``hindsight_rmse`` is the error on the same
    rows if the past is trained on as it is known now.
    """
    rows = reports.select(*SERIES.keys, F.unix_date("date").cast("long").alias("day"),
                          F.unix_micros("recorded_at").alias("arrived"), "id", "sales").distinct()
    sums = rows.groupBy(*SERIES.keys).applyInPandas(_series_errors, _SUMS)
    total = {c: F.sum(c) for c in ("n", "squares", "size", "ratio", "n_ratio", "hindsight")}
    return sums.groupBy("origin", "model").agg(
        total["n"].alias("n_rows"), F.sqrt(total["squares"] / total["n"]).alias("rmse"),
        (total["size"] / total["n"]).alias("mae"),
        F.when(total["n_ratio"] > 0, 100.0 * total["ratio"] / total["n_ratio"]).otherwise(0.0).alias("mape"),
        F.sqrt(total["hindsight"] / total["n"]).alias("hindsight_rmse"))


BACKTEST_AS_KNOWN_SQL_TEMPLATE = """
WITH h AS ({history}),
scored AS (SELECT date_trunc('month', date)::DATE AS origin, store_nbr, family, sales AS actual,
                  row_number() OVER (PARTITION BY store_nbr, family, date_trunc('month', date) ORDER BY date) AS step
           FROM h WHERE day(date) <= 16),
o AS (SELECT DISTINCT origin FROM scored),
past AS (
  SELECT true AS known, origin, store_nbr, family, date, sales FROM daily_sales r JOIN o
  ON r.date < origin AND r.recorded_at < origin::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY origin, store_nbr, family, date ORDER BY recorded_at DESC, id DESC) = 1
  UNION ALL SELECT false, origin, store_nbr, family, date, sales FROM h JOIN o ON h.date < origin),
ranked AS (SELECT *, row_number() OVER (PARTITION BY known, origin, store_nbr, family ORDER BY date DESC) AS back
           FROM past),
stats AS (SELECT known, origin, store_nbr, family, avg(sales) AS mean, count(*) AS n,
                 max(CASE WHEN back = 1 THEN sales END) AS last FROM ranked GROUP BY ALL),
f AS (SELECT s.known, origin, actual, unnest(['mean', 'last', 'seasonal_naive']) AS model,
             unnest([mean, last, CASE WHEN n < 7 THEN mean ELSE r.sales END]) AS prediction
      FROM scored JOIN stats s USING (origin, store_nbr, family)
      LEFT JOIN ranked r ON r.known = s.known AND r.origin = scored.origin AND r.store_nbr = scored.store_nbr
        AND r.family = scored.family AND r.back = CASE WHEN step <= 7 THEN 8 - step ELSE 7 END
      WHERE (scored.origin, store_nbr, family) IN (SELECT (origin, store_nbr, family) FROM stats WHERE known))
SELECT origin, model, count(*) FILTER (WHERE known) AS n_rows,
       sqrt(avg((actual - prediction) ** 2) FILTER (WHERE known)) AS rmse,
       avg(abs(actual - prediction)) FILTER (WHERE known) AS mae,
       coalesce(100 * avg(abs(actual - prediction) / actual) FILTER (WHERE known AND actual >= 1), 0) AS mape,
       sqrt(avg((actual - prediction) ** 2) FILTER (WHERE NOT known)) AS hindsight_rmse
FROM f GROUP BY origin, model"""
