"""The model that suits each series best, kept as a row of numbers.

Every series is backtested once, its winner fitted again on all its history,
and the fit stored as plain columns.  Forecasts are column expressions over
that table, so scoring needs no Python and no new fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.as_known import NAIVE, naive_steps
from tidecast.operators.learners import SEASON_SPEEDS, fit_trend_seasonal, forecast_arima111, next_difference
from tidecast.operators.series_models import fit_parallelism
from tidecast.spec import HOLDOUT_SIZE, SERIES

PERIOD = 7
MODELS_SCHEMA = ("store_nbr long, family string, model string, backtest_rmse double, replay array<double>, "
                 "level double, difference double, decay double, start double, span double, knots array<double>, "
                 "trend array<double>, season array<double>")
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (c.split() for c in MODELS_SCHEMA.split(", "))])


def _fit(model: str, day: np.ndarray, sales: np.ndarray) -> dict:
    """The stored columns of one model: values to replay, a decaying difference, or a trend with seasons."""
    if model == "arima":
        difference, decay = next_difference(sales)
        return {"level": float(sales[-1]), "difference": difference, "decay": decay}
    if model == "trend_seasonal":
        fit = fit_trend_seasonal(day, sales)
        return {k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in fit._asdict().items()}
    return {"replay": naive_steps(sales, PERIOD)[NAIVE.index(model)].tolist()}


def _backtest(day: np.ndarray, sales: np.ndarray, size: int) -> dict[str, float]:
    """Each model's rmse on the last ``size`` rows; fits that fail are left out."""
    past, actual = sales[:-size], sales[-size:]
    found = dict(zip(NAIVE, naive_steps(past, size), strict=True))
    for name, forecast in (("arima", lambda: forecast_arima111(past, size)),
                           ("trend_seasonal", lambda: fit_trend_seasonal(day[:-size], past).forecast(day[-size:]))):
        try:
            found[name] = np.maximum(forecast(), 0.0)
        except (ValueError, IndexError, np.linalg.LinAlgError):  # too short or degenerate for this model
            continue
    scores = {k: float(np.sqrt(np.mean((actual - p) ** 2))) for k, p in found.items()}
    return {k: v for k, v in scores.items() if np.isfinite(v)}


def best_model(series: pa.Table, size: int = HOLDOUT_SIZE) -> pa.Table:
    """One row of ``MODELS_SCHEMA`` for one series (store_nbr, family, day, sales)."""
    day, sales = series["day"].to_numpy(), series["sales"].to_numpy().astype(float)
    order = np.argsort(day)
    day, sales = day[order], sales[order]
    scores = _backtest(day, sales, size) if len(sales) > size else {}
    # Equal to 12 digits is a tie, which the name decides.
    model = min(scores, key=lambda k: (float(f"{scores[k]:.11e}"), k)) if scores else "mean"
    try:
        fit = _fit(model, day, sales)
        if not all(np.all(np.isfinite(v)) for v in fit.values()):
            raise ValueError("not finite")
    except (ValueError, IndexError, np.linalg.LinAlgError):
        model, fit = "mean", _fit("mean", day, sales)
    row = {"store_nbr": series["store_nbr"][0].as_py(), "family": series["family"][0].as_py(), "model": model,
           "backtest_rmse": scores.get(model), **fit}
    return pa.Table.from_pylist([row], schema=_ARROW_SCHEMA)


def fit_best_models(history: DataFrame) -> DataFrame:
    """The best model of every series of the current history, fitted on all of it."""
    rows = history.select(*SERIES.keys, F.unix_date("date").alias("day"), "sales")
    return (rows.repartition(fit_parallelism(history.sparkSession), *SERIES.keys)
            .groupBy(*SERIES.keys).applyInArrow(lambda series: best_model(series), MODELS_SCHEMA))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def stored_forecast(step: Column, day: Column) -> Column:
    """The forecast of a row that has a stored model's columns, ``step`` rows after the history, floored at 0."""
    replay = F.try_element_at("replay", F.when(step <= PERIOD, step).otherwise(1).cast("int"))
    decay = F.col("decay")
    arima = F.col("level") + F.col("difference") * (1 - F.pow(decay, step)) / (1 - decay)
    at = (day - F.col("start")) / F.col("span")
    bends = F.zip_with("knots", F.slice("trend", F.lit(3), F.greatest(F.size("knots"), F.lit(0))),
                       lambda knot, slope: F.greatest(at - knot, F.lit(0.0)) * slope)
    trend = F.try_element_at("trend", F.lit(1)) + F.try_element_at("trend", F.lit(2)) * at + _total(bends)
    waves = F.array(*(wave(F.lit(float(speed)) * day) for speed in SEASON_SPEEDS for wave in (F.sin, F.cos)))
    seasonal = trend * (1 + _total(F.zip_with(waves, "season", lambda w, s: w * s)))
    value = F.when(F.col("model") == "arima", arima).when(F.col("model") == "trend_seasonal", seasonal).otherwise(replay)
    return F.greatest(value, F.lit(0.0))


def forecast_from_stored(models: DataFrame, horizon: DataFrame) -> DataFrame:
    """``id``, series, ``date``, ``model``, ``backtest_rmse`` and ``sales`` of every horizon row.

    A series' rows are its next steps in order of date, then id.  A series
    without a model has no history: its sales are 0 and the rest is null.
    """
    order = Window.partitionBy(*SERIES.keys).orderBy("date", "id")
    rows = horizon.select("id", *SERIES.keys, "date", F.row_number().over(order).alias("step"))
    return rows.join(models, list(SERIES.keys), "left").select(
        "id", *SERIES.keys, "date", "model", "backtest_rmse",
        F.coalesce(stored_forecast(F.col("step"), F.unix_date("date")), F.lit(0.0)).alias("sales"))
