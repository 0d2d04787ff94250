"""Naive forecasters over every series at once, plus ensembles and fallbacks.

A forecaster reads a split panel (see :func:`tidecast.operators.splits.holdout_split`)
and returns long rows ``(store_nbr, family, date, h, actual, model, prediction)``
for the test rows of every series that has training rows.  Training
statistics are one aggregate per series, joined back on the series key,
so the test rows and the statistics meet without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.metrics import clip_nonnegative
from tidecast.spec import SERIES, PanelSpec

FORECAST_COLUMNS = ["store_nbr", "family", "date", "h", "actual", "model", "prediction"]


def training_stats(split: DataFrame, max_period: int = 7, spec: PanelSpec = SERIES) -> DataFrame:
    """Per series: training mean, count, last value and the last ``max_period`` values.

    The recent values are gathered into a small array indexed by position
    from the end (1 = last); it holds at most ``max_period`` entries.
    """
    train = split.filter(F.col("split") == "train")
    recent = F.when(F.col("back") <= max_period, F.struct(F.col("back"), F.col(spec.target)))
    stats = train.groupBy(*spec.keys).agg(
        F.avg(spec.target).alias("train_mean"),
        F.count(F.lit(1)).alias("n_train"),
        F.max_by(spec.target, spec.time).alias("train_last"),
        F.sort_array(F.collect_list(recent)).alias("_recent"))
    return stats.withColumn("recent", F.transform("_recent", lambda s: s[spec.target])).drop("_recent")


def test_rows(split: DataFrame, spec: PanelSpec = SERIES) -> DataFrame:
    return split.filter(F.col("split") == "test").select(
        *spec.keys, spec.time, "h", F.col(spec.target).alias("actual"))


def seasonal_position(h, period: int, tail: str = "hold"):
    """Position from the end of training (1 = last) replayed at step h."""
    if tail == "hold":
        beyond = F.lit(period)
    elif tail == "cycle":
        beyond = F.lit(period) - (h - 1) % period
    else:
        raise ValueError("tail must be 'hold' or 'cycle'")
    return F.when(h <= period, F.lit(period) - h + 1).otherwise(beyond)


def with_training_stats(split: DataFrame, period: int = 7, spec: PanelSpec = SERIES) -> DataFrame:
    """Test rows of series with training rows, beside their series' training statistics.

    The statistics are window aggregates over the whole series (computed
    once per series), so the split panel, already clustered by series, needs
    no join and no further shuffle.  ``recent`` holds the last ``period``
    training values, position 1 being the last.
    """
    w = Window.partitionBy(*spec.keys)
    train = F.col("split") == "train"
    recent = F.when(train & (F.col("back") <= period), F.struct(F.col("back"), F.col(spec.target)))
    return (split.select(
        *spec.keys, spec.time, "h", "split", F.col(spec.target).alias("actual"),
        F.avg(F.when(train, F.col(spec.target))).over(w).alias("train_mean"),
        F.count_if(train).over(w).alias("n_train"),
        F.max(F.when(train & (F.col("back") == 1), F.col(spec.target))).over(w).alias("train_last"),
        F.sort_array(F.collect_list(recent).over(w)).alias("_recent"))
        .filter((F.col("split") == "test") & (F.col("n_train") > 0))
        .withColumn("recent", F.transform("_recent", lambda r: r[spec.target]))
        .drop("_recent", "split"))


def naive_forecasts(split: DataFrame, period: int = 7, tail: str = "hold",
                    models=("mean", "last", "seasonal_naive"), short_history: str = "mean",
                    spec: PanelSpec = SERIES) -> DataFrame:
    """Mean, last-value and seasonal naive forecasts of every test row.

    With fewer than ``period`` training rows the seasonal forecast is the
    training mean, or NULL (a failed forecast) when ``short_history="null"``.
    """
    rows = with_training_stats(split, period, spec)
    pos = seasonal_position(F.col("h"), period, tail)
    short = F.col("train_mean") if short_history == "mean" else F.lit(None).cast("double")
    seasonal = F.when(F.col("n_train") < period, short).otherwise(
        F.element_at(F.col("recent"), pos.cast("int")))
    choices = {"mean": F.col("train_mean"), "last": F.col("train_last"),
               "seasonal_naive": seasonal}
    arr = F.array(*[F.struct(F.lit(m).alias("model"), choices[m].cast("double").alias("prediction"))
                    for m in models])
    return (rows.select(*spec.keys, spec.time, "h", "actual", F.explode(arr).alias("f"))
            .select(*spec.keys, spec.time, "h", "actual", "f.model", "f.prediction"))


def one_model(forecasts: DataFrame, model: str) -> DataFrame:
    return (forecasts.filter(F.col("model") == model)
            .select("store_nbr", "family", "date", "model", "prediction"))


def ensemble_mean(forecasts: DataFrame, members=None, name: str = "ensemble",
                  spec: PanelSpec = SERIES) -> DataFrame:
    """Mean of the members' clipped forecasts, only where every member has one."""
    f = forecasts if members is None else forecasts.filter(F.col("model").isin(list(members)))
    k = len(members) if members is not None else None
    g = f.groupBy(*spec.keys, spec.time, "h", "actual").agg(
        F.avg(clip_nonnegative("prediction")).alias("prediction"),
        F.count("prediction").alias("_have"),
        F.count(F.lit(1)).alias("_rows"))
    need = F.lit(k) if k is not None else F.col("_rows")
    return (g.filter(F.col("_have") == need)
            .select(*spec.keys, spec.time, "h", "actual", F.lit(name).alias("model"),
                    "prediction"))


def fallback_to_mean(forecasts: DataFrame, split: DataFrame, spec: PanelSpec = SERIES) -> DataFrame:
    """Replace a NULL forecast by the series' training mean; flag it ``is_fallback``."""
    means = split.filter(F.col("split") == "train").groupBy(*spec.keys).agg(
        F.avg(spec.target).alias("_mean"))
    return (forecasts.join(means, list(spec.keys), "inner")
            .withColumn("is_fallback", F.col("prediction").isNull())
            .withColumn("prediction", F.coalesce(F.col("prediction"), F.col("_mean")))
            .drop("_mean"))
