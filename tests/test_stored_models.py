"""Models kept as rows of numbers forecast like the fits they came from."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from tidecast.operators import stored_models
from tidecast.plans.inputs import history

FIRST = dt.date(2022, 1, 3)
FUTURE = "id long, store_nbr long, family string, date date"


def planted():
    """Made-up series that each suit one model."""
    draw, days = np.random.default_rng(4), np.arange(500)
    steps = np.zeros(500)
    for t in range(1, 500):
        steps[t] = 0.8 * steps[t - 1] + draw.normal()
    return {"mean": 50 + draw.normal(size=500), "seasonal_naive": np.resize([5, 9, 1, 30, 2, 8, 70.0], 500),
            "arima": 900 + np.cumsum(steps),
            "trend_seasonal": (80 + 0.1 * days) * (1 + 0.4 * np.sin(2 * np.pi * days / 7)) + draw.normal(size=500),
            "short": np.array([4.0, 6.0])}


def test_chosen_models_beat_the_means_on_hidden_days(spark):
    back = F.row_number().over(Window.partitionBy("store_nbr", "family").orderBy(F.desc("date")))
    rows = history(spark, data_dir("sf0.001")).withColumn("back", back).cache()
    past = rows.filter("back > 16")
    means = past.groupBy("store_nbr", "family").agg(F.avg("sales").alias("mean"))
    found = stored_models.forecast_from_stored(stored_models.fit_best_models(past), rows.filter("back <= 16"))
    scored = (found.withColumnRenamed("sales", "prediction").join(rows.select("id", F.col("sales").alias("actual")), "id")
              .join(means, ["store_nbr", "family"]))
    ours, theirs = scored.agg(F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))),
                              F.sqrt(F.avg(F.pow(F.col("actual") - F.col("mean"), 2)))).first()
    assert ours <= 0.9 * theirs
