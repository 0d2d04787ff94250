"""Pooled boosters: a stored model scores as before, searches pick winners by
mape and write predictions; per-series fits obey their laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from conftest import assert_rows_close, data_dir
from tidecast.plans import backtest
from tidecast.sources.tables import read_if_written, read_predictions, write_predictions


def test_prediction_files_round_trip(spark):
    rows = backtest.horizon_standins(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="preds-"), "out")
    write_predictions(rows, path)
    write_predictions(rows, path)  # a second write replaces the first
    got = [tuple(r) for r in read_predictions(spark, path).select("model", "id", "sales").collect()]
    assert_rows_close(got, [tuple(r) for r in rows.collect()], rel=0.0)


def test_only_a_missing_table_counts_as_not_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, str(tmp_path / "broken"))
