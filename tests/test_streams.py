"""Streaming jobs give the batch result whatever the batch boundaries, and
resume after a stop without losing or doubling a batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_rows_close, data_dir
from tidecast.operators.history import current_history
from tidecast.operators.profile import daily_totals
from tidecast.sources.tables import read_input
from tidecast.streaming import sales_stream as ss


def _split_feed(spark, n_parts: int, folder: str | None = None, parts=None) -> str:
    """Write the small feed as several files in arrival order (one per micro-batch)."""
    raw = read_input(spark, data_dir("sf0.001"), "daily_sales")
    folder = folder or tempfile.mkdtemp(prefix="feed-")
    bounds = raw.select(F.percentile_approx("recorded_at", [i / n_parts for i in range(1, n_parts)])
                        .alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in (range(n_parts) if parts is None else parts):
        part = raw
        if edges[i] is not None:
            part = part.filter(F.col("recorded_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col("recorded_at") < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder + "/part*/*.parquet"


def test_upsert_over_batches_and_restart_equals_batch_merge(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    source = _split_feed(spark, 4, feed, parts=[0, 1])
    work = tempfile.mkdtemp(prefix="upsert-")
    ss.run_upsert(spark, source, f"{work}/log", f"{work}/ckpt", files_per_batch=1)
    assert ss.compact_log(spark, f"{work}/log") is not None  # snapshot of the first batches
    _split_feed(spark, 4, feed, parts=[2, 3])  # later reports arrive
    ss.run_upsert(spark, source, f"{work}/log", f"{work}/ckpt", files_per_batch=1)  # restart
    ss.run_upsert(spark, source, f"{work}/log", f"{work}/ckpt", files_per_batch=1)  # nothing new
    got = [tuple(r) for r in ss.current_table(spark, f"{work}/log").collect()]
    raw = read_input(spark, data_dir("sf0.001"), "daily_sales")
    want = [tuple(r) for r in current_history(raw).collect()]
    assert_rows_close(got, want)


def test_daily_totals_stream_equals_batch(spark):
    source = _split_feed(spark, 3)
    work = tempfile.mkdtemp(prefix="totals-")
    ss.run_daily_totals(spark, source, f"{work}/totals", f"{work}/ckpt")
    ss.run_daily_totals(spark, source, f"{work}/totals", f"{work}/ckpt")  # restart: nothing new
    got = [tuple(r) for r in ss.latest_totals(spark, f"{work}/totals").collect()]
    raw = read_input(spark, data_dir("sf0.001"), "daily_sales")
    want = [tuple(r) for r in daily_totals(current_history(raw)).collect()]
    assert_rows_close(got, want)


def test_arrival_monitor_stream_equals_batch(spark):
    source = _split_feed(spark, 3)
    work = tempfile.mkdtemp(prefix="monitor-")
    ss.run_monitor(spark, source, f"{work}/out", f"{work}/ckpt")
    ss.run_monitor(spark, source, f"{work}/out", f"{work}/ckpt")  # restart: nothing new
    got = [tuple(r) for r in ss.latest_monitor(spark, f"{work}/out").collect()]
    raw = read_input(spark, data_dir("sf0.001"), "daily_sales")
    want = [tuple(r) for r in ss.late_arrival_monitor(raw).collect()]
    assert_rows_close(got, want)


def test_each_batch_writes_the_new_totals_of_its_dates(spark, tmp_path):
    import datetime as dt

    day = dt.date(2024, 1, 1)
    for i, changes in enumerate(([(5.0, 1), (2.0, 1)], [(-5.0, 0)], [(-5.0, 0)])):
        ss._totals_batch(spark.createDataFrame([(day, *c) for c in changes], ss.TOTALS_DELTA), min(i, 1), str(tmp_path))
    got = spark.read.parquet(str(tmp_path)).orderBy("batch_id").select("total_sales", "n_rows").collect()
    assert [tuple(r) for r in got] == [(7.0, 2), (2.0, 2)]  # the last batch came twice
