"""Time splits of the panel: the per-series holdout and expanding folds.

Rows are counted, not days: the holdout is the last ``size`` rows of each
series.  Folds are cut over the distinct dates of the panel, a set bounded
by the calendar, so their bounds are computed on a tiny table and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import cut_lineage
from tidecast.spec import HOLDOUT_SIZE, SERIES, PanelSpec


def holdout_split(df: DataFrame, size: int = HOLDOUT_SIZE, spec: PanelSpec = SERIES) -> DataFrame:
    """Add ``split`` ('train'/'test'), ``h`` (1..size on test rows) and ``back``.

    ``back`` counts training rows from the end (1 = last training row) and is
    NULL on test rows.  A series of ``size`` rows or fewer is all test.
    """
    # In date order, like the lag windows, so that rows sorted for those aren't sorted again.
    w = Window.partitionBy(*spec.keys).orderBy(F.col(spec.time))
    everything = Window.partitionBy(*spec.keys)
    ranked = (df.withColumn("_n", F.count(F.lit(1)).over(everything))
              .withColumn("_back_all", F.col("_n").cast("int") - F.row_number().over(w) + 1))
    n_test = F.least(F.col("_n"), F.lit(size))
    is_test = F.col("_back_all") <= F.lit(size)
    return (ranked
            .withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
            .withColumn("h", F.when(is_test, n_test - F.col("_back_all") + 1).cast("int"))
            .withColumn("back", F.when(~is_test, F.col("_back_all") - F.lit(size)).cast("int"))
            .drop("_back_all", "_n"))


HOLDOUT_SPLIT_SQL_TEMPLATE = """
SELECT date, store_nbr, family,
       CASE WHEN b <= 30 THEN 'test' ELSE 'train' END AS split,
       (CASE WHEN b <= 30 THEN least(n, 30) - b + 1 END)::INTEGER AS h
FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) AS b,
             count(*) OVER (PARTITION BY store_nbr, family) AS n FROM h)"""


def fold_bounds(dates: DataFrame, k: int = 3, time: str = "date") -> DataFrame:
    """``(fold, start, end)`` of each validation block over the distinct dates.

    For n distinct dates and t = n // (k + 1), fold i validates on the t
    dates from 0-based position n - (k - i + 1) * t.
    """
    d = dates.select(F.col(time).alias("d")).filter(F.col("d").isNotNull()).distinct()
    ranked = d.withColumn("pos", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("d")) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    ranked = ranked.withColumn("n", n).withColumn("t", F.floor(F.col("n") / (k + 1)))
    folds = ranked.crossJoin(
        ranked.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("fold")))
    first = F.col("n") - (F.lit(k) - F.col("fold") + 1) * F.col("t")
    in_block = (F.col("pos") >= first) & (F.col("pos") < first + F.col("t"))
    return (folds.filter(in_block & (F.col("t") > 0)).groupBy("fold")
            .agg(F.min("d").alias("start"), F.max("d").alias("end")))


def expanding_folds(df: DataFrame, k: int = 3, time: str = "date") -> DataFrame:
    """``(fold, date, role)`` for every date a fold uses: 'train' before its
    validation block, 'validate' inside it."""
    bounds = F.broadcast(fold_bounds(df, k, time))
    d = df.select(F.col(time).alias("date")).filter(F.col("date").isNotNull()).distinct()
    tagged = d.crossJoin(bounds)
    role = (F.when(F.col("date") < F.col("start"), F.lit("train"))
            .when(F.col("date") <= F.col("end"), F.lit("validate")))
    return (tagged.withColumn("role", role).filter(F.col("role").isNotNull())
            .select(F.col("fold").cast("int").alias("fold"), "date", "role"))


EXPANDING_FOLDS_SQL = """
WITH d AS (SELECT DISTINCT date FROM daily_sales WHERE date IS NOT NULL),
r AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
f AS (SELECT unnest([1, 2, 3]) AS fold),
b AS (SELECT fold, min(date) AS start, max(date) AS stop FROM r, f
      WHERE pos >= n - (3 - fold + 1) * (n // 4) AND pos < n - (3 - fold + 1) * (n // 4) + n // 4
      GROUP BY fold)
SELECT b.fold::INTEGER AS fold, d.date,
       CASE WHEN d.date < b.start THEN 'train' ELSE 'validate' END AS role
FROM d, b WHERE d.date <= b.stop"""


def series_offsets(sizes: DataFrame, keys, partitions: int | None = None) -> DataFrame:
    """Add ``_offset`` (rows of all series ordered before this one) and ``_n`` (all rows).

    ``sizes`` holds one row per series with its row count ``_size``.  The
    series are range-partitioned by key, each partition numbers its own
    series, and a table with one row per partition gives every partition
    its starting offset, so no task sees more than one range of series.
    The partitioned table is checkpointed once, so both of its readers see
    the same partition of every series.  ``partitions`` fixes the number of
    ranges (default: Spark's shuffle partitioning, which adaptive execution
    may coalesce).
    """
    by_range = (sizes.repartitionByRange(partitions, *keys) if partitions
                else sizes.repartitionByRange(*keys))
    ranged = cut_lineage(by_range.withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy("_part").orderBy(*keys)
    local = ranged.withColumn("_local", F.sum("_size").over(inner) - F.col("_size"))
    parts = ranged.groupBy("_part").agg(F.sum("_size").alias("_part_size"))
    starts = (parts
              .withColumn("_start", F.sum("_part_size").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_n", F.sum("_part_size").over(
                  Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .select("_part", F.coalesce("_start", F.lit(0)).alias("_start"), "_n"))
    # One row per partition of the sizes table: bounded by the partition count.
    return (local.join(F.broadcast(starts), "_part")
            .select(*keys, "_size", (F.col("_start") + F.col("_local")).alias("_offset"), "_n"))


def row_folds(df: DataFrame, k: int = 3, spec: PanelSpec = SERIES,
              partitions: int | None = None) -> DataFrame:
    """Folds by row position in the table sorted by series key and time.

    This cuts the panel between series rather than in time; it exists to
    reproduce position-based splits.  Positions come from per-series counts
    and their running offsets (:func:`series_offsets`) plus a row number
    inside each series, so no window spans the whole panel.  Adds ``fold``
    and ``role`` ('train'/'validate').
    """
    keys = list(spec.keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    offsets = series_offsets(sizes, keys, partitions)
    w = Window.partitionBy(*keys).orderBy(spec.time)
    pos = df.join(offsets, keys).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(w) - 1)
    t = F.floor(F.col("_n") / (k + 1))
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    first = F.col("_n") - (F.lit(k) - F.col("fold") + 1) * t
    role = (F.when(F.col("_pos") < first, F.lit("train"))
            .when(F.col("_pos") < first + t, F.lit("validate")))
    return (folds.withColumn("role", role).filter(F.col("role").isNotNull())
            .drop("_size", "_offset", "_n", "_pos"))
