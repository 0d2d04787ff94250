"""Ranges for horizon sales, from how far earlier weekly repeats have been off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.spec import SERIES

COVERAGE = 0.8


def _quantile(ordered: Column, share: float) -> Column:
    """A quantile of a sorted array, interpolated between ranks; null if it is empty."""
    rank = (F.size(ordered) - 1) * F.lit(share)
    low = F.floor(rank).cast("int")
    below, above = F.get(ordered, low), F.get(ordered, F.ceil(rank).cast("int"))
    return below + (above - below) * (rank - low)


def sales_ranges(history: DataFrame, horizon: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Per horizon row the sales some whole weeks of rows before, and a range around them.

    Horizon rows of a series follow its history.  Each repeats the row 7, 14, 21 ...
    rows before it, the nearest of these that is history.  The same repeat is made for
    every history row that can have one; the quantiles of its errors, leaving out equal
    shares at both ends, make the range.  Without a row to repeat all values are null.

    A series is one array of sales, bounded by the span of dates, so nothing is joined
    row by row: one shuffle of the history serves every distance.
    """
    keys = list(SERIES.keys)
    past = history.groupBy(*keys).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("date", "sales"))), lambda r: r["sales"]).alias("past"))
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("date", "id"))
    asked = horizon.select("id", *keys, "date", step.alias("step")).withColumn(
        "reach", (F.ceil(F.col("step") / 7) * 7).cast("int"))
    errors = F.filter(F.transform("past", lambda x, i: F.when(
        i >= F.col("reach"), x - F.get("past", i - F.col("reach")))), lambda e: e.isNotNull())
    spread = (asked.select(*keys, "reach").distinct().join(past, keys)
              .select(*keys, "reach", "past", F.sort_array(errors).alias("errors"))
              .select(*keys, "reach", F.slice("past", -F.least("reach", F.size("past")), F.col("reach")).alias("last"),
                      F.size("errors").cast("long").alias("n_errors"),
                      _quantile(F.col("errors"), (1 - coverage) / 2).alias("under"),
                      _quantile(F.col("errors"), (1 + coverage) / 2).alias("over")))
    repeated = F.get("last", F.col("step") - 1 - F.col("reach") + F.size("last"))
    told = asked.join(spread, [*keys, "reach"], "left").withColumn("repeated", repeated)

    def sold(value: Column) -> Column:
        return F.when(value.isNotNull(), F.round(F.greatest(value, F.lit(0.0)), 4))

    return told.select(
        "id", *keys, "date", sold(F.col("repeated")).alias("forecast"),
        sold(F.col("repeated") + F.col("under")).alias("low"), sold(F.col("repeated") + F.col("over")).alias("high"),
        F.coalesce("n_errors", F.lit(0).cast("long")).alias("n_errors"))


SALES_RANGES_SQL_TEMPLATE = """
WITH h AS ({history}),
s AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS nth,
             count(*) OVER (PARTITION BY store_nbr, family) AS n FROM h),
f AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date, id) AS step FROM forecast_horizon),
a AS (SELECT *, (7 * ceil(step / 7))::BIGINT AS reach FROM f),
e AS (SELECT r.store_nbr, r.family, r.reach, count(x.sales - y.sales) AS n_errors,
             quantile_cont(x.sales - y.sales, 0.1) AS under, quantile_cont(x.sales - y.sales, 0.9) AS over
      FROM (SELECT DISTINCT store_nbr, family, reach FROM a) r JOIN s x USING (store_nbr, family)
      JOIN s y ON y.store_nbr = x.store_nbr AND y.family = x.family AND y.nth = x.nth - r.reach GROUP BY ALL)
SELECT a.id, a.store_nbr, a.family, a.date,
       CASE WHEN s.sales IS NOT NULL THEN round(greatest(s.sales, 0), 4) END AS forecast,
       CASE WHEN s.sales + under IS NOT NULL THEN round(greatest(s.sales + under, 0), 4) END AS low,
       CASE WHEN s.sales + over IS NOT NULL THEN round(greatest(s.sales + over, 0), 4) END AS high,
       coalesce(n_errors, 0) AS n_errors
FROM a LEFT JOIN s ON s.store_nbr = a.store_nbr AND s.family = a.family AND s.nth = s.n + a.step - a.reach
LEFT JOIN e ON e.store_nbr = a.store_nbr AND e.family = a.family AND e.reach = a.reach"""
