"""Periods without sales reports, why they are missing, and what they may have held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.spec import SERIES

NEARBY_DAYS = 28


def missing_periods(history: DataFrame) -> DataFrame:
    """One row per run of days on which a series has no report, between its first and last day.

    ``cause`` is 'store_closed' if no series of the store has a report on the day, else
    'report_missing'; a run ends where the cause changes.  A missing day's estimate is the
    mean of the series' own sales on the same weekday up to four weeks before or after.
    ``expected_sales`` adds the estimates up, and is null if a day has none.

    Days are filled in between neighbouring rows of a series, and estimated by a window
    over the same partitioning, so the history is shuffled once by series and once, as
    distinct days, by store.
    """
    keys = list(SERIES.keys)
    by_date = Window.partitionBy(*keys).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.col("date"))
    days = (history.select(*keys, "date", "sales", until.alias("until"))
            .select(*keys, F.col("date").alias("reported"), "sales", F.explode(F.sequence("date", "until")).alias("date"))
            .withColumn("is_missing", F.col("date") != F.col("reported")))
    nearby = (Window.partitionBy(*keys, F.dayofweek("date")).orderBy(F.unix_date("date"))
              .rangeBetween(-NEARBY_DAYS, NEARBY_DAYS))
    estimate = F.avg(F.when(~F.col("is_missing"), F.col("sales"))).over(nearby)
    missing = days.withColumn("estimate", estimate).filter("is_missing").select(*keys, "date", "estimate")
    opened = history.select("store_nbr", "date").distinct().withColumn("opened", F.lit(True))
    cause = F.when(F.col("opened"), "report_missing").otherwise("store_closed")
    told = missing.join(opened, ["store_nbr", "date"], "left").withColumn("cause", cause)
    nth = F.row_number().over(Window.partitionBy(*keys, "cause").orderBy("date"))
    return (told.withColumn("run", F.date_sub("date", nth)).groupBy(*keys, "cause", "run")
            .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count("*").alias("n_days"),
                 F.when(F.count("estimate") == F.count("*"), F.sum("estimate")).alias("expected_sales"))
            .select(*keys, "from_date", "to_date", "cause", "n_days", "expected_sales"))


MISSING_PERIODS_SQL_TEMPLATE = """
WITH h AS ({history}),
span AS (SELECT store_nbr, family, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM h GROUP BY store_nbr, family),
gone AS (SELECT * FROM span ANTI JOIN h USING (store_nbr, family, date)),
told AS (SELECT g.store_nbr, g.family, g.date, avg(h.sales) AS estimate,
                CASE WHEN (g.store_nbr, g.date) IN (SELECT (store_nbr, date) FROM h) THEN 'report_missing'
                     ELSE 'store_closed' END AS cause
         FROM gone g LEFT JOIN h ON h.store_nbr = g.store_nbr AND h.family = g.family
           AND abs(h.date - g.date) IN (7, 14, 21, 28) GROUP BY ALL),
runs AS (SELECT *, date - row_number() OVER (PARTITION BY store_nbr, family, cause ORDER BY date)::INTEGER AS run
         FROM told)
SELECT store_nbr, family, min(date) AS from_date, max(date) AS to_date, cause, count(*) AS n_days,
       CASE WHEN count(estimate) = count(*) THEN sum(estimate) END AS expected_sales
FROM runs GROUP BY store_nbr, family, cause, run"""
