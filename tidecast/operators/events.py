"""What calendar events do to sales, against ordinary days nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEARBY_DAYS = 28


def _place(name: str | Column) -> Column:
    """A place name for comparison: case and white space at both ends don't count."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def holiday_impact(history: DataFrame, stores: DataFrame, events: DataFrame) -> DataFrame:
    """Mean sales of store-days with each kind of event, and what ordinary days nearby led to expect.

    A national event applies to every store, a regional or local one to the
    stores of its state or city.  A store-day without events is ordinary.  A day's
    expected total is the mean of the same store's ordinary days on the same
    weekday, up to four weeks before or after.  The calendar has one row per
    date and is broadcast; sales are added up per store and day before anything else.
    """
    totals = history.groupBy("store_nbr", "date").agg(F.sum("sales").alias("total"))
    calendar = events.groupBy("date").agg(F.collect_set(F.struct(
        "locale", "type", _place("locale_name").alias("place"))).alias("events"))
    places = stores.select("store_nbr", _place("state").alias("state"), _place("city").alias("city"))

    def applies(event: Column) -> Column:
        return F.coalesce((event["locale"] == "National")
                          | ((event["locale"] == "Regional") & (event["place"] == F.col("state")))
                          | ((event["locale"] == "Local") & (event["place"] == F.col("city"))), F.lit(False))

    kinds = F.array_distinct(F.transform(F.filter("events", applies), lambda e: F.struct(
        e["locale"].alias("locale"), e["type"].alias("type"))))
    days = (totals.join(places, "store_nbr", "left").join(F.broadcast(calendar), "date", "left")
            .select("store_nbr", "date", "total", F.coalesce(F.size(kinds), F.lit(0)).alias("n_events"), kinds.alias("kinds")))
    nearby = (Window.partitionBy("store_nbr", F.dayofweek("date")).orderBy(F.unix_date("date"))
              .rangeBetween(-NEARBY_DAYS, NEARBY_DAYS))
    expected = F.avg(F.when(F.col("n_events") <= 0, F.col("total"))).over(nearby)
    return (days.withColumn("expected", expected).filter("n_events > 0 and expected is not null")
            .select("total", "expected", F.explode("kinds").alias("kind"))
            .groupBy("kind.locale", "kind.type")
            .agg(F.count("*").alias("n_store_days"), F.avg("total").alias("mean_sales"),
                 F.avg("expected").alias("expected_sales"))
            .withColumn("lift_pct", F.when(F.col("expected_sales") != 0, 100.0 * (
                F.col("mean_sales") - F.col("expected_sales")) / F.col("expected_sales"))))


HOLIDAY_IMPACT_SQL_TEMPLATE = r"""
WITH h AS ({history}),
t AS (SELECT store_nbr, date, sum(sales) AS total FROM h GROUP BY ALL),
s AS (SELECT store_nbr, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state,
             lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city FROM stores),
e AS (SELECT DISTINCT date, locale, type, lower(regexp_replace(locale_name, '^\s+|\s+$', '', 'g')) AS place
      FROM holiday_events),
k AS (SELECT DISTINCT t.store_nbr, t.date, e.locale, e.type FROM t LEFT JOIN s USING (store_nbr) JOIN e ON t.date = e.date
      AND (locale = 'National' OR locale = 'Regional' AND place = state OR locale = 'Local' AND place = city)),
ordinary AS (SELECT * FROM t WHERE (store_nbr, date) NOT IN (SELECT (store_nbr, date) FROM k)),
x AS (SELECT t.store_nbr, t.date, t.total, avg(o.total) AS expected FROM t JOIN ordinary o
      ON t.store_nbr = o.store_nbr AND abs(date_diff('day', t.date, o.date)) IN (0, 7, 14, 21, 28) GROUP BY ALL)
SELECT locale, type, count(*) AS n_store_days, avg(total) AS mean_sales, avg(expected) AS expected_sales,
       CASE WHEN avg(expected) <> 0 THEN 100 * (avg(total) - avg(expected)) / avg(expected) END AS lift_pct
FROM k JOIN x USING (store_nbr, date) GROUP BY ALL"""
