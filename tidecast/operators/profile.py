"""Profiles of the sales history and its side tables.

Each function takes already-read DataFrames (the current history ``h`` where
the profile is about current sales) and returns a small result.  Grouped
figures are aggregated before any join so that only one row per group
crosses a shuffle.  Each ``*_SQL`` constant states the same result in plain
SQL over the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.metrics import significant
from tidecast.operators.stats import summary_with_median

# Current history in SQL: per (date, store_nbr, family) the latest report.
CURRENT_HISTORY_SQL = """
SELECT date, store_nbr, family, id, sales, onpromotion, recorded_at
FROM daily_sales
QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family
                           ORDER BY recorded_at DESC, id DESC) = 1
"""


def _with_h(body: str) -> str:
    return f"WITH h AS ({CURRENT_HISTORY_SQL})\n{body}"


def dataset_overview(h: DataFrame) -> DataFrame:
    """Rows, distinct stores, distinct families and total sales of the history."""
    return h.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("store_nbr").alias("n_stores"),
        F.count_distinct("family").alias("n_families"),
        F.sum("sales").alias("total_sales"),
    )


DATASET_OVERVIEW_SQL = _with_h("""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT store_nbr)::BIGINT AS n_stores,
       count(DISTINCT family)::BIGINT AS n_families, sum(sales)::DOUBLE AS total_sales
FROM h""")


def stores_per_type(stores: DataFrame) -> DataFrame:
    """Number of stores rows per non-null store type."""
    return (stores.filter(F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_stores")))


STORES_PER_TYPE_SQL = """
SELECT type, count(*)::BIGINT AS n_stores FROM stores WHERE type IS NOT NULL GROUP BY type"""


def distinct_counts(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct non-null cities, states and types of stores, and families sold."""
    s = stores.agg(F.count_distinct("city").alias("n_cities"),
                   F.count_distinct("state").alias("n_states"),
                   F.count_distinct("type").alias("n_types"))
    f = sales.agg(F.count_distinct("family").alias("n_families"))
    return s.crossJoin(f)


DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT city) FROM stores)::BIGINT AS n_cities,
       (SELECT count(DISTINCT state) FROM stores)::BIGINT AS n_states,
       (SELECT count(DISTINCT type) FROM stores)::BIGINT AS n_types,
       (SELECT count(DISTINCT family) FROM daily_sales)::BIGINT AS n_families"""


def date_span(df: DataFrame, time: str = "date") -> DataFrame:
    """First and last date and the days between them, without adding one."""
    return (df.agg(F.min(time).alias("first_date"), F.max(time).alias("last_date"))
            .withColumn("span_days", F.datediff("last_date", "first_date").cast("int")))


DATE_SPAN_SQL = """
SELECT min(date) AS first_date, max(date) AS last_date,
       (max(date) - min(date))::INTEGER AS span_days
FROM daily_sales"""


def null_counts(tables: dict[str, DataFrame], only_nonzero: bool = False) -> DataFrame:
    """Missing values per table and column; NaN counts as missing.

    One aggregate pass per table, then an unpivot of that single row.
    """
    parts = []
    for name, df in tables.items():
        checks = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if field.dataType.typeName() in ("double", "float"):
                missing = missing | F.isnan(c)
            checks.append(F.count_if(missing).alias(field.name))
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *checks)
        long = wide.unpivot("__rows", [f.name for f in df.schema.fields],
                            "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("n_null").cast("long").alias("n_null"),
                                 F.col("__rows").cast("long").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_null") > 0) if only_nonzero else out


def sales_summary(spark, h: DataFrame) -> DataFrame:
    """Sum, per-row mean, exact median, max and min of sales (one row)."""
    s = summary_with_median(h, "sales")
    return spark.createDataFrame(
        [tuple(s[k] for k in ("total", "mean", "median", "max", "min"))],
        "total double, mean double, median double, max double, min double")


SALES_SUMMARY_SQL = _with_h("""
SELECT sum(sales)::DOUBLE AS total, avg(sales)::DOUBLE AS mean,
       median(sales)::DOUBLE AS median, max(sales)::DOUBLE AS max, min(sales)::DOUBLE AS min
FROM h""")


def negative_sales_share(h: DataFrame) -> DataFrame:
    """Rows with negative sales and their percentage of all rows."""
    return h.agg(F.count_if(F.col("sales") < 0).alias("negative_rows"),
                 F.count(F.lit(1)).alias("_n")).select(
        "negative_rows",
        F.try_divide(F.col("negative_rows") * 100.0, F.col("_n")).alias("negative_pct"))


NEGATIVE_SALES_SHARE_SQL = _with_h("""
SELECT count(*) FILTER (WHERE sales < 0)::BIGINT AS negative_rows,
       (100.0 * count(*) FILTER (WHERE sales < 0) / NULLIF(count(*), 0))::DOUBLE AS negative_pct
FROM h""")


def daily_totals(h: DataFrame) -> DataFrame:
    """Total sales and row count per date."""
    return h.groupBy("date").agg(F.sum("sales").alias("total_sales"),
                                 F.count(F.lit(1)).alias("n_rows"))


DAILY_TOTALS_SQL = _with_h("""
SELECT date, sum(sales)::DOUBLE AS total_sales, count(*)::BIGINT AS n_rows
FROM h GROUP BY date""")


def sales_by_store_type(h: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales, share and position per store type, largest first.

    Sales are summed per store before the join, so only one row per store
    meets the stores table.
    """
    per_store = h.groupBy("store_nbr").agg(F.sum("sales").alias("s"))
    typed = (per_store.join(stores.filter(F.col("type").isNotNull())
                            .select("store_nbr", "type"), "store_nbr", "inner")
             .groupBy("type").agg(F.sum("s").alias("total_sales")))
    everything = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(significant("total_sales").desc(), "type")
    return typed.select(
        "type", "total_sales",
        F.try_divide(F.col("total_sales") * 100.0,
                     F.sum("total_sales").over(everything)).alias("share_pct"),
        F.row_number().over(ordered).alias("position"))


SALES_BY_STORE_TYPE_SQL = _with_h("""
, t AS (SELECT s.type, sum(h.sales) AS total_sales FROM h JOIN stores s USING (store_nbr)
        WHERE s.type IS NOT NULL GROUP BY s.type)
SELECT type, total_sales::DOUBLE AS total_sales,
       (100.0 * total_sales / NULLIF(sum(total_sales) OVER (), 0))::DOUBLE AS share_pct,
       row_number() OVER (ORDER BY total_sales DESC, type)::INTEGER AS position
FROM t""")


def monthly_profile(h: DataFrame) -> DataFrame:
    """Mean sales per row for each month number, years pooled."""
    return (h.groupBy(F.month("date").alias("month"))
            .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("n_rows")))


MONTHLY_PROFILE_SQL = _with_h("""
SELECT month(date)::INTEGER AS month, avg(sales)::DOUBLE AS mean_sales, count(*)::BIGINT AS n_rows
FROM h GROUP BY 1""")


def weekday_profile(h: DataFrame) -> DataFrame:
    """Mean sales per row for each weekday, Monday = 0."""
    return (h.groupBy(F.weekday("date").alias("dayofweek"))
            .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("n_rows")))


WEEKDAY_PROFILE_SQL = _with_h("""
SELECT (isodow(date) - 1)::INTEGER AS dayofweek, avg(sales)::DOUBLE AS mean_sales,
       count(*)::BIGINT AS n_rows
FROM h GROUP BY 1""")


def promotion_flag(c: str = "onpromotion"):
    """1 when the promotion count is positive, else 0 (also when missing)."""
    return F.when(F.col(c) > 0, F.lit(1)).otherwise(F.lit(0))


def promotion_impact(h: DataFrame) -> DataFrame:
    """Mean sales of rows with and without a promotion."""
    return (h.groupBy(promotion_flag().alias("has_promotion"))
            .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("n_rows")))


PROMOTION_IMPACT_SQL = _with_h("""
SELECT (CASE WHEN onpromotion > 0 THEN 1 ELSE 0 END)::INTEGER AS has_promotion,
       avg(sales)::DOUBLE AS mean_sales, count(*)::BIGINT AS n_rows
FROM h GROUP BY 1""")


def daily_sales_with_oil(h: DataFrame, oil: DataFrame) -> DataFrame:
    """Per date with a recorded oil price: total sales and that price."""
    prices = (oil.filter(F.col("dcoilwtico").isNotNull() & ~F.isnan("dcoilwtico"))
              .groupBy("date").agg(F.min("dcoilwtico").alias("dcoilwtico")))
    return daily_totals(h).join(prices, "date", "inner").select("date", "total_sales", "dcoilwtico")


DAILY_SALES_WITH_OIL_SQL = _with_h("""
, p AS (SELECT date, min(dcoilwtico) AS dcoilwtico FROM oil_prices
        WHERE dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico) GROUP BY date)
SELECT h.date, sum(h.sales)::DOUBLE AS total_sales, p.dcoilwtico::DOUBLE AS dcoilwtico
FROM h JOIN p USING (date)
GROUP BY h.date, p.dcoilwtico""")


def pearson(x: str, y: str):
    """Sample Pearson correlation, NULL for fewer than two rows or zero variance."""
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(den > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_samp(x, y) / den)))


def oil_sales_correlation(h: DataFrame, oil: DataFrame) -> DataFrame:
    """Correlation between daily total sales and the oil price."""
    return daily_sales_with_oil(h, oil).agg(
        F.count(F.lit(1)).alias("n_days"),
        pearson("total_sales", "dcoilwtico").alias("correlation"))


OIL_SALES_CORRELATION_SQL = _with_h("""
, p AS (SELECT date, min(dcoilwtico) AS dcoilwtico FROM oil_prices
        WHERE dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico) GROUP BY date),
d AS (SELECT date, sum(sales) AS total_sales FROM h GROUP BY date),
j AS (SELECT d.total_sales, p.dcoilwtico FROM d JOIN p USING (date))
SELECT count(*)::BIGINT AS n_days,
       (CASE WHEN stddev_samp(total_sales) * stddev_samp(dcoilwtico) > 0
             THEN covar_samp(total_sales, dcoilwtico)
                  / (stddev_samp(total_sales) * stddev_samp(dcoilwtico)) END)::DOUBLE
           AS correlation
FROM j""")


def sales_quantiles_by_family(h: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sales per family with bounded memory per group.

    The rank error is at most ``n / accuracy`` per family.
    """
    return h.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("family", "n_rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"))


def top_groups(h: DataFrame, by: str = "family", k: int = 10) -> DataFrame:
    """The k groups with the largest total sales; ties to the smaller key."""
    totals = h.groupBy(by).agg(F.sum("sales").alias("total_sales"))
    top = totals.orderBy(significant("total_sales").desc(), F.col(by)).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(significant("total_sales").desc(), F.col(by))
    return top.select(by, "total_sales", F.row_number().over(w).alias("position"))


TOP_FAMILIES_SQL = _with_h("""
SELECT family, total_sales::DOUBLE AS total_sales, position::INTEGER AS position FROM (
  SELECT family, sum(sales) AS total_sales,
         row_number() OVER (ORDER BY sum(sales) DESC, family) AS position
  FROM h GROUP BY family)
WHERE position <= 10""")


def top_series(h: DataFrame) -> DataFrame:
    """The top store and the top family, found separately, and their joint rows."""
    store = top_groups(h, "store_nbr", 1).select("store_nbr")
    family = top_groups(h, "family", 1).select("family")
    pair = store.crossJoin(family)
    rows = (h.join(pair, ["store_nbr", "family"], "left_semi")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("sales"), F.lit(0.0)).alias("series_sales")))
    return pair.crossJoin(rows)


TOP_SERIES_SQL = _with_h("""
, s AS (SELECT store_nbr FROM h GROUP BY store_nbr ORDER BY sum(sales) DESC, store_nbr LIMIT 1),
f AS (SELECT family FROM h GROUP BY family ORDER BY sum(sales) DESC, family LIMIT 1)
SELECT s.store_nbr, f.family,
       (SELECT count(*) FROM h WHERE h.store_nbr = s.store_nbr AND h.family = f.family)::BIGINT
           AS n_rows,
       (SELECT coalesce(sum(sales), 0) FROM h
         WHERE h.store_nbr = s.store_nbr AND h.family = f.family)::DOUBLE AS series_sales
FROM s, f""")


def select_series(h: DataFrame, store_nbr: int, family: str) -> DataFrame:
    """Rows of one series, matched exactly, in date order."""
    return (h.filter((F.col("store_nbr") == F.lit(store_nbr)) & (F.col("family") == F.lit(family)))
            .select("date", "store_nbr", "family", "id", "sales", "onpromotion")
            .orderBy("date"))


def sample_rows(h: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, repeatable from ``seed``.

    Each row's draw is a 64-bit hash of ``(seed, id)``, uniform over the
    signed range.  Rows whose draw falls below a cutoff chosen to keep about
    5% more than ``n`` rows are the candidates; the ``n`` smallest draws among
    them win.  Only the candidates (about ``n`` rows) are ever ordered, so
    the cost does not grow with the number of partitions.
    """
    cols = ["id", "date", "store_nbr", "family", "sales", "onpromotion"]
    drawn = h.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("id")))
    total = h.count()
    if total <= n:
        return drawn.select(*cols)
    frac = min(1.0, 1.05 * n / total + 32.0 / total)
    while True:
        if frac >= 1.0:
            cand = drawn
        else:
            cutoff = int(-(2 ** 63) + frac * (2 ** 64))
            cand = drawn.filter(F.col("_draw") < F.lit(cutoff))
        if frac >= 1.0 or cand.count() >= n:
            return cand.orderBy("_draw", "id").limit(n).select(*cols)
        frac = min(1.0, frac * 1.5)


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in ``cols``; all columns by default."""
    cols = cols or df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.filter(cond)


DROP_MISSING_ROWS_SQL = """
SELECT date, dcoilwtico FROM oil_prices
WHERE date IS NOT NULL AND dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico)"""


def key_insights(h: DataFrame, stores: DataFrame, oil: DataFrame) -> DataFrame:
    """The one-row profile: span, counts, totals, oil correlation and top family."""
    base = h.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("store_nbr").alias("n_stores"),
        F.count_distinct("family").alias("n_families"),
        F.sum("sales").alias("total_sales"),
        F.count_if(F.col("sales") < 0).alias("negative_rows"))
    cities = stores.agg(F.count_distinct("city").alias("n_cities"))
    corr = oil_sales_correlation(h, oil).select(F.col("correlation").alias("oil_correlation"))
    top = top_groups(h, "family", 1).select(F.col("family").alias("top_family"),
                                            F.col("total_sales").alias("top_family_sales"))
    return (base.crossJoin(cities).crossJoin(corr).crossJoin(top).select(
        "first_date", "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        "n_stores", "n_cities", "n_families", "total_sales", "oil_correlation",
        "negative_rows", "top_family", "top_family_sales"))


def series_inventory(h: DataFrame, holdout: int = 30) -> DataFrame:
    """Per series: dates, length, missing days, zero share, mean and total."""
    return h.groupBy("store_nbr", "family").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(F.col("sales") == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.avg("sales").alias("mean_sales"), F.sum("sales").alias("total_sales"),
    ).select(
        "store_nbr", "family", "first_date", "last_date", "n_rows",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_rows")).cast("long")
        .alias("missing_days"),
        "zero_share", "mean_sales", "total_sales",
        (F.col("n_rows") > holdout).alias("has_training_rows"))


SERIES_INVENTORY_SQL = _with_h("""
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date,
       count(*)::BIGINT AS n_rows,
       ((max(date) - min(date)) + 1 - count(*))::BIGINT AS missing_days,
       avg(CASE WHEN sales = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS zero_share,
       avg(sales)::DOUBLE AS mean_sales, sum(sales)::DOUBLE AS total_sales,
       count(*) > 30 AS has_training_rows
FROM h GROUP BY store_nbr, family""")


def _null_counts_sql() -> str:
    from tidecast.sources.tables import SCHEMAS

    parts = []
    for name in ("daily_sales", "forecast_horizon", "stores", "store_traffic", "oil_prices",
                 "holiday_events"):
        for f in SCHEMAS[name].fields:
            missing = f"{f.name} IS NULL"
            if f.dataType.typeName() == "double":
                missing += f" OR isnan({f.name})"
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {missing})::BIGINT AS n_null, "
                         f"count(*)::BIGINT AS n_rows FROM {name}")
    return "\nUNION ALL\n".join(parts)


# Missing values per column of the six inputs (NaN counts as missing).
NULL_COUNTS_SQL = _null_counts_sql()

EDA_KEY_INSIGHTS_SQL = _with_h("""
, p AS (SELECT date, min(dcoilwtico) AS price FROM oil_prices
        WHERE dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico) GROUP BY date),
d AS (SELECT date, sum(sales) AS total FROM h GROUP BY date),
j AS (SELECT d.total, p.price FROM d JOIN p USING (date)),
tf AS (SELECT family, sum(sales) AS s FROM h GROUP BY family ORDER BY s DESC, family LIMIT 1)
SELECT min(h.date) AS first_date, max(h.date) AS last_date,
       (max(h.date) - min(h.date))::INTEGER AS span_days,
       count(DISTINCT h.store_nbr)::BIGINT AS n_stores,
       (SELECT count(DISTINCT city) FROM stores)::BIGINT AS n_cities,
       count(DISTINCT h.family)::BIGINT AS n_families, sum(h.sales)::DOUBLE AS total_sales,
       (SELECT CASE WHEN stddev_samp(total) * stddev_samp(price) > 0
                    THEN covar_samp(total, price) / (stddev_samp(total) * stddev_samp(price)) END
        FROM j)::DOUBLE AS oil_correlation,
       count(*) FILTER (WHERE h.sales < 0)::BIGINT AS negative_rows,
       (SELECT family FROM tf) AS top_family, (SELECT s FROM tf)::DOUBLE AS top_family_sales
FROM h""")

SELECT_SERIES_SQL = _with_h("""
, s AS (SELECT store_nbr FROM h GROUP BY store_nbr ORDER BY sum(sales) DESC, store_nbr LIMIT 1),
f AS (SELECT family FROM h GROUP BY family ORDER BY sum(sales) DESC, family LIMIT 1)
SELECT date, store_nbr, family, id, sales, onpromotion FROM h
WHERE store_nbr = (SELECT store_nbr FROM s) AND family = (SELECT family FROM f)""")
