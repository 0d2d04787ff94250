"""Backtest jobs for the naive forecasters: holdout split, forecasts,
metrics, rankings, ensembles, fallbacks and time-fold cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators import as_known
from tidecast.operators import evaluate as ev
from tidecast.operators import forecast as fc
from tidecast.operators import sales_ranges
from tidecast.operators.profile import CURRENT_HISTORY_SQL
from tidecast.operators.splits import (
    HOLDOUT_SPLIT_SQL_TEMPLATE, expanding_folds as folds_of, fold_bounds,
    holdout_split as split_of,
)
from tidecast.plans.inputs import history, table
from tidecast.session import fresh_path
from tidecast.sources.tables import read_csv_table, read_predictions, write_predictions, write_table

NAIVE_MODELS = ("mean", "last", "seasonal_naive")


def split_history(spark: SparkSession, data_dir: str, size: int = 30) -> DataFrame:
    return split_of(history(spark, data_dir), size)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_history(spark, data_dir).select("date", "store_nbr", "family", "split", "h")


HOLDOUT_SPLIT_SQL = f"WITH h AS ({CURRENT_HISTORY_SQL})\n{HOLDOUT_SPLIT_SQL_TEMPLATE}"


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds_of(table(spark, data_dir, "daily_sales"))


def naive_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long forecasts of the three naive models on every series' holdout."""
    return fc.naive_forecasts(split_history(spark, data_dir))


def forecast_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.one_model(fc.naive_forecasts(split_history(spark, data_dir), models=("mean",)), "mean")


def forecast_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.one_model(fc.naive_forecasts(split_history(spark, data_dir), models=("last",)), "last")


def forecast_seasonal_naive(spark: SparkSession, data_dir: str, period: int = 7,
                            tail: str = "hold") -> DataFrame:
    f = fc.naive_forecasts(split_history(spark, data_dir), period, tail, models=("seasonal_naive",))
    return fc.one_model(f, "seasonal_naive")


def forecast_sales_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon sales as weekly repeats, with ranges that held 80 % of past sales, for orders and safety stock."""
    return sales_ranges.sales_ranges(history(spark, data_dir), table(spark, data_dir, "forecast_horizon"))


FORECAST_SALES_RANGES_SQL = sales_ranges.SALES_RANGES_SQL_TEMPLATE.format(history=CURRENT_HISTORY_SQL)


def naive_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = ev.series_metrics(naive_scored(spark, data_dir))
    return ev.rank_models(metrics).select("store_nbr", "family", "model", "rmse", "mae", "mape",
                                          "rank")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_metrics(naive_scored(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.forecast_vs_actual(naive_scored(spark, data_dir), NAIVE_MODELS)


def row_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.row_percentage_error(naive_scored(spark, data_dir))


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    e = fc.ensemble_mean(naive_scored(spark, data_dir), NAIVE_MODELS)
    return e.select("store_nbr", "family", "date", "model", "prediction")


def fallback_to_mean(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    split = split_history(spark, data_dir)
    f = fc.naive_forecasts(split, period, models=("seasonal_naive",), short_history="null")
    return fc.fallback_to_mean(f, split).select("store_nbr", "family", "date", "prediction",
                                                "is_fallback")


def pooled_board(scored: DataFrame) -> DataFrame:
    m = ev.error_metrics(scored)
    return m.select("model", "rmse", "mae", F.col("mape_filtered").alias("mape"))


def leaderboard(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Pooled board of the naive models merged with their ensemble, ranked by rmse.

    The board is written as headed CSV to ``out_path``, a new folder unless given,
    and read back, so nothing is computed twice.
    """
    out_path = out_path or fresh_path(spark, "leaderboard")
    scored = naive_scored(spark, data_dir)
    board = ev.merge_leaderboards(pooled_board(scored),
                                  pooled_board(fc.ensemble_mean(scored, NAIVE_MODELS)))
    write_table(board, out_path, "csv")
    return read_csv_table(spark, out_path, board.schema)


def best_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_per_metric(naive_model_selection(spark, data_dir))


def accuracy_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by_family(naive_model_selection(spark, data_dir))


def relative_improvement(spark: SparkSession, data_dir: str, baseline: str = "mean") -> DataFrame:
    return ev.relative_improvement(leaderboard(spark, data_dir), baseline)


def seasonal_cv(h: DataFrame, periods=(7, 14, 28), k: int = 3,
                keys=("store_nbr", "family"), dates: DataFrame | None = None) -> DataFrame:
    """Seasonal naive cross-validated on k expanding time folds, one row per period.

    A series is one array of days, bounded by the span of dates.  Each fold takes
    its training mean and last values from it, and only the days it validates on
    become rows again, so there is one shuffle by series and no copy of training
    rows.  ``dates`` may be any table with the same distinct dates as ``h`` (the raw
    feed has them: the history keeps every key).
    """
    bounds = fold_bounds(h if dates is None else dates, k).agg(
        F.collect_list(F.struct("fold", "start", "end")).alias("folds"))
    newest_first = F.sort_array(F.collect_list(F.struct("date", "sales")), asc=False)
    folds = (h.groupBy(*keys).agg(newest_first.alias("days")).crossJoin(F.broadcast(bounds))
             .select("days", F.explode("folds").alias("f"))
             .select("f.fold", F.filter("days", lambda d: d["date"] < F.col("f.start")).alias("train"),
                     F.filter("days", lambda d: d["date"].between(F.col("f.start"), F.col("f.end"))).alias("validate"))
             .filter((F.size("train") > 0) & (F.size("validate") > 0)))
    known = F.filter(F.col("train.sales"), lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda a, x: a + x)
    rows = (folds.select("fold", "validate", F.size("train").alias("n_train"),
                         F.try_divide(total, F.size(known)).alias("train_mean"),
                         F.slice(F.col("train.sales"), 1, max(periods)).alias("recent"))
            .select("fold", "n_train", "train_mean", "recent", F.size("validate").alias("n"),
                    F.posexplode("validate.sales").alias("back", "actual"))
            .withColumn("h", F.col("n") - F.col("back")))
    preds = F.array(*[F.struct(
        F.lit(p).alias("period"),
        F.when(F.col("n_train") < p, F.col("train_mean"))
        .otherwise(F.element_at("recent", fc.seasonal_position(F.col("h"), p).cast("int")))
        .alias("prediction")) for p in periods])
    scored = rows.select("fold", "actual", F.explode(preds).alias("p")).select(
        "fold", "actual", "p.period", "p.prediction")
    per_fold = ev.series_metrics(scored, by=("period", "fold"))
    return (per_fold.groupBy("period").agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"),
                                           F.avg("mape").alias("mape"))
            .select(F.col("period").cast("int").alias("period"), "rmse", "mae", "mape"))


def cross_validate_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_cv(history(spark, data_dir), dates=table(spark, data_dir, "daily_sales"))


def select_best_config(spark: SparkSession, data_dir: str, periods=(7, 14, 28)) -> DataFrame:
    trials = seasonal_cv(history(spark, data_dir), periods,
                         dates=table(spark, data_dir, "daily_sales"))
    order = F.array_position(F.array(*[F.lit(p) for p in periods]), F.col("period"))
    trials = trials.withColumn("position", order).withColumn(
        "name", F.concat(F.lit("period_"), F.col("period").cast("string")))
    return ev.select_best(trials).select("name", "period", "rmse", "mae", "mape")


def backtest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive forecasters month by month, trained on the reports of the time and in hindsight."""
    return as_known.backtest_as_known(table(spark, data_dir, "daily_sales"))


BACKTEST_AS_KNOWN_SQL = as_known.BACKTEST_AS_KNOWN_SQL_TEMPLATE.format(history=CURRENT_HISTORY_SQL)


def horizon_standins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and last-value predictions for every horizon row of a known series."""
    h = history(spark, data_dir)
    stats = h.groupBy("store_nbr", "family").agg(F.avg("sales").alias("mean"),
                                                 F.max_by("sales", "date").alias("last"))
    rows = table(spark, data_dir, "forecast_horizon").join(stats, ["store_nbr", "family"], "inner")
    return rows.select("id", F.explode(F.array(
        F.struct(F.lit("mean").alias("model"), F.col("mean").alias("sales")),
        F.struct(F.lit("last").alias("model"), F.col("last").alias("sales")))).alias("p")
    ).select("p.model", "id", "p.sales")


def write_forecast_outputs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the stand-in horizon predictions per model and read them back."""
    out_path = out_path or fresh_path(spark, "forecast-outputs")
    write_predictions(horizon_standins(spark, data_dir), out_path)
    return read_predictions(spark, out_path).select("model", "id", "sales")


# ---- SQL statements of the same results -------------------------------------------------

NAIVE_FORECASTS_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) AS b,
             count(*) OVER (PARTITION BY store_nbr, family) AS n FROM h),
t AS (SELECT store_nbr, family, date, sales, b - 30 AS back FROM p WHERE b > 30),
test AS (SELECT store_nbr, family, date, sales AS actual, (31 - b) AS h FROM p
         WHERE b <= 30 AND n > 30),
st AS (SELECT store_nbr, family, avg(sales) AS mean, count(*) AS n_train,
              arg_max(sales, date) AS last FROM t GROUP BY store_nbr, family),
f AS (
  SELECT test.store_nbr, test.family, test.date, test.h, test.actual, 'mean' AS model,
         st.mean AS prediction FROM test JOIN st USING (store_nbr, family)
  UNION ALL
  SELECT test.store_nbr, test.family, test.date, test.h, test.actual, 'last', st.last
  FROM test JOIN st USING (store_nbr, family)
  UNION ALL
  SELECT test.store_nbr, test.family, test.date, test.h, test.actual, 'seasonal_naive',
         CASE WHEN st.n_train < 7 THEN st.mean ELSE t.sales END
  FROM test JOIN st USING (store_nbr, family)
  LEFT JOIN t ON t.store_nbr = test.store_nbr AND t.family = test.family
             AND t.back = CASE WHEN test.h <= 7 THEN 8 - test.h ELSE 7 END)"""


def _naive_sql(body: str) -> str:
    return NAIVE_FORECASTS_SQL + "\n" + body


FORECAST_MEAN_SQL = _naive_sql(
    "SELECT store_nbr, family, date, model, prediction::DOUBLE AS prediction FROM f WHERE model = 'mean'")
FORECAST_LAST_VALUE_SQL = _naive_sql(
    "SELECT store_nbr, family, date, model, prediction::DOUBLE AS prediction FROM f WHERE model = 'last'")
FORECAST_SEASONAL_NAIVE_SQL = _naive_sql(
    "SELECT store_nbr, family, date, model, prediction::DOUBLE AS prediction FROM f "
    "WHERE model = 'seasonal_naive'")

_SERIES_METRICS = """
, m AS (SELECT store_nbr, family, model,
              sqrt(avg((actual - prediction) ^ 2)) AS rmse, avg(abs(actual - prediction)) AS mae,
              coalesce(100 * avg(CASE WHEN actual >= 1 THEN abs(actual - prediction) / actual END), 0)
                  AS mape
       FROM f GROUP BY store_nbr, family, model),
r AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family
                                   ORDER BY round(rmse, 9), model) AS rank
      FROM m)"""

NAIVE_MODEL_SELECTION_SQL = _naive_sql(_SERIES_METRICS + """
SELECT store_nbr, family, model, rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape::DOUBLE AS mape,
       rank::INTEGER AS rank FROM r""")

BEST_PER_METRIC_SQL = _naive_sql(_SERIES_METRICS + """
SELECT store_nbr, family, model,
       round(rmse, 9) = round(min(rmse) OVER s, 9) AS best_rmse,
       round(mae, 9) = round(min(mae) OVER s, 9) AS best_mae,
       round(mape, 9) = round(min(mape) OVER s, 9) AS best_mape
FROM r WINDOW s AS (PARTITION BY store_nbr, family)""")

ACCURACY_BY_FAMILY_SQL = _naive_sql(_SERIES_METRICS + """
SELECT family, model, count(*)::BIGINT AS n_series, avg(rmse)::DOUBLE AS mean_rmse,
       avg(mape)::DOUBLE AS mean_mape, max(rmse)::DOUBLE AS max_rmse,
       count(*) FILTER (WHERE rank = 1)::BIGINT AS wins
FROM r GROUP BY family, model""")

ERROR_METRICS_SQL = _naive_sql("""
SELECT model, count(*)::BIGINT AS n_rows, sqrt(avg((actual - prediction) ^ 2))::DOUBLE AS rmse,
       avg(abs(actual - prediction))::DOUBLE AS mae,
       (CASE WHEN count(*) FILTER (WHERE actual = 0) = 0
             THEN 100 * avg(abs(actual - prediction) / actual) END)::DOUBLE AS mape_plain,
       (100 * avg(abs(actual - prediction) / (actual + 1e-10)))::DOUBLE AS mape_epsilon,
       coalesce(100 * avg(CASE WHEN actual >= 1 THEN abs(actual - prediction) / actual END),
                0)::DOUBLE AS mape_filtered
FROM f GROUP BY model""")

FORECAST_VS_ACTUAL_SQL = _naive_sql("""
SELECT store_nbr, family, date, any_value(actual)::DOUBLE AS actual,
       max(prediction) FILTER (WHERE model = 'mean')::DOUBLE AS mean,
       max(prediction) FILTER (WHERE model = 'last')::DOUBLE AS last,
       max(prediction) FILTER (WHERE model = 'seasonal_naive')::DOUBLE AS seasonal_naive
FROM f GROUP BY store_nbr, family, date""")

ROW_PERCENTAGE_ERROR_SQL = _naive_sql("""
SELECT store_nbr, family, date, model,
       (CASE WHEN actual <> 0 THEN 100 * abs(actual - prediction) / actual END)::DOUBLE AS pct_error
FROM f""")

_ENSEMBLE = """
, e AS (SELECT store_nbr, family, date, any_value(actual) AS actual, 'ensemble' AS model,
              avg(CASE WHEN prediction < 0 THEN 0 ELSE prediction END) AS prediction
       FROM f GROUP BY store_nbr, family, date
       HAVING count(prediction) = 3)"""

ENSEMBLE_MEAN_SQL = _naive_sql(_ENSEMBLE + """
SELECT store_nbr, family, date, model, prediction::DOUBLE AS prediction FROM e""")

LEADERBOARD_SQL = _naive_sql(_ENSEMBLE + """
, b AS (SELECT model, sqrt(avg((actual - prediction) ^ 2)) AS rmse, avg(abs(actual - prediction)) AS mae,
              coalesce(100 * avg(CASE WHEN actual >= 1 THEN abs(actual - prediction) / actual END), 0)
                  AS mape
       FROM (SELECT model, actual, prediction FROM f UNION ALL
             SELECT model, actual, prediction FROM e) GROUP BY model)
SELECT model, rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape::DOUBLE AS mape,
       row_number() OVER (ORDER BY round(rmse, 9), model)::INTEGER AS rank FROM b""")

RELATIVE_IMPROVEMENT_SQL = LEADERBOARD_SQL.replace(
    "SELECT model, rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape::DOUBLE AS mape,\n"
    "       row_number() OVER (ORDER BY round(rmse, 9), model)::INTEGER AS rank FROM b",
    """, lb AS (SELECT *, row_number() OVER (ORDER BY round(rmse, 9), model) AS rank FROM b),
best AS (SELECT * FROM lb WHERE rank = 1), base AS (SELECT * FROM lb WHERE model = 'mean'),
v AS (SELECT 'rmse' AS metric, best.model AS best_model, base.rmse AS baseline_value,
             best.rmse AS best_value FROM best, base
      UNION ALL SELECT 'mae', best.model, base.mae, best.mae FROM best, base
      UNION ALL SELECT 'mape', best.model, base.mape, best.mape FROM best, base)
SELECT metric, best_model, baseline_value::DOUBLE AS baseline_value, best_value::DOUBLE AS best_value,
       (CASE WHEN baseline_value <> 0
             THEN 100 * (baseline_value - best_value) / baseline_value END)::DOUBLE AS gain_pct
FROM v""")

FALLBACK_TO_MEAN_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) AS b,
             count(*) OVER (PARTITION BY store_nbr, family) AS n FROM h),
t AS (SELECT store_nbr, family, date, sales, b - 30 AS back FROM p WHERE b > 30),
test AS (SELECT store_nbr, family, date, (31 - b) AS h FROM p WHERE b <= 30 AND n > 30),
st AS (SELECT store_nbr, family, avg(sales) AS mean, count(*) AS n_train FROM t
       GROUP BY store_nbr, family),
f AS (SELECT test.store_nbr, test.family, test.date, st.mean,
             CASE WHEN st.n_train >= 14 THEN t.sales END AS forecast
      FROM test JOIN st USING (store_nbr, family)
      LEFT JOIN t ON t.store_nbr = test.store_nbr AND t.family = test.family
                 AND t.back = CASE WHEN test.h <= 14 THEN 15 - test.h ELSE 14 END)
SELECT store_nbr, family, date, coalesce(forecast, mean)::DOUBLE AS prediction,
       forecast IS NULL AS is_fallback FROM f"""

_CV_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
d AS (SELECT DISTINCT date FROM h),
r AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
b AS (SELECT fold, min(date) AS start, max(date) AS stop FROM r, (SELECT unnest([1, 2, 3]) AS fold)
      WHERE pos >= n - (3 - fold + 1) * (n // 4) AND pos < n - (3 - fold + 1) * (n // 4) + n // 4
      GROUP BY fold),
tg AS (SELECT b.fold, h.store_nbr, h.family, h.date, h.sales,
              CASE WHEN h.date < b.start THEN 'train' ELSE 'validate' END AS role
       FROM h, b WHERE h.date <= b.stop),
rk AS (SELECT *, row_number() OVER (PARTITION BY fold, store_nbr, family, role ORDER BY date DESC) AS rn,
              count(*) OVER (PARTITION BY fold, store_nbr, family, role) AS cnt FROM tg),
st AS (SELECT fold, store_nbr, family, avg(sales) AS mean, count(*) AS n_train FROM rk
       WHERE role = 'train' GROUP BY fold, store_nbr, family),
v AS (SELECT fold, store_nbr, family, date, sales AS actual, cnt - rn + 1 AS h FROM rk
      WHERE role = 'validate'),
per AS (SELECT unnest([7, 14, 28]) AS period),
sc AS (SELECT v.fold, per.period, v.actual,
              CASE WHEN st.n_train < per.period THEN st.mean ELSE t.sales END AS prediction
       FROM v JOIN st USING (fold, store_nbr, family) CROSS JOIN per
       LEFT JOIN rk t ON t.role = 'train' AND t.fold = v.fold AND t.store_nbr = v.store_nbr
            AND t.family = v.family
            AND t.rn = CASE WHEN v.h <= per.period THEN per.period - v.h + 1 ELSE per.period END),
pf AS (SELECT period, fold, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
              avg(abs(actual - prediction)) AS mae,
              coalesce(100 * avg(CASE WHEN actual >= 1 THEN abs(actual - prediction) / actual END), 0)
                  AS mape
       FROM sc GROUP BY period, fold),
cv AS (SELECT period, avg(rmse) AS rmse, avg(mae) AS mae, avg(mape) AS mape FROM pf GROUP BY period)"""

CROSS_VALIDATE_NAIVE_SQL = _CV_SQL + """
SELECT period::INTEGER AS period, rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape::DOUBLE AS mape
FROM cv"""

SELECT_BEST_CONFIG_SQL = _CV_SQL + """
SELECT 'period_' || period AS name, period::INTEGER AS period, rmse::DOUBLE AS rmse,
       mae::DOUBLE AS mae, mape::DOUBLE AS mape
FROM cv WHERE mape IS NOT NULL ORDER BY mape, period LIMIT 1"""

WRITE_FORECAST_OUTPUTS_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
st AS (SELECT store_nbr, family, avg(sales) AS mean, arg_max(sales, date) AS last FROM h
       GROUP BY store_nbr, family)
SELECT 'mean' AS model, id, st.mean::DOUBLE AS sales FROM forecast_horizon JOIN st USING (store_nbr, family)
UNION ALL
SELECT 'last', id, st.last::DOUBLE FROM forecast_horizon JOIN st USING (store_nbr, family)"""
