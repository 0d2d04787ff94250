"""Feature jobs: side-table preparation, calendar, lags, rolling statistics,
label codes and the full training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.calendar import calendar_columns
from tidecast.operators import drift
from tidecast.operators import features as feat
from tidecast.operators.profile import CURRENT_HISTORY_SQL
from tidecast.plans.inputs import history, table, write_and_read
from tidecast.session import fresh_path
from tidecast.sources.tables import write_table
from tidecast.spec import LINEAR_FEATURES


def fill_oil_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fill_forward_backward(table(spark, data_dir, "oil_prices"))


def national_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.holiday_dates(table(spark, data_dir, "holiday_events"))


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history(spark, data_dir)
    dates = feat.holiday_dates(table(spark, data_dir, "holiday_events"))
    return feat.flag_holidays(h, dates).select("date", "store_nbr", "family", "is_holiday")


FLAG_HOLIDAYS_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
hol AS ({feat.NATIONAL_HOLIDAY_DATES_SQL})
SELECT h.date, h.store_nbr, h.family,
       (CASE WHEN hol.date IS NULL THEN 0 ELSE 1 END)::INTEGER AS is_holiday
FROM h LEFT JOIN hol ON h.date = hol.date"""


def join_store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history(spark, data_dir)
    return feat.join_stores(h, table(spark, data_dir, "stores")).select(
        "date", "store_nbr", "family", "sales", "city", "state", "type", "cluster")


JOIN_STORE_ATTRIBUTES_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL})
SELECT h.date, h.store_nbr, h.family, h.sales, s.city, s.state, s.type, s.cluster
FROM h LEFT JOIN stores s ON h.store_nbr = s.store_nbr"""


def append_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.append_horizon(history(spark, data_dir), table(spark, data_dir, "forecast_horizon"))


APPEND_HORIZON_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL})
SELECT id, date, store_nbr, family, sales, onpromotion, false AS is_horizon FROM h
UNION ALL
SELECT id, date, store_nbr, family, NULL::DOUBLE, onpromotion, true FROM forecast_horizon"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = (table(spark, data_dir, "daily_sales").select("date")
             .unionByName(table(spark, data_dir, "forecast_horizon").select("date"))
             .filter(F.col("date").isNotNull()).distinct())
    return dates.select("date", *calendar_columns("date"))


def _calendar_sql(d: str = "date") -> str:
    month_end = f"({d} = last_day({d}))"
    return f"""year({d})::INTEGER AS year, month({d})::INTEGER AS month,
       day({d})::INTEGER AS day, (isodow({d}) - 1)::INTEGER AS dayofweek,
       dayofyear({d})::INTEGER AS dayofyear, weekofyear({d})::INTEGER AS weekofyear,
       quarter({d})::INTEGER AS quarter,
       (CASE WHEN isodow({d}) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
       (CASE WHEN day({d}) = 1 THEN 1 ELSE 0 END)::INTEGER AS is_month_start,
       (CASE WHEN {month_end} THEN 1 ELSE 0 END)::INTEGER AS is_month_end,
       (CASE WHEN day({d}) = 15 OR {month_end} THEN 1 ELSE 0 END)::INTEGER AS is_payday"""


CALENDAR_FEATURES_SQL = f"""
SELECT date, {_calendar_sql()}
FROM (SELECT date FROM daily_sales UNION SELECT date FROM forecast_horizon) d
WHERE date IS NOT NULL"""


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select("date", "store_nbr", "family", "sales",
                                           *feat.lag_columns())


SALES_LAGS_SQL = f"WITH h AS ({CURRENT_HISTORY_SQL})\n{feat.SALES_LAGS_SQL_TEMPLATE}"


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select("date", "store_nbr", "family",
                                           *feat.rolling_columns())


ROLLING_STATS_SQL = f"WITH h AS ({CURRENT_HISTORY_SQL})\n{feat.ROLLING_STATS_SQL_TEMPLATE}"


def label_codes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Codes fitted on the history's labels; written to ``out_path``, a new folder unless given.

    The current history keeps every key of the feed, so the feed has the same labels.
    """
    codes = feat.fit_label_codes(table(spark, data_dir, "daily_sales"), table(spark, data_dir, "stores"))
    return write_and_read(codes, out_path, "label-codes")


FIT_LABEL_CODES_SQL = (f"WITH h AS ({CURRENT_HISTORY_SQL})\n"
                       f"SELECT * FROM ({feat.FIT_LABEL_CODES_SQL_TEMPLATE}) c")


def encode_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon rows encoded with the history's label codes."""
    codes = label_codes(spark, data_dir)
    rows = feat.join_stores(table(spark, data_dir, "forecast_horizon"),
                            table(spark, data_dir, "stores"))
    return feat.apply_label_codes(rows, codes).select(
        "id", "family_encoded", "city_encoded", "state_encoded", "type_encoded")


def training_rows(spark: SparkSession, data_dir: str, codes_path: str | None = None) -> DataFrame:
    """The rows of the training table, not yet computed and clustered by series.

    Jobs that read the table once build on these rows: columns that they don't
    use are never made, and windows and joins by series need no further shuffle.
    """
    return feat.training_features(
        table(spark, data_dir, "daily_sales"), table(spark, data_dir, "stores"),
        table(spark, data_dir, "oil_prices"), table(spark, data_dir, "holiday_events"),
        table(spark, data_dir, "store_traffic"), codes=label_codes(spark, data_dir, codes_path))


def build_training_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training table; it and its label codes are written to ``out_dir``, a new folder unless given."""
    out_dir = out_dir or fresh_path(spark, "training-features")
    return write_and_read(training_rows(spark, data_dir, f"{out_dir}/label_codes"), f"{out_dir}/train", "train")


def build_horizon_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The scoring table, written to ``out_path``, a new folder unless given."""
    rows = feat.horizon_features(
        table(spark, data_dir, "forecast_horizon"), table(spark, data_dir, "daily_sales"),
        table(spark, data_dir, "stores"), table(spark, data_dir, "oil_prices"),
        table(spark, data_dir, "holiday_events"), table(spark, data_dir, "store_traffic"))
    return write_and_read(rows, out_path, "horizon-features")


def write_feature_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the training table, the scoring table and the label codes as Parquet.

    The codes are fitted once and shared by both tables, so the scoring
    table is encoded exactly as the training table.  Earlier output is replaced.
    """
    raw = table(spark, data_dir, "daily_sales")
    stores = table(spark, data_dir, "stores")
    codes = feat.fit_label_codes(raw, stores)  # the feed has the same labels as the current history
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("label_codes", "train", "horizon")}
    write_table(codes, paths["label_codes"])
    codes = spark.read.parquet(paths["label_codes"])
    args = (stores, table(spark, data_dir, "oil_prices"), table(spark, data_dir, "holiday_events"),
            table(spark, data_dir, "store_traffic"))
    write_table(feat.training_features(raw, *args, codes=codes), paths["train"])
    write_table(feat.horizon_features(table(spark, data_dir, "forecast_horizon"), raw, *args,
                                      codes=codes), paths["horizon"])
    return paths


def horizon_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features look different on the days to forecast than in training, furthest apart first."""
    raw, codes = table(spark, data_dir, "daily_sales"), label_codes(spark, data_dir)
    sides = [table(spark, data_dir, n) for n in ("stores", "oil_prices", "holiday_events", "store_traffic")]
    rows = {"training": feat.training_features(raw, *sides, codes=codes),
            "horizon": feat.horizon_features(table(spark, data_dir, "forecast_horizon"), raw, *sides, codes=codes)}
    return drift.feature_drift(*[write_and_read(drift.comparable(r), None, f"drift-{name}") for name, r in rows.items()])


def feature_matrix(spark: SparkSession, data_dir: str, features=LINEAR_FEATURES) -> DataFrame:
    return feat.feature_matrix(training_rows(spark, data_dir), features)


def _row_sql(src: str, with_sales: bool) -> str:
    sales = "h.sales, " if with_sales else ""
    return f"""
  SELECT h.id, h.date, h.store_nbr, h.family, {sales}h.onpromotion, s.city, s.state, s.type,
         s.cluster, oil.dcoilwtico, coalesce(tx.transactions, 0)::BIGINT AS transactions,
         (CASE WHEN hol.date IS NULL THEN 0 ELSE 1 END)::INTEGER AS is_holiday,
         {_calendar_sql('h.date')},
         (CASE WHEN h.onpromotion > 0 THEN 1 ELSE 0 END)::INTEGER AS has_promotion,
         h.onpromotion AS promo_intensity,
         cf.code AS family_encoded, cc.code AS city_encoded, cs.code AS state_encoded,
         ct.code AS type_encoded
  FROM {src} h
  LEFT JOIN stores s ON h.store_nbr = s.store_nbr
  LEFT JOIN oil ON h.date = oil.date
  LEFT JOIN tx ON h.date = tx.date AND h.store_nbr = tx.store_nbr
  LEFT JOIN hol ON h.date = hol.date
  LEFT JOIN codes cf ON cf.column_name = 'family' AND cf.value = h.family
  LEFT JOIN codes cc ON cc.column_name = 'city' AND cc.value = s.city
  LEFT JOIN codes cs ON cs.column_name = 'state' AND cs.value = s.state
  LEFT JOIN codes ct ON ct.column_name = 'type' AND ct.value = s.type"""


def _window_sql(alias: str = "") -> str:
    a = alias
    parts = [f"coalesce(lag({a}sales, {k}) OVER w, 0)::DOUBLE AS sales_lag_{k}" for k in (1, 7, 14, 30)]
    for n in (7, 14, 30):
        frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        parts.append(f"coalesce(avg({a}sales) OVER {frame}, 0)::DOUBLE AS sales_rolling_mean_{n}")
        parts.append(f"coalesce(stddev_samp({a}sales) OVER {frame}, 0)::DOUBLE AS sales_rolling_std_{n}")
    return ",\n       ".join(parts)


_SIDE_SQL = f"""h AS ({CURRENT_HISTORY_SQL}),
oil AS ({feat.FILL_OIL_PRICES_SQL}),
tx AS (SELECT date, store_nbr, max(transactions) AS transactions FROM store_traffic
       WHERE date IS NOT NULL AND store_nbr IS NOT NULL GROUP BY date, store_nbr),
hol AS ({feat.NATIONAL_HOLIDAY_DATES_SQL}),
codes AS ({feat.FIT_LABEL_CODES_SQL_TEMPLATE})"""

TRAINING_FEATURES_SQL = f"""
WITH {_SIDE_SQL},
r AS ({_row_sql('h', True)})
SELECT id, date, store_nbr, family, sales, onpromotion, city, state, type, cluster, dcoilwtico,
       transactions, is_holiday, year, month, day, dayofweek, dayofyear, weekofyear, quarter,
       is_weekend, is_month_start, is_month_end, is_payday,
       {_window_sql()},
       has_promotion, promo_intensity, family_encoded, city_encoded, state_encoded, type_encoded
FROM r WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)"""

HORIZON_FEATURES_SQL = f"""
WITH {_SIDE_SQL},
r AS ({_row_sql('forecast_horizon', False)}),
tail AS (SELECT id, date, store_nbr, family, sales, false AS is_horizon FROM h
         QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) <= 30),
stack AS (SELECT * FROM tail UNION ALL
          SELECT id, date, store_nbr, family, NULL::DOUBLE, true FROM forecast_horizon),
win AS (SELECT id, is_horizon, {_window_sql()}
        FROM stack WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date))
SELECT r.id, r.date, r.store_nbr, r.family, r.onpromotion, r.city, r.state, r.type, r.cluster,
       r.dcoilwtico, r.transactions, r.is_holiday, r.year, r.month, r.day, r.dayofweek,
       r.dayofyear, r.weekofyear, r.quarter, r.is_weekend, r.is_month_start, r.is_month_end,
       r.is_payday, r.family_encoded, r.city_encoded, r.state_encoded, r.type_encoded,
       r.has_promotion, r.promo_intensity, win.sales_lag_1, win.sales_lag_7, win.sales_lag_14,
       win.sales_lag_30, win.sales_rolling_mean_7, win.sales_rolling_std_7,
       win.sales_rolling_mean_14, win.sales_rolling_std_14, win.sales_rolling_mean_30,
       win.sales_rolling_std_30
FROM r JOIN win ON r.id = win.id AND win.is_horizon"""

HORIZON_FEATURE_DRIFT_SQL = drift.FEATURE_DRIFT_SQL_TEMPLATE.format(
    training=TRAINING_FEATURES_SQL, horizon=HORIZON_FEATURES_SQL)

# The refreshed feature table's checked columns equal the full build.
INCREMENTAL_REFRESH_SQL = f"""
SELECT id, date, store_nbr, family, sales, sales_lag_1, sales_rolling_mean_7
FROM ({TRAINING_FEATURES_SQL}) t"""

FEATURE_MATRIX_SQL = f"""
SELECT id, [{", ".join(f"coalesce({c}::DOUBLE, 0)" for c in LINEAR_FEATURES)}] AS features,
       sales AS label
FROM ({TRAINING_FEATURES_SQL}) t"""

APPLY_LABEL_CODES_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}),
codes AS ({feat.FIT_LABEL_CODES_SQL_TEMPLATE})
SELECT f.id, cf.code AS family_encoded, cc.code AS city_encoded, cs.code AS state_encoded,
       ct.code AS type_encoded
FROM forecast_horizon f
LEFT JOIN stores s ON f.store_nbr = s.store_nbr
LEFT JOIN codes cf ON cf.column_name = 'family' AND cf.value = f.family
LEFT JOIN codes cc ON cc.column_name = 'city' AND cc.value = s.city
LEFT JOIN codes cs ON cs.column_name = 'state' AND cs.value = s.state
LEFT JOIN codes ct ON ct.column_name = 'type' AND ct.value = s.type"""
