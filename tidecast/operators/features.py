"""Model features of the sales panel: side-table joins, calendar, lags,
rolling statistics, promotion flags and label codes.

Plan shape for the training table (see :func:`training_features`): the feed is
shuffled once, by store, while its rows are narrow; that shuffle serves the pick
of the current reports, every lag and rolling column and the join of the
traffic counts.  Stores and label codes are joined by Spark's size-based strategy
(broadcast while small), and the fixed-size side tables (oil prices, holiday
dates) are broadcast.  A store's history is bounded by its families and the
fixed date span, and repeated reports are merged while they are sorted, so a
task needs bounded memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import calendar_columns
from tidecast.operators.history import HISTORY_COLUMNS, latest_report, load_store_traffic
from tidecast.operators.profile import promotion_flag
from tidecast.spec import LAGS, SERIES, WINDOWS, PanelSpec

CODED_COLUMNS = ("family", "city", "state", "type")


def series_window(spec: PanelSpec = SERIES) -> Window:
    return Window.partitionBy(*spec.keys).orderBy(spec.time)


def fill_forward_backward(df: DataFrame, col: str = "dcoilwtico", time: str = "date",
                          keys: tuple[str, ...] = ()) -> DataFrame:
    """Carry the last known value forward; a leading gap takes the first known value.

    Without keys the window spans the whole table, so use it only on
    calendar-sized tables such as the daily oil price.
    """
    base = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = base.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    whole = base.orderBy(time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.when(~F.isnan(col), F.col(col))
    return df.withColumn(col, F.coalesce(F.last(value, True).over(running),
                                         F.first(value, True).over(whole)))


FILL_OIL_PRICES_SQL = """
SELECT date, coalesce(
    last_value(CASE WHEN NOT isnan(dcoilwtico) THEN dcoilwtico END IGNORE NULLS)
        OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(CASE WHEN NOT isnan(dcoilwtico) THEN dcoilwtico END IGNORE NULLS)
        OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))::DOUBLE
    AS dcoilwtico
FROM oil_prices"""


def holiday_dates(events: DataFrame, locale: str = "National") -> DataFrame:
    """Distinct dates with at least one event row of the given locale."""
    return events.filter(F.col("locale") == F.lit(locale)).select("date").distinct()


NATIONAL_HOLIDAY_DATES_SQL = """
SELECT DISTINCT date FROM holiday_events WHERE locale = 'National'"""


def flag_holidays(df: DataFrame, dates: DataFrame, name: str = "is_holiday") -> DataFrame:
    """Add a 0/1 flag for rows whose date is in ``dates``; keeps the row count.

    ``dates`` is distinct and bounded by the calendar, so it is broadcast.
    """
    marks = F.broadcast(dates.select("date").distinct().withColumn("_hol", F.lit(1)))
    return (df.join(marks, "date", "left")
            .withColumn(name, F.coalesce(F.col("_hol"), F.lit(0))).drop("_hol"))


def join_stores(df: DataFrame, stores: DataFrame, how: str = "left") -> DataFrame:
    """Add city, state, type and cluster on store_nbr.

    The stores table grows with the business, so no broadcast is forced:
    Spark broadcasts it when its measured size is under the threshold.
    """
    return df.join(stores.select("store_nbr", "city", "state", "type", "cluster"),
                   "store_nbr", how)


def lag_columns(lags=LAGS, spec: PanelSpec = SERIES, fill: float | None = 0.0) -> list[Column]:
    """``sales_lag_k``: the target k rows earlier in the series."""
    w = series_window(spec)
    out = []
    for k in lags:
        c = F.lag(spec.target, k).over(w)
        out.append((F.coalesce(c, F.lit(fill)) if fill is not None else c)
                   .alias(f"{spec.target}_lag_{k}"))
    return out


def rolling_columns(windows=WINDOWS, spec: PanelSpec = SERIES,
                    fill: float | None = 0.0) -> list[Column]:
    """Mean and sample deviation of the n rows before the current one."""
    out = []
    for n in windows:
        w = series_window(spec).rowsBetween(-n, -1)
        mean = F.avg(spec.target).over(w)
        std = F.stddev_samp(spec.target).over(w)
        if fill is not None:
            mean, std = F.coalesce(mean, F.lit(fill)), F.coalesce(std, F.lit(fill))
        out += [mean.alias(f"{spec.target}_rolling_mean_{n}"),
                std.alias(f"{spec.target}_rolling_std_{n}")]
    return out


def add_lags(df: DataFrame, lags=LAGS, spec: PanelSpec = SERIES) -> DataFrame:
    return df.select("*", *lag_columns(lags, spec))


def add_rolling(df: DataFrame, windows=WINDOWS, spec: PanelSpec = SERIES) -> DataFrame:
    return df.select("*", *rolling_columns(windows, spec))


SALES_LAGS_SQL_TEMPLATE = """
SELECT date, store_nbr, family, sales,
       coalesce(lag(sales, 1) OVER w, 0)::DOUBLE AS sales_lag_1,
       coalesce(lag(sales, 7) OVER w, 0)::DOUBLE AS sales_lag_7,
       coalesce(lag(sales, 14) OVER w, 0)::DOUBLE AS sales_lag_14,
       coalesce(lag(sales, 30) OVER w, 0)::DOUBLE AS sales_lag_30
FROM h WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)"""

ROLLING_STATS_SQL_TEMPLATE = """
SELECT date, store_nbr, family,
  coalesce(avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_mean_7,
  coalesce(stddev_samp(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_std_7,
  coalesce(avg(sales) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_mean_14,
  coalesce(stddev_samp(sales) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_std_14,
  coalesce(avg(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_mean_30,
  coalesce(stddev_samp(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sales_rolling_std_30
FROM h WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)"""


def fit_label_codes(h: DataFrame, stores: DataFrame, cols=CODED_COLUMNS) -> DataFrame:
    """Codes 0..n-1 per column for the distinct non-null values seen on history rows.

    Values sort by code point (Spark compares strings by UTF-8 bytes, which
    is the same order).  Store attributes count only for stores that have
    history rows.  The distinct values are few, so the numbering window runs
    over a tiny table.
    """
    store_cols = [c for c in cols if c != "family"]
    parts = []
    if "family" in cols:
        parts.append(h.select(F.lit("family").alias("column_name"),
                              F.col("family").alias("value")).distinct())
    if store_cols:
        sold = h.select("store_nbr").distinct()
        s = stores.join(sold, "store_nbr", "left_semi")
        long = s.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in store_cols])).alias("kv")).select("kv.*").distinct()
        parts.append(long)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.filter(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_label_codes(df: DataFrame, codes: DataFrame, cols=CODED_COLUMNS,
                      strict: bool = True) -> DataFrame:
    """Add ``<col>_encoded`` from fitted codes; an unseen non-null value fails the job."""
    out = df
    for c in cols:
        m = codes.filter(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(m, F.col(c) == F.col(f"_v_{c}"), "left")
        code = F.col(f"_c_{c}")
        if strict:
            code = F.when(F.col(c).isNotNull() & code.isNull(),
                          F.raise_error(F.concat(F.lit(f"unseen {c} label: "), F.col(c)))
                          ).otherwise(code)
        out = out.withColumn(f"{c}_encoded", code.cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


FIT_LABEL_CODES_SQL_TEMPLATE = """
WITH v AS (
  SELECT DISTINCT 'family' AS column_name, family AS value FROM h
  UNION SELECT DISTINCT 'city', s.city FROM stores s WHERE s.store_nbr IN (SELECT store_nbr FROM h)
  UNION SELECT DISTINCT 'state', s.state FROM stores s WHERE s.store_nbr IN (SELECT store_nbr FROM h)
  UNION SELECT DISTINCT 'type', s.type FROM stores s WHERE s.store_nbr IN (SELECT store_nbr FROM h))
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM v WHERE value IS NOT NULL"""


def append_horizon(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """History rows plus horizon rows with NULL sales, marked by ``is_horizon``."""
    cols = ["id", "date", "store_nbr", "family", "sales", "onpromotion"]
    hist = history.select(*cols, F.lit(False).alias("is_horizon"))
    fut = horizon.select("id", "date", "store_nbr", "family",
                         F.lit(None).cast("double").alias("sales"), "onpromotion",
                         F.lit(True).alias("is_horizon"))
    return hist.unionByName(fut)


TRAINING_COLUMNS = [
    "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "type",
    "cluster", "dcoilwtico", "transactions", "is_holiday", "year", "month", "day",
    "dayofweek", "dayofyear", "weekofyear", "quarter", "is_weekend", "is_month_start",
    "is_month_end", "is_payday", "sales_lag_1", "sales_lag_7", "sales_lag_14", "sales_lag_30",
    "sales_rolling_mean_7", "sales_rolling_std_7", "sales_rolling_mean_14",
    "sales_rolling_std_14", "sales_rolling_mean_30", "sales_rolling_std_30", "has_promotion",
    "promo_intensity", "family_encoded", "city_encoded", "state_encoded", "type_encoded",
]

HORIZON_COLUMNS = [
    "id", "date", "store_nbr", "family", "onpromotion", "city", "state", "type", "cluster",
    "dcoilwtico", "transactions", "is_holiday", "year", "month", "day", "dayofweek",
    "dayofyear", "weekofyear", "quarter", "is_weekend", "is_month_start", "is_month_end",
    "is_payday", "family_encoded", "city_encoded", "state_encoded", "type_encoded",
    "has_promotion", "promo_intensity", "sales_lag_1", "sales_lag_7", "sales_lag_14",
    "sales_lag_30", "sales_rolling_mean_7", "sales_rolling_std_7", "sales_rolling_mean_14",
    "sales_rolling_std_14", "sales_rolling_mean_30", "sales_rolling_std_30",
]


def _row_covariates(df: DataFrame, stores: DataFrame, oil: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Store attributes, filled oil price, holiday flag, calendar and promotion columns."""
    filled_oil = F.broadcast(fill_forward_backward(oil))  # fixed size: one row per day
    out = join_stores(df, stores)
    out = out.join(filled_oil, "date", "left")
    out = flag_holidays(out, holiday_dates(events))
    return out.select("*", *calendar_columns("date"),
                      promotion_flag().alias("has_promotion"),
                      F.col("onpromotion").alias("promo_intensity"))


def with_traffic(df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add the store-day transactions count, 0 when the traffic table lacks the day.

    A store's counts are joined as one map of its days, so rows that are
    clustered by store are not shuffled again.
    """
    by_day = F.map_from_entries(F.collect_list(F.struct("date", "transactions")))
    counts = load_store_traffic(traffic).groupBy("store_nbr").agg(by_day.alias("_counts"))
    return (df.join(counts, "store_nbr", "left")
            .withColumn("transactions", F.coalesce(F.col("_counts")[F.col("date")], F.lit(0)).cast("long"))
            .drop("_counts"))


def clustered_history(raw: DataFrame) -> DataFrame:
    """The current history after one shuffle by store, sorted by series and day for windows that follow."""
    return latest_report(raw.select(*HISTORY_COLUMNS).repartition("store_nbr"), [*SERIES.keys, SERIES.time])


def training_features(raw: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame,
                      traffic: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The 40-column training table: one row per current-history row.

    Rows stay clustered by store, and so by series, for windows that follow.
    """
    h = clustered_history(raw)
    if codes is None:
        # The current history keeps every key of the feed, so the feed's
        # distinct labels are the history's; fitting on the feed skips the dedupe.
        codes = fit_label_codes(raw, stores)
    rows = h.drop("recorded_at").select("*", *lag_columns(), *rolling_columns())
    rows = with_traffic(rows, traffic)
    rows = _row_covariates(rows, stores, oil, events)
    rows = apply_label_codes(rows, codes)
    return rows.select(*TRAINING_COLUMNS)


def horizon_window_features(history: DataFrame, horizon: DataFrame, depth: int = 30,
                            spec: PanelSpec = SERIES) -> DataFrame:
    """Lag and rolling columns of horizon rows from the last ``depth`` history rows.

    History is trimmed to its tail first (a top-n per series), then stacked
    with the horizon; horizon targets are unknown, so lags reaching into the
    horizon and windows without known values become 0.
    """
    tail_w = Window.partitionBy(*spec.keys).orderBy(F.col(spec.time).desc())
    tail = (history.withColumn("_back", F.row_number().over(tail_w))
            .filter(F.col("_back") <= depth).drop("_back"))
    stacked = append_horizon(tail, horizon)
    feats = stacked.select("id", "is_horizon", *lag_columns(spec=spec),
                           *rolling_columns(spec=spec))
    return feats.filter(F.col("is_horizon")).drop("is_horizon")


def horizon_features(horizon: DataFrame, raw: DataFrame, stores: DataFrame, oil: DataFrame,
                     events: DataFrame, traffic: DataFrame,
                     codes: DataFrame | None = None,
                     positions: DataFrame | None = None) -> DataFrame:
    """The 39-column scoring table: one row per horizon row.

    Label codes come from the current history (or are passed in); a horizon
    label the history lacks fails the job.  ``positions``, when given, is the
    full set of horizon rows known for the series (a superset of
    ``horizon``): a row's step, and so its lag and rolling columns, is its
    place among those rows rather than among ``horizon`` alone.
    """
    h = clustered_history(raw)
    if codes is None:
        codes = fit_label_codes(raw, stores)
    rows = _row_covariates(with_traffic(horizon, traffic), stores, oil, events)
    rows = apply_label_codes(rows, codes)
    window_cols = horizon_window_features(h, horizon if positions is None else positions)
    return rows.join(window_cols, "id", "left").select(*HORIZON_COLUMNS)


def feature_matrix(df: DataFrame, features, label: str = "sales",
                   key: str = "id") -> DataFrame:
    """``(id, features, label)``: listed columns present in ``df``, in order, nulls as 0."""
    present = [c for c in features if c in df.columns]
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in present]) \
        if present else F.array().cast("array<double>")
    return df.select(key, vec.alias("features"), F.col(label).alias("label"))
