"""Profiling jobs over a data folder: each reads its inputs by name and
returns the profile as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import events
from tidecast.operators import history as hist
from tidecast.operators import missing_sales as gaps
from tidecast.operators import profile as prof
from tidecast.operators.ordering import number_rows
from tidecast.plans.inputs import history, table, write_and_read
from tidecast.session import fresh_path

RAW_INPUTS = ("daily_sales", "forecast_horizon", "stores", "store_traffic", "oil_prices",
              "holiday_events")


def ingest_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted feed rows, one per id.

    They and the quarantine (rows with a reason) are written as tables to
    ``out_dir``, a new folder unless given.
    """
    raw, stores = table(spark, data_dir, "daily_sales"), table(spark, data_dir, "stores")
    out_dir = out_dir or fresh_path(spark, "ingested-sales")
    hist.write_ingested(raw, stores, f"{out_dir}/accepted", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/accepted")


def load_store_traffic(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One count per store and day; the table is written to ``out_path``, a new folder unless given."""
    counts = hist.load_store_traffic(table(spark, data_dir, "store_traffic"))
    return write_and_read(counts, out_path, "store-traffic")


def sales_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.sales_quality_report(table(spark, data_dir, "daily_sales"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.dataset_overview(history(spark, data_dir))


def stores_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.stores_per_type(table(spark, data_dir, "stores"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_counts(table(spark, data_dir, "stores"),
                                table(spark, data_dir, "daily_sales"))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.date_span(table(spark, data_dir, "daily_sales"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts({n: table(spark, data_dir, n) for n in RAW_INPUTS})


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_summary(spark, history(spark, data_dir))


def negative_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.negative_sales_share(history(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.daily_totals(history(spark, data_dir))


def sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_by_store_type(history(spark, data_dir), table(spark, data_dir, "stores"))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_profile(history(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.weekday_profile(history(spark, data_dir))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.promotion_impact(history(spark, data_dir))


def daily_sales_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.daily_sales_with_oil(history(spark, data_dir), table(spark, data_dir, "oil_prices"))


def oil_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.oil_sales_correlation(history(spark, data_dir),
                                      table(spark, data_dir, "oil_prices"))


def sales_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_quantiles_by_family(history(spark, data_dir))


def top_families(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return prof.top_groups(history(spark, data_dir), "family", k)


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_series(history(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str, store_nbr: int | None = None,
                  family: str | None = None) -> DataFrame:
    """Rows of one series; by default the series that :func:`top_series` picks."""
    h = history(spark, data_dir)
    if store_nbr is None or family is None:
        pick = prof.top_series(h).first()
        store_nbr, family = pick["store_nbr"], pick["family"]
    return prof.select_series(h, store_nbr, family)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42,
                out_path: str | None = None) -> DataFrame:
    """A repeatable exact-size sample; written to ``out_path``, a new folder unless given."""
    sample = prof.sample_rows(history(spark, data_dir), n, seed)
    return write_and_read(sample, out_path, "sample")


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.drop_missing(table(spark, data_dir, "oil_prices"))


def eda_key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.key_insights(history(spark, data_dir), table(spark, data_dir, "stores"),
                             table(spark, data_dir, "oil_prices"))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.series_inventory(history(spark, data_dir))


def missing_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods without reports of each series: closed stores, lost reports and the sales they may have held."""
    return gaps.missing_periods(history(spark, data_dir))


MISSING_SALES_REPORT_SQL = gaps.MISSING_PERIODS_SQL_TEMPLATE.format(history=prof.CURRENT_HISTORY_SQL)


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each kind of event changes the sales of the stores it applies to."""
    return events.holiday_impact(history(spark, data_dir), table(spark, data_dir, "stores"),
                                 table(spark, data_dir, "holiday_events"))


HOLIDAY_IMPACT_SQL = events.HOLIDAY_IMPACT_SQL_TEMPLATE.format(history=prof.CURRENT_HISTORY_SQL)


def sort_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The current history by series and date with gapless positions, for previews and position folds.

    The table is written in that order to ``out_path``, a new folder unless given.
    """
    rows = number_rows(history(spark, data_dir), "store_nbr", "family", "date").select(
        "position", "store_nbr", "family", "date", "id", "sales", "onpromotion")
    return write_and_read(rows, out_path, "sorted-panel")


SORT_PANEL_SQL = f"""
SELECT row_number() OVER (ORDER BY store_nbr, family, date) AS position, store_nbr, family, date, id, sales, onpromotion
FROM ({prof.CURRENT_HISTORY_SQL}) h"""
