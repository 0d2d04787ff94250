"""Read the raw inputs of a data folder, derive the current history, write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.history import current_history
from tidecast.session import fresh_path
from tidecast.sources.tables import read_input, write_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current history: one latest report per date, store and family."""
    return current_history(table(spark, data_dir, "daily_sales"))


def write_and_read(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``path``, or to a new folder called ``name``, and read it back."""
    spark = df.sparkSession
    path = path or fresh_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)
