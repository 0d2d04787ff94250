"""Declared schemas of the six raw inputs, and table readers and writers.

Every reader binds columns **by name** and casts them to the declared type,
so extra columns are ignored and column order in the files does not matter.
Parquet keeps filters and column pruning at the scan; CSV is supported for
files delivered as text with a header.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "daily_sales": _schema(
        ("id", LongType()), ("date", DateType()), ("store_nbr", LongType()),
        ("family", StringType()), ("sales", DoubleType()),
        ("onpromotion", IntegerType()), ("recorded_at", TimestampType()),
    ),
    "forecast_horizon": _schema(
        ("id", LongType()), ("date", DateType()), ("store_nbr", LongType()),
        ("family", StringType()), ("onpromotion", IntegerType()),
    ),
    "stores": _schema(
        ("store_nbr", LongType()), ("city", StringType()), ("state", StringType()),
        ("type", StringType()), ("cluster", IntegerType()),
    ),
    "store_traffic": _schema(
        ("date", DateType()), ("store_nbr", LongType()), ("transactions", LongType()),
    ),
    "oil_prices": _schema(("date", DateType()), ("dcoilwtico", DoubleType())),
    "holiday_events": _schema(
        ("date", DateType()), ("type", StringType()), ("locale", StringType()),
        ("locale_name", StringType()), ("description", StringType()),
        ("transferred", BooleanType()),
    ),
}


def _bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            raise ValueError(f"input lacks required column {field.name!r}")
        cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one table; with a schema, bind its columns by name and type."""
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return _bind(df, schema) if schema is not None else df


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the named raw input from ``data_dir/<name>.<fmt>``."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.{fmt}", SCHEMAS[name], fmt)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV file and bind its columns by header name."""
    return read_table(spark, path, schema, "csv")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a table, replacing earlier output at ``path``; CSV gets a header."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``(model, id, sales)`` as headed CSV, one folder per model."""
    write_table(predictions.select("model", "id", "sales"), path, "csv", ["model"])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`write_predictions` wrote."""
    schema = _schema(("model", StringType()), ("id", LongType()), ("sales", DoubleType()))
    df = spark.read.option("header", True).csv(path)
    return _bind(df, schema)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if no write to it has finished yet.

    Any other failure to read is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
