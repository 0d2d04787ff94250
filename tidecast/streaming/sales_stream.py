"""Streaming jobs over the sales feed.

Upsert (merge on read): each micro-batch is written to its own folder
``batch_id=N`` of a report log, replacing that folder if the batch is
delivered again.  The current table is the latest report per key over the
whole log, so replays, batch sizes and batch order never change it, and a
restart resumes from the stream checkpoint without losing or doubling a
batch.

Per-date totals and the arrival monitor keep their state (per series: the
current report of each sales day, or the ids seen and first arrival per
sales day) in Spark's checkpointed state store, so a micro-batch touches
only the series it carries.  Each batch writes its result to its own folder
(replaced on replay): new totals of the dates it touches, or counts that the
monitor adds up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from tidecast.operators.history import HISTORY_COLUMNS, current_history, midnight_utc
from tidecast.sources.tables import SCHEMAS, read_if_written


BATCH_SIZE = 1 << 30  # bytes


def sales_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """The raw feed as a stream, bound to the declared schema.

    Without ``files_per_batch`` a micro-batch takes files up to ``BATCH_SIZE``
    together, so the number of batches follows the feed's size and not how many
    files it came in.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SCHEMAS["daily_sales"]).option(*limit).parquet(path)


def _write_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    (batch.select(*HISTORY_COLUMNS).write.mode("overwrite")
     .parquet(f"{log_path}/batch_id={batch_id}"))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["daily_sales"]).parquet(log_path)


def _list_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the ``prefix=N`` folders under ``path`` (none if it is absent)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _has_success(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def _snapshots(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_snapshots"


def current_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed current history: the newest complete snapshot plus later batches.

    Batches already folded into the snapshot are skipped by partition
    pruning, so reads stay proportional to the snapshot and the new batches.
    """
    done = [n for n in _list_ids(spark, _snapshots(log_path), "upto")
            if _has_success(spark, f"{_snapshots(log_path)}/upto={n}")]
    batches = read_log(spark, log_path) if _list_ids(spark, log_path, "batch_id") else None
    if not done:
        return current_history(batches)
    upto = done[-1]
    base = spark.read.schema(SCHEMAS["daily_sales"]).parquet(f"{_snapshots(log_path)}/upto={upto}")
    rows = base.select(*HISTORY_COLUMNS)
    if batches is not None:
        rows = rows.unionByName(batches.filter(F.col("batch_id") > upto).select(*HISTORY_COLUMNS))
    return current_history(rows)


def compact_log(spark: SparkSession, log_path: str) -> int | None:
    """Merge the batches since the last snapshot into it, as a new one that covers every batch so far.

    Earlier batch folders are kept (they are the record of what arrived);
    later reads simply start from the snapshot.  Returns the covered batch id.
    """
    ids = _list_ids(spark, log_path, "batch_id")
    if not ids:
        return None
    upto = ids[-1]
    done = f"{_snapshots(log_path)}/upto={upto}"
    if not _has_success(spark, done):
        current_table(spark, log_path).write.mode("overwrite").parquet(done)
    return upto


def stored_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed history as stored: every batch merged into the newest snapshot."""
    upto = compact_log(spark, log_path)
    return spark.read.schema(SCHEMAS["daily_sales"]).parquet(f"{_snapshots(log_path)}/upto={upto}").select(*HISTORY_COLUMNS)


def run_upsert(spark: SparkSession, source: str, log_path: str, checkpoint: str,
               files_per_batch: int | None = 1) -> None:
    """Drain the feed into the report log (available data only, then stop)."""
    q = (sales_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(lambda df, i: _write_batch(df, i, log_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


TOTALS_DELTA = StructType([
    StructField("date", DateType()), StructField("d_sales", DoubleType()),
    StructField("d_rows", LongType()),
])
CURRENT_STATE = StructType([
    StructField("days", ArrayType(IntegerType())), StructField("micros", ArrayType(LongType())),
    StructField("ids", ArrayType(LongType())), StructField("sales", ArrayType(DoubleType())),
])


def _current_deltas(key, frames, state: GroupState):
    """Changes to per-day totals caused by one series' arriving reports.

    The state holds the series' current report per sales day (bounded by the
    date span).  A report replaces the stored one when it is later (then a
    larger id); the change of the day's total and row count is emitted.
    """
    cols = ["day", "micros", "id", "sales"]
    if state.exists:
        days, micros, ids, sales = state.get
        old = pd.DataFrame({"day": np.asarray(days, dtype=np.int64),
                            "micros": np.asarray(micros, dtype=np.int64),
                            "id": np.asarray(ids, dtype=np.int64),
                            "sales": np.asarray(sales, dtype=float)})
    else:
        old = pd.DataFrame({c: pd.Series(dtype=t) for c, t in
                            zip(cols, ("int64", "int64", "int64", "float64"))})
    new = pd.concat(list(frames), ignore_index=True)[cols]
    both = pd.concat([old.assign(_old=True), new.assign(_old=False)], ignore_index=True)
    both = both.sort_values(["day", "micros", "id", "_old"], kind="mergesort")
    current = both.drop_duplicates("day", keep="last")
    prev = old.set_index("day")["sales"]
    changed = current[~current["_old"]]
    before = prev.reindex(changed["day"].to_numpy())
    d_sales = changed["sales"].to_numpy() - np.nan_to_num(before.to_numpy(), nan=0.0)
    d_rows = np.where(before.isna().to_numpy(), 1, 0).astype(np.int64)
    keep = current[cols].sort_values("day")
    state.update((keep["day"].astype(np.int32).tolist(), keep["micros"].astype(np.int64).tolist(),
                  keep["id"].astype(np.int64).tolist(), keep["sales"].astype(float).tolist()))
    dates = pd.to_datetime(changed["day"].to_numpy(), unit="D").date
    yield pd.DataFrame({"date": dates, "d_sales": d_sales, "d_rows": d_rows})


def total_deltas(stream: DataFrame) -> DataFrame:
    """Stream of per-day changes of total sales and row count, with each series'
    current reports kept in the checkpointed state store."""
    prepared = stream.select("store_nbr", "family", F.unix_date("date").alias("day"),
                             F.unix_micros("recorded_at").alias("micros"), "id", "sales")
    return prepared.groupBy("store_nbr", "family").applyInPandasWithState(
        _current_deltas, TOTALS_DELTA, CURRENT_STATE, "update", GroupStateTimeout.NoTimeout)


def _totals_batch(deltas: DataFrame, batch_id: int, totals_path: str) -> None:
    """Write the new totals of the dates that a batch touches: those of earlier batches plus the changes."""
    totals = deltas.groupBy("date").agg(F.sum("d_sales").alias("total_sales"), F.sum("d_rows").alias("n_rows"))
    written = read_if_written(deltas.sparkSession, totals_path)
    if written is not None:
        before = _newest(written.filter(F.col("batch_id") < batch_id)).toDF("date", "sales_before", "rows_before")
        totals = totals.join(before, "date", "left").select(
            "date", (F.col("total_sales") + F.coalesce("sales_before", F.lit(0.0))).alias("total_sales"),
            (F.col("n_rows") + F.coalesce("rows_before", F.lit(0))).alias("n_rows"))
    totals.write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")


def _newest(written: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch_id", "total_sales", "n_rows")).alias("last")
    return written.groupBy("date").agg(last).select("date", "last.total_sales", "last.n_rows")


def run_daily_totals(spark: SparkSession, source: str, totals_path: str, checkpoint: str,
                     files_per_batch: int | None = 1) -> None:
    """Emit, per micro-batch, the updated total of every date it touches."""
    q = (total_deltas(sales_stream(spark, source, files_per_batch)).writeStream
         .outputMode("update")
         .foreachBatch(lambda df, i: _totals_batch(df, i, totals_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Per date the total that the last batch to touch it wrote."""
    return _newest(spark.read.parquet(totals_path)).filter(F.col("n_rows") > 0)


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_arrival_monitor(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows received, repeated ids, corrections, late rows, max lag.

    An id's first arrival is its earliest ``recorded_at``; later copies are
    repeats.  A first arrival is a correction when its key already had
    another id recorded earlier, and late when it arrived at or after 00:00
    UTC two days after its sales date.  Built from grouped aggregates only
    (combined map-side), so no id, key or group of copies is gathered in one
    task.
    """
    key = ["date", "store_nbr", "family"]
    rows = feed.select(*HISTORY_COLUMNS).withColumn("arrival_date", utc_date("recorded_at"))
    daily = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.max(F.datediff("arrival_date", "date")).cast("int").alias("max_lag_days"))
    firsts = (rows.groupBy("id").agg(F.min(F.struct("recorded_at", *key)).alias("f"))
              .select("id", "f.*"))
    key_first = firsts.groupBy(*key).agg(F.min("recorded_at").alias("_key_first"))
    flagged = firsts.join(key_first, key, "inner").select(
        utc_date("recorded_at").alias("arrival_date"),
        (F.col("recorded_at") > F.col("_key_first")).alias("is_correction"),
        (F.col("recorded_at") >= midnight_utc(F.date_add("date", 2))).alias("is_late"))
    first_counts = flagged.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("_firsts"), F.count_if("is_correction").alias("corrections"),
        F.count_if("is_late").alias("late"))
    return daily.join(first_counts, "arrival_date", "left").select(
        "arrival_date", "received",
        (F.col("received") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeats"),
        F.coalesce(F.col("corrections"), F.lit(0)).alias("corrections"),
        F.coalesce(F.col("late"), F.lit(0)).alias("late"), "max_lag_days")


ARRIVAL_TAGS = StructType([
    StructField("arrival_date", DateType()), StructField("is_repeat", BooleanType()),
    StructField("is_correction", BooleanType()), StructField("is_late", BooleanType()),
    StructField("lag_days", IntegerType()),
])
SERIES_STATE = StructType([
    StructField("ids", ArrayType(LongType())), StructField("key_days", ArrayType(IntegerType())),
    StructField("key_first", ArrayType(LongType())),
])


def _tag_arrivals(key, frames, state: GroupState):
    """Tag one series' arriving rows against the ids and first arrivals seen so far.

    The state of a series (its ids, and the first arrival time per sales
    day) is bounded by the fixed date span; the tagging is vectorized.
    """
    if state.exists:
        ids, key_days, key_first = state.get
        seen = np.asarray(ids, dtype=np.int64)
        prior = pd.Series(np.asarray(key_first, dtype=np.int64),
                          index=np.asarray(key_days, dtype=np.int64))
    else:
        seen, prior = np.zeros(0, dtype=np.int64), pd.Series(dtype=np.int64)
    df = pd.concat(list(frames), ignore_index=True).sort_values(["micros", "id"], kind="mergesort")
    df = df.reset_index(drop=True)
    repeat = (np.isin(df["id"].to_numpy(), seen) | df.duplicated("id").to_numpy())
    firsts = df[~repeat]
    batch_min = firsts.groupby("day")["micros"].min()
    known = prior.reindex(firsts["day"].to_numpy()).to_numpy()
    in_batch = batch_min.reindex(firsts["day"].to_numpy()).to_numpy()
    earliest = np.fmin(known.astype(float), in_batch.astype(float))
    correction = np.zeros(len(df), dtype=bool)
    correction[~repeat] = earliest < firsts["micros"].to_numpy()
    merged = pd.concat([prior, batch_min]).groupby(level=0).min()
    state.update((np.union1d(seen, firsts["id"].to_numpy()).tolist(),
                  merged.index.astype(np.int64).tolist(), merged.astype(np.int64).tolist()))
    yield pd.DataFrame({"arrival_date": df["arrival_date"].to_numpy(), "is_repeat": repeat,
                        "is_correction": correction,
                        "is_late": df["late"].to_numpy() & ~repeat,
                        "lag_days": df["lag_days"].to_numpy().astype("int32")})


def tagged_arrivals(stream: DataFrame) -> DataFrame:
    """Stream of per-row arrival tags; seen ids and first arrivals per sales day
    live in the checkpointed state store, one entry per series."""
    prepared = stream.select(
        "id", "store_nbr", "family",
        F.unix_date("date").alias("day"),
        F.unix_micros("recorded_at").alias("micros"),
        utc_date("recorded_at").alias("arrival_date"),
        (F.col("recorded_at") >= midnight_utc(F.date_add("date", 2))).alias("late"),
        F.datediff(utc_date("recorded_at"), F.col("date")).alias("lag_days"))
    return prepared.groupBy("store_nbr", "family").applyInPandasWithState(
        _tag_arrivals, ARRIVAL_TAGS, SERIES_STATE, "update", GroupStateTimeout.NoTimeout)


def _count_batch(tags: DataFrame, batch_id: int, out_path: str) -> None:
    (tags.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("is_repeat").alias("repeats"),
        F.count_if("is_correction").alias("corrections"), F.count_if("is_late").alias("late"),
        F.max("lag_days").alias("max_lag_days"))
     .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}"))


def run_monitor(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                files_per_batch: int | None = 1) -> None:
    """Per micro-batch partial counts per arrival day; state holds seen ids per key."""
    q = (tagged_arrivals(sales_stream(spark, source, files_per_batch)).writeStream
         .outputMode("update")
         .foreachBatch(lambda df, i: _count_batch(df, i, out_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    """Totals per arrival day over every batch's partial counts."""
    t = spark.read.parquet(out_path)
    return t.groupBy("arrival_date").agg(
        F.sum("received").alias("received"), F.sum("repeats").alias("repeats"),
        F.sum("corrections").alias("corrections"), F.sum("late").alias("late"),
        F.max("max_lag_days").cast("int").alias("max_lag_days"))


LATE_ARRIVAL_MONITOR_SQL = """
WITH r AS (SELECT *, CAST(recorded_at AS DATE) AS arrival_date,
                  row_number() OVER (PARTITION BY id ORDER BY recorded_at) AS copy
           FROM daily_sales),
f AS (SELECT id, recorded_at > min(recorded_at) OVER (PARTITION BY date, store_nbr, family)
                 AS is_correction
      FROM r WHERE copy = 1)
SELECT arrival_date, count(*)::BIGINT AS received,
       count(*) FILTER (WHERE copy > 1)::BIGINT AS repeats,
       count(*) FILTER (WHERE copy = 1 AND f.is_correction)::BIGINT AS corrections,
       count(*) FILTER (WHERE copy = 1 AND recorded_at >= (date + 2)::TIMESTAMP)::BIGINT AS late,
       max(arrival_date - date)::INTEGER AS max_lag_days
FROM r LEFT JOIN f USING (id) GROUP BY arrival_date"""
