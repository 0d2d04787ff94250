"""The current sales history: one report per store, family and day.

The raw feed carries exact repeats, late reports and corrections.  The
current report of a key ``(date, store_nbr, family)`` is the one with the
latest ``recorded_at``, then the largest ``id``.  Choosing it is a grouped
maximum that Spark combines partially before the shuffle, so repeats and
superseded reports are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import fresh_path

ROW_KEY = ["date", "store_nbr", "family"]
HISTORY_COLUMNS = ["date", "store_nbr", "family", "id", "sales", "onpromotion", "recorded_at"]
FEED_COLUMNS = ["id", "date", "store_nbr", "family", "sales", "onpromotion", "recorded_at"]


def latest_report(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep the current report of every key: latest recorded_at, then largest id.

    A grouped maximum of ``(recorded_at, id, ...)`` (nulls order first, so
    they lose), aggregated partially on the map side: repeated copies and
    superseded reports of a key collapse inside each input task before the
    shuffle, so even a key or a group of copies holding a large share of the
    feed sends at most one row per task across the network.
    """
    key = key or ROW_KEY
    rest = [c for c in raw.columns if c not in key and c not in ("recorded_at", "id")]
    best = F.max(F.struct(F.col("recorded_at"), F.col("id"), *[F.col(c) for c in rest]))
    return raw.groupBy(*key).agg(best.alias("_r")).select(*key, "_r.*")


def current_history(raw: DataFrame) -> DataFrame:
    """Merge every report of the feed into the keyed current history.

    After the pick, a series (store, family) holds at most one row per day,
    so the per-series windows downstream are bounded by the date span.
    """
    return latest_report(raw.select(*HISTORY_COLUMNS)).select(*HISTORY_COLUMNS)


def merge_reports(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of reports into an existing current-history table.

    The result equals :func:`current_history` over both inputs together, so
    delivering a batch twice, or in another order, changes nothing.
    """
    return current_history(existing.select(*HISTORY_COLUMNS)
                           .unionByName(batch.select(*HISTORY_COLUMNS)))


def load_store_traffic(traffic: DataFrame) -> DataFrame:
    """One transactions count per (date, store_nbr): the largest non-null one."""
    return (traffic.filter(F.col("date").isNotNull() & F.col("store_nbr").isNotNull())
            .groupBy("date", "store_nbr")
            .agg(F.max("transactions").alias("transactions")))


def midnight_utc(day):
    """00:00 UTC of a date column, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


REJECT_REASONS = ("missing_required", "empty_family", "unknown_store", "conflicting_id")


def _judged(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """The feed's rows with the ``reason`` for which a row by itself is rejected, if any."""
    known = stores.select("store_nbr").filter(F.col("store_nbr").isNotNull()).distinct().withColumn("_known", F.lit(True))
    required_missing = (F.col("id").isNull() | F.col("date").isNull()
                        | F.col("store_nbr").isNull() | F.col("family").isNull()
                        | F.col("sales").isNull())
    reason = (F.when(required_missing, F.lit("missing_required"))
              .when(~F.col("family").rlike(r"\S"), F.lit("empty_family"))
              .when(F.col("_known").isNull(), F.lit("unknown_store")))
    return raw.join(known, "store_nbr", "left").select(*FEED_COLUMNS, reason.alias("reason"))


def accepted_sales(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per id whose rows are all equal and have nothing wrong.

    An id's rows are equal if the smallest equals the largest.  Both are found before the
    shuffle too, so a group of copies, however large, sends one row per task.
    """
    row = F.struct(*[c for c in FEED_COLUMNS if c != "id"])
    ids = (raw.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
           .filter(F.col("_row").eqNullSafe(F.col("_last"))).select("id", "_row.*"))
    return _judged(ids, stores).filter(F.col("reason").isNull()).select(*FEED_COLUMNS)


def rejected_sales(raw: DataFrame, stores: DataFrame, accepted: DataFrame) -> DataFrame:
    """The distinct rows of the feed that are not among the ``accepted`` ones, with a reason.

    A row with nothing wrong whose id was not accepted conflicts with another row of
    that id.  Such ids are found from ids alone and stored, so that whole rows need no
    shuffle to meet them while they are few.
    """
    judged = _judged(raw, stores)
    fine = judged.filter(F.col("reason").isNull())
    path = fresh_path(raw.sparkSession, "conflicting-ids")
    fine.select("id").join(accepted.select("id"), "id", "left_anti").distinct().write.parquet(path)
    conflicts = fine.join(raw.sparkSession.read.parquet(path), "id", "left_semi").withColumn("reason", F.lit("conflicting_id"))
    return judged.filter(F.col("reason").isNotNull()).unionByName(conflicts).distinct()


def validate_sales(raw: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into accepted rows and quarantined rows with a reason.

    A row is rejected when a required column is null, when its family is
    blank, when its store has no stores row, or when its id carries rows that
    differ in any column.  Exact repeats count once.  Returns
    ``(accepted, quarantine)``; accepted has one row per id.
    """
    accepted = accepted_sales(raw, stores)
    return accepted, rejected_sales(raw, stores, accepted)


def sales_quality_report(raw: DataFrame) -> DataFrame:
    """One row counting repeats, superseded reports, late rows and gaps in the feed.

    Only grouped aggregates (partially combined map-side) are used, so a key
    or a group of copies holding much of the feed never lands in one task.
    """
    whole = raw.select(*HISTORY_COLUMNS)
    distinct_rows = whole.distinct()
    late = F.col("recorded_at") >= midnight_utc(F.date_add(F.col("date"), 2))
    per_distinct = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"),
                                     F.count_if(late).alias("late_rows"))
    current = current_history(whole).agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(F.col("sales") < 0).alias("negative_rows"),
        F.count_if(F.col("onpromotion").isNull()).alias("null_promotion_rows"))
    raw_counts = whole.agg(F.count(F.lit(1)).alias("raw_rows"),
                           F.count_distinct("id").alias("distinct_ids"))
    return raw_counts.crossJoin(per_distinct).crossJoin(current).select(
        "raw_rows", "distinct_ids",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("current_rows")).alias("superseded_rows"),
        "current_rows", "late_rows", "negative_rows", "null_promotion_rows",
    )

LOAD_STORE_TRAFFIC_SQL = """
SELECT date, store_nbr, max(transactions)::BIGINT AS transactions FROM store_traffic
WHERE date IS NOT NULL AND store_nbr IS NOT NULL GROUP BY date, store_nbr"""

INGEST_DAILY_SALES_SQL = """
WITH d AS (SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion, recorded_at
           FROM daily_sales),
c AS (SELECT id FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT id, date, store_nbr, family, sales, onpromotion, recorded_at FROM d
WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
  AND sales IS NOT NULL AND length(trim(family)) > 0
  AND store_nbr IN (SELECT store_nbr FROM stores WHERE store_nbr IS NOT NULL)
  AND id NOT IN (SELECT id FROM c)"""

SALES_DATA_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion, recorded_at
           FROM daily_sales),
r AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, family
                                   ORDER BY recorded_at DESC NULLS LAST, id DESC NULLS LAST) AS pick
      FROM d)
SELECT (SELECT count(*) FROM daily_sales)::BIGINT AS raw_rows,
       (SELECT count(DISTINCT id) FROM daily_sales)::BIGINT AS distinct_ids,
       ((SELECT count(*) FROM daily_sales) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE pick > 1)::BIGINT AS superseded_rows,
       count(*) FILTER (WHERE pick = 1)::BIGINT AS current_rows,
       count(*) FILTER (WHERE recorded_at >= (date + 2)::TIMESTAMP)::BIGINT AS late_rows,
       count(*) FILTER (WHERE pick = 1 AND sales < 0)::BIGINT AS negative_rows,
       count(*) FILTER (WHERE pick = 1 AND onpromotion IS NULL)::BIGINT AS null_promotion_rows
FROM r"""


def write_ingested(raw: DataFrame, stores: DataFrame, accepted_path: str,
                   quarantine_path: str) -> None:
    """Write accepted rows and quarantined rows (with their reason), replacing earlier output."""
    accepted_sales(raw, stores).write.mode("overwrite").parquet(accepted_path)
    accepted = raw.sparkSession.read.parquet(accepted_path)
    rejected_sales(raw, stores, accepted).write.mode("overwrite").parquet(quarantine_path)
