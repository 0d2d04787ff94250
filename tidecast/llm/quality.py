"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are compared: one of documents
labelled good (the target), one of the whole corpus (the raw text).  The mean
log ratio of a document's n-grams says how much likelier it is as target text.
Documents are then sampled without replacement by Gumbel top-k: each weight
gets Gumbel noise, and the k largest stay.  k follows from the corpus: it is
the number of documents whose weight passes the value that best separates
labelled good from labelled bad documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tidecast.llm.frames import add_column, free_name, id_and_text, uniform
from tidecast.llm.words import mix, word_blocks
from tidecast.operators.stats import kth_smallest
from tidecast.session import cut_lineage

LABELLED_ROWS = 20_000
BUCKET_BITS = 14
TEMPERATURE = 0.02
SMOOTHING = 0.05
_SEED = 20


@dataclass(frozen=True)
class Selection:
    """A fitted selection: n-gram weights, the separating weight, the k-th noisy weight and the temperature."""

    weights: np.ndarray
    cut: float
    threshold: float
    temperature: float = TEMPERATURE


def _ngrams(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a block, and the row of each.

    A word that follows itself counts as one shared pair, whatever the word, so
    that stuttering text is seen even if its words are rare.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pairs = mix(hashes[:-1] * np.uint64(31) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = 0
    same = rows[:-1] == rows[1:]
    buckets = np.concatenate([hashes >> shift, (pairs[same] >> shift) + np.uint64(1 << BUCKET_BITS)])
    return buckets.astype(np.int64), np.concatenate([rows, rows[:-1][same]])


def _count_ngrams(docs: DataFrame, target_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each n-gram bucket occurs in all documents and in the target ones."""
    size = 2 << BUCKET_BITS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for b in batches:
            chosen = np.isin(b.column(0).fill_null(0).to_numpy(), target_ids)
            chosen &= b.column(0).is_valid().to_numpy(zero_copy_only=False)
            for row, hashes, offsets in word_blocks(b.column(1), lower=False):
                buckets, rows = _ngrams(hashes, offsets)
                raw += np.bincount(buckets, minlength=size)
                target += np.bincount(buckets[chosen[rows + row]], minlength=size)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
            ["bucket", "raw", "target"])

    rows = (docs.mapInArrow(run, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    raw, target = np.zeros(size), np.zeros(size)
    for bucket, r, t in rows:
        raw[bucket], target[bucket] = r, t
    return raw, target


def _log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw probability, words and pairs apart, target smoothed by raw."""
    out = np.zeros(len(raw))
    half = len(raw) // 2
    for part in (slice(0, half), slice(half, None)):
        r, t = raw[part], target[part]
        if not r.sum() or not t.sum():
            continue
        q = (r + 1e-9) / (r + 1e-9).sum()
        p = (t / t.sum() + SMOOTHING * q) / (1 + SMOOTHING)
        out[part] = np.log(p / q)
    return out


def with_weight(docs: DataFrame, weights: np.ndarray, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with each text's mean n-gram log ratio; null for texts without words."""

    def values(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), np.nan)
        for row, hashes, offsets in word_blocks(texts, lower=False):
            n = len(offsets) - 1
            buckets, rows = _ngrams(hashes, offsets)
            count = np.bincount(rows, minlength=n)
            total = np.bincount(rows, weights[buckets], n)
            out[row:row + n] = np.where(count > 0, total / np.maximum(count, 1), np.nan)
        return pa.array(out, mask=np.isnan(out))

    return add_column(docs, StructField(name, DoubleType()), text_col, values)


def _separating_weight(rows: list, lost_cost: float = 3.0) -> float:
    """The weight that best splits good from bad labelled rows; a lost good one costs more."""
    values = np.array([r[0] for r in rows], float)
    good = np.array([r[1] for r in rows], float)
    if not len(rows) or good.min() == 1 or good.max() == 0:
        return -np.inf
    order = np.argsort(values)
    values, good = values[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)])
    passed = (1 - good).sum() - np.concatenate([[0], np.cumsum(1 - good)])
    best = np.flatnonzero((cost := lost_cost * lost + passed) == cost.min())
    i = int(best[len(best) // 2])
    return -np.inf if i == 0 else float(values[i - 1] + values[min(i, len(values) - 1)]) / 2


def _noisy(weight: F.Column, doc_id: F.Column, cut: float, temperature: float) -> F.Column:
    """The weight's distance from the cut over the temperature, plus Gumbel noise."""
    return (weight - F.lit(cut)) / F.lit(temperature) - F.log(-F.log(uniform(doc_id, seed=_SEED)))


def fit_selection(docs: DataFrame, labels: DataFrame,
                  temperature: float = TEMPERATURE) -> tuple[Selection, DataFrame]:
    """Fit the n-gram models and draw the sample.

    The chance to be drawn rises with the weight; ``temperature`` is the
    distance from the separating weight within which it is far from 0 and 1.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); at most
    ``LABELLED_ROWS`` of them, chosen by a hash of the id, are used: half give
    the target text, half set the separating weight.  Everything else counts
    all documents.  Returns the selection and ``(doc_id, weight, noisy)`` of
    every document.  Without labels of both kinds every text with words stays.
    """
    docs = id_and_text(docs)
    marked = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .filter("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).collect())
    target = np.array(sorted(r[0] for r in marked[::2] if r[1] == 1), np.int64)
    weights = _log_ratios(*_count_ngrams(docs, target))
    weighed = cut_lineage(with_weight(docs, weights, "weight").drop("text"))
    judged = docs.sparkSession.createDataFrame([tuple(r) for r in marked[1::2]],
                                               "doc_id long, quality int")
    cut = _separating_weight(weighed.join(F.broadcast(judged), "doc_id")
                             .filter("weight is not null").select("weight", "quality").collect())
    base = cut if np.isfinite(cut) else 0.0
    noisy = weighed.withColumn("noisy", _noisy(F.col("weight"), F.col("doc_id"), base, temperature))
    k = weighed.filter(F.col("weight") >= F.lit(cut)).count()
    if k and np.isfinite(cut):
        found = kth_smallest(noisy.select((-F.col("noisy")).alias("v")), "v", k - 1)
        return Selection(weights, base, -found, temperature), noisy
    return Selection(weights, base, -np.inf, temperature), noisy


def keep_selected(docs: DataFrame, selection: Selection) -> DataFrame:
    """The selected rows of ``docs``, all columns as they were."""
    name = free_name(docs, "weight")
    weighed = with_weight(docs, selection.weights, name)
    noisy = _noisy(F.col(name), F.col("doc_id").cast("long"), selection.cut, selection.temperature)
    return weighed.filter(noisy >= F.lit(selection.threshold)).drop(name)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents importance resampling keeps as good text.

    One row per document: ``doc_id``, ``weight`` (mean n-gram log ratio of
    target to raw text; null without words), ``noisy`` (the sampling key) and
    ``kept``.  Documents without words are not kept; rows tied at the k-th key
    stay together.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    selection, weighed = fit_selection(docs, labels)
    kept = F.coalesce(F.col("noisy") >= F.lit(selection.threshold), F.lit(False))
    return weighed.select("doc_id", "weight", "noisy", kept.alias("kept"))
