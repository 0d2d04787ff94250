"""Mixing sources by temperature.

Source token shares are raised to an exponent between 0 (all sources equal)
and 1 (as in the corpus) and normalised.  The exponent is found by bisection:
the flattest mix in which no source is repeated too often, or the one with a
given entropy.  The weights are then realised by block permutations: each
source's documents are dealt into blocks by a key, whole passes over the source,
each with its own order of blocks, are taken as often as its token budget allows,
and the rest of the budget is met by the first blocks of one more pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import uniform
from tidecast.session import cut_lineage

MAX_REPEATS = 2.0
BLOCKS = 1024  # a power of two, so that every odd step meets all blocks
_SEED = 6


def token_count(text: str = "text") -> F.Column:
    """Words of a text: runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def entropy(weights: list[float]) -> float:
    """Shannon entropy of normalised weights, in nats."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def tempered(tokens: list[int], exponent: float) -> list[float]:
    """Normalised token shares raised to ``exponent``; empty sources get nothing."""
    top = max(tokens)
    raised = [(t / top) ** exponent if t else 0.0 for t in tokens]
    return [r / sum(raised) for r in raised]


def find_exponent(tokens: list[int], max_repeats: float | None = MAX_REPEATS,
                  target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets a target entropy or a repetition limit.

    Both grow as the exponent falls, so bisection finds the smallest exponent
    that does not pass the target.  Repeats are counted with the largest source
    taken once.
    """
    def passes(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) <= target_entropy
        epochs = [w / t for w, t in zip(weights, tokens, strict=True) if t]
        return max(epochs) <= max_repeats * min(epochs)

    low, high = 0.0, 1.0
    if passes(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if passes(middle) else (middle, high)
    return high


def _plan(dealt: DataFrame, max_repeats: float | None, target_entropy: float | None,
          budget: int | None) -> DataFrame:
    """One row per source: its whole passes, and where the last, partial pass ends.

    Blocks before ``last_block`` in the pass's order are in it; of that block
    itself the share ``last_share`` is drawn by document.
    """
    blocks = cut_lineage(dealt.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    totals = [r for r in blocks.groupBy("source").agg(F.sum("tokens")).orderBy("source").collect() if r[1]]
    counts = [r[1] for r in totals]
    weights = tempered(counts, find_exponent(counts, max_repeats, target_entropy)) if counts else []
    if budget is None:
        budget = max((t / w for t, w in zip(counts, weights, strict=True)), default=0)
    passes = [w * budget / t for t, w in zip(counts, weights, strict=True)]
    passes = [round(p) if abs(p - round(p)) < 1e-9 else p for p in passes]
    wanted = dealt.sparkSession.createDataFrame(
        [(r[0], int(p), float((p - int(p)) * r[1])) for r, p in zip(totals, passes, strict=True)],
        "source string, passes int, wanted double")
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    ends = (blocks.withColumn("upto", upto).join(F.broadcast(wanted), "source")
            .filter("upto >= wanted and tokens > 0").groupBy("source", "passes", "wanted")
            .agg(F.min(F.struct("block", "upto", "tokens")).alias("end")))
    return ends.select("source", "passes", F.col("end.block").alias("last_block"), (
        (F.col("wanted") - F.col("end.upto") + F.col("end.tokens")) / F.col("end.tokens")).alias("last_share"))


def _place_in_pass() -> F.Column:
    """Where a block comes in a whole pass: an odd step through all blocks, drawn by source and copy."""
    drawn = F.xxhash64("source", "copy", F.lit(_SEED))
    step, start = 2 * F.pmod(drawn, F.lit(BLOCKS // 2)) + 1, F.pmod(F.shiftright(drawn, 32), F.lit(BLOCKS))
    return F.pmod(F.col("block") * step + start, F.lit(BLOCKS))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS,
                target_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """The rows of the mix as ``(row, tokens, block, copy)``.

    ``row`` is the row of ``docs`` as a struct; it comes as often as the mix
    takes it, numbered from 0 in ``copy``.  ``block`` is the place of its block in
    that pass over its source; every pass has another order.  ``budget``
    is the number of tokens wanted; without it the source that the mix favours
    least is taken exactly once, so that no document is lost.  A null source is
    a source of its own.  A source without any words is taken once.  No text is
    moved: only token sums per source and block are.
    """
    key = F.xxhash64("row.doc_id", F.lit(_SEED))
    dealt = docs.select(F.struct("*").alias("row")).select(
        "row", F.to_json(F.struct(F.col("row.source").alias("s"))).alias("source"),
        token_count("row.text").alias("tokens"), F.pmod(key, F.lit(BLOCKS)).alias("block"))
    plan = _plan(dealt, max_repeats, target_entropy, budget)
    partial = (F.col("block") < F.col("last_block")) | (
        (F.col("block") == F.col("last_block"))
        & (uniform(F.col("row.doc_id"), seed=_SEED + 1) < F.col("last_share")))
    copies = F.coalesce(F.col("passes") + partial.cast("int"), F.lit(1))
    return (dealt.join(F.broadcast(plan), "source", "left").withColumn("copies", copies).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .select("row", "tokens", F.when(F.col("copy") < F.col("passes"), _place_in_pass()).otherwise(
                F.col("block")).alias("block"), "copy"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``."""
    return mix_sources(docs).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table.

    One row per document and copy: ``doc_id``, ``source``, ``tokens``, ``block``
    and ``copy``.
    """
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "row.doc_id", "row.source", "tokens", "block", "copy")
