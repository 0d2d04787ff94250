"""Exact order statistics over a column without gathering it in one place.

``order_statistics`` narrows a value bracket with approximate quantiles until
its ends are the values sought.  Each pass is a partially aggregated scan, so the work stays distributed however
many rows there are or how many share one value.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000


def order_statistics(df: DataFrame, col: str, ranks, count: int | None = None) -> dict[int, float]:
    """Values of the 0-based ``ranks`` among the non-null values of ``col``.

    All ranks share one bracket, so the two middle values of a median cost
    one search.  ``count`` (the number of non-null values), when known,
    saves the first pass.  Each narrowing step is one approximate-quantile
    pass and one counting pass; values tied at a bracket end are resolved
    by their counts, so a value held by many rows cannot stall the search.
    """
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    m = values.count() if count is None else count
    pending = sorted({int(k) for k in ranks if 0 <= k < m})
    found: dict[int, float] = {}
    lo, hi = None, None  # exclusive bounds of the candidate range
    below = 0  # values at or below lo
    margin = 3.0 / _ACCURACY
    while pending:
        sub = values
        if lo is not None:
            sub = sub.filter(F.col("v") > F.lit(lo))
        if hi is not None:
            sub = sub.filter(F.col("v") < F.lit(hi))
        r_min, r_max = pending[0] - below, pending[-1] - below
        q_lo, q_hi = max(0.0, r_min / m - margin), min(1.0, (r_max + 1) / m + margin)
        b = sub.agg(F.percentile_approx("v", [q_lo, q_hi], _ACCURACY).alias("b")).first()["b"]
        new_lo, new_hi = float(b[0]), float(b[1])
        c = sub.agg(F.count_if(F.col("v") < new_lo).alias("lt"),
                    F.count_if(F.col("v") == new_lo).alias("eq_lo"),
                    F.count_if(F.col("v") <= new_hi).alias("le"),
                    F.count_if(F.col("v") == new_hi).alias("eq_hi")).first()
        if not (c["lt"] <= r_min and r_max < c["le"]):
            margin *= 4  # the approximate bracket missed a rank: widen it
            continue
        inside = []
        for k in pending:
            r = k - below
            if r < c["lt"] + c["eq_lo"]:
                found[k] = new_lo
            elif r >= c["le"] - c["eq_hi"]:
                found[k] = new_hi
            else:
                inside.append(k)
        pending = inside
        below += c["lt"] + c["eq_lo"]
        m = c["le"] - c["eq_hi"] - c["lt"] - c["eq_lo"]
        lo, hi = new_lo, new_hi
        margin = 3.0 / _ACCURACY
    return found


def kth_smallest(df: DataFrame, col: str, k: int) -> float | None:
    """The value of 0-based rank ``k`` among the non-null values of ``col``."""
    return order_statistics(df, col, [k]).get(k)


def summary_with_median(df: DataFrame, col: str) -> dict:
    """Sum, mean, exact median, maximum and minimum of ``col`` in one plan run.

    The single column is persisted (memory, spilling to disk): one pass
    computes the plain aggregates and the count, and the median's few
    selection passes reread the persisted column, so the upstream plan runs
    once.
    """
    values = df.select(F.col(col)).filter(F.col(col).isNotNull()).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        a = values.agg(F.count(col).alias("n"), F.sum(col).alias("total"),
                       F.avg(col).alias("mean"), F.max(col).alias("max"),
                       F.min(col).alias("min")).first()
        out = {k: a[k] for k in ("total", "mean", "max", "min")}
        n = a["n"]
        if n == 0:
            out["median"] = None
            return out
        mid = order_statistics(values, col, [(n - 1) // 2, n // 2], count=n)
        out["median"] = (mid[(n - 1) // 2] + mid[n // 2]) / 2.0
        return out
    finally:
        values.unpersist()


def exact_median(df: DataFrame, col: str) -> float | None:
    """Middle value of ``col``, or the mean of the two middle values."""
    return summary_with_median(df, col)["median"]
