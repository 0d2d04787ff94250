"""How far features differ between the rows a model learns from and those it will score."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.ordering import running_totals
from tidecast.spec import MODEL_FEATURES

DIGITS = 7
#: Each feature's values are first counted between those of so many horizon rows.
EDGES = 1000
#: More than the places that a feature's values can have.
PLACES = 10 * EDGES
DRIFT_SCHEMA = ("feature string, train_mean double, horizon_mean double, train_zero_share double, "
                "horizon_zero_share double, distance double, rank int")


def comparable(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The features as doubles, nulls as 0, rounded to seven decimals."""
    whole = {name for name, kind in rows.dtypes if kind in ("int", "bigint", "smallint", "tinyint")}
    values = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}
    return rows.select(*[(v if f in whole else F.round(v, DIGITS)).alias(f) for f, v in values.items()])


def _places(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """``2 * i + 1`` for a value equal to edge i, ``2 * i`` for one between it and the edge before."""
    above = np.searchsorted(edges, values)
    return 2 * above + (np.append(edges, np.nan)[above] == values)


def _counts(rows: DataFrame, edges: list[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """Per feature, how many rows have a value at each place, and the sum of all values."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((2, 2 * len(e) + 1)) for e in edges]
        for b in batches:
            for (n, sums), column, e in zip(found, b.columns, edges, strict=True):
                values = column.to_numpy()
                place = _places(values, e)
                n += np.bincount(place, minlength=len(n))
                sums += np.bincount(place, values, minlength=len(n))
        for i, (n, sums) in enumerate(found):
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(at), pa.array(n[at].astype(np.int64)),
                                              pa.array(sums[at])], ["feature", "place", "n", "total"])

    counts, totals = [np.zeros(2 * len(e) + 1, np.int64) for e in edges], [0.0] * len(edges)
    for i, place, n, total in (rows.mapInArrow(count, "feature long, place long, n long, total double")
                               .groupBy("feature", "place").agg(F.sum("n"), F.sum("total")).collect()):
        counts[i][place] = n
        totals[i] += total
    return list(zip(counts, totals, strict=True))


def _values_at(rows: DataFrame, edges: list[np.ndarray], wanted: dict[int, np.ndarray], side: str) -> DataFrame:
    """``(at, value, side, n)`` of the values at the wanted places, ``at`` naming feature and place."""
    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, places in wanted.items():
                values = b.column(i).to_numpy()
                place = _places(values, edges[i])
                value, first, n = np.unique(values[np.isin(place, places)], return_index=True, return_counts=True)
                at = place[np.isin(place, places)][first] + i * PLACES
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.array(value), pa.array(n.astype(np.int64))],
                                                 ["at", "value", "n"])

    return rows.mapInArrow(select, "at long, value double, n long").withColumn("side", F.lit(side))


def _distances(train: DataFrame, horizon: DataFrame, edges: list[np.ndarray], counts: list[tuple]) -> list[float]:
    """Per feature the largest difference between the shares of rows up to any value.

    Between two edges both shares only grow, which bounds their difference there.
    Only where that bound exceeds the largest difference found at the edges, and both
    sides have rows, is every single value looked at.
    """
    sizes = [int(n.sum()) for n in counts[0]]
    largest, wanted, before = [], {}, []
    for i, (t, h) in enumerate(counts):
        upto = np.cumsum(t), np.cumsum(h)
        (t1, h1), (t0, h0) = [[c / n for c, n in zip(x, sizes)] for x in (upto, (upto[0] - t, upto[1] - h))]
        largest.append(float(np.abs(t1 - h1).max()))
        unsure = np.flatnonzero((np.maximum(t1 - h0, h1 - t0) > largest[i]) & (t > 0) & (h > 0) & (np.arange(len(t)) % 2 == 0))
        if len(unsure):
            wanted[i] = unsure
            before += [(int(i * PLACES + p), i, int(upto[0][p] - t[p]), int(upto[1][p] - h[p])) for p in unsure]
    if wanted:
        values = _values_at(train, edges, wanted, "train").union(_values_at(horizon, edges, wanted, "horizon"))
        each = values.groupBy("at", "value").agg(*[
            F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(s) for s in ("train", "horizon")])
        starts = F.broadcast(train.sparkSession.createDataFrame(before, "at long, feature int, t long, h long"))
        apart = F.abs((F.col("train_upto") + F.col("t")) / sizes[0] - (F.col("horizon_upto") + F.col("h")) / sizes[1])
        for i, distance in (running_totals(each, "at", "value", sums=("train", "horizon")).join(starts, "at")
                            .groupBy("feature").agg(F.max(apart)).collect()):
            largest[i] = max(largest[i], distance)
    return largest


def feature_drift(train: DataFrame, horizon: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature the means and shares of zeros on both sides, and the distance of its distributions.

    The distance is the largest difference between the shares of rows up to any value: 0
    for equal distributions, 1 for ones that don't overlap.  Nulls count as 0, and values
    are rounded to seven decimals.  Both tables are read a few times, so large ones should be
    stored.  Rows are counted where they are; only values near the largest difference are shuffled.
    """
    train, horizon = comparable(train, features), comparable(horizon, features)
    # Any edges give the same result; those of rows in hashed order have few rows between them.
    found = np.array(horizon.orderBy(F.xxhash64(*features)).limit(EDGES).collect(), float).reshape(-1, len(features))
    # Zero is always an edge, so the rows that have it are counted by themselves.
    edges = [np.unique(np.append(0.0, values)) for values in found.T]
    sides = list(zip(_counts(train, edges), _counts(horizon, edges), strict=True))
    if not all(n.sum() for n, _ in sides[0]):
        raise ValueError("both sides need rows")
    distances = _distances(train, horizon, edges, [(t[0], h[0]) for t, h in sides])
    rows = []
    for f, e, both, distance in zip(features, edges, sides, distances, strict=True):
        zero = 2 * int(np.searchsorted(e, 0.0)) + 1
        rows.append((f, *(float(total / n.sum()) for n, total in both), *(float(n[zero] / n.sum()) for n, _ in both), distance))
    ranked = sorted(rows, key=lambda r: (-r[5], r[0]))
    return train.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(ranked, 1)], DRIFT_SCHEMA)


FEATURE_DRIFT_SQL_TEMPLATE = f"""
WITH t AS MATERIALIZED ({{training}}),
f AS MATERIALIZED ({{horizon}}),
v AS (SELECT true AS train, unnest({list(MODEL_FEATURES)}) AS feature,
             unnest([{', '.join(f'round(coalesce({c}::DOUBLE, 0), {DIGITS})' for c in MODEL_FEATURES)}]) AS value FROM t
      UNION ALL
      SELECT false, unnest({list(MODEL_FEATURES)}),
             unnest([{', '.join(f'round(coalesce({c}::DOUBLE, 0), {DIGITS})' for c in MODEL_FEATURES)}]) FROM f),
c AS (SELECT feature, count(*) FILTER (WHERE train) OVER w / count(*) FILTER (WHERE train) OVER p
             - count(*) FILTER (WHERE NOT train) OVER w / count(*) FILTER (WHERE NOT train) OVER p AS apart
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY value), p AS (PARTITION BY feature)),
d AS (SELECT feature, max(abs(apart)) AS distance FROM c GROUP BY feature),
m AS (SELECT feature, avg(value) FILTER (WHERE train) AS train_mean, avg(value) FILTER (WHERE NOT train) AS horizon_mean,
             avg((value = 0)::INTEGER) FILTER (WHERE train) AS train_zero_share,
             avg((value = 0)::INTEGER) FILTER (WHERE NOT train) AS horizon_zero_share FROM v GROUP BY feature)
SELECT feature, train_mean, horizon_mean, train_zero_share, horizon_zero_share, distance,
       row_number() OVER (ORDER BY distance DESC, feature)::INTEGER AS rank
FROM m JOIN d USING (feature)"""
