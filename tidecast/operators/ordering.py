"""Gapless row numbers over whole tables, without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

_PLACE = "__place"
_RANGE_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``df`` with its rows' numbers, 1 to the row count, in ``order`` (nulls first).

    Rows are dealt into ranges and sorted within each; a range's numbers start
    after the row count of those before it.  Only one row per range goes
    through a single task.  The result is a checkpoint, so numbers are final.
    """
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn(_PLACE, F.monotonically_increasing_id()))
    part = F.shiftright(_PLACE, _RANGE_BITS)
    counts = placed.groupBy(part.alias("__range")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = F.col(_PLACE).bitwiseAND(F.lit((1 << _RANGE_BITS) - 1))
    return (placed.join(F.broadcast(starts), part == F.col("__range"))
            .withColumn(name, F.col("__start") + within + 1).drop(_PLACE, "__range", "__start"))


def number_within(df: DataFrame, group: str, *order: str | Column, name: str = "position") -> DataFrame:
    """``df`` with each row's number within its ``group``, from 1, in ``order``; a group may span many tasks."""
    numbered = number_rows(df, F.col(group), *order, name="__number")
    first = numbered.groupBy(F.col(group).alias("__group")).agg(F.min("__number").alias("__first"))
    return (numbered.join(first, F.col(group).eqNullSafe(F.col("__group")))
            .withColumn(name, F.col("__number") - F.col("__first") + 1).drop("__number", "__group", "__first"))


def running_totals(df: DataFrame, group: str, order: str, sums: Sequence[str]) -> DataFrame:
    """``df`` with ``<name>_upto`` for each of ``sums``: its total within ``group`` up to the row, in ``order``.

    ``group`` and ``order`` together name a row, and neither is null.  Rows are dealt into sorted
    ranges, so a group may span many tasks; only one row per group and range meets
    the others of its group.  The result builds on a checkpoint.
    """
    placed = cut_lineage(df.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "__range").agg(*[F.sum(s).alias(s) for s in sums])
              .select(group, "__range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"__{s}") for s in sums]))
    within = Window.partitionBy(group, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumns({f"{s}_upto": F.sum(s).over(within) for s in sums}).join(starts, [group, "__range"])
            .withColumns({f"{s}_upto": F.col(f"{s}_upto") + F.col(f"__{s}") for s in sums})
            .drop("__range", *[f"__{s}" for s in sums]))
