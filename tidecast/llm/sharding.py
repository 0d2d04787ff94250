"""Shards of near equal size by longest-processing-time scheduling.

Documents with equal texts must stay together.  Each such group larger than a
small share of the corpus is scheduled by itself; the many small groups are
first dealt by hash into bundles of about that share.  Groups and bundles,
largest first, go to the shard with the least load so far, taken from a heap.
Their number is bounded by the chosen share, however many documents there are,
so the schedule is short while sizes, grouping and numbering stay distributed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.frames import free_name, id_and_text
from tidecast.session import cut_lineage

SHARDS = 8
BUNDLES = 4096


def _text_group() -> F.Column:
    """Equal for equal texts; a null text is a text of its own."""
    return F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull())


def _sized(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, group)``; equal texts have equal groups."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return id_and_text(docs).select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), _text_group().alias("group"))


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each ``(key, size)``: the largest first, to the least loaded shard.

    Ties in size go by key, ties in load to the smaller shard.
    """
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _bundles(sized: DataFrame, shards: int) -> DataFrame:
    """``(alone, bundle, shard, pieces)``: at most ``3 * BUNDLES`` rows.

    A group with over ``1 / BUNDLES`` of all bytes or all rows is a bundle
    ``alone``, named by its hash.  ``pieces`` says into how many parts a bundle
    must be cut to have at most about that share of the rows in each.
    """
    groups = cut_lineage(sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    size, n = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    alone = (F.col("size") * BUNDLES > F.lit(size)) | (F.col("n") * BUNDLES > F.lit(n))
    bundle = F.when(F.col("alone"), F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES)))
    rows = (groups.withColumn("alone", alone).groupBy("alone", bundle.alias("bundle"))
            .agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect())
    placed = schedule([((r["alone"], r["bundle"]), r["size"]) for r in rows], shards)
    return sized.sparkSession.createDataFrame(
        [(*key, shard, -(-r["n"] * BUNDLES // n)) for r in rows
         for key, shard in [((r["alone"], r["bundle"]), placed[r["alone"], r["bundle"]])]],
        "alone boolean, bundle long, shard int, pieces long")


def _place(rows: DataFrame, group: str, bundles: DataFrame, name: str) -> DataFrame:
    """``rows`` with the struct ``name``: the row of ``bundles`` that their group is in."""
    found = F.struct("alone", "bundle", "shard", "pieces")
    own = bundles.filter("alone").select(F.col("bundle").alias(f"{name}_own"), found.alias(f"{name}_a"))
    dealt = bundles.filter("not alone").select(F.col("bundle").alias(f"{name}_dealt"), found.alias(f"{name}_b"))
    return (rows.join(F.broadcast(own), F.col(group) == F.col(f"{name}_own"), "left")
            .join(F.broadcast(dealt), F.pmod(group, F.lit(BUNDLES)) == F.col(f"{name}_dealt"), "left")
            .select(*[rows[c] for c in rows.columns], F.coalesce(f"{name}_a", f"{name}_b").alias(name)))


def with_shard(docs: DataFrame, shards: int = SHARDS, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; no text is moved.

    Equal texts share a shard, null texts too.  An existing column called
    ``name`` is replaced.
    """
    docs = docs.drop(name)
    group, place = free_name(docs, "text_group"), free_name(docs, "text_place")
    placed = _place(docs.withColumn(group, _text_group()), group, _bundles(_sized(docs), shards), place)
    return placed.withColumn(name, F.col(place)["shard"]).drop(group, place)


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place in the shard of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` ('bytes': shards have near equal bytes), ``shard``, ``slot`` (0, 1,
    2 ... in each shard) and ``grown_shard`` (null: adding a shard means a new
    schedule).  Slots are counted within pieces of a bundle, so no shard and
    no large group is numbered in one task.
    """
    sized = cut_lineage(_sized(docs))
    placed = (_place(sized, "group", _bundles(sized, shards), "place")
              .select("doc_id", "size", "text_crc32", "place.*")
              .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))))
    piece = ["shard", "alone", "bundle", "piece"]
    before = Window.partitionBy("shard").orderBy(*piece[1:]).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*piece).agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    place = F.row_number().over(Window.partitionBy(*piece).orderBy("doc_id")) - 1
    return (placed.withColumn("nth", place).join(F.broadcast(starts), piece)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("nth")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes for the whole ``documents`` table."""
    return shard_slots(spark.read.parquet(f"{data_dir}/documents.parquet"))
