"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct five-word shingles.  One pass over the
texts makes a 128-bin one-permutation sketch of each set, fills its empty bins
by optimal densification, and folds runs of four bins into 32 bucket keys.
Documents with equal sets become one node at once.  In each bucket the nodes
are compared with a few hubs only, so a bucket of n nodes gives n candidate
edges, not n squared.  Each candidate is confirmed on the full shingle sets.

Nodes of buckets that still hold several components afterwards go through an
exact search, so that no link is lost where the hub was unlike the others.
Similar sets must share one of their rarest shingles, however many documents
have a common passage; nodes that do so are compared in the same way, with new
hubs until no pair of different components is left in any bucket.  Pairs that
first meet in a shingle too late in their orders to be similar are left out unseen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.frames import free_name, id_and_text, uniform
from tidecast.llm.words import mix, shingle_set, window_hashes, word_blocks
from tidecast.session import cut_lineage

SIMILARITY_PERCENT = 75
BINS = 128
BAND_BINS = 4
FIRST_HUBS = 16
HUB_GROWTH = 64
_BAND = 1.01 * 100 / SIMILARITY_PERCENT  # similar sets are at most one band of sizes apart
_SEED = 2

_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin, the order in which it looks for a bin to borrow from when empty.
_PROBES = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_BAND_SEEDS = mix(np.arange(1, BINS // BAND_BINS + 1, dtype=np.uint64))


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a sorted, non-empty array of distinct shingle hashes."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(np.append(at, len(shingles))) > 0
    source = np.arange(BINS)
    empty = ~filled
    if empty.any():
        probes = _PROBES[empty]
        source[empty] = probes[np.arange(len(probes)), filled[probes].argmax(axis=1)]
    smallest = shingles[at[source]].reshape(-1, BAND_BINS)
    key = _BAND_SEEDS.copy()
    for i in range(BAND_BINS):
        key = mix(key ^ smallest[:, i])
    return key


def _sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, buckets)`` of each document."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "buckets"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, words, offsets in word_blocks(b.column(1)):
                n = len(offsets) - 1
                windows = window_hashes(words)
                sizes = np.zeros(n, np.int64)
                sums = np.zeros((2, n), np.uint64)
                keys: list[np.ndarray | None] = [None] * n
                for i in range(n):
                    lo, hi = offsets[i], offsets[i + 1]
                    if hi == lo:
                        continue
                    found = shingle_set(words[lo:hi], windows[lo:max(lo, hi - 4)])
                    sizes[i] = len(found)
                    sums[:, i] = found.sum(), mix(found).sum()
                    keys[i] = bucket_keys(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(row, n), pa.array(sizes), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.array(keys, pa.list_(pa.int64()))], names)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, "
                                "buckets array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``(node, hub)`` pairs whose full shingle sets are similar enough."""
    joined = (pairs.join(texts.select(F.col("doc_id").alias("node"), F.col("text").alias("a")), "node")
              .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("b")), "hub")
              .select("node", "hub", "a", "b"))

    def sets(ids: pa.Array, texts: pa.Array) -> list[np.ndarray]:
        _, first, at = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
        own = [shingle_set(words[lo:hi]) for _, words, offsets in word_blocks(texts.take(pa.array(first)))
               for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]
        return [own[i] for i in at]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                b = whole.slice(start, 256)
                alike = []
                for x, y in zip(sets(b.column(0), b.column(2)), sets(b.column(1), b.column(3)), strict=True):
                    both = np.concatenate([x, y])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    union = len(both) - common
                    alike.append(100 * common >= SIMILARITY_PERCENT * union)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], ["node", "hub"]).filter(
                    pa.array(alike, pa.bool_()))

    return joined.mapInArrow(run, "node long, hub long")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(bucket, node, hub, size)`` of the nodes in buckets of two or more; ``hub`` is the smallest."""
    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("size"))
              .filter("size > 1"))
    return buckets.join(shared, "bucket").select("bucket", "node", "hub", "size")


def _rare_shingle_buckets(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``(bucket, node, size, total, rest, leads)``: nodes that share one of their rarest shingles.

    Sets with an overlap of 75 % share a shingle among the first quarter of
    either, in any order that is the same for all; rarest first is the order
    that keeps unlike documents apart.  Shingles that only one
    component has can't link it to another and count as the rarest.  ``total``
    is the size of the node's set, ``rest`` how many of it are left from this
    shingle on; the node ``leads`` if that is enough for a set as large as its own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, words, offsets in word_blocks(b.column(1)):
                sets = [shingle_set(words[lo:hi]) for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]
                nodes = np.repeat(b.column(0).slice(row, len(sets)).to_numpy(), [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))], ["node", "bucket"])

    held = cut_lineage(texts.mapInArrow(run, "node long, bucket long"))
    sizes = held.join(found, "node").groupBy("bucket").agg(
        F.when(F.min("component") < F.max("component"), F.count("*")).otherwise(1).alias("size"))
    ordered = (held.join(sizes, "bucket").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("size", "bucket"))).alias("all")))
    first = F.size("all") - F.ceil(F.size("all") * SIMILARITY_PERCENT / 100) + 1
    leads = F.col("rest") * (100 + SIMILARITY_PERCENT) >= F.col("total") * 2 * SIMILARITY_PERCENT
    return (ordered.select("node", F.size("all").alias("total"),
                           F.posexplode(F.slice("all", F.lit(1), first.cast("int"))).alias("nth", "s"))
            .filter("s.size > 1")
            .select("s.bucket", "node", "s.size", "total", (F.col("total") - F.col("nth")).alias("rest"))
            .withColumn("leads", leads))


def _unsettled(crowded: DataFrame, found: DataFrame, hubs: int) -> DataFrame:
    """Nodes, with component and place, of buckets that may hold pairs not compared yet.

    Buckets of up to ``hubs`` nodes have been compared in full, so only larger
    ones with several components and a node that leads are left.  ``place`` lies
    between 0 and the bucket's size, in an order by hash that needs no sorting.
    """
    placed = crowded.filter(F.col("size") > hubs).join(found, "node")
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"),
                                           F.bool_or("leads").alias("led"))
             .filter("a < b and led").select("bucket"))
    return placed.join(mixed, "bucket").withColumn("place", uniform("node", "bucket", seed=_SEED) * F.col("size"))


def _later_candidates(open_buckets: DataFrame, done: DataFrame, hubs: int) -> DataFrame:
    """Pairs of a bucket's first ``hubs`` places with the larger sets of other components.

    Two sets have nothing in common before the first shingle they share, so the
    smaller ``rest`` there must be enough for their sizes.  The smaller set of a
    similar pair always leads, and the larger is at most 4/3 of it: nodes only meet
    heads of their own band of sizes and the one below.
    """
    band = F.floor(F.log("total") / math.log(_BAND))
    heads = open_buckets.filter((F.col("place") <= hubs) & F.col("leads")).select(
        F.explode(F.array(band, band + 1)).alias("band"),
        "bucket", F.col("node").alias("hub"), F.col("component").alias("hub_component"),
        F.col("total").alias("hub_total"), F.col("rest").alias("hub_rest"))
    enough = (F.least("rest", "hub_rest") * (100 + SIMILARITY_PERCENT)
              >= (F.col("total") + F.col("hub_total")) * SIMILARITY_PERCENT)
    larger = F.expr("(total, node) > (hub_total, hub) and component != hub_component")
    return (open_buckets.withColumn("band", band).join(heads, ["bucket", "band"]).filter(larger & enough)
            .select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"))
            .distinct().join(done, ["node", "hub"], "left_anti"))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` of ``found`` after components with a link between them become one."""
    ends = (links.join(found, "node").select("hub", F.col("component").alias("a"))
            .join(found.select(F.col("node").alias("hub"), F.col("component").alias("b")), "hub"))
    moved = connected_components(ends.select("a", "b").distinct(), "a", "b").toDF("component", "to")
    return cut_lineage(found.join(moved, "component", "left").select(
        "node", F.coalesce("to", "component").alias("component")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if their shingle sets' intersection is at least
    75 % of their union; a component is what links connect.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the component) and ``kept`` (``doc_id`` is that).
    A text without words is linked with nothing.  A row without an id is linked
    with nothing either; its ``component_id`` is null and it is kept.
    """
    docs = id_and_text(docs)
    sketches = cut_lineage(_sketches(docs))
    linkable = F.col("n_shingles").__gt__(0) & F.col("doc_id").isNotNull()
    nodes = cut_lineage(sketches.filter(linkable).groupBy("set_a", "set_b")
                        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))
    shared = cut_lineage(_shared_buckets(nodes))
    pairs = cut_lineage(shared.filter("node != hub").select("node", "hub").distinct())
    needed = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = cut_lineage(docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    found = _joined(nodes.select("node", F.col("node").alias("component")), cut_lineage(_confirm(pairs, texts)))
    doubtful = (_unsettled(shared.withColumn("leads", F.lit(True)), found, 2)
                .select(F.col("node").alias("doc_id")).distinct())
    shared = cut_lineage(_rare_shingle_buckets(texts.join(doubtful, "doc_id", "left_semi"), found))
    hubs = 0
    while not (unsettled := cut_lineage(_unsettled(shared, found, hubs))).isEmpty():
        hubs = max(FIRST_HUBS, hubs * HUB_GROWTH)
        new = cut_lineage(_later_candidates(unsettled, pairs, hubs))
        pairs = pairs.union(new)
        confirmed = cut_lineage(_confirm(new, texts))
        if not confirmed.isEmpty():
            found = _joined(found, confirmed)
    placed = nodes.join(found, "node").select("set_a", "set_b", F.col("component").alias("component_id"))
    linked = sketches.filter(linkable).join(placed, ["set_a", "set_b"]).select(
        "doc_id", "n_shingles", "component_id")
    alone = sketches.filter(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one of smallest id."""
    name = free_name(docs, "dropped_id")
    dropped = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped[name], "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
