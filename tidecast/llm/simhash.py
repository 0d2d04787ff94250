"""Near-duplicate documents by SimHash fingerprints and covering masks.

A fingerprint has 64 bits; each is the majority of that bit among the hashes of
the text's four-word shingles, repeats included.  Texts are linked if their
fingerprints differ in at most ``RADIUS`` bits.

Covering locality-sensitive hashing finds every such pair.  Each bit position
has a vector of ``RADIUS + 1`` bits other than zero, and each such vector ``v``
gives a table: its mask keeps the positions whose vector has an odd overlap
with ``v``.  The vectors of ``RADIUS`` differing positions can't span the whole
space, so some ``v`` has an even overlap with all of them; in that table both
fingerprints look the same and share a bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.frames import id_and_text
from tidecast.session import cut_lineage

BITS = 64
RADIUS = 4
SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints of a bucket that are compared with each other; larger buckets are linked by midpoints.
COMPARED = 512
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def covering_masks() -> list[int]:
    """Masks such that any two values within the radius agree on all bits of at least one of them."""
    vectors = [1 + i % (2 ** (RADIUS + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, own in enumerate(vectors) if (own & v).bit_count() % 2)
            for v in range(1, 2 ** (RADIUS + 1))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _hash_shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of four words, or of the whole sequence if it is shorter."""
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-SHINGLE_WORDS].tolist()]
    ends = (ends[min(SHINGLE_WORDS, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(text[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text; 0 without words.  A-Z count as a-z; long texts are read in blocks."""
    ones, total, start = np.zeros(BITS, np.int64), 0, 0
    words: list[bytes] = []
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        words += text[start:end].lower().split()
        start = end
        if words and (len(words) >= SHINGLE_WORDS or end == len(text) and not total):
            hashes = _hash_shingles(words)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
            words = words[1 - SHINGLE_WORDS:]
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, bits)`` of each row; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pc.fill_null(b.column(1).cast(pa.large_binary()), b"")
            found = np.array([fingerprint(t.as_py()) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


def _stars(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint of one bucket to the first one that it reaches within the bucket."""
    near = np.bitwise_count((bits[:, None] ^ bits[None, :]).view(np.uint64)) <= RADIUS
    first = near.argmax(axis=1)
    while True:
        nearer = np.where(near, first[None, :], len(bits)).min(axis=1)
        if (nearer == first).all():
            linked = first != np.arange(len(bits))
            return bits[linked], bits[first[linked]]
        first = nearer


def _bucket_links(buckets: DataFrame, compared: int) -> DataFrame:
    """``(a, b)`` links within the buckets of ``(bucket, bits)``, at most one a row.

    Rows come sorted by bucket, and no more than ``compared`` of one bucket are
    held besides a batch.  Those of a larger bucket come back with a null ``b``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None

        def links(last: bool) -> pa.RecordBatch:
            """Links of all buckets that are complete; the rest stays for the next batch."""
            nonlocal keys, bits, crowded
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(np.append(starts, len(keys)))
            a, b, alone = [], [], []
            keep = len(keys) if last or not len(keys) else starts[-1]
            for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                if n > compared:
                    alone.append(bits[at:at + n])
                    if at == keep:
                        crowded, keep = keys[at], len(keys)
                elif at < keep:
                    x, y = _stars(bits[at:at + n])
                    a.append(x)
                    b.append(y)
            keys, bits = keys[keep:], bits[keep:]
            a, b, alone = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b, alone))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(a, alone)), pa.array([*b.tolist(), *[None] * len(alone)], pa.int64())], ["a", "b"])

        for batch in batches:
            new, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if crowded is not None and len(new):
                more = int(np.searchsorted(new, crowded, "right"))
                yield pa.RecordBatch.from_arrays([pa.array(own[:more]), pa.nulls(more, pa.int64())], ["a", "b"])
                new, own, crowded = new[more:], own[more:], None if more < len(new) else crowded
            keys, bits = np.append(keys, new), np.append(bits, own)
            yield links(last=False)
        yield links(last=True)

    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a long, b long"))


def _midpoint_links(crowded: DataFrame) -> DataFrame:
    """``(a, b)`` links between the fingerprints of crowded buckets, without comparing pairs.

    Two values within four bits of each other have a value between them that
    is within two bits of both, and all values within two bits of one are
    linked.  So each value goes to all those near it and is linked with the
    smallest one there.
    """
    single = [1 << i for i in range(BITS)]
    flips = [0, *single, *(x | y for i, x in enumerate(single) for y in single[:i])]
    near = crowded.select("a", F.explode(F.transform(F.lit([_signed(f) for f in flips]),
                                                     lambda f: F.col("a").bitwiseXOR(f))).alias("middle"))
    hubs = near.groupBy("middle").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return near.join(hubs, "middle").filter("a != b").select("a", "b").distinct()


def fingerprint_links(nodes: DataFrame, compared: int = COMPARED) -> DataFrame:
    """``(a, b)`` links that connect all of ``nodes`` (distinct ``bits``) within the radius of each other.

    Both ways through a bucket give the same components; ``compared`` sets the
    size from which midpoints are less work than comparing its fingerprints.
    """
    buckets = nodes.select("bits", F.posexplode(F.array(
        *(F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in covering_masks()))).alias("table", "kept"))
    buckets = buckets.select(F.xxhash64("table", "kept").alias("bucket"), "bits")
    found = cut_lineage(_bucket_links(buckets, compared).distinct())
    return found.filter("b is not null").union(_midpoint_links(found.filter("b is null").select("a")))


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint and component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lowercase
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that links
    reach.  Texts that are null, empty or without words have the fingerprint
    zero and are linked like any other.  A row without an id takes part; its
    component's id is null only if no row of the component has one.
    """
    found = cut_lineage(fingerprints(docs))
    nodes = cut_lineage(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    moved = connected_components(fingerprint_links(nodes.select("bits")), "a", "b").toDF("bits", "component")
    joined = nodes.join(moved, "bits")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = nodes.join(joined.join(smallest, "component").select("bits", "component_id"), "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(placed, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of similar fingerprints over the whole ``documents`` table."""
    return similar_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
