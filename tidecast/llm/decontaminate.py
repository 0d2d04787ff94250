"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined on shared five-word seeds, found by
their Karp-Rabin hashes.  For each document and item with enough seeds, the
longest common run of words that are still free is marked as a tile, again and
again, until no run of five words is left.  Runs are found by their hashes at
falling lengths, so memory grows with the two texts, never with the pairs of
places where they agree.  The share of the item's words under
tiles is its coverage, whatever the order in which the document has them, so a
rearranged passage is caught as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from tidecast.llm.frames import add_column, free_name, id_and_text
from tidecast.llm.words import SHINGLE_WORDS, run_hasher, window_hashes, word_blocks

COVERAGE = 0.75
#: Characters of benchmark text that one scan of the documents takes along.
BLOCK_CHARS = 32_000_000
_FILTER_BITS = np.uint64(22)


def _free_runs(free: np.ndarray) -> np.ndarray:
    """How many free words in a row start at each word."""
    ends = np.flatnonzero(np.append(~free, True))
    at = np.arange(len(free))
    return ends[np.searchsorted(ends, at)] - at


def tile(doc: np.ndarray, item: np.ndarray, doc_free: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc position, item position, words)`` of two sequences of word hashes.

    Of the longest common runs the one that comes first in the item, then in
    the document, is taken.  Only words of ``doc_free``, all by default, are used.
    """
    doc_free = np.ones(len(doc), bool) if doc_free is None else doc_free.copy()
    item_free = np.ones(len(item), bool)
    doc_hashes, item_hashes = run_hasher(doc), run_hasher(item)
    tiles, longest = [], len(item)
    while True:
        doc_runs, item_runs = _free_runs(doc_free), _free_runs(item_free)

        def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Places in the item of free runs that the document has free too, and all of the document's."""
            at = np.flatnonzero(doc_runs >= size)
            hashes = doc_hashes(size)[at]
            own = np.flatnonzero(item_runs >= size)
            return own[np.isin(item_hashes(size)[own], hashes)], at, hashes

        low, high = SHINGLE_WORDS - 1, int(min(longest, doc_runs.max(initial=0), item_runs.max(initial=0)))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < SHINGLE_WORDS:
            return tiles
        places, at, hashes = common(low)
        i = int(places[0])
        d = int(at[hashes == item_hashes(low)[i]][0])
        tiles.append((d, i, low))
        doc_free[d:d + low] = item_free[i:i + low] = False
        longest = low


class _Seeds:
    """Seeds of a block of benchmark items, looked up by hash.

    An item with fewer words than a seed is one itself, of its own length.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.words = [h[lo:hi] for _, h, o in word_blocks(pa.array([t for _, t in items], pa.string()))
                      for lo, hi in zip(o[:-1], o[1:], strict=True)]
        self.seeds = [window_hashes(w) for w in self.words]
        self.sizes = np.array([len(w) for w in self.words])
        owned = [np.unique(s) for s in self.seeds]
        hashes = np.concatenate(owned) if owned else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(owned)), [len(s) for s in owned])[order]
        self.maybe = np.zeros(1 << int(_FILTER_BITS), bool)
        self.maybe[self.hashes >> (np.uint64(64) - _FILTER_BITS)] = True
        self.short = {n: {int(window_hashes(w, n)[0]): [] for w in self.words if len(w) == n}
                      for n in range(1, SHINGLE_WORDS) if (self.sizes == n).any()}
        for k, w in enumerate(self.words):
            if len(w) in self.short:
                self.short[len(w)][int(window_hashes(w, len(w))[0])].append(k)

    def find(self, windows: np.ndarray) -> np.ndarray:
        """Positions in ``windows`` of hashes that some item has."""
        near = np.flatnonzero(self.maybe[windows >> (np.uint64(64) - _FILTER_BITS)])
        at = np.searchsorted(self.hashes, windows[near])
        found = at < len(self.hashes)
        found[found] = self.hashes[at[found]] == windows[near[found]]
        return near[found]

    def covered(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item index, matched words, tiles, longest tile)`` of covered items."""
        for row, words, offsets in word_blocks(texts):
            windows = window_hashes(words)
            hits = self.find(windows)
            doc = np.searchsorted(offsets, hits, "right") - 1
            inside = hits + SHINGLE_WORDS <= offsets[doc + 1]
            hits, doc = hits[inside], doc[inside]
            for d in np.unique(doc):
                own = hits[doc == d]
                text = words[offsets[d]:offsets[d + 1]]
                for found in self._tiled(text, windows[own], own - offsets[d], coverage):
                    yield row + int(d), *found
            for size, known in self.short.items():
                runs = window_hashes(words, size)
                at = np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64)))
                doc = np.searchsorted(offsets, at, "right") - 1
                at, doc = (x[at + size <= offsets[doc + 1]] for x in (at, doc))
                for d, h in sorted(set(zip(doc.tolist(), runs[at].tolist(), strict=True))):
                    for k in known[h]:
                        yield row + d, k, size, 1, size

    def _tiled(self, text: np.ndarray, windows: np.ndarray, at: np.ndarray,
               coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """The covered items of one document, from the seeds found in it."""
        shared = np.unique(windows)
        lo, hi = (np.searchsorted(self.hashes, shared, side) for side in ("left", "right"))
        for k in np.unique(np.concatenate([self.item[a:b] for a, b in zip(lo, hi, strict=True)])):
            size, span = int(self.sizes[k]), np.arange(SHINGLE_WORDS)
            reach = np.zeros(size, bool)
            reach[np.flatnonzero(np.isin(self.seeds[k], shared))[:, None] + span] = True
            if reach.sum() < coverage * size:
                continue
            near = np.zeros(len(text), bool)
            near[at[np.isin(windows, self.seeds[k])][:, None] + span] = True
            # Words that no seed covers can't be in a tile; one of them is kept to part the others.
            kept = np.flatnonzero(near | np.append(False, near[:-1]))
            tiles = tile(text[kept], self.words[k], near[kept])
            matched = sum(n for _, _, n in tiles)
            if matched >= coverage * size:
                yield int(k), matched, len(tiles), max(n for _, _, n in tiles)


def _blocks(benchmark: DataFrame) -> Iterator[_Seeds]:
    """The seeds of all benchmark items, in blocks of bounded size."""
    items = id_and_text(benchmark, "item_id").filter("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == k)
        yield _Seeds([(r[0], r[1]) for r in block.collect()])


def _scan(docs: DataFrame, seeds: _Seeds, coverage: float) -> DataFrame:
    names = ["doc_id", "item_id", "item_words", "matched_words", "tiles", "longest_tile"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(b.column(0)[row].as_py(), seeds.ids[k], int(seeds.sizes[k]), *tiles)
                     for row, k, *tiles in seeds.covered(b.column(1), coverage)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    return docs.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item found.

    ``coverage`` is the share of the item's words that tiles must cover.  The
    benchmark is taken in blocks of bounded size, each against all documents.
    An item of fewer than five words is found where they stand in a row; null texts
    and those without words hold and match nothing.
    """
    found = [_scan(id_and_text(docs), seeds, coverage) for seeds in _blocks(benchmark)]
    return reduce(DataFrame.union, found).withColumn("coverage", F.col("matched_words") / F.col("item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; no row is moved."""
    name = free_name(docs, "holds_item")
    for seeds in _blocks(benchmark):
        def holds(texts: pa.Array, seeds: _Seeds = seeds) -> pa.Array:
            out = np.zeros(len(texts), bool)
            for row, *_ in seeds.covered(texts, coverage):
                out[row] = True
            return pa.array(out)

        docs = add_column(docs, StructField(name, BooleanType()), "text", holds)
        docs = docs.filter(~F.col(name)).drop(name)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
