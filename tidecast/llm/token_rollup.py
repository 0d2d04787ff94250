"""Token totals per source, language and tokenizer version, kept up to date by deltas.

Each committed batch leaves signed entries per document (an insert counts up, a
delete down, a revised count does both) and their sums per group.  Totals are
the sums of those small group files.  Entries are stored in parts by a hash of the
document, and a batch reads only the parts that its documents are in.  Every few
batches the stored entries are merged into larger tables, by levels, so that an
entry is rewritten a few times however many batches follow.  A batch counts once
its number is in the commit log; repeating it, or an attempt that broke off before
that, changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

GROUP = ["tokenizer", "source", "lang"]
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENTRIES = "doc_id long, tokenizer string, source string, lang string, documents long, tokens long"
# A merge has no batch number, and names the tables that it replaces.
_COMMITS = "batch long, table string, level int, merged array<string>"
PARTS = 256
MERGE_AFTER = 16


def _part(doc_id: str, row: str) -> F.Column:
    """The part of an entry; entries without an id are never looked up and go by ``row``."""
    return F.pmod(F.when(F.col(doc_id).isNull(), F.xxhash64(row)).otherwise(F.xxhash64(doc_id)), F.lit(PARTS)).cast("int")


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, tokens)`` of each document.

    ``rank_file`` is a byte-pair rank file that every worker can read; its name
    is the tokenizer version.  A null text has no tokens.
    """
    version = os.path.splitext(os.path.basename(rank_file))[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding(version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for b in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in b.column(3)]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(counts, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(version)))


class TokenRollup:
    """A rollup stored in a shared folder; one writer at a time.

    Tables that a merge has replaced stay in the folder, unread.
    """

    def __init__(self, spark: SparkSession, path: str, merge_after: int = MERGE_AFTER) -> None:
        self.spark, self.path, self.merge_after = spark, path.rstrip("/"), merge_after
        # An empty write makes the log exist, and adds no row to one that does.
        spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{self.path}/commits")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")

    def _record(self, batch: int | None, table: str, level: int, merged: list[str]) -> None:
        self.spark.createDataFrame([(batch, table, level, merged)], _COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.path}/commits")

    def _tables(self) -> dict[str, int]:
        """The tables in use, with their levels: fewer than ``merge_after`` of each level."""
        replaced = self._log().select(F.explode("merged").alias("table"))
        return {r["table"]: r["level"] for r in self._log().join(replaced, "table", "left_anti").collect()}

    def _read(self, kind: str, tables: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{kind}/table={t}" for t in tables]
        if not paths:
            return self.spark.createDataFrame([], f"{_ENTRIES}, part int")
        return (self.spark.read.schema(f"{_ENTRIES}, part int").option("basePath", f"{self.path}/{kind}")
                .parquet(*paths).drop("table"))

    def _write(self, entries: DataFrame, name: str) -> str:
        """Write entries, cut into parts, and their totals as a new table."""
        table = f"{name}-{uuid.uuid4().hex[:12]}"
        entries.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/entries/table={table}")
        (_summed(self._read("entries", [table]), GROUP).coalesce(1)
         .write.parquet(f"{self.path}/totals/table={table}"))
        return table

    def _merge_full_levels(self) -> None:
        level = 0
        while len(full := [t for t, at in self._tables().items() if at == level]) >= self.merge_after:
            entries = _summed(self._read("entries", full), ["doc_id", *GROUP, "part"])
            self._record(None, self._write(entries, f"level{level + 1}"), level + 1, full)
            level += 1

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Apply a batch of changes once; returns whether it was new.

        ``changes`` has ``doc_id``, ``tokenizer``, ``source``, ``lang`` and
        ``tokens``: the document's new state, whether it is new or revised.  Null
        ``tokens`` delete it.  Repeated rows count once; of several states of
        one document in a batch the one with most tokens stands.  Each row without
        a ``doc_id`` counts as a new document of its own, which can't be revised or
        deleted later; with null ``tokens`` it changes nothing.
        """
        if not self._log().filter(F.col("batch") == batch).isEmpty():
            return False
        key = ["doc_id", "tokenizer"]
        row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        new = cut_lineage(changes.withColumn("row", row).groupBy(*key, "row")
                          .agg(F.max(F.struct("tokens", "source", "lang")).alias("new"))
                          .withColumn("part", _part("doc_id", "row")).drop("row"))
        signed = new.filter("new.tokens is not null").select(
            *key, "new.source", "new.lang", F.lit(1).cast("long").alias("documents"), "new.tokens", "part")
        if tables := self._tables():
            known = new.filter("doc_id is not null")
            parts = [r["part"] for r in known.select("part").distinct().collect()]
            stored = self._read("entries", tables).filter(F.col("part").isin(parts))
            old = _summed(stored.join(known.select(*key), key, "left_semi"), ["doc_id", *GROUP, "part"])
            signed = signed.unionByName(old.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")}))
        self._record(batch, self._write(signed, f"batch{batch}"), 0, [])
        self._merge_full_levels()
        return True

    def totals(self) -> DataFrame:
        """``tokenizer, source, lang, documents, tokens`` of all groups that have documents."""
        return _summed(self._read("totals", self._tables()), GROUP).filter("documents != 0")


def _summed(entries: DataFrame, by: list[str]) -> DataFrame:
    """Entries added up, without those that cancel out."""
    return (entries.groupBy(*by).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 or tokens != 0"))
