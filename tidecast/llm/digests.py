"""SHA-256 of ordered values joined per group, however large a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 20
BATCH_GROUPS = 4096


def joined_digests(rows: DataFrame, keys: list[str], order: str, value: str, separator: str,
                   name: str = "sha256") -> DataFrame:
    """``keys`` and the lowercase hex digest of each group's ``value`` texts, joined in ``order``.

    Rows are dealt by range and joined to chunks there, so a group of any size
    is split among tasks; the hash itself then reads few long rows.
    """
    by = [*keys, order]
    schema = rows.select(*by).schema

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        group, at, parts, size = None, None, [], 0
        for b in batches:
            *columns, values = b.columns
            for *key, place, text in zip(*(c.to_pylist() for c in columns), values.to_pylist(), strict=True):
                if key != group or size > CHUNK_CHARS:
                    if parts:
                        done.append((*group, at, separator.join(parts)))
                    group, at, parts, size = key, place, [], 0
                parts.append(text)
                size += len(text)
            if done:
                yield batch(done, schema.names + ["chunk"], types + [pa.string()])
                done = []
        if parts:
            yield batch([(*group, at, separator.join(parts))], schema.names + ["chunk"], types + [pa.string()])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds, mark = [*keys, name], [*types[:-1], pa.string()], separator.encode()
        done: list[tuple] = []
        group, state = None, None
        for b in batches:
            *columns, _, values = b.columns
            for *key, text in zip(*(c.to_pylist() for c in columns), values.to_pylist(), strict=True):
                if key == group:
                    state.update(mark)
                else:
                    if state:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256()
                state.update(text.encode())
            if len(done) >= BATCH_GROUPS:
                yield batch(done, names, kinds)
                done = []
        if state:
            yield batch([*done, (*group, state.hexdigest())], names, kinds)

    def batch(found: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=True)], names)

    types = [pa.string() if f.dataType.simpleString() == "string" else pa.int64() for f in schema]
    chunks = (rows.select(*by, value).repartitionByRange(*by).sortWithinPartitions(*by)
              .mapInArrow(join, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema),
                                           "chunk string"])))
    return (chunks.repartition(*keys).sortWithinPartitions(*by)
            .mapInArrow(digest, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema[:-1]),
                                           f"`{name}` string"])))


EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()
