"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or the first numbered variant that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name, i = base, 0
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names; other columns don't matter."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       docs[text_col].cast("string").alias("text"))


def add_column(df: DataFrame, field: StructField, text_col: str,
               values: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with one more column, computed from a text column batch by batch."""
    at = df.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, values(b.column(at))],
                                             [*b.schema.names, field.name])

    return df.mapInArrow(run, StructType([*df.schema.fields, field]))


def uniform(*cols, seed: int) -> F.Column:
    """A keyed pseudo-random number in (0, 1) for each row, the same in every run."""
    return (F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
