"""From raw documents to balanced training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on; all but the last keep the columns of ``documents``.  Between stages the
documents are written as Parquet, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.llm.decontaminate import drop_contaminated
from tidecast.llm.mixing import mixed_documents
from tidecast.llm.near_dedup import drop_near_duplicates
from tidecast.llm.quality import fit_selection, keep_selected
from tidecast.llm.sharding import with_shard
from tidecast.session import fresh_path


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws as good text."""
    selection, _ = fit_selection(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_selected(docs, selection)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document; shards have near equal bytes."""
    return with_shard(docs)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
