"""From raw documents to training shards.

Rejected documents go first, then near duplicates and documents that hold
benchmark items. What is left is mixed by source weights and dealt to shards.
Each stage reads the table that the one before has written, so a lost executor
or a restart costs one stage at most.

Defined cases: a null text counts as empty; equal texts are near duplicates, of
which one stays, so repeated rows end as one document; documents without words
give nothing to the mix; columns beside doc_id, text and source pass through; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coachlens.llm.benchmark_leaks import without_leaks
from coachlens.llm.mixing import mixed_documents
from coachlens.llm.near_duplicates import one_of_each_class
from coachlens.llm.sharding import sharded_documents
from coachlens.llm.texts import read_corpus, written
from coachlens.llm.weak_labels import accepted


def keep_accepted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from ``labels``."""
    return accepted(docs, read_corpus(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return without_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharded_documents(docs)


STAGES = [
    ("quality classifier", keep_accepted),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"corpus-stage-{i + 1}")
    return docs
