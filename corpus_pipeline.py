"""From raw documents to shards of a training mix.

Each stage takes (spark, docs, folder of the tables) and returns the documents
that go on. Stages are written as Parquet and read again by the next, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen.llm import queries, sharding, stages
from payscreen.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    return stages.good_quality(docs, queries.table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return stages.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return stages.without_benchmark(docs, queries.table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return stages.mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.place(docs, queries.SHARDS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
