"""Corpus preparation steps: each takes and returns documents.

Rows are told apart by id and text together, so repeated or missing ids cost
no document its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from payscreen.llm import decontaminate, mixing, ngram_join, quality

_ROW = "\0row"


def _row() -> Column:
    return F.xxhash64("doc_id", "text").alias(_ROW)


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("doc_id"), "text")


def good_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Documents whose quality score is at least ``least``."""
    model = quality.fit(docs, labels)
    return quality.score(docs, model, column="\0score").filter(F.col("\0score") >= least).drop("\0score")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; empty ones all stay."""
    groups = ngram_join.near_duplicates(_named(docs))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(_ROW))
    return docs.select("*", _row()).join(kept, _ROW, "left_semi").dropDuplicates([_ROW]).select(*docs.columns)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.contaminated(_named(docs), benchmark).select(F.col("doc_id").alias(_ROW))
    return docs.select("*", _row()).join(found, _ROW, "left_anti").select(*docs.columns)


def mixed(docs: DataFrame) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target."""
    return mixing.repeat(mixing.mix(docs), docs.columns)
