"""Streaming outputs that survive retries and restarts.

Spark's file sinks commit each batch through the query's log, so their output
holds every batch exactly once. Outputs written from ``foreachBatch`` name
their folder after the batch id: a retried batch leaves a committed folder as
it is. Every output pairs with one checkpoint folder; a new checkpoint
restarts batch ids, so the pair must move together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from payscreen.operators import feed
from payscreen.schemas import FEED_SIZE
from payscreen.sinks import fs

BATCH = "batch="
SNAPSHOT = "snapshot="


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    fmt: str = "parquet",
    available_now: bool = True,
    **options: str,
) -> StreamingQuery:
    """Append a stream to files at ``path`` (parquet, csv or json)."""
    writer = (
        df.writeStream.format(fmt)
        .queryName(name)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_kafka_sink(
    messages: DataFrame,
    servers: str,
    checkpoint: str,
    name: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish messages (columns ``topic``, ``key``, ``value``, and ``headers`` if any) to Kafka.

    Needs the Spark Kafka connector. Kafka delivery is at least once, so
    consumers de-duplicate by the record's ``seq`` or key.
    """
    out = messages.select(
        "topic",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *[c for c in messages.columns if c == "headers"],
    )
    writer = (
        out.writeStream.format("kafka")
        .queryName(name)
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch of ``df``."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler writing each batch to ``path/batch=<id>`` once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/{BATCH}{batch_id}"
        if not fs.committed(batch.sparkSession, target):
            batch.write.mode("overwrite").parquet(target)

    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything committed under ``path/batch=<id>`` folders."""
    batches = fs.numbered_dirs(spark, path, BATCH)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{BATCH}{b}" for b in batches])


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; as soon as one fails, stop the others and
    raise its error, so a job never keeps running with an output missing."""
    if not queries:
        return
    manager = SparkSession.active().streams
    running = list(queries)
    try:
        while running:
            try:
                manager.awaitAnyTermination()
            except StreamingQueryException:
                pass
            manager.resetTerminated()
            for q in list(running):
                if q.exception() is not None:
                    raise RuntimeError(f"streaming output {q.name} failed: {q.exception()}")
                if not q.isActive:
                    running.remove(q)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def feed_snapshots(path: str, n: int = FEED_SIZE) -> Callable[[DataFrame, int], None]:
    """A batch handler keeping the newest ``n`` decisions as snapshots.

    Each batch merges its rows with the newest committed snapshot and writes
    the top ``n`` by ``seq`` to a new ``snapshot=<batch id>`` folder. A
    committed snapshot is never rewritten, so readers can always read it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/{SNAPSHOT}{batch_id}"
        if fs.committed(spark, target):
            return
        done = [s for s in fs.numbered_dirs(spark, path, SNAPSHOT) if s < batch_id]
        rows = batch
        if done:
            previous = spark.read.schema(batch.schema).parquet(f"{path}/{SNAPSHOT}{done[-1]}")
            rows = rows.unionByName(previous)
        top = feed.latest(rows.dropDuplicates(["seq"]), n)
        top.write.mode("overwrite").parquet(target)

    return write


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    snaps = fs.numbered_dirs(spark, path, SNAPSHOT)
    if not snaps:
        return None
    return spark.read.parquet(f"{path}/{SNAPSHOT}{snaps[-1]}").orderBy(F.col("seq").desc())
