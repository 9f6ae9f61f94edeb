"""Streaming reads of broker records: a Kafka topic, and landed Parquet files.

Kafka numbers records per partition only. ``start_landing`` gives the records
of a live source their arrival number ``seq`` and lands them as Parquet in the
record envelope (``seq, topic, msg_partition, msg_offset, msg_time, msg_key,
value``), from which every job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from payscreen.schemas import ENVELOPE
from payscreen.session import stored, use_utc
from payscreen.sinks import fs


def table_pattern(folder: str, table: str) -> str:
    """Path of ``table`` in ``folder`` for a stream, which takes a single file only by a pattern."""
    return f"{folder.rstrip('/')}/{table}[.]parquet"


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landed Parquet files of ``table`` found in ``folder``.

    ``<table>.parquet`` in ``folder`` may be one file or a folder of part
    files; with ``table=None``, ``folder`` is the table's own folder. Records
    are read with the declared envelope schema.
    """
    use_utc(spark)
    reader = spark.readStream.format("parquet").schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_pattern(folder, table) if table else folder)


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Stream records of ``topics`` from Kafka: the record envelope without ``seq``.

    Needs the Spark Kafka connector on the classpath. ``starting_offsets`` is
    ``latest`` (the default, as a live consumer starts), ``earliest`` or a JSON
    map of offsets per topic partition. With ``includeHeaders`` set to "true",
    the records keep their headers.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        "value",
        *["headers"] * (options.get("includeHeaders") == "true"),
    )


def number_records(records: DataFrame, first: int) -> DataFrame:
    """``records`` with ``seq`` counting up from ``first`` in arrival order.

    Arrival order is broker time, then topic, partition and offset, which
    together name a record. The rows are sorted by all tasks; each then starts
    counting where the tasks before it end.
    """
    task, row = F.spark_partition_id(), F.monotonically_increasing_id()
    ordered = records.orderBy("msg_time", "topic", "msg_partition", "msg_offset")
    ordered = stored(ordered.select("*", task.alias("task"), row.bitwiseAND((1 << 33) - 1).alias("row")), "arrivals")
    # One row per task, so this window is small.
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    starts = ordered.groupBy("task").agg(F.count("*").alias("n")).select("task", before.alias("before"))
    seq = (F.lit(first) + F.col("before") + F.col("row")).cast("long")
    return ordered.join(starts, "task").select(*[seq.alias(c) if c == "seq" else c for c in ENVELOPE.names])


def start_landing(records: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Number the records of a live source and land them under ``path``.

    Every micro-batch becomes one folder, written once; jobs stream
    ``<path>/*``. Numbers continue from the last batch, also after a restart.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/batch={batch_id}"
        if fs.committed(spark, target):
            return
        done = [b for b in fs.numbered_dirs(spark, path, "batch=") if b < batch_id]
        last = None
        while done and last is None:
            last = spark.read.schema(ENVELOPE).parquet(f"{path}/batch={done.pop()}").agg(F.max("seq")).first()[0]
        number_records(batch, 0 if last is None else last + 1).write.mode("overwrite").parquet(target)

    writer = records.writeStream.queryName("landing").option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
