"""Looking into, and rebuilding, the state of the window statistics stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.operators import windows as W
from payscreen.plans import batch, streams
from payscreen.schemas import WATERMARK, WINDOW, WINDOW_STATS
from payscreen.session import new_run_dir
from payscreen.sinks import fs
from payscreen.streaming import sinks

#: The moment of the stop that ``restart_without_checkpoint`` recovers from.
STOP = dt.datetime(2024, 3, 12, 2, 41, 30, tzinfo=dt.timezone.utc)
RUN = "run="


def write_stats(classified: DataFrame, work: str, run: int) -> None:
    """Append the closed windows of a stream as numbered run ``run`` of the statistics in ``work``.

    Every run has its own output and checkpoint: without its checkpoint, a run
    cannot go on, and the next one takes its place.
    """
    out, checkpoint = f"{work}/stats/{RUN}{run}", f"{work}/_checkpoints/{RUN}{run}"
    sinks.await_all([sinks.start_file_sink(W.stream_window_stats(classified), out, checkpoint, f"window_stats_{run}")])


def read_stats(spark: SparkSession, work: str) -> DataFrame:
    """The windows that all runs have written."""
    runs = [f"{work}/stats/{name}" for name in fs.child_dirs(spark, f"{work}/stats")]
    out = spark.createDataFrame([], WINDOW_STATS)
    for path in runs:
        out = out.unionByName(spark.read.schema(WINDOW_STATS).parquet(path))
    return out


def closed_until(history: DataFrame) -> dt.datetime | None:
    """The watermark that a stream over ``history`` ended with; windows up to it are closed.

    Only records with an event time count. Without any, nothing is closed.
    """
    return history.agg(F.max("event_time") - F.expr(f"INTERVAL {WATERMARK}")).first()[0]


def still_open(classified: DataFrame, closed: dt.datetime | None) -> DataFrame:
    """Records whose window ended after ``closed``."""
    if closed is None:
        return classified
    return classified.filter(F.window("event_time", WINDOW).getField("end") > F.lit(closed))


def restart_without_checkpoint(
    spark: SparkSession, folder: str, work: str | None = None, stop: dt.datetime = STOP
) -> DataFrame:
    """Statistics of a stream that stopped at ``stop``, lost its checkpoint and
    was started again from the landed records.

    The new run reads the landed records from the start, but only what belongs
    to windows that were open at the stop. So open windows go on with full
    figures, and a window that was closed is neither repeated nor changed.
    """
    root = work or new_run_dir(spark, "restart")
    landed = streams.classified_stream(spark, folder, extra=["msg_time"])
    before = F.col("msg_time") < F.lit(stop)
    write_stats(landed.filter(before), root, 0)
    history = batch.transactions(spark, folder, extra=("msg_time",), where=before, copies=True)
    write_stats(still_open(landed, closed_until(history)), root, 1)
    return read_stats(spark, root)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that a statistics stream has not closed, with their figures so far.

    Reads the state under the stream's ``checkpoint`` as of its last complete
    batch, and changes nothing there; the stream may be running. A stream that
    has not completed a batch has no open windows.
    """
    schema = WINDOW_STATS
    if not fs.exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], schema)
    found = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'")
    operator = found.select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    # The figures lie in the order of the measures; an average is a sum and a count.
    parts = ["total_transactions", "total_amount", "amounts", "numbers", "min_amount", "max_amount", "rejected_count"]
    kinds = ["bigint", "double", "double", "bigint", "double", "double", "bigint"]
    value = F.col("value").cast("struct<" + ",".join(f"{p}:{k}" for p, k in zip(parts, kinds)) + ">")
    flat = state.select("key.window.start", "key.window.end", value.alias("v")).select("start", "end", "v.*")
    average = F.when(F.col("numbers") > 0, F.col("amounts") / F.col("numbers"))
    named = flat.withColumnsRenamed({"start": "window_start", "end": "window_end"}).withColumn("avg_amount", average)
    return named.select(*schema.names)


def open_windows(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Minutes that the statistics stream still counts once it has read all
    landed transactions, with their figures so far."""
    root = work or new_run_dir(spark, "open-windows")
    streams.window_stats_stream(spark, folder, root)
    return read_open_windows(spark, f"{root}/_checkpoints/stats")
