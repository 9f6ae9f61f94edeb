"""Event-time window statistics, alerts and alert incidents.

Statistics are grouped by window only; Spark aggregates each partition before
the shuffle, so one hot minute never funnels raw rows into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions import rules
from payscreen.schemas import ALERT_LIMIT, WATERMARK, WINDOW
from payscreen.session import reuse

STAT_COLUMNS = [
    "window_start",
    "window_end",
    "total_transactions",
    "total_amount",
    "avg_amount",
    "min_amount",
    "max_amount",
    "rejected_count",
]


def measures(rejected: Column | None = None) -> list[Column]:
    """The six window measures; ``rejected`` tells rejections, by default from
    ``status``. Sums and means follow IEEE rules (any NaN
    gives NaN), NaN ranks above every number, and amounts that are NULL are
    skipped but their rows are counted."""
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(rules.is_rejected(F.col("status")) if rejected is None else rejected).alias("rejected_count"),
    ]


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *STAT_COLUMNS[2:],
    )


def window_stats(df: DataFrame, duration: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Statistics per epoch-aligned window ``[window_start, window_end)``.

    ``df`` holds classified transactions, one row per record. Rows without an
    event time belong to no window. Empty windows give no row. With ``slide``
    the windows overlap and each row counts in every window holding it. A
    column ``rejected`` may stand for the status.
    """
    timed = df.filter(F.col("event_time").isNotNull())
    win = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    rejected = F.col("rejected") if "rejected" in df.columns else None
    return _flatten(timed.groupBy(win.alias("window")).agg(*measures(rejected)))


def stream_window_stats(
    df: DataFrame,
    duration: str = WINDOW,
    watermark: str = WATERMARK,
    slide: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Window statistics of a stream, each window emitted once when it closes.

    The watermark trails the highest event time seen by ``watermark``; in
    append mode a window is emitted when the watermark passes its end, and
    rows arriving for a closed window are dropped. Copies of one record (same
    ``seq``) are counted once: they are removed per window with the same
    watermark, so that state is evicted together with the window's. Pass
    ``dedupe=False`` for input whose rows are all distinct records.
    """
    timed = df.filter(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    win = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    windowed = timed.withColumn("window", win)
    once = windowed.dropDuplicates(["seq", "window"]) if dedupe else windowed
    return _flatten(once.groupBy("window").agg(*measures()))


def alerts(
    stats: DataFrame,
    limit: int = ALERT_LIMIT,
    detected_at: dt.datetime | None = None,
) -> DataFrame:
    """One alert per window with more than ``limit`` rejections.

    ``detected_at`` is the production time: the current time unless a fixed
    instant is injected (for reproducible runs).
    """
    when = F.lit(detected_at).cast("timestamp") if detected_at else F.current_timestamp()
    return stats.filter(F.col("rejected_count") > F.lit(limit)).select(
        "window_start", "window_end", "rejected_count", when.alias("detected_at")
    )


def alert_runs(alerts_df: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Merge consecutive alert windows into incidents.

    A run is a maximal chain of alert windows, each starting where the previous
    one ended. Runs are first found inside each time bucket (a distributed
    window per bucket); runs that touch a bucket boundary are then chained
    across buckets. Only those boundary runs, at most two per bucket, meet in
    one ordered pass, so that pass grows with the covered time span, not with
    the data. The local runs are checkpointed, so the upstream statistics are
    computed once.
    """
    a = alerts_df.select("window_start", "window_end", "rejected_count").withColumn(
        "bucket", F.window("window_start", bucket).getField("start")
    )
    in_bucket = Window.partitionBy("bucket").orderBy("window_start")
    heads = a.withColumn(
        "head",
        F.coalesce(F.lag("window_end").over(in_bucket) != F.col("window_start"), F.lit(True)),
    ).withColumn("local_run", F.sum(F.col("head").cast("int")).over(in_bucket))
    local = heads.groupBy("bucket", "local_run").agg(
        F.min("window_start").alias("run_start"),
        F.max("window_end").alias("run_end"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("rejected_count").alias("rejected_total"),
    )
    # Local runs feed both the chaining pass and the final merge; materialise
    # them once so the alerts (and everything upstream) are computed once.
    local = reuse(local)
    bucket_end = F.window("run_start", bucket).getField("end")
    edge = local.withColumn(
        "touches_edge",
        (F.col("run_start") == F.col("bucket")) | (F.col("run_end") == bucket_end),
    )
    boundary = edge.filter("touches_edge")
    chained_order = Window.orderBy("run_start")
    chained = (
        boundary.withColumn(
            "new_chain",
            F.coalesce(F.lag("run_end").over(chained_order) != F.col("run_start"), F.lit(True)),
        )
        .withColumn("chain", F.sum(F.col("new_chain").cast("int")).over(chained_order))
        .withColumn(
            "chain_start",
            F.min("run_start").over(Window.partitionBy("chain")),
        )
        .select("bucket", "local_run", "chain_start")
    )
    runs = (
        # At most two rows per bucket: a bound set by the time span covered.
        edge.join(F.broadcast(chained), ["bucket", "local_run"], "left")
        .withColumn("run_key", F.coalesce("chain_start", "run_start"))
        .groupBy("run_key")
        .agg(
            F.max("run_end").alias("run_end"),
            F.sum("minutes").alias("minutes"),
            F.sum("rejected_total").alias("rejected_total"),
        )
    )
    return runs.select(
        F.col("run_key").alias("run_start"),
        "run_end",
        F.col("minutes").cast("bigint").alias("minutes"),
        F.col("rejected_total").cast("bigint").alias("rejected_total"),
    )
