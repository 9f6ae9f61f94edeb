"""Streaming jobs of the screening workload.

Each job reads landed records as a stream (``folder`` holds the landed tables),
runs its streaming queries until the available input is processed, and
returns its output read back from storage. Outputs and checkpoints live under
``work`` (default: a new folder under the shared checkpoint root); running a
job again with the same ``work`` resumes from its checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscreen.functions.times import ISO_ZONED_PATTERN
from payscreen.operators import decode, encode, feed, sessions
from payscreen.operators import windows as W
from payscreen.operators.classify import classify
from payscreen.schemas import (
    ALERT_LIMIT,
    DECISION_FIELDS,
    DECISION_KEYS_ES,
    DECISION_TOPIC_EN,
    DECISION_TOPIC_ES,
    LEDGER,
    STATS_FIELDS,
    STATS_KEYS_ES,
    STATS_TOPIC_ES,
    TX_FIELDS,
    TX_TOPIC_EN,
    TX_TOPIC_ES,
    WINDOW_STATS,
)
from payscreen.session import new_run_dir
from payscreen.sinks import ledger_table
from payscreen.streaming import sinks
from payscreen.streaming.progress import TriggerLog
from payscreen.streaming.sources import read_landed_stream

TX_COLUMNS = ["seq", "topic", *TX_FIELDS]
#: The transaction fields that window statistics read.
STATS_INPUT = ["timestamp", "amount"]

# Message envelope of a JSON-lines topic folder.
MESSAGE_FILE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or new_run_dir(spark, name)


def classified_stream(
    spark: SparkSession,
    folder: str,
    topics: list[str] | None = None,
    table: str | None = "tx_messages",
    extra: Sequence[str] = (),
    fields: Sequence[str] = TX_FIELDS,
) -> DataFrame:
    """Landed transaction records as a classified stream (copies not removed),
    with ``extra`` columns of the record and these ``fields`` of its payload."""
    records = read_landed_stream(spark, folder, table)
    if topics:
        records = records.filter(F.col("topic").isin(*topics))
    decoded = decode.decode_transactions(records, fields).select("seq", "topic", *fields, *extra)
    return classify(decoded)


def _stats_csv(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True):
    spanish = {ours: keys[0] for ours, keys in STATS_KEYS_ES.items()}
    out = df.select(*[F.col(c).alias(spanish[c]) for c in STATS_FIELDS])
    return sinks.start_file_sink(out, path, checkpoint, name, "csv", available_now, header="true")


def read_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    """Statistics CSV parts read back with the declared schema; headers skipped."""
    return spark.read.schema(WINDOW_STATS).option("header", "true").csv(path)


# --- window statistics --------------------------------------------------------


def window_stats_stream(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    duration: str = "1 minute",
    slide: str | None = None,
) -> DataFrame:
    """Closed windows of the transaction stream (10-second watermark), appended
    once each to a Parquet table and read back."""
    root = _work(spark, work, "window-stats")
    stats = W.stream_window_stats(classified_stream(spark, folder, fields=STATS_INPUT), duration, slide=slide)
    q = sinks.start_file_sink(stats, f"{root}/stats", f"{root}/_checkpoints/stats", "window_stats")
    sinks.await_all([q])
    return spark.read.schema(WINDOW_STATS).parquet(f"{root}/stats")


def stream_sliding_window_stats(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Closed five-minute windows advancing every minute, from the stream."""
    return window_stats_stream(spark, folder, work, "5 minutes", "1 minute")


def stream_window_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Alert log of closed one-minute windows with more than five rejections."""
    root = _work(spark, work, "window-alerts")
    alerts = W.alerts(W.stream_window_stats(classified_stream(spark, folder, fields=STATS_INPUT)))
    q = sinks.start_file_sink(alerts, f"{root}/alerts", f"{root}/_checkpoints/alerts", "window_alerts")
    sinks.await_all([q])
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def write_window_stats_csv(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Closed one-minute windows appended as CSV parts with headers, read back."""
    root = _work(spark, work, "stats-csv")
    stats = W.stream_window_stats(classified_stream(spark, folder, fields=STATS_INPUT))
    q = _stats_csv(stats, f"{root}/stats_csv", f"{root}/_checkpoints/stats_csv", "stats_csv")
    sinks.await_all([q])
    return read_stats_csv(spark, f"{root}/stats_csv")


def stream_customer_sessions(
    spark: SparkSession, folder: str, work: str | None = None, table: str | None = "tx_messages"
) -> DataFrame:
    """Closed customer sessions (30-minute silence, 10-second watermark).

    A first output drops copies of records, and a second one reads it and
    builds the sessions. Every task merges its rows into sessions before they
    meet by customer.
    """
    root = _work(spark, work, "sessions")
    members = sessions.stream_members(classified_stream(spark, folder, table=table))
    sinks.await_all([sinks.start_file_sink(members, f"{root}/members", f"{root}/_checkpoints/members", "members")])
    out = sessions.stream_sessions(spark.readStream.schema(members.schema).parquet(f"{root}/members"))
    local = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(local)
    spark.conf.set(local, "true")
    try:
        q = sinks.start_file_sink(out, f"{root}/sessions", f"{root}/_checkpoints/sessions", "sessions")
    finally:
        spark.conf.set(local, before)
    sinks.await_all([q])
    return spark.read.schema(out.schema).parquet(f"{root}/sessions")


# --- publishing ------------------------------------------------------------------


def decision_messages(classified: DataFrame) -> DataFrame:
    """One decision message per record, keyed by id, in its topic's dialect:
    Spanish keys on ``decisiones`` for Spanish input, English on ``decisions``."""
    en = {f: f for f in DECISION_FIELDS}
    es = {keys[0]: ours for ours, keys in DECISION_KEYS_ES.items()}
    is_es = F.col("topic") == F.lit(TX_TOPIC_ES)
    return classified.select(
        "seq",
        F.when(is_es, F.lit(DECISION_TOPIC_ES)).otherwise(F.lit(DECISION_TOPIC_EN)).alias("topic"),
        F.col("id").alias("key"),
        F.when(is_es, encode.json_object(classified, es))
        .otherwise(encode.json_object(classified, en))
        .alias("value"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines topic folder as landed records (``value`` as bytes)."""
    lines = spark.read.schema(MESSAGE_FILE).json(path)
    return lines.select(
        "seq",
        "topic",
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("msg_time"),
        F.col("key").cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )


def publish_decisions(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish every record's decision as a JSON message; return them read
    back, decoded and deduplicated by ``seq``."""
    root = _work(spark, work, "decisions")
    msgs = decision_messages(classified_stream(spark, folder))
    q = sinks.start_file_sink(msgs, f"{root}/decisions", f"{root}/_checkpoints/decisions", "decisions", "json")
    sinks.await_all([q])
    back = decode.decode_decisions(read_messages(spark, f"{root}/decisions"))
    return back.dropDuplicates(["seq"]).select("seq", *DECISION_FIELDS)


def stats_messages(stats: DataFrame) -> DataFrame:
    """Window statistics as Spanish-key JSON messages with zoned ISO bounds."""
    spanish = {keys[0]: ours for ours, keys in STATS_KEYS_ES.items()}
    texts = stats.select(
        *[
            F.date_format(c, ISO_ZONED_PATTERN).alias(c) if c in ("window_start", "window_end") else F.col(c)
            for c in STATS_FIELDS
        ]
    )
    return texts.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(STATS_TOPIC_ES).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        encode.json_object(texts, spanish).alias("value"),
    )


def publish_window_stats(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish closed window statistics as messages; return them decoded."""
    root = _work(spark, work, "stats-topic")
    msgs = stats_messages(W.stream_window_stats(classified_stream(spark, folder, fields=STATS_INPUT)))
    q = sinks.start_file_sink(msgs, f"{root}/stats_topic", f"{root}/_checkpoints/stats_topic", "stats_topic", "json")
    sinks.await_all([q])
    back = decode.decode_window_stats(read_messages(spark, f"{root}/stats_topic"))
    return back.dropDuplicates(["window_start"]).select(*STATS_FIELDS)


# --- alert service and feed ---------------------------------------------------------


ALERT_LOG = "window_start timestamp, window_end timestamp, rejected_count bigint, detected_at timestamp"


def start_alerts(records: DataFrame, work: str, name: str = "alert_service", available_now: bool = True):
    """Log under ``work``, and print, an alert for every statistics record with
    more than five rejections. ``records`` is a stream of one statistics topic,
    landed or live."""
    stats = decode.decode_window_stats(records)
    alerts = stats.filter(F.col("rejected_count") > ALERT_LIMIT).select(
        "seq", "window_start", "window_end", "rejected_count", F.current_timestamp().alias("detected_at")
    )
    log = sinks.batch_folders(f"{work}/alert_log")

    def log_and_print(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        logged = batch.sparkSession.read.parquet(f"{work}/alert_log/{sinks.BATCH}{batch_id}")
        for row in logged.toLocalIterator():
            print(f"ALERT window {row.window_start} - {row.window_end}: {row.rejected_count} rejected")

    return sinks.start_batches(alerts, log_and_print, f"{work}/_checkpoints/alert_log", name, available_now=available_now)


def alert_service(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Consume statistics messages of ``estadisticas_ventana`` and log, and
    print, one alert per message with more than five rejections."""
    root = _work(spark, work, "alert-service")
    records = read_landed_stream(spark, folder, "stat_messages").filter(F.col("topic") == F.lit(STATS_TOPIC_ES))
    sinks.await_all([start_alerts(records, root)])
    log = sinks.read_batch_folders(spark, f"{root}/alert_log", f"seq bigint, {ALERT_LOG}")
    return log.dropDuplicates(["seq"])


def start_feed(records: DataFrame, work: str, name: str = "feed", available_now: bool = True):
    """Keep snapshots of the newest 100 decisions under ``work``. ``records`` is
    a stream of decision topics, landed or live."""
    decoded = decode.decode_decisions(records)
    shown = feed.format_feed(decoded.filter(F.col("is_object") & F.col("id").isNotNull()))
    handle = sinks.feed_snapshots(f"{work}/feed")
    return sinks.start_batches(shown, handle, f"{work}/_checkpoints/feed", name, available_now=available_now)


def live_decision_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Keep the newest 100 decisions of the decision stream as snapshots."""
    root = _work(spark, work, "feed")
    records = read_landed_stream(spark, folder, "decision_messages")
    sinks.await_all([start_feed(records, root)])
    latest = sinks.read_latest_snapshot(spark, f"{root}/feed")
    if latest is None:
        empty = feed.format_feed(decode.decode_decisions(records))
        return spark.createDataFrame([], empty.schema)
    return latest


def dedup_decisions_by_id(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """First delivery (lowest seq) of every decision id, kept in streaming state."""
    root = _work(spark, work, "decision-dedup")
    decoded = decode.decode_decisions(read_landed_stream(spark, folder, "decision_messages"))
    cols = ["seq", "timestamp", "transaction_type", "amount", "source_entity", "status"]
    first = (
        decoded.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*cols), "seq").alias("first"))
        .select("id", "first.*")
    )
    q = sinks.start_batches(
        first, sinks.batch_folders(f"{root}/first"), f"{root}/_checkpoints/first", "decision_dedup", "update"
    )
    sinks.await_all([q])
    schema = "id string, seq bigint, timestamp string, transaction_type string, amount double, source_entity string, status string"
    updates = sinks.read_batch_folders(spark, f"{root}/first", schema)
    out = updates.groupBy("id").agg(F.min_by(F.struct(*cols), "seq").alias("first")).select("id", "first.*")
    return out.select("seq", "id", *cols[1:])


# --- ledger and the screening job ------------------------------------------------------


def stream_ledger_upsert(
    spark: SparkSession, folder: str, work: str | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert the transaction stream, batch by batch, into a ledger table
    created from ``stored`` (default: the folder's ``ledger_base``)."""
    root = _work(spark, work, "stream-ledger")
    if stored is None:
        stored = spark.read.schema(LEDGER).parquet(f"{folder.rstrip('/')}/ledger_base.parquet")
    path = f"{root}/ledger"
    ledger_table.create_if_absent(spark, path, stored)
    q = sinks.start_batches(
        classified_stream(spark, folder),
        lambda batch, batch_id: ledger_table.append_batch(batch, path, batch_id),
        f"{root}/_checkpoints/ledger",
        "ledger",
    )
    sinks.await_all([q])
    return ledger_table.read(spark, path)


def start_monitor(
    spark: SparkSession,
    source: str,
    work: str,
    dialect: str = "es",
    table: str | None = "tx_messages",
    available_now: bool = True,
    publish_to: str | None = None,
) -> list:
    """Start the screening job: one classified stream feeding independent,
    named outputs, each with its own fixed checkpoint under ``work``.

    ``es`` reads topic ``transacciones`` and writes the ledger, Spanish-key
    decisions and closed-window statistics as CSV. ``en`` reads
    ``transactions`` and also appends an alert log of closed windows with
    more than five rejections. For a live topic, ``source`` is what
    ``start_landing`` writes. Decisions go to a folder of JSON lines, or to the
    Kafka servers ``publish_to``.
    """
    topic = TX_TOPIC_ES if dialect == "es" else TX_TOPIC_EN
    classified = classified_stream(spark, source, [topic], table)
    ledger_path = f"{work}/ledger"
    ledger_table.create_if_absent(spark, ledger_path)
    queries = [
        sinks.start_batches(
            classified,
            lambda batch, batch_id: ledger_table.append_batch(batch, ledger_path, batch_id),
            f"{work}/_checkpoints/ledger",
            f"ledger_{dialect}",
            available_now=available_now,
        ),
        sinks.start_kafka_sink(
            decision_messages(classified), publish_to, f"{work}/_checkpoints/decisions", f"decisions_{dialect}", available_now
        )
        if publish_to
        else sinks.start_file_sink(
            decision_messages(classified),
            f"{work}/decisions",
            f"{work}/_checkpoints/decisions",
            f"decisions_{dialect}",
            "json",
            available_now=available_now,
        ),
    ]
    stats = W.stream_window_stats(classified)
    queries.append(
        _stats_csv(stats, f"{work}/stats_csv", f"{work}/_checkpoints/stats_csv", f"stats_{dialect}", available_now)
    )
    if dialect == "en":
        queries.append(
            sinks.start_file_sink(
                W.alerts(W.stream_window_stats(classified)),
                f"{work}/alerts",
                f"{work}/_checkpoints/alerts",
                "alerts_en",
                available_now=available_now,
            )
        )
    return queries


def late_rows_by_trigger(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    files_per_trigger: int = 1,
    table: str | None = None,
) -> DataFrame:
    """Per trigger of the one-minute statistics stream: rows read, rows
    dropped because their window had closed, and the watermark in force.

    ``source`` holds landed files in arrival order; each trigger takes
    ``files_per_trigger`` of them. The figures come from the query's progress
    reports, one small row per trigger, and are kept in ``work``, so they cover
    earlier runs too.
    """
    root = _work(spark, work, "late-rows")
    records = read_landed_stream(spark, source, table, files_per_trigger)
    classified = classify(decode.decode_transactions(records, STATS_INPUT).select("seq", *STATS_INPUT))
    stats = W.stream_window_stats(classified)
    log = TriggerLog()
    spark.streams.addListener(log)
    try:
        q = sinks.start_file_sink(stats, f"{root}/stats", f"{root}/_checkpoints/stats", "late_rows")
        sinks.await_all([q])
        rows = log.rows(q)
    finally:
        spark.streams.removeListener(log)
    spark.createDataFrame(rows, TriggerLog.SCHEMA).write.mode("append").parquet(f"{root}/triggers")
    # A restart may report a trigger again, without input if it was complete.
    seen = spark.read.schema(TriggerLog.SCHEMA).parquet(f"{root}/triggers").groupBy("batch_id")
    out = seen.agg(F.max(F.struct("input_rows", "dropped_rows", "watermark")).alias("t")).select("batch_id", "t.*")
    return out.withColumn("watermark", F.to_timestamp("watermark")).orderBy("batch_id")


def run_monitor(spark: SparkSession, source: str, work: str, dialect: str, table: str | None = "tx_messages") -> None:
    sinks.await_all(start_monitor(spark, source, work, dialect, table))


def monitor_transactions_es(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The Spanish-topic screening job; returns its final ledger."""
    root = _work(spark, work, "monitor-es")
    run_monitor(spark, folder, root, "es")
    return ledger_table.read(spark, f"{root}/ledger")


def monitor_transactions_en(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The English-topic screening job; returns its final ledger."""
    root = _work(spark, work, "monitor-en")
    run_monitor(spark, folder, root, "en")
    return ledger_table.read(spark, f"{root}/ledger")
