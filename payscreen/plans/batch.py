"""Batch jobs over landed topic tables and the stored ledger.

Each job takes a SparkSession and the folder holding the landed tables
(``tx_messages``, ``decision_messages``, ``stat_messages``, ``ledger_base``)
and returns a DataFrame. Records are identified by ``seq``: copies landed
twice are dropped after decoding and projection, so the shuffle that removes
them moves narrow rows rather than raw payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.operators import analytics, decode, encode, feed, ledger, profiles, quality, sessions, sketches
from payscreen.functions import rules
from payscreen.operators import windows as W
from payscreen.operators.classify import classify
from payscreen.schemas import AMOUNT_THRESHOLD, FEED_SIZE, TX_FIELDS
from payscreen.session import new_run_dir
from payscreen.sinks import ledger_table
from payscreen.sources.landed import (
    one_per_seq,
    read_ledger_table,
    read_topic_table,
    replay_from_offsets,
)

TX_COLUMNS = ["seq", "topic", *TX_FIELDS]
CLASSIFIED_COLUMNS = [*TX_COLUMNS, "event_time", "status"]


# --- building blocks -------------------------------------------------------


def records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Landed records of ``table``; they are decoded where they are read."""
    return read_topic_table(spark, folder, table)


def transactions(
    spark: SparkSession,
    folder: str,
    extra: tuple[str, ...] = (),
    threshold: float = AMOUNT_THRESHOLD,
    where: Column | None = None,
    copies: bool = False,
) -> DataFrame:
    """Classified transactions, one row per record, with ``extra`` columns
    (``is_corrupt``, ``is_object``, ``msg_time``, ``value``...).

    ``where`` keeps only some of them before copies are dropped, so the others
    are not shuffled. ``copies`` leaves records that landed twice, for jobs
    that take one row per id anyway.
    """
    decoded = decode.decode_transactions(records(spark, folder, "tx_messages"))
    cols = list(dict.fromkeys([*TX_COLUMNS, *extra]))
    rows = classify(decoded.select(*cols), threshold)
    rows = rows if where is None else rows.filter(where)
    return rows if copies else one_per_seq(rows)


def decisions(spark: SparkSession, folder: str, extra: tuple[str, ...] = (), copies: bool = False) -> DataFrame:
    """Decoded published decisions, one row per record unless ``copies``."""
    decoded = decode.decode_decisions(records(spark, folder, "decision_messages"))
    cols = [
        "seq",
        "topic",
        "id",
        "timestamp",
        "transaction_type",
        "amount",
        "source_entity",
        "status",
        "event_time",
        *extra,
    ]
    rows = decoded.select(*dict.fromkeys(cols))
    return rows if copies else one_per_seq(rows)


def published_stats(spark: SparkSession, folder: str, copies: bool = False) -> DataFrame:
    """Decoded published window statistics, one row per record unless ``copies``."""
    rows = decode.decode_window_stats(records(spark, folder, "stat_messages"))
    return rows if copies else one_per_seq(rows)


# --- records, decoding and classification ----------------------------------


def ingest_tx_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction records with the declared schema, one per ``seq``."""
    return one_per_seq(records(spark, folder, "tx_messages"))


# Starting offsets a restarted consumer resumes from: the first four partitions
# of the English topic from offset 500 and two Spanish partitions; the other
# Spanish partitions are absent and start after their latest record.
REPLAY_STARTS = {
    ("transactions", 0): 500,
    ("transactions", 1): 500,
    ("transactions", 2): 500,
    ("transactions", 3): 500,
    ("transacciones", 0): 0,
    ("transacciones", 1): 250,
}


def replay(spark: SparkSession, folder: str, starts: dict[tuple[str, int], int] = REPLAY_STARTS) -> DataFrame:
    """Records from stored starting offsets per topic partition."""
    return one_per_seq(replay_from_offsets(records(spark, folder, "tx_messages"), starts))


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of both dialects, unreadable records as NULL rows."""
    decoded = decode.decode_transactions(records(spark, folder, "tx_messages"))
    return one_per_seq(decoded.select(*TX_COLUMNS, "is_corrupt"))


def derive_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time read from each transaction's timestamp text."""
    return transactions(spark, folder).select("seq", "timestamp", "event_time")


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction labelled Aceptada or Rechazada at amount 10,000."""
    return transactions(spark, folder).select(*CLASSIFIED_COLUMNS)


def encode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classified transactions as JSON messages with English keys and status."""
    keys = {f: f for f in [*TX_FIELDS, "status"]}
    tx = transactions(spark, folder)
    return tx.select("seq", encode.json_object(tx, keys).cast("binary").alias("value"))


# --- window statistics and alerts -------------------------------------------


def timed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """What window statistics need of each record with an event time.

    Without text columns, copies are dropped in a hash table instead of a sort.
    """
    rows = transactions(spark, folder, where=F.col("event_time").isNotNull(), copies=True)
    return one_per_seq(rows.select("seq", "event_time", "amount", rules.is_rejected(F.col("status")).alias("rejected")))


def window_stats(spark: SparkSession, folder: str, duration: str = "1 minute") -> DataFrame:
    """Statistics per one-minute event-time window."""
    return W.window_stats(timed_amounts(spark, folder), duration)


def window_stats_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per one-hour event-time window."""
    return window_stats(spark, folder, "1 hour")


def sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of five-minute windows starting every minute."""
    return W.window_stats(timed_amounts(spark, folder), "5 minutes", "1 minute")


def alerts_from_window_stats(
    spark: SparkSession, folder: str, detected_at: dt.datetime | None = None
) -> DataFrame:
    """One alert per one-minute window with more than five rejections."""
    return W.alerts(window_stats(spark, folder), detected_at=detected_at)


def alert_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive alerting minutes merged into incidents."""
    return W.alert_runs(alerts_from_window_stats(spark, folder))


# --- reports -----------------------------------------------------------------


def customer_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_daily_summary(transactions(spark, folder))


def top_customers_by_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers_by_rejections(transactions(spark, folder, where=rules.is_rejected(F.col("status"))))


def entity_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.entity_flow_matrix(transactions(spark, folder))


def type_mix_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.type_mix_hourly(transactions(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrival_profile(transactions(spark, folder, ("msg_time",)))


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessions(transactions(spark, folder))


def bank_daily_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending bank and UTC day: transactions, rejections and rejected amount."""
    return analytics.bank_daily_rejections(transactions(spark, folder))


def customer_hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_hourly_alerts(transactions(spark, folder, where=rules.is_rejected(F.col("status"))))


def approx_distinct_customers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_customers_hourly(transactions(spark, folder))


def approx_amount_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.amount_quantiles_hourly(transactions(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(transactions(spark, folder))


def customer_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered into behaviour segments by k-means."""
    return profiles.behaviour_segments(transactions(spark, folder))


def amount_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction scored against its customer's usual amounts."""
    return profiles.amount_anomalies(transactions(spark, folder))


# --- data quality -------------------------------------------------------------


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    rows = quality.validate(transactions(spark, folder, ("is_corrupt", "is_object")))
    return rows.select("seq", *quality.FLAGS, "valid")


def quarantine_bad_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Write good and unusable records to tables of their own; return the latter.

    ``work`` gets ``quarantined=false``, the transactions that go on to ledger
    and statistics, and ``quarantined=true``, records with their raw payload
    and the first check that they failed. Both come from one pass over the
    records, and every record is in exactly one.
    """
    root = work or new_run_dir(spark, "quarantine")
    every = transactions(spark, folder, ("is_corrupt", "is_object", "value"), copies=True)
    rows = quality.with_reason(quality.validate(every))
    # Payloads of good records go before copies are dropped, so they are not shuffled.
    rows = one_per_seq(rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    rows = rows.withColumn("quarantined", F.col("reason").isNotNull())
    rows.write.partitionBy("quarantined").parquet(f"{root}/records")
    bad = spark.read.schema(rows.schema).parquet(f"{root}/records").filter("quarantined")
    return bad.select("seq", "topic", "value", "reason")


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode.decode_transactions(records(spark, folder, "tx_messages"))
    per_record = quality.copies_per_seq(decoded, [*TX_COLUMNS, "is_corrupt", "is_object"])
    return quality.quality_summary(quality.validate(classify(per_record)))


def repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode.decode_transactions(records(spark, folder, "tx_messages"))
    return quality.repeated_ids(one_per_seq(decoded.select("seq", "id", quality.payload_mark())))


def amended_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amended(transactions(spark, folder))


def retried_sends(spark: SparkSession, folder: str) -> DataFrame:
    sent = records(spark, folder, "tx_messages").filter(F.length("value") > 0)
    return quality.retried_sends(one_per_seq(sent.select("seq", "topic", quality.payload_mark())))


# --- ledger -------------------------------------------------------------------


def ledger_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger built from the message stream alone."""
    return ledger.ledger_latest(transactions(spark, folder, copies=True))


def merged_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ledger with every message version upserted (not written)."""
    return ledger.upsert(read_ledger_table(spark, folder), transactions(spark, folder))


def ledger_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the messages into a ledger table created from the stored ledger.

    The table lives at ``table`` (default: a new folder under the shared
    checkpoint root); the merged snapshot is written and read back.
    """
    path = table or new_run_dir(spark, "ledger")
    ledger_table.create_if_absent(spark, path, read_ledger_table(spark, folder))
    return ledger_table.merge(spark, path, ledger.ledger_rows(transactions(spark, folder, copies=True)))


def ledger_compaction(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Land the messages in a ledger table's change log, fold the log into a
    new snapshot, and report rows before, rows changed and rows after."""
    path = table or new_run_dir(spark, "ledger-compaction")
    ledger_table.create_if_absent(spark, path, read_ledger_table(spark, folder))
    before = ledger_table.read(spark, path).count()
    changes = ledger.ledger_rows(transactions(spark, folder, copies=True))
    ledger_table.append_batch(changes, path, 0)
    changed = spark.read.parquet(f"{path}/changes/{ledger_table.BATCH}0").count()
    after = ledger_table.compact(spark, path).count()
    return spark.createDataFrame(
        [(before, changed, after)], "rows_before bigint, change_rows bigint, rows_after bigint"
    )


def midpoint_seq(spark: SparkSession, folder: str) -> int:
    """The arrival number halfway through the landed transaction records."""
    row = read_topic_table(spark, folder, "tx_messages").agg(F.min("seq"), F.max("seq")).first()
    return (row[0] + row[1]) // 2


def ledger_as_of_seq(spark: SparkSession, folder: str, seq: int | None = None) -> DataFrame:
    """The ledger as it stood after arrival ``seq`` (default: the midpoint)."""
    cut = midpoint_seq(spark, folder) if seq is None else seq
    return ledger.as_of(read_ledger_table(spark, folder), transactions(spark, folder, copies=True), cut)


def ledger_upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.upsert_summary(read_ledger_table(spark, folder), transactions(spark, folder))


def ledger_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.status_totals(merged_ledger(spark, folder))


# --- published decisions ------------------------------------------------------


def decode_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return decisions(spark, folder)


def latest_decisions(spark: SparkSession, folder: str, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` most recent decisions by arrival, newest first."""
    d = decisions(spark, folder, copies=True).filter(F.col("id").isNotNull())
    return feed.latest(one_per_seq(feed.newest(d, n)), n).select(
        "seq", "id", "timestamp", "transaction_type", "amount", "source_entity", "status"
    )


def format_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    d = decisions(spark, folder).filter(F.col("id").isNotNull())
    return feed.format_feed(d)


def decision_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(analytics.decision_status_mismatch(decisions(spark, folder, copies=True)))


def decisions_by_entity_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decisions_by_entity_hour(decisions(spark, folder))


def decision_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival, how long transactions waited for their decision.

    A transaction is one id: it arrives with its first record and is decided by
    the first decision with that id, whatever came later. Delays are in seconds
    between the two arrivals at the broker.
    """
    first = lambda name: F.min_by("msg_time", "seq").alias(name)
    sent = decode.decode_transactions(records(spark, folder, "tx_messages")).filter(F.col("id").isNotNull())
    answers = decode.decode_decisions(records(spark, folder, "tx_decision_messages")).filter(F.col("id").isNotNull())
    pairs = sent.groupBy("id").agg(first("arrived")).join(answers.groupBy("id").agg(first("decided")), "id", "left")
    waited = F.unix_micros("decided") - F.unix_micros("arrived")
    return analytics.delays(pairs.select(F.date_trunc("hour", "arrived").alias("hour"), waited.alias("delay")))


# --- published statistics -----------------------------------------------------


def decode_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return published_stats(spark, folder)


def alerts_from_messages(
    spark: SparkSession, folder: str, detected_at: dt.datetime | None = None
) -> DataFrame:
    """One alert per published statistics record with more than five rejections."""
    stats = published_stats(spark, folder)
    when = F.lit(detected_at).cast("timestamp") if detected_at else F.current_timestamp()
    return stats.filter(F.col("rejected_count") > 5).select(
        "seq", "window_start", "window_end", "rejected_count", when.alias("detected_at")
    )


def latest_publication(stats: DataFrame) -> DataFrame:
    """Per window start, the statistics record published last (highest seq)."""
    return ledger.latest_per_key(stats.filter(F.col("window_start").isNotNull()), "window_start")


def alert_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per window, judged on its latest published figures."""
    latest = latest_publication(published_stats(spark, folder, copies=True))
    return latest.filter(F.col("rejected_count") > 5).select(
        "window_start", "window_end", "rejected_count", "seq"
    )


def stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Published against recomputed one-minute statistics, window by window."""
    published = latest_publication(published_stats(spark, folder, copies=True)).select(
        "window_start",
        F.col("total_transactions").alias("published_count"),
        F.col("rejected_count").alias("published_rejected"),
        F.lit(True).alias("has_published"),
    )
    computed = window_stats(spark, folder).select(
        "window_start",
        F.col("total_transactions").alias("computed_count"),
        F.col("rejected_count").alias("computed_rejected"),
        F.lit(True).alias("has_computed"),
    )
    both = published.join(computed, "window_start", "full_outer")
    status = (
        F.when(F.col("has_computed").isNull(), F.lit("missing_computed"))
        .when(F.col("has_published").isNull(), F.lit("missing_published"))
        .when(
            (F.col("published_count") == F.col("computed_count"))
            & (F.col("published_rejected") == F.col("computed_rejected")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "window_start",
        "published_count",
        "computed_count",
        "published_rejected",
        "computed_rejected",
        status.alias("status"),
    )

