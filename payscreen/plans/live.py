"""Screening of live broker records, with outputs that feed one another.

Records come from Kafka, or from a folder where they land, and are known by
topic, partition and offset. One stream of them feeds the ledger, the decision
topic and the statistics topic. The alert log and the feed do not look at the
records: they consume what was published, as any other subscriber would.
Published topics are on the Kafka servers of the job, or else folders of JSON
lines under its work folder.

Every output has its own checkpoint. Publishing to Kafka may repeat a message
after a failure, so each names the record that it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payscreen.operators import decode
from payscreen.operators import windows as W
from payscreen.operators.classify import classify
from payscreen.plans import streams
from payscreen.schemas import DECISION_FIELDS, DECISION_TOPIC_EN, DECISION_TOPIC_ES, LEDGER, LEDGER_FIELDS, STATS_TOPIC_ES, TX_FIELDS
from payscreen.session import new_run_dir
from payscreen.sinks import fs, ledger_table
from payscreen.streaming import sinks
from payscreen.streaming.sources import read_kafka_stream, read_landed_stream

#: What identifies a record, in the order in which records arrive. It stands where landed records have their number.
PLACE = T.StructType(
    [
        T.StructField("arrived", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)
LIVE_LEDGER = T.StructType([*[f for f in LEDGER if f.name != "seq"], T.StructField("seq", PLACE)])
_PUBLISHED = T.StructType(
    [T.StructField("seq", PLACE), *[T.StructField(c, T.StringType()) for c in ("topic", "key", "value")]]
)


def with_place(records: DataFrame) -> DataFrame:
    """Records with their place as ``seq``."""
    place = F.struct(F.unix_micros("msg_time").alias("arrived"), "msg_partition", "msg_offset", "topic")
    return records.withColumn("seq", place)


def _publish(messages: DataFrame, topic: str, work: str, servers: str | None, available_now: bool) -> StreamingQuery:
    checkpoint = f"{work}/_checkpoints/{topic}"
    if not servers:
        return sinks.start_file_sink(messages, f"{work}/{topic}", checkpoint, topic, "json", available_now)
    header = F.struct(F.lit("record").alias("key"), F.to_json("seq").cast("binary").alias("value"))
    return sinks.start_kafka_sink(messages.withColumn("headers", F.array(header)), servers, checkpoint, topic, available_now)


def published(spark: SparkSession, topic: str, names: list[str], work: str, servers: str | None = None) -> DataFrame:
    """Stream of the records that ``start_screening`` publishes."""
    if not servers:
        lines = spark.readStream.schema(_PUBLISHED).json(f"{work}/{topic}")
        return lines.withColumn("value", F.col("value").cast("binary"))
    records = read_kafka_stream(spark, servers, names, "earliest", includeHeaders="true")
    answered = F.filter("headers", lambda h: h.key == "record")[0]["value"].cast("string")
    return records.withColumn("seq", F.from_json(answered, PLACE))


def start_screening(
    records: DataFrame, work: str, servers: str | None = None, available_now: bool = False
) -> list[StreamingQuery]:
    """Keep the ledger, and publish decisions and closed one-minute statistics.

    ``records`` is a stream with topic, msg_partition, msg_offset, msg_time and
    value, from ``read_kafka_stream`` or landed files.
    """
    spark = records.sparkSession
    classified = classify(decode.decode_transactions(with_place(records)).select("seq", "topic", *TX_FIELDS))
    ledger = f"{work}/ledger"
    ledger_table.create_if_absent(spark, ledger, schema=LIVE_LEDGER)
    upsert = lambda batch, batch_id: ledger_table.append_batch(batch, ledger, batch_id, LIVE_LEDGER)
    stats = streams.stats_messages(W.stream_window_stats(classified)).withColumn("seq", F.lit(None).cast(PLACE))
    return [
        sinks.start_batches(classified, upsert, f"{work}/_checkpoints/ledger", "ledger", available_now=available_now),
        _publish(streams.decision_messages(classified), "decisions", work, servers, available_now),
        _publish(stats, "statistics", work, servers, available_now),
    ]


def start_subscribers(
    spark: SparkSession, work: str, servers: str | None = None, available_now: bool = False
) -> list[StreamingQuery]:
    """Log alerts from the published statistics, and keep the feed of published decisions."""
    if not servers:
        for topic in ("decisions", "statistics"):
            fs.make_dir(spark, f"{work}/{topic}")
    stats = published(spark, "statistics", [STATS_TOPIC_ES], work, servers)
    decisions = published(spark, "decisions", [DECISION_TOPIC_EN, DECISION_TOPIC_ES], work, servers)
    return [
        streams.start_alerts(stats, work, "alerts", available_now),
        streams.start_feed(decisions, work, "feed", available_now),
    ]


def read_ledger(spark: SparkSession, work: str) -> DataFrame:
    """The ledger, with what identifies the record of each row."""
    rows = ledger_table.read(spark, f"{work}/ledger", LIVE_LEDGER)
    return rows.select("seq.topic", "seq.msg_partition", "seq.msg_offset", *LEDGER_FIELDS)


def read_decisions(spark: SparkSession, work: str) -> DataFrame:
    """Published decisions, one per record, from the job's own folder."""
    lines = spark.read.schema(_PUBLISHED).json(f"{work}/decisions")
    back = decode.decode_decisions(lines.withColumn("value", F.col("value").cast("binary")))
    return back.dropDuplicates(["seq"]).select("seq.topic", "seq.msg_partition", "seq.msg_offset", *DECISION_FIELDS)


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alert log, one row per window."""
    log = sinks.read_batch_folders(spark, f"{work}/alert_log", T.StructType([T.StructField("seq", PLACE), *T._parse_datatype_string(streams.ALERT_LOG)]))
    return log.drop("seq").dropDuplicates(["window_start"])


def live_screening(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Screen all records that have landed in ``folder``, which carry no arrival
    number of their own, and return the ledger."""
    root = work or new_run_dir(spark, "live-screening")
    records = read_landed_stream(spark, folder, "tx_messages").drop("seq")
    sinks.await_all(start_screening(records, root, available_now=True))
    sinks.await_all(start_subscribers(spark, root, available_now=True))
    return read_ledger(spark, root)
