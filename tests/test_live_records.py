"""Records of a live source: numbering, landing, strict payloads, quarantine, ledger retries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import envelope
from payscreen.functions.times import window_bound
from payscreen.operators import profiles
from payscreen.operators.decode import decode_transactions
from payscreen.plans import batch, streams
from payscreen.schemas import LEDGER
from payscreen.sinks import ledger_table
from payscreen.streaming import sources

KAFKA = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_key binary, value binary"
T0 = dt.datetime(2024, 3, 1)


def kafka_rows(spark, rows):
    """(topic, partition, offset, second) as records of a live source, with invented payloads."""
    data = [(t, p, o, T0 + dt.timedelta(seconds=s), None, bytearray(f'{{"id":"{t}-{p}-{o}"}}'.encode())) for t, p, o, s in rows]
    return spark.createDataFrame(data, KAFKA)


def test_records_of_all_topics_and_partitions_are_landed_in_arrival_order(spark, scratch):
    first = [("transactions", 0, 5, 3), ("transacciones", 0, 5, 1), ("transactions", 1024, 4, 3)]
    second = [("transactions", 0, 6, 9), ("transactions", 1, 0, 7)]
    for n, rows in enumerate((first, second)):
        kafka_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema(KAFKA).parquet(f"{scratch}/source")
        sources.start_landing(stream, f"{scratch}/landed", f"{scratch}/ck", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/landed/*").orderBy("seq").collect()
    assert [r.seq for r in got] == [0, 1, 2, 3, 4]
    assert [(r.topic, r.msg_partition, r.msg_offset) for r in got] == [
        ("transacciones", 0, 5), ("transactions", 0, 5), ("transactions", 1024, 4), ("transactions", 1, 0), ("transactions", 0, 6)
    ]
    streams.run_monitor(spark, f"{scratch}/landed/*", f"{scratch}/job", "en", table=None)
    assert ledger_table.read(spark, f"{scratch}/job/ledger").count() == 4


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize("payload", ["{'id':'a'}", '{"id":"a"} {"id":"b"}', '{"id":"a"}}', '{"id":"a"},{"id":"b"}', '{"id":NaN}'])
def test_payloads_that_are_no_single_object_give_nulls(spark, payload):
    row = decode_transactions(envelope(spark, [(1, "transactions", payload)])).select("id", "amount", "is_corrupt").first()
    assert tuple(row) == (None, None, True)


def test_nested_objects_and_nan_amounts_stay_readable(spark):
    rows = [(1, "transactions", '{"id":"a{}","x":{"y":{}},"amount":2}'), (2, "transactions", '{"id":"b","amount":NaN}')]
    got = decode_transactions(envelope(spark, rows)).orderBy("seq").select("id", F.col("amount").cast("string")).collect()
    assert [tuple(r) for r in got] == [("a{}", "2.0"), ("b", "NaN")]


def test_window_bounds_with_other_endings_are_null(spark):
    texts = ["2024-03-01T00:01:00Z\n", "2024-03-01T00:01:00+99:99", "2024-03-01T00:01:00+01:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(window_bound(F.col("t"))))
    assert [r[0] for r in got.collect()] == [None, None, 1709247660]


def test_quarantine_and_good_records_hold_every_record_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    bad = {r.seq for r in batch.quarantine_bad_messages(spark, folder, f"{scratch}/q").collect()}
    both = spark.read.parquet(f"{scratch}/q/records")
    good = {r.seq for r in both.filter("NOT quarantined").select("seq").collect()}
    every = {r.seq for r in spark.read.parquet(f"{folder}/tx_messages.parquet").select("seq").distinct().collect()}
    assert bad and not bad & good and bad | good == every and both.count() == len(every)


def ledger(spark, rows):
    return spark.createDataFrame([(i, None, None, None, None, None, a, "Aceptada", s) for i, a, s in rows], LEDGER)


def test_a_retried_batch_changes_nothing_and_compaction_shortens_reads(spark, scratch):
    path = f"{scratch}/ledger"
    ledger_table.create_if_absent(spark, path, ledger(spark, [("a", 1.0, 1), ("b", 2.0, 2)]))
    ledger_table.append_batch(ledger(spark, [("a", 3.0, 3)]), path, 0)
    ledger_table.append_batch(ledger(spark, [("a", 9.0, 9)]), path, 0)
    assert {(r.id, r.amount) for r in ledger_table.read(spark, path).collect()} == {("a", 3.0), ("b", 2.0)}
    ledger_table.compact(spark, path)
    files = ledger_table.read(spark, path).inputFiles()
    assert files and not any("changes" in f for f in files)
    ledger_table.append_batch(ledger(spark, [("c", 4.0, 4)]), path, 1)
    assert {(r.id, r.amount) for r in ledger_table.read(spark, path).collect()} == {("a", 3.0), ("b", 2.0), ("c", 4.0)}


def test_every_finite_amount_is_scored(spark):
    rows = [(i, "hot", 100.0 + i % 7, "Aceptada") for i in range(200)]
    rows += [(900, "hot", 5000.0, "Aceptada"), (901, "once", 103.0, "Aceptada"), (902, None, 104.0, "Aceptada"), (903, "hot", float("nan"), "Rechazada")]
    got = {r.seq: r for r in profiles.amount_anomalies(spark.createDataFrame(rows, "seq bigint, customer string, amount double, status string")).collect()}
    assert len(got) == len(rows)
    assert got[900].is_outlier and not got[901].is_outlier and not got[902].is_outlier
    assert got[903].score is None and all(r.score is not None for s, r in got.items() if s != 903)


def test_late_rows_of_open_sessions_count_once(spark, scratch):
    def rows(*found):
        return [(s, "transactions", f'{{"id":"i{s}","customer":"c","amount":1,"timestamp":"2024-01-01T{t}"}}') for s, t in found]

    # The second file has a row 22 minutes behind the watermark, twice, and a copy of an earlier row.
    for landed in (rows((1, "10:00:00"), (2, "10:25:00")), rows((3, "10:03:00"), (3, "10:03:00"), (2, "10:25:00")), rows((4, "12:00:00"))):
        envelope(spark, landed).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = streams.stream_customer_sessions(spark, f"{scratch}/in", f"{scratch}/work", table=None)
    (session,) = got.collect()
    assert (session.transactions, session.session_end) == (3, dt.datetime(2024, 1, 1, 10, 55))
