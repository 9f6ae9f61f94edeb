"""Streaming window statistics: closing, late data, restarts and the ledger."""

import datetime as dt
import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from payscreen.operators import windows as W
from payscreen.plans import batch, streams
from payscreen.sinks import ledger_table
from payscreen.streaming import sinks
from tests.conftest import envelope
from tests.test_windows import MINUTE_EXAMPLE


def message(seq, clock, amount, tx_id=None):
    """A transaction message made up for the test."""
    payload = {
        "id": tx_id or f"t{seq}",
        "timestamp": f"2024-01-01T{clock}",
        "customer": "c1",
        "source_entity": "b1",
        "destination_entity": "b2",
        "transaction_type": "transfer",
        "amount": amount,
    }
    return (seq, "transactions", json.dumps(payload))


def land(spark, folder, rows):
    """Append one Parquet file of landed records to ``folder``."""
    envelope(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def run_stats(spark, source, work):
    stats = W.stream_window_stats(streams.classified_stream(spark, source, table=None))
    q = sinks.start_file_sink(stats, f"{work}/out", f"{work}/cp", "stats")
    sinks.await_all([q])
    return {r.window_start.minute: r for r in spark.read.parquet(f"{work}/out").collect()}


def example_messages():
    return [message(i, t, a) for i, (t, a) in enumerate(MINUTE_EXAMPLE, 1)]


def test_closed_windows_only_and_once(spark, scratch):
    land(spark, f"{scratch}/in", example_messages())
    got = run_stats(spark, f"{scratch}/in", f"{scratch}/w")
    assert sorted(got) == [0, 1]
    assert got[0].total_transactions == 8 and got[0].rejected_count == 6
    assert got[1].total_transactions == 6 and got[1].rejected_count == 5


def test_restart_from_checkpoint(spark, scratch):
    msgs = example_messages()
    land(spark, f"{scratch}/in", msgs[:7])
    run_stats(spark, f"{scratch}/in", f"{scratch}/w")
    land(spark, f"{scratch}/in", msgs[7:])
    got = run_stats(spark, f"{scratch}/in", f"{scratch}/w")
    rows = spark.read.parquet(f"{scratch}/w/out").collect()
    assert len(rows) == 2 and sorted(got) == [0, 1]
    assert got[0].total_transactions == 8 and got[1].total_transactions == 6


def test_copies_counted_once(spark, scratch):
    msgs = example_messages()
    land(spark, f"{scratch}/in", msgs + msgs[:3])
    got = run_stats(spark, f"{scratch}/in", f"{scratch}/w")
    assert got[0].total_transactions == 8


def test_late_rows_follow_the_watermark(spark, scratch):
    steps = [
        [message(1, "00:00:05", 1.0), message(2, "00:00:50", 1.0)],
        [message(3, "00:01:09", 1.0)],
        [message(4, "00:00:20", 1.0)],
        [message(5, "00:01:10", 1.0)],
        [message(6, "00:00:30", 1.0), message(7, "00:01:00", 1.0)],
        [message(8, "00:02:10", 1.0)],
    ]
    source = f"{scratch}/in"
    land(spark, source, steps[0])
    stats = W.stream_window_stats(streams.classified_stream(spark, source, table=None))
    q = sinks.start_file_sink(stats, f"{scratch}/out", f"{scratch}/cp", "late", available_now=False)
    try:
        q.processAllAvailable()
        for rows in steps[1:]:
            land(spark, source, rows)
            q.processAllAvailable()
    finally:
        q.stop()
    got = {r.window_start.minute: r.total_transactions for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {0: 3, 1: 3}


def test_stream_matches_batch_on_closed_windows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    streamed = streams.window_stats_stream(spark, folder, f"{scratch}/w")
    batch_stats = batch.window_stats(spark, folder)
    limit = batch.transactions(spark, folder).agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    closed = batch_stats.filter(F.col("window_end") <= F.lit(limit))
    assert streamed.count() == closed.count()
    joined = streamed.alias("s").join(closed.alias("b"), "window_start")
    assert joined.count() == closed.count()
    for c in W.STAT_COLUMNS[1:]:
        s, b = F.col(f"s.{c}"), F.col(f"b.{c}")
        if c in ("total_amount", "avg_amount"):
            same = s.eqNullSafe(b) | (F.abs(s - b) <= F.lit(1e-9) * F.abs(b))
        else:
            same = s.eqNullSafe(b)
        assert joined.filter(~same).count() == 0, c


def test_stream_ledger_equals_batch_upsert(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    streamed = streams.stream_ledger_upsert(spark, folder, f"{scratch}/w")
    merged = batch.merged_ledger(spark, folder)
    assert sorted(r.seq for r in streamed.select("seq").collect()) == sorted(
        r.seq for r in merged.select("seq").collect()
    )


def test_ledger_table_reads_while_batches_land(spark, scratch):
    path = f"{scratch}/ledger"
    ledger_table.create_if_absent(spark, path)
    rows = envelope(spark, [message(1, "00:00:01", 5.0, "x")])
    tx = streams.classify(streams.decode.decode_transactions(rows).select(*streams.TX_COLUMNS))
    ledger_table.append_batch(tx, path, 0)
    assert ledger_table.read(spark, path).count() == 1


def test_one_failing_output_stops_the_job(spark, scratch):
    land(spark, f"{scratch}/in", example_messages())
    classified = streams.classified_stream(spark, f"{scratch}/in", table=None)

    def broken(batch, batch_id):
        raise ValueError("output store unavailable")

    healthy = sinks.start_file_sink(
        classified.select("seq"), f"{scratch}/ok", f"{scratch}/cp_ok", "healthy", available_now=False
    )
    failing = sinks.start_batches(classified, broken, f"{scratch}/cp_bad", "failing", available_now=False)
    try:
        sinks.await_all([healthy, failing])
        raised = False
    except RuntimeError:
        raised = True
    assert raised
    assert not healthy.isActive and not failing.isActive


def test_stream_sessions_are_the_closed_batch_sessions(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    streamed = streams.stream_customer_sessions(spark, folder, f"{scratch}/w")
    limit = batch.transactions(spark, folder).agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    closed = batch.customer_sessions(spark, folder).filter(F.col("session_end") <= F.lit(limit))
    cols = ["customer", "session_start", "session_end", "transactions", "rejected_count"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, closed.select(*cols).collect()))


def test_live_feed_and_first_delivery(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    live = streams.live_decision_feed(spark, folder, f"{scratch}/feed")
    latest = batch.latest_decisions(spark, folder)
    assert [r.seq for r in live.collect()] == [r.seq for r in latest.collect()]
    shown = batch.format_feed_rows(spark, folder).join(latest.select("seq"), "seq")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, shown.select(*live.columns).collect()))

    first = streams.dedup_decisions_by_id(spark, folder, f"{scratch}/dedup")
    decoded = batch.decode_decisions(spark, folder).filter(F.col("id").isNotNull())
    lowest = decoded.groupBy("id").agg(F.min("seq").alias("seq"))
    assert sorted(r.seq for r in first.select("seq").collect()) == sorted(r.seq for r in lowest.collect())


def test_rerun_on_same_checkpoints_repeats_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    work = f"{scratch}/alerts"
    first = sorted(r.window_start for r in streams.stream_window_alerts(spark, folder, work).collect())
    again = sorted(r.window_start for r in streams.stream_window_alerts(spark, folder, work).collect())
    assert first == again and len(first) == len(set(first))
    csv_work = f"{scratch}/csv"
    once = streams.write_window_stats_csv(spark, folder, csv_work).count()
    assert streams.write_window_stats_csv(spark, folder, csv_work).count() == once


def test_tables_stored_as_folders_are_streamed(spark, scratch):
    for rows in ([message(i, f"10:00:{i:02d}", 20000.0) for i in range(7)], [message(7, "12:00:00", 1.0)]):
        land(spark, f"{scratch}/in/tx_messages.parquet", rows)
    (alert,) = streams.stream_window_alerts(spark, f"{scratch}/in").collect()
    assert (alert.window_start, alert.rejected_count) == (dt.datetime(2024, 1, 1, 10), 7)
    (session,) = streams.stream_customer_sessions(spark, f"{scratch}/in").collect()
    assert (session.customer, session.transactions) == ("c1", 7)


def test_tables_stored_as_one_file_are_streamed(spark, scratch):
    land(spark, f"{scratch}/table", [message(i, f"10:0{i}:00", 1.0) for i in range(3)])
    (part,) = glob.glob(f"{scratch}/table/*.parquet")
    os.mkdir(f"{scratch}/in")
    shutil.copy(part, f"{scratch}/in/tx_messages.parquet")
    assert streams.window_stats_stream(spark, f"{scratch}/in").count() == 1


def test_streams_without_input_give_no_rows(spark, scratch):
    land(spark, f"{scratch}/in/tx_messages.parquet", [])
    assert streams.stream_window_alerts(spark, f"{scratch}/in").collect() == []
    assert streams.stream_customer_sessions(spark, f"{scratch}/in").collect() == []
