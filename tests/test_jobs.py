"""Jobs over the landed tables against plain readings of the same rows."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from payscreen.operators import analytics, decode
from payscreen.operators import windows as W
from payscreen.plans import batch, streams


def test_decision_latency_of_every_hour(spark, data_dir):
    folder = f"{data_dir}/odd"
    first = {}
    for table, read in (("tx_messages", decode.decode_transactions), ("tx_decision_messages", decode.decode_decisions)):
        first[table] = {}
        rows = read(batch.records(spark, folder, table)).select("seq", "id", "msg_time").filter("id IS NOT NULL").collect()
        for r in sorted(rows, key=lambda r: -r.seq):
            first[table][r.id] = r.msg_time
    hours = defaultdict(list)
    for tx, arrived in first["tx_messages"].items():
        decided = first["tx_decision_messages"].get(tx)
        hours[arrived.replace(minute=0, second=0, microsecond=0)].append(decided and (decided - arrived) / dt.timedelta(seconds=1))
    got = {r.hour: r for r in batch.decision_latency(spark, folder).collect()}
    assert got.keys() == hours.keys()
    for hour, found in hours.items():
        r, delays = got[hour], sorted(d for d in found if d is not None)
        assert (r.transactions, r.undecided) == (len(found), len(found) - len(delays))
        want = (sum(delays) / len(delays), delays[-(-95 * len(delays) // 100) - 1], delays[-1]) if delays else (None,) * 3
        for a, b in zip((r.avg_delay, r.p95_delay, r.max_delay), want):
            assert a == b or math.isclose(a, b, rel_tol=1e-9)


def test_percentile_with_equal_and_negative_delays(spark):
    hour = dt.datetime(2024, 1, 1)
    rows = [(hour, d) for d in [-1_500_000, *[7] * 18, 8]] + [(hour, None)]
    (r,) = analytics.delays(spark.createDataFrame(rows, "hour timestamp, delay bigint")).collect()
    assert (r.transactions, r.undecided, r.p95_delay, r.max_delay) == (21, 1, 7e-6, 8e-6)


def test_alert_service_logs_each_message_once(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    want = batch.published_stats(spark, folder).filter("topic = 'estadisticas_ventana' AND rejected_count > 5")
    for _ in range(2):
        got = streams.alert_service(spark, folder, scratch)
        columns = ["seq", "window_start", "window_end", "rejected_count"]
        rows = sorted(tuple(r) for r in got.select(columns).collect())
        assert rows == sorted(tuple(r) for r in want.select(columns).collect()) and rows


def test_status_totals_cover_the_merged_ledger(spark, data_dir):
    folder, want = f"{data_dir}/odd", defaultdict(lambda: [0, 0, 0])
    for r in batch.merged_ledger(spark, folder).collect():
        for k, n in enumerate((1, r.id is not None, r.amount is None)):
            want[r.status][k] += n
    got = {r.status: [r.transactions, r.with_id, r.null_amounts] for r in batch.ledger_status_totals(spark, folder).collect()}
    assert got == want


def test_replay_starts_at_the_stored_offsets(spark, data_dir):
    folder = f"{data_dir}/odd"
    want = {r.seq for r in batch.ingest_tx_records(spark, folder).collect() if r.msg_offset >= batch.REPLAY_STARTS.get((r.topic, r.msg_partition), 1 << 60)}
    got = [r.seq for r in batch.replay(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want != set()


def test_sliding_stream_writes_the_closed_windows(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    limit = batch.transactions(spark, folder).agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    want = batch.sliding_window_stats(spark, folder).filter(F.col("window_end") <= F.lit(limit))
    figures = ["window_start", "window_end", "total_transactions", "rejected_count"]
    got, want = (sorted(map(tuple, df.select(figures).collect())) for df in (streams.stream_sliding_window_stats(spark, folder, scratch), want))
    assert got == want


def test_no_sort_before_window_statistics(spark, data_dir):
    plan = W.window_stats(batch.timed_amounts(spark, f"{data_dir}/odd"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_customers_are_put_in_segments_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = [r.customer for r in batch.customer_behaviour_segments(spark, folder).collect()]
    every = {r.customer for r in batch.transactions(spark, folder).select("customer").distinct().collect()}
    assert len(got) == len(set(got)) and set(got) <= every and got
