"""Live screening: records known by offset, published topics that feed alerts and feed, and the bucketed ledger."""

import datetime as dt
import json
import os

from payscreen.functions import rules
from payscreen.operators import windows as W
from payscreen.plans import batch, live, streams
from payscreen.schemas import LEDGER, LEDGER_FIELDS
from payscreen.sinks import ledger_table
from payscreen.streaming import sinks

KAFKA = "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_key binary, value binary"
T0 = dt.datetime(2024, 3, 1)


def record(topic, partition, offset, second, tx_id, amount, key="amount"):
    """A made-up record whose event time is its arrival time."""
    when = T0 + dt.timedelta(seconds=second)
    value = json.dumps({"id": tx_id, "timestamp": when.isoformat(), key: amount})
    return (topic, partition, offset, when, None, bytearray(value.encode()))


def land(spark, folder, rows):
    spark.createDataFrame(rows, KAFKA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, source, work):
    records = spark.readStream.schema(KAFKA).option("maxFilesPerTrigger", 1).parquet(source)
    sinks.await_all(live.start_screening(records, work, available_now=True))
    sinks.await_all(live.start_subscribers(spark, work, available_now=True))


def test_several_batches_of_which_one_runs_twice(spark, scratch):
    en, es = "transactions", "transacciones"
    first = [record(en, 0, k, k, f"r{k}", 20000.0) for k in range(6)]
    first += [record(es, 0, 0, 7, "both", 5.0, "monto"), (en, 1, 0, T0, None, None), (en, 1, 0, T0, None, None)]
    # The same instant, partition and offset on two topics: the topic later in byte order wins.
    second = [record(en, 0, 9, 30, "tie", 1.0), record(es, 0, 9, 30, "tie", 2.0, "monto"), record(en, 7, 3, 8, "both", 6.0)]
    last = [record(en, 0, 10, 200, None, 7.0), record(en, 2, 10, 200, None, 8.0), record(es, 0, 1, 6, "both", 4.0, "monto")]
    work = f"{scratch}/work"
    for rows in (first, second):
        land(spark, f"{scratch}/in", rows)
    run(spark, f"{scratch}/in", work)
    # As if the job had died after its second batch and before it noted so.
    for output in ("ledger", "decisions", "statistics", "alert_log", "feed"):
        commits = f"{work}/_checkpoints/{output}/commits"
        newest = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(f"{commits}/{newest}")
        if os.path.exists(f"{commits}/.{newest}.crc"):
            os.remove(f"{commits}/.{newest}.crc")
    land(spark, f"{scratch}/in", last)
    run(spark, f"{scratch}/in", work)

    got = {(r.topic, r.msg_partition, r.msg_offset): r for r in live.read_ledger(spark, work).collect()}
    assert set(got) == {(en, 0, k) for k in (*range(6), 9, 10)} | {(en, 1, 0), (en, 2, 10), (en, 7, 3)}
    assert got[en, 7, 3].amount == 6.0 and got[en, 0, 0].status == "Rechazada" and got[en, 1, 0].id is None
    decisions = live.read_decisions(spark, work).collect()
    assert len(decisions) == len({tuple(r)[:3] for r in decisions}) == 14
    assert [(r.window_start, r.rejected_count) for r in live.read_alerts(spark, work).collect()] == [(T0, 6)]
    feed = sinks.read_latest_snapshot(spark, f"{work}/feed").collect()
    assert [r.amount_text for r in feed][:3] == ["1.00", "2.00", "6.00"] and len(feed) == 11


def test_live_ledger_equals_the_landed_one(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    got = live.live_screening(spark, folder, scratch)
    want = batch.ledger_latest(spark, folder)
    key = lambda r: tuple(str(r[c]) for c in LEDGER_FIELDS)
    # Arrival numbers follow the arrival times, so only records at one instant may be ranked otherwise.
    differ = {key(r) for r in got.collect()} ^ {key(r) for r in want.collect()}
    assert got.count() == want.count() and len(differ) <= 0.001 * want.count()
    assert live.read_decisions(spark, scratch).count() == batch.classify_transactions(spark, folder).count()
    stats = W.alerts(streams.window_stats_stream(spark, folder))
    windows = lambda df: {(r.window_start, r.rejected_count) for r in df.collect()}
    assert windows(live.read_alerts(spark, scratch)) == windows(stats) != set()


def test_a_small_upsert_leaves_other_buckets_alone(spark, scratch):
    rows = [(f"t{k}", None, "c", "a", "b", "x", float(k), rules.ACCEPTED, k) for k in range(200)]
    path, table = f"{scratch}/ledger", spark.createDataFrame(rows, LEDGER)
    ledger_table.create_if_absent(spark, path, table)
    before = ledger_table.read(spark, path)
    files = set(before.inputFiles())
    changes = [("t7", None, None, None, None, None, 1.5, rules.ACCEPTED, 900), ("new", None, None, None, None, None, None, rules.ACCEPTED, 901)]
    after = ledger_table.merge(spark, path, spark.createDataFrame(changes, LEDGER))
    assert len(files) == ledger_table.BUCKETS and len(files - set(after.inputFiles())) <= 2
    assert {r.seq for r in after.collect()} == {*range(200), 900, 901} - {7}
    assert before.count() == 200
    assert ledger_table.merge(spark, path, spark.createDataFrame([], LEDGER)).count() == 201
