"""Ledger versions, upsert summaries and the decision feed."""

import datetime as dt
import random

from pyspark.sql import functions as F

from payscreen.operators import feed, ledger
from payscreen.sinks import ledger_table
from tests.helpers import at, classified

# Versions of two ids, one later arrival with an earlier event time, and two
# rows without id.
VERSIONS = [
    {"seq": 1, "id": "x", "event_time": at("00:00:30"), "customer": "c1", "amount": 100.0},
    {"seq": 2, "id": "y", "event_time": at("00:00:31"), "customer": "c2", "amount": 200.0},
    {"seq": 3, "id": "x", "event_time": at("00:00:10"), "customer": None, "amount": 20000.0},
    {"seq": 4, "id": None, "event_time": at("00:00:32"), "customer": "c3", "amount": 1.0},
    {"seq": 5, "id": None, "event_time": at("00:00:33"), "customer": "c4", "amount": 2.0},
]


def test_last_arrival_wins_whole_row(spark):
    got = {r.seq: r for r in ledger.ledger_latest(classified(spark, VERSIONS)).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[3].customer is None and got[3].status == "Rechazada"


def test_ledger_ignores_batch_split_and_retries(spark, scratch):
    rows = classified(spark, VERSIONS)
    path = f"{scratch}/ledger"
    ledger_table.create_if_absent(spark, path)
    for batch_id, seqs in enumerate([[1, 2], [3], [4, 5]]):
        batch = rows.filter(F.col("seq").isin(seqs))
        ledger_table.append_batch(batch, path, batch_id)
        ledger_table.append_batch(batch, path, batch_id)
    assert sorted(r.seq for r in ledger_table.read(spark, path).collect()) == [2, 3, 4, 5]
    assert sorted(r.seq for r in ledger_table.compact(spark, path).collect()) == [2, 3, 4, 5]
    assert sorted(r.seq for r in ledger_table.read(spark, path).collect()) == [2, 3, 4, 5]


def test_upsert_into_stored_ledger_and_summary(spark, scratch):
    stored = classified(
        spark,
        [
            {"seq": -3, "id": "x", "amount": 1.0},
            {"seq": -2, "id": "z", "amount": 2.0},
            {"seq": -1, "id": None, "amount": 3.0},
        ],
    ).select(*ledger.LEDGER_COLUMNS)
    changes = classified(spark, VERSIONS)
    merged = {r.seq for r in ledger.upsert(stored, changes).collect()}
    assert merged == {-2, -1, 2, 3, 4, 5}
    path = f"{scratch}/t"
    ledger_table.create_if_absent(spark, path, stored)
    written = ledger_table.merge(spark, path, ledger.ledger_rows(changes))
    assert {r.seq for r in written.collect()} == merged
    (s,) = ledger.upsert_summary(stored, changes).collect()
    assert (s.inserted, s.replaced, s.untouched, s.null_id_rows, s.versions_superseded) == (1, 1, 1, 3, 1)
    assert {r.seq for r in ledger.as_of(stored, changes, 2).collect()} == {-2, -1, 1, 2}
    assert {r.seq for r in ledger.as_of(stored, changes, 0).collect()} == {-3, -2, -1}


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [
        {"seq": s, "id": rng.choice(["a", "b", "c", None]), "amount": float(s)} for s in range(1, 300)
    ]
    got = sorted(r.seq for r in ledger.ledger_latest(classified(spark, rows)).collect())
    best = {}
    for r in rows:
        if r["id"] is not None:
            best[r["id"]] = max(best.get(r["id"], 0), r["seq"])
    expected = sorted(list(best.values()) + [r["seq"] for r in rows if r["id"] is None])
    assert got == expected


def test_feed_keeps_newest_by_arrival(spark):
    start = dt.datetime(2024, 1, 2)
    rows = [
        {"seq": s, "id": f"d{s}", "event_time": start - dt.timedelta(minutes=s), "amount": 12345.6,
         "transaction_type": "t", "source_entity": "b"}
        for s in range(1, 106)
    ]
    rows[-1]["amount"] = None
    df = classified(spark, rows)
    top = feed.format_feed(feed.latest(df, 100)).orderBy(F.col("seq").desc()).collect()
    assert [r.seq for r in top] == list(range(105, 5, -1))
    assert top[0].amount_text is None and top[1].amount_text == "12345.60"
    assert top[1].row_class == "rechazada" and top[1].shown_time == "2024-01-01 22:16:00"


def test_amount_text_and_row_class(spark):
    from payscreen.functions import rules

    df = spark.createDataFrame(
        [(0.125, "Aceptada"), (-2.5, "Aceptada "), (float("nan"), None), (float("-inf"), "ACEPTADA"), (1e20, "Rechazada")],
        "amount double, status string",
    )
    got = df.select(rules.amount_text(F.col("amount")).alias("t"), rules.row_class(F.col("status")).alias("c")).collect()
    assert [r.t for r in got] == ["0.13", "-2.50", "NaN", "-Infinity", "100000000000000000000.00"]
    assert [r.c for r in got] == ["aceptada", "rechazada", "rechazada", "rechazada", "rechazada"]


def test_ties_at_the_cut_are_kept(spark):
    rows = [{"seq": s, "id": str(s)} for s in [1, 2, 3, 3, 4]]
    got = [r.seq for r in feed.latest_with_ties(classified(spark, rows), 3).collect()]
    assert got == [4, 3, 3]
