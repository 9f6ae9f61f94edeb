"""Quality flags, repeated payloads, sessions and sketches."""

import datetime as dt
import random


from payscreen.operators import quality, sketches
from payscreen.operators.classify import classify
from payscreen.operators.decode import decode_transactions
from tests.conftest import envelope
from tests.helpers import classified

# Payloads made up for the test, some deliberately corrupted.
OK = '{"id":"a","timestamp":"2024-03-01T00:00:00","customer":"c","amount":5}'


def test_validation_flags(spark):
    rows = [
        (1, "transactions", OK),
        (2, "transactions", "junk"),
        (3, "transactions", OK.replace('"amount":5', '"amount":"5"')),
        (4, "transactions", OK.replace('"amount":5', '"amount":-1')),
        (5, "transactions", OK.replace("2024-03-01T00:00:00", "2024-03-01 00:00:00")),
        (6, "transactions", OK.replace('"amount":5', '"amount":Infinity')),
        (7, "transactions", None),
    ]
    v = {r.seq: r for r in quality.validate(classify(decode_transactions(envelope(spark, rows)))).collect()}
    assert v[1].valid and not any(getattr(v[1], f) for f in quality.FLAGS)
    assert v[2].bad_payload and v[2].missing_id and v[2].bad_time and not v[2].wrong_type
    assert v[3].wrong_type and v[3].missing_amount and not v[3].bad_payload
    assert v[4].negative_amount and v[4].valid
    assert v[5].bad_time and not v[5].valid
    assert v[6].non_finite_amount and not v[6].valid
    assert v[7].bad_payload
    good, bad = quality.split_quarantine(quality.validate(classify(decode_transactions(envelope(spark, rows)))))
    reasons = {r.seq: r.reason for r in bad.collect()}
    assert reasons == {2: "payload", 3: "type", 5: "time", 7: "payload"}
    assert good.count() + bad.count() == len(rows)


def test_retried_sends_against_brute_force(spark):
    rng = random.Random(5)
    payloads = ["a", "b", "c", "ping", ""]
    rows = [(s, rng.choice(["transactions", "transacciones"]), rng.choice(payloads)) for s in range(1, 200)]
    got = {(r.seq, r.original_seq) for r in quality.retried_sends(envelope(spark, rows)).collect()}
    first = {}
    expected = set()
    for seq, topic, p in sorted(rows):
        if p == "":
            continue
        key = (topic, p)
        if key in first:
            expected.add((seq, first[key]))
        else:
            first[key] = seq
    assert got == expected


def test_amended_versions(spark):
    rows = [
        {"seq": 1, "id": "x", "amount": 100.0}, {"seq": 2, "id": "x", "amount": 20000.0},
        {"seq": 3, "id": "y", "amount": float("nan")}, {"seq": 4, "id": "y", "amount": float("nan")},
        {"seq": 5, "id": "z", "amount": None}, {"seq": 6, "id": "z", "amount": 1.0},
        {"seq": 7, "id": "w", "amount": None}, {"seq": 8, "id": "w", "amount": None},
    ]
    got = {r.id: r for r in quality.amended(classified(spark, rows)).collect()}
    assert sorted(got) == ["x", "z"]
    assert got["x"].status_flipped and got["x"].first_amount == 100.0 and got["x"].last_amount == 20000.0
    assert got["z"].first_amount is None and not got["z"].status_flipped


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r["customer"], []).append(r)
    for c, rs in by.items():
        rs.sort(key=lambda r: r["event_time"])
        cur = None
        for r in rs:
            if cur is None or r["event_time"] - cur["last"] >= gap:
                cur = {"customer": c, "start": r["event_time"], "last": r["event_time"], "n": 0}
                out.append(cur)
            cur["last"] = r["event_time"]
            cur["n"] += 1
    return sorted((s["customer"], s["start"], s["last"] + gap, s["n"]) for s in out)


def test_sketches_are_close(spark):
    rng = random.Random(2)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for s in range(1, 6001):
        customer = "hot" if s % 5 == 0 else f"c{rng.randint(1, 400)}"
        rows.append({"seq": s, "customer": customer, "event_time": base + dt.timedelta(seconds=s),
                     "amount": float(rng.randint(1, 1000))})
    df = classified(spark, rows)
    for r in sketches.distinct_customers_hourly(df).collect():
        hour = [x for x in rows if x["event_time"].replace(minute=0, second=0) == r.hour.replace(tzinfo=None)]
        exact = len({x["customer"] for x in hour})
        assert abs(r.distinct_customers - exact) <= 0.05 * exact and r.transactions == len(hour)
    for r in sketches.amount_quantiles_hourly(df).collect():
        amounts = sorted(x["amount"] for x in rows if x["event_time"].replace(minute=0, second=0) == r.hour.replace(tzinfo=None))
        n = len(amounts)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert any(abs(k / n - q) <= 0.01 for k in ranks)
    hitters = {r.customer: r.transactions for r in sketches.heavy_hitters(df).collect()}
    assert set(hitters) == {"hot"} and abs(hitters["hot"] - 1200) <= 6
