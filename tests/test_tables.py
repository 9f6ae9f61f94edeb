"""The Spark jobs against a plain-Python reading of the rules on the sf0.01 tables."""

import datetime as dt
import math
import os

import pytest

from payscreen.plans import batch
from tests import reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.exists(f"{path}/tx_messages.parquet"):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def tx(folder):
    return ref.transactions(folder)


def _naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def test_classified_transactions(spark, folder, tx):
    got = {r.seq: r for r in batch.transactions(spark, folder, ("is_corrupt", "is_object")).collect()}
    assert sorted(got) == [t["seq"] for t in tx]
    for t in tx:
        g = got[t["seq"]]
        for c in ["id", "timestamp", "customer", "source_entity", "destination_entity",
                  "transaction_type", "amount", "status", "is_corrupt", "is_object"]:
            assert _same(g[c], t[c]), (t["seq"], c, g[c], t[c])
        assert _naive(g.event_time) == t["event_time"], t["seq"]


def test_window_stats(spark, folder, tx):
    want = {}
    for t in tx:
        if t["event_time"] is None:
            continue
        w = t["event_time"].replace(second=0, microsecond=0)
        s = want.setdefault(w, {"n": 0, "rej": 0, "amounts": []})
        s["n"] += 1
        s["rej"] += t["status"] == "Rechazada"
        if t["amount"] is not None:
            s["amounts"].append(t["amount"])
    got = {_naive(r.window_start): r for r in batch.window_stats(spark, folder).collect()}
    assert set(got) == set(want)
    for w, s in want.items():
        g = got[w]
        assert g.window_end - g.window_start == dt.timedelta(minutes=1)
        assert (g.total_transactions, g.rejected_count) == (s["n"], s["rej"])
        if s["amounts"]:
            assert _same(g.total_amount, math.fsum(s["amounts"]) if not any(map(math.isnan, s["amounts"])) else float("nan"))
            finite_or_nan = s["amounts"]
            assert _same(g.max_amount, float("nan") if any(map(math.isnan, finite_or_nan)) else max(finite_or_nan))
        else:
            assert g.total_amount is None and g.min_amount is None


def test_ledger_latest(spark, folder, tx):
    best = {}
    for t in tx:
        if t["id"] is not None:
            best[t["id"]] = t["seq"]
    want = sorted(list(best.values()) + [t["seq"] for t in tx if t["id"] is None])
    got = sorted(r.seq for r in batch.ledger_latest(spark, folder).select("seq").collect())
    assert got == want


def test_decisions_and_latest(spark, folder):
    want = ref.decisions(folder)
    got = {r.seq: r for r in batch.decode_decisions(spark, folder).collect()}
    assert sorted(got) == [d["seq"] for d in want]
    for d in want:
        g = got[d["seq"]]
        for c in ["id", "timestamp", "transaction_type", "amount", "source_entity", "status"]:
            assert _same(g[c], d[c]), (d["seq"], c)
        assert _naive(g.event_time) == d["event_time"]
    newest = sorted((d["seq"] for d in want if d["is_object"] and d["id"] is not None), reverse=True)[:100]
    assert [r.seq for r in batch.latest_decisions(spark, folder).collect()] == newest


def test_window_stats_messages(spark, folder):
    want = ref.window_stats_messages(folder)
    got = {r.seq: r for r in batch.decode_window_stats(spark, folder).collect()}
    assert sorted(got) == [s["seq"] for s in want]
    for s in want:
        g = got[s["seq"]]
        assert _naive(g.window_start) == s["window_start"] and _naive(g.window_end) == s["window_end"]
        for c in ["total_transactions", "total_amount", "avg_amount", "min_amount", "max_amount", "rejected_count"]:
            assert _same(g[c], s[c]), (s["seq"], c, g[c], s[c])


def test_bank_daily_rejections(spark, folder, tx):
    want = {}
    for t in tx:
        if t["event_time"] is None:
            continue
        key = (t["source_entity"], t["event_time"].date())
        w = want.setdefault(key, [0, 0, []])
        w[0] += 1
        if t["status"] == "Rechazada":
            w[1] += 1
            if t["amount"] is not None:
                w[2].append(t["amount"])
    got = {(r.source_entity, r.day): r for r in batch.bank_daily_rejections(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (n, rejected, amounts) in want.items():
        g = got[key]
        assert (g.transactions, g.rejected_count) == (n, rejected)
        expected = None if not amounts else (float("nan") if any(map(math.isnan, amounts)) else math.fsum(amounts))
        assert (g.rejected_amount is None and expected is None) or _same(g.rejected_amount, expected)


def test_alerts_from_published_statistics(spark, folder):
    stats = ref.window_stats_messages(folder)
    want = sorted(s["seq"] for s in stats if s["rejected_count"] > 5)
    assert sorted(r.seq for r in batch.alerts_from_messages(spark, folder).collect()) == want
    latest = {}
    for s in stats:
        if s["window_start"] is not None:
            latest[s["window_start"]] = s
    dedup = sorted(s["seq"] for s in latest.values() if s["rejected_count"] > 5)
    assert sorted(r.seq for r in batch.alert_log_dedup(spark, folder).collect()) == dedup


def test_stats_reconciliation(spark, folder, tx):
    latest = {}
    for s in ref.window_stats_messages(folder):
        if s["window_start"] is not None:
            latest[s["window_start"]] = s
    computed = {}
    for t in tx:
        if t["event_time"] is not None:
            c = computed.setdefault(t["event_time"].replace(second=0, microsecond=0), [0, 0])
            c[0] += 1
            c[1] += t["status"] == "Rechazada"
    got = {_naive(r.window_start): r.status for r in batch.stats_reconciliation(spark, folder).collect()}
    assert set(got) == set(latest) | set(computed)
    for w, status in got.items():
        p, c = latest.get(w), computed.get(w)
        if c is None:
            assert status == "missing_computed"
        elif p is None:
            assert status == "missing_published"
        elif p["total_transactions"] == c[0] and p["rejected_count"] == c[1]:
            assert status == "match"
        else:
            assert status == "mismatch"


def test_validation_flags_and_summary(spark, folder, tx):
    got = {r.seq: r for r in batch.validate_transactions(spark, folder).collect()}
    for t in tx:
        g = got[t["seq"]]
        a = t["amount"]
        flags = {
            "bad_payload": not t["is_object"],
            "wrong_type": t["is_corrupt"] and t["is_object"],
            "missing_id": t["id"] is None,
            "bad_time": t["event_time"] is None,
            "missing_amount": a is None,
            "non_finite_amount": a is not None and not math.isfinite(a),
            "negative_amount": a is not None and a < 0,
        }
        for f, v in flags.items():
            assert g[f] == v, (t["seq"], f)
        assert g.valid == (not any(v for f, v in flags.items() if f != "negative_amount"))
    summary = {r.topic: r for r in batch.data_quality_summary(spark, folder).collect()}
    for topic, s in summary.items():
        mine = [t for t in tx if t["topic"] == topic]
        assert s.records == len(mine)
        assert s.rejected == sum(t["status"] == "Rechazada" for t in mine)


def test_repeated_and_amended_ids(spark, folder, tx):
    raw = {r["seq"]: r["value"] for r in ref.records(f"{folder}/tx_messages.parquet")}
    by_id = {}
    for t in tx:
        if t["id"] is not None:
            by_id.setdefault(t["id"], []).append(t)
    repeated = {r.id: r for r in batch.repeated_transaction_ids(spark, folder).collect()}
    assert set(repeated) == {i for i, v in by_id.items() if len(v) > 1}
    for i, r in repeated.items():
        versions = by_id[i]
        assert r.records == len(versions)
        assert r.distinct_payloads == len({raw[v["seq"]] for v in versions})
        assert (r.first_seq, r.last_seq) == (min(v["seq"] for v in versions), max(v["seq"] for v in versions))

    def key(a):
        return "null" if a is None else ("nan" if math.isnan(a) else a)

    amended = {r.id: r for r in batch.amended_transactions(spark, folder).collect()}
    want = {i for i, v in by_id.items() if len({key(x["amount"]) for x in v}) > 1}
    assert set(amended) == want
    for i in want:
        v = sorted(by_id[i], key=lambda x: x["seq"])
        r = amended[i]
        assert _same(r.first_amount, v[0]["amount"]) or (r.first_amount is None and v[0]["amount"] is None)
        assert r.last_status == v[-1]["status"] and r.status_flipped == (v[0]["status"] != v[-1]["status"])


def _fsum(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    if any(math.isnan(v) for v in values):
        return float("nan")
    return math.fsum(values)


def _check_groups(got, want):
    assert set(got) == set(want)
    for k, expected in want.items():
        for a, b in zip(got[k], expected):
            assert (a is None and b is None) or _same(a, b), (k, got[k], expected)


def test_reports(spark, folder, tx):
    timed = [t for t in tx if t["event_time"] is not None]

    want = {}
    for t in timed:
        want.setdefault((t["customer"], t["event_time"].date()), []).append(t)
    got = {(r.customer, r.day): (r.transactions, r.rejected_count, r.total_amount) for r in batch.customer_daily_summary(spark, folder).collect()}
    _check_groups(got, {k: (len(v), sum(x["status"] == "Rechazada" for x in v), _fsum([x["amount"] for x in v])) for k, v in want.items()})

    want = {}
    for t in tx:
        want.setdefault((t["source_entity"], t["destination_entity"]), []).append(t)
    got = {(r.source_entity, r.destination_entity): (r.transactions, r.total_amount, r.rejected_count) for r in batch.entity_flow_matrix(spark, folder).collect()}
    _check_groups(got, {k: (len(v), _fsum([x["amount"] for x in v]), sum(x["status"] == "Rechazada" for x in v)) for k, v in want.items()})

    hours = {}
    for t in timed:
        hours.setdefault(t["event_time"].replace(minute=0, second=0, microsecond=0), []).append(t)
    want = {}
    for h, rows in hours.items():
        for t in rows:
            want.setdefault((h, t["transaction_type"]), []).append(t)
    got = {(_naive(r.hour), r.transaction_type): (r.transactions, r.share, r.rejected_count) for r in batch.type_mix_hourly(spark, folder).collect()}
    _check_groups(got, {k: (len(v), len(v) / len(hours[k[0]]), sum(x["status"] == "Rechazada" for x in v)) for k, v in want.items()})

    rejected = {}
    for t in tx:
        if t["status"] == "Rechazada" and t["customer"] is not None:
            rejected.setdefault(t["customer"], []).append(t)
    order = sorted(rejected, key=lambda c: (-len(rejected[c]), c.encode("utf-8")))[:10]
    top = batch.top_customers_by_rejections(spark, folder).collect()
    assert [r.customer for r in top] == order and [r.rank for r in top] == list(range(1, len(order) + 1))

    buckets = {}
    for t in timed:
        d = (t["msg_time"].replace(tzinfo=None) - t["event_time"]).total_seconds()
        b = "ahead" if d < 0 else "under_10s" if d < 10 else "under_1m" if d < 60 else "under_1h" if d < 3600 else "over_1h"
        buckets.setdefault((t["topic"], b), []).append(d)
    got = {(r.topic, r.bucket): (r.records, r.max_delay_seconds) for r in batch.late_arrival_profile(spark, folder).collect()}
    _check_groups(got, {k: (len(v), max(v)) for k, v in buckets.items()})


def test_ledger_merge_and_summaries(spark, folder, tx, scratch):
    import pyarrow.parquet as pq

    base = pq.read_table(f"{folder}/ledger_base.parquet").to_pylist()
    winner = {}
    for row in base + sorted(tx, key=lambda t: t["seq"]):
        if row["id"] is not None:
            winner[row["id"]] = row["seq"]
    want = sorted(list(winner.values()) + [r["seq"] for r in base + tx if r["id"] is None])
    merged = batch.ledger_upsert(spark, folder, f"{scratch}/ledger")
    assert sorted(r.seq for r in merged.select("seq").collect()) == want

    stored = {r["id"] for r in base if r["id"] is not None}
    arrived = {t["id"] for t in tx if t["id"] is not None}
    (s,) = batch.ledger_upsert_summary(spark, folder).collect()
    assert s.inserted == len(arrived - stored)
    assert s.replaced == len(arrived & stored)
    assert s.untouched == len(stored - arrived)
    assert s.null_id_rows == sum(r["id"] is None for r in base + tx)
    assert s.versions_superseded == sum(t["id"] is not None for t in tx) - len(arrived)


def test_approximate_aggregates(spark, folder, tx):
    import collections

    amounts = collections.defaultdict(list)
    customers = collections.defaultdict(set)
    for t in tx:
        if t["event_time"] is None:
            continue
        h = t["event_time"].replace(minute=0, second=0, microsecond=0)
        a = t["amount"]
        if a is not None and math.isfinite(a):
            amounts[h].append(a)
        if t["customer"] is not None:
            customers[h].add(t["customer"])
    for r in batch.approx_amount_quantiles_hourly(spark, folder).collect():
        v = sorted(amounts[_naive(r.hour)])
        n = len(v)
        assert r.amounts == n
        for q, x in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            if min(abs(k / n - q) for k in range(1, n + 1)) <= 0.01:
                assert any(abs((i + 1) / n - q) <= 0.01 for i, a in enumerate(v) if a == x), (r.hour, q)
    for r in batch.approx_distinct_customers_hourly(spark, folder).collect():
        exact = len(customers[_naive(r.hour)])
        assert abs(r.distinct_customers - exact) <= 0.05 * exact
    counts = collections.Counter(t["customer"] for t in tx if t["customer"] is not None)
    total = sum(counts.values())
    hitters = {r.customer: r.transactions for r in batch.approx_top_customers(spark, folder).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * total} <= set(hitters)
    assert all(counts[c] >= 0.005 * total and abs(k - counts[c]) <= 0.001 * total for c, k in hitters.items())


def test_customer_hourly_alerts(spark, folder, tx):
    groups = {}
    for t in tx:
        if t["event_time"] is None or t["customer"] is None or t["status"] != "Rechazada":
            continue
        groups.setdefault((t["customer"], t["event_time"].replace(minute=0, second=0, microsecond=0)), []).append(t["amount"])
    want = {k: (len(v), _fsum(v)) for k, v in groups.items() if len(v) > 5}
    got = {(r.customer, _naive(r.window_start)): (r.rejected_count, r.rejected_amount) for r in batch.customer_hourly_alerts(spark, folder).collect()}
    _check_groups(got, want)


def test_decision_reports(spark, folder):
    decisions = [d for d in ref.decisions(folder) if d["id"] is not None]
    mismatched = sorted(d["seq"] for d in decisions if d["status"] != ref.status(d["amount"]))
    assert sorted(r.seq for r in batch.decision_status_mismatch(spark, folder).collect()) == mismatched
    groups = {}
    for d in decisions:
        if d["event_time"] is not None:
            key = (d["event_time"].replace(minute=0, second=0, microsecond=0), d["source_entity"], d["status"])
            groups.setdefault(key, []).append(d["amount"])
    got = {(_naive(r.hour), r.source_entity, r.status): (r.decisions, r.total_amount) for r in batch.decisions_by_entity_hour(spark, folder).collect()}
    _check_groups(got, {k: (len(v), _fsum(v)) for k, v in groups.items()})
    shown = {r.seq: r for r in batch.format_feed_rows(spark, folder).collect()}
    assert sorted(shown) == sorted(d["seq"] for d in decisions)
    for d in decisions:
        r = shown[d["seq"]]
        assert r.row_class == ("aceptada" if d["status"] == "Aceptada" else "rechazada")
        assert r.shown_time == (d["event_time"].strftime("%Y-%m-%d %H:%M:%S") if d["event_time"] else None)


def test_ledger_as_of_laws(spark, folder):
    upserted = sorted(r.seq for r in batch.merged_ledger(spark, folder).select("seq").collect())
    late = sorted(r.seq for r in batch.ledger_as_of_seq(spark, folder, 10**18).select("seq").collect())
    assert late == upserted
    base = sorted(r.seq for r in batch.read_ledger_table(spark, folder).select("seq").collect())
    early = sorted(r.seq for r in batch.ledger_as_of_seq(spark, folder, -1).select("seq").collect())
    assert early == base


def test_ledger_compaction_counts(spark, folder, scratch):
    (r,) = batch.ledger_compaction(spark, folder, f"{scratch}/compact").collect()
    assert r.rows_before == batch.read_ledger_table(spark, folder).count()
    assert r.change_rows == batch.ledger_latest(spark, folder).count()
    assert r.rows_after == batch.merged_ledger(spark, folder).count()
