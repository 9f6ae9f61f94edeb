"""Audit jobs against a plain-Python reading of the same tables."""

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from payscreen.plans import audits, batch
from payscreen.schemas import LEDGER_FIELDS
from tests import reference as ref


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tx(folder):
    return ref.transactions(folder)


def test_threshold_backtest(spark, folder, tx):
    got = {r.threshold: r for r in audits.threshold_backtest(spark, folder, (1000.0, 10000.0, 1e300)).collect()}
    for limit, row in got.items():
        out = [t for t in tx if ref.status(t["amount"], limit) == "Rechazada"]
        minutes = Counter(t["event_time"].replace(second=0, microsecond=0) for t in out if t["event_time"])
        alerting = [n for n in minutes.values() if n > 5]
        assert (row.rejected_count, row.alert_windows, row.alerted_count) == (len(out), len(alerting), sum(alerting))
        assert row.rejected_amount == pytest.approx(sum(t["amount"] for t in out if math.isfinite(t["amount"])))
    assert len(got) == 3 and got[10000.0].alert_windows > 0


def test_bank_net_positions(spark, folder, tx):
    want = defaultdict(lambda: [0.0, 0.0])
    for t in {t["id"]: t for t in tx if t["id"] is not None}.values():
        banks = t["source_entity"], t["destination_entity"]
        if t["status"] == "Aceptada" and t["event_time"] and None not in banks and t["amount"] is not None and math.isfinite(t["amount"]):
            for side, name in enumerate(banks):
                want[t["event_time"].date(), unicodedata.normalize("NFC", name).strip(" ").lower()][side] += t["amount"]
    got = {(r.day, r.bank): r for r in audits.bank_net_positions(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (sent, received) in want.items():
        row = got[key]
        assert (row.sent_amount, row.received_amount, row.net_amount) == pytest.approx((sent, received, received - sent), abs=0.011)


def test_decision_reconciliation(spark, folder, tx):
    sent, answered = defaultdict(list), defaultdict(list)
    for t in tx:
        sent[t["id"]].append(t["status"])
    for r in ref.records(f"{folder}/tx_decision_messages.parquet"):
        fields, _, _ = ref.decode(r["value"], ref.DEC_ES if r["topic"] == "decisiones" else ref.DEC_EN)
        answered[fields["id"]].append(fields["status"])
    want = set()
    for key in (sent.keys() | answered.keys()) - {None}:
        a, b = sent.get(key, []), answered.get(key, [])
        problem = "no_transaction" if not a else "no_decision" if not b else "too_few" if len(b) < len(a) else "wrong_status" if a[-1] != b[-1] else None
        if problem:
            want.add((key, len(a), len(b), a[-1] if a else None, b[-1] if b else None, problem))
    got = [tuple(r) for r in audits.decision_reconciliation(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len({w[-1] for w in want}) == 4


def test_transaction_history_holds_every_past_ledger(spark, folder, tx, scratch):
    history = audits.transaction_history(spark, folder, scratch).collect()
    versions = defaultdict(list)
    text = lambda row: repr([row[f] for f in LEDGER_FIELDS])
    stored = pq.read_table(f"{folder}/ledger_base.parquet").to_pylist()
    for row in sorted(stored, key=lambda r: r["seq"]) + tx:
        own = versions[row["id"] if row["id"] is not None else row["seq"]]
        if not own or own[-1][1] != text(row):
            own.append((row["seq"], text(row)))
    assert {(r.valid_from, text(r)) for r in history} == {v for own in versions.values() for v in own}
    assert len(history) == sum(map(len, versions.values()))
    cut = tx[len(tx) // 2]["seq"]
    past = Counter(text(r) for r in history if r.valid_from <= cut and (r.valid_to is None or r.valid_to > cut))
    assert past == Counter(text(r) for r in batch.ledger_as_of_seq(spark, folder, cut).collect())


def test_latest_decisions_are_the_newest_records(spark, folder):
    want = [d["seq"] for d in ref.decisions(folder) if d["id"] is not None][:-101:-1]
    assert [r.seq for r in batch.latest_decisions(spark, folder).collect()] == want
