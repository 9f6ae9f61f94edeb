"""Split payments against every pair of payments."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from payscreen.operators.splitting import split_payments
from payscreen.plans import audits, batch
from payscreen.schemas import LEDGER

DAY = dt.timedelta(hours=24)
T0 = dt.datetime(2024, 3, 1, 22, 59, 59, 999_000)


def plain(rows):
    """(seq, payments, total) of every payment over the limit, from ledger tuples."""
    groups, out = {}, set()
    for tx, when, customer, _, bank, _, amount, status, seq in rows:
        try:
            t = dt.datetime.fromisoformat(when) if re.fullmatch(r"[-0-9]{10}T[:0-9]{8}(\.[0-9]{1,6})?", when or "") else None
        except ValueError:
            t = None
        if None not in (tx, customer, bank, t, amount) and status == "Aceptada" and amount > 0:
            groups.setdefault((customer, bank), []).append((t, Decimal(repr(amount)), seq))
    for found in groups.values():
        for t, _, seq in found:
            near = [a for u, a, _ in found if t - DAY < u <= t]
            total = sum(near).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if total > 10000:
                out.add((seq, len(near), float(total)))
    return out


def test_equals_every_pair_of_payments(spark):
    rng, rows = random.Random(6), []
    for k in range(1500):
        # One pair has two thirds of all payments; many fall on the same or the exactly opposite instant.
        pair = ("busy", "bank") if k % 3 else (f"c{rng.randrange(9)}", rng.choice(["bank", None, "other"]))
        t = T0 + rng.choice([0, 1, 2, 3]) * DAY / 2 + dt.timedelta(seconds=rng.choice([0, 0, 1, 3600, rng.randrange(90000)]))
        amount = rng.choice([5000.0, 10000.0, 0.01, 33.335, 100.10000000001, rng.random() * 900, None, -5.0])
        rows.append((rng.choice([f"t{k}", f"t{k}", None]), t.isoformat(), pair[0], "x", pair[1], "y", amount, "Aceptada", k))
    rows += [("r", T0.isoformat(), "busy", "x", "bank", "y", 10**6 * 1.0, "Rechazada", 9000), ("s", "2024-02-30T00:00:00", "busy", "x", "bank", "y", 9.0, "Aceptada", 9001)]
    rows += [(f"e{k}", (T0 + k * DAY / 4).isoformat(), "exact", "x", "bank", "y", 2500.0, "Aceptada", 9100 + k) for k in range(9)]
    got = split_payments(spark.createDataFrame(rows, LEDGER)).collect()
    want = plain(rows)
    assert {(r.seq, r.payments, r.total_amount) for r in got} == want and len(got) == len(want) > 100
    assert not any(r.customer == "exact" for r in got)
    assert split_payments(spark.createDataFrame([], LEDGER)).collect() == []


def test_landed_payments(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [tuple(r[c] for c in LEDGER.names) for r in batch.ledger.ledger_latest(batch.transactions(spark, folder)).collect()]
    got = audits.split_payment_alerts(spark, folder).collect()
    assert {(r.seq, r.payments, r.total_amount) for r in got} == plain(rows) != set()
    assert all(r.payments >= 2 for r in got)
