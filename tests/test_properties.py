"""Properties: results ignore partitioning and batch splits; counts add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payscreen.operators import ledger
from payscreen.operators import windows as W
from payscreen.sinks import ledger_table
from tests.helpers import DAY, classified

row = st.fixed_dictionaries(
    {
        "id": st.sampled_from(["a", "b", "c", None]),
        "second": st.integers(min_value=0, max_value=600),
        "amount": st.one_of(st.none(), st.floats(min_value=-100, max_value=20000, allow_nan=False)),
        "timed": st.booleans(),
    }
)


def _frame(spark, rows):
    built = [
        {
            "seq": i + 1,
            "id": r["id"],
            "event_time": DAY + dt.timedelta(seconds=r["second"]) if r["timed"] else None,
            "amount": r["amount"],
        }
        for i, r in enumerate(rows)
    ]
    return classified(spark, built)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_window_counts_ignore_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    one = {r.window_start: (r.total_transactions, r.rejected_count) for r in W.window_stats(df.coalesce(1)).collect()}
    many = {
        r.window_start: (r.total_transactions, r.rejected_count)
        for r in W.window_stats(df.repartition(parts)).collect()
    }
    assert one == many
    assert sum(n for n, _ in one.values()) == sum(1 for r in rows if r["timed"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=30), cut=st.integers(min_value=0, max_value=30))
def test_ledger_ignores_batch_split_and_retry(spark, scratch, rows, cut):
    df = _frame(spark, rows)
    whole = sorted(r.seq for r in ledger.ledger_latest(df).collect())
    path = f"{scratch}/ledger-{cut}-{len(rows)}-{abs(hash(str(rows))) % 10**8}"
    ledger_table.create_if_absent(spark, path)
    first, second = df.filter(F.col("seq") <= cut), df.filter(F.col("seq") > cut)
    ledger_table.append_batch(first, path, 0)
    ledger_table.append_batch(second, path, 1)
    ledger_table.append_batch(second, path, 1)
    assert sorted(r.seq for r in ledger_table.read(spark, path).collect()) == whole
