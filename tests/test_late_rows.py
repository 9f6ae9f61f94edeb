"""Counting rows that arrive after their window has closed."""

import json
import time

from payscreen.plans import streams
from tests.conftest import envelope


def test_late_rows_are_counted_across_restarts(spark, scratch):
    def land(seq, event):
        # A payload made up for this test.
        text = json.dumps({"id": str(seq), "timestamp": f"2024-03-01T{event}", "amount": 1.0})
        envelope(spark, [(seq, "transactions", text)]).coalesce(1).write.parquet(f"{scratch}/in/{seq}")
        time.sleep(0.05)

    def count():
        rows = streams.late_rows_by_trigger(spark, f"{scratch}/in/*", f"{scratch}/job").collect()
        assert len({r.batch_id for r in rows}) == len(rows)
        return sum(r.input_rows for r in rows), sum(r.dropped_rows for r in rows)

    land(1, "10:00:30")
    land(2, "10:05:00")
    # Rows are late by the watermark that held before the previous trigger.
    land(3, "10:05:01")
    land(4, "10:00:40")
    assert count() == (4, 1)
    land(5, "10:04:55")
    land(6, "10:01:00")
    assert count() == (6, 2)
