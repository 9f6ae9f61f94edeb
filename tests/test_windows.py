"""Window statistics, alerts and alert incidents."""

import datetime as dt
import math
import random

from payscreen.operators import windows as W
from tests.helpers import at, classified

# Times and amounts of the one-minute window example: two closed windows and
# one still open.
MINUTE_EXAMPLE = [
    ("00:00:00", 10001), ("00:00:10", 10002), ("00:00:20", 10003), ("00:00:30", 10004),
    ("00:00:40", 10005), ("00:00:50", 10006), ("00:00:55", 10000), ("00:00:59.999999", None),
    ("00:01:00", 20000), ("00:01:10", 20000), ("00:01:20", 20000), ("00:01:30", 20000),
    ("00:01:40", 20000), ("00:01:50", 200), ("00:02:10", None),
]


def example_rows(spark):
    rows = [
        {"seq": i, "event_time": at(t), "amount": None if a is None else float(a)}
        for i, (t, a) in enumerate(MINUTE_EXAMPLE, 1)
    ]
    return classified(spark, rows)


def test_minute_statistics(spark):
    got = {r.window_start.minute: r for r in W.window_stats(example_rows(spark)).collect()}
    assert sorted(got) == [0, 1, 2]
    w0, w1, w2 = got[0], got[1], got[2]
    assert (w0.total_transactions, w0.total_amount, w0.min_amount, w0.max_amount, w0.rejected_count) == (
        8, 70021.0, 10000.0, 10006.0, 6
    )
    assert w0.avg_amount == 70021.0 / 7
    assert (w1.total_transactions, w1.total_amount, w1.rejected_count) == (6, 100200.0, 5)
    assert w1.avg_amount == 16700.0
    assert w2.total_transactions == 1 and w2.total_amount is None and w2.rejected_count == 0
    assert w0.window_end - w0.window_start == dt.timedelta(minutes=1)


def test_alert_threshold_is_strict(spark):
    fixed = dt.datetime(2024, 5, 1, 12, 0)
    out = W.alerts(W.window_stats(example_rows(spark)), detected_at=fixed).collect()
    assert [(r.window_start.minute, r.rejected_count) for r in out] == [(0, 6)]
    assert out[0].detected_at.replace(tzinfo=None) == fixed


def test_nan_and_null_measures(spark):
    rows = [
        {"seq": 1, "event_time": at("00:00:01"), "amount": float("nan")},
        {"seq": 2, "event_time": at("00:00:02"), "amount": 5.0},
        {"seq": 3, "event_time": None, "amount": 5.0},
    ]
    (r,) = W.window_stats(classified(spark, rows)).collect()
    assert r.total_transactions == 2 and math.isnan(r.total_amount) and math.isnan(r.max_amount)
    assert r.min_amount == 5.0 and r.rejected_count == 1


def test_sliding_windows_count_each_row_five_times(spark):
    rows = [{"seq": 1, "event_time": at("00:10:30"), "amount": 1.0}]
    out = W.window_stats(classified(spark, rows), "5 minutes", "1 minute").collect()
    assert sorted(r.window_start.minute for r in out) == [6, 7, 8, 9, 10]


def _brute_runs(minutes):
    runs, current = [], None
    for m in sorted(minutes):
        if current and m == current[1]:
            current[1], current[2], current[3] = m + 1, current[2] + 1, current[3] + minutes[m]
        else:
            current = [m, m + 1, 1, minutes[m]]
            runs.append(current)
    return sorted(tuple(r) for r in runs)


def test_alert_runs_against_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    minutes = {}
    for m in range(0, 4 * 1440, 1):
        if rng.random() < 0.3 or 1430 <= m <= 2900:  # one run spans a whole day
            minutes[m] = rng.randint(6, 20)
    rows = [
        (base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m + 1), c)
        for m, c in minutes.items()
    ]
    alerts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, rejected_count bigint")
    got = sorted(
        (
            int((r.run_start.replace(tzinfo=None) - base).total_seconds() // 60),
            int((r.run_end.replace(tzinfo=None) - base).total_seconds() // 60),
            r.minutes,
            r.rejected_total,
        )
        for r in W.alert_runs(alerts).collect()
    )
    assert got == _brute_runs(minutes)
