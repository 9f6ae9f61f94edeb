"""Restart without a checkpoint, windows still open, and figures that roll up."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from payscreen.operators import windows as W
from payscreen.plans import batch, recovery, streams

MINUTE, WAIT = dt.timedelta(minutes=1), dt.timedelta(seconds=10)


def same(a, b):
    return a == b or (a is not None and b is not None and (a != a and b != b or math.isclose(a, b, rel_tol=1e-9)))


def assert_windows(got, want):
    got, want = ({r.window_start: tuple(r[c] for c in W.STAT_COLUMNS[2:]) for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() and want
    for k, row in want.items():
        assert all(same(a, b) for a, b in zip(got[k], row)), (k, got[k], row)


def test_restart_from_landed_records(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    rows = batch.transactions(spark, folder, extra=("msg_time",)).cache()
    first = rows.filter(F.col("msg_time") < F.lit(recovery.STOP))
    closed, last = (df.agg(F.max("event_time")).first()[0] - WAIT for df in (first, rows))
    end = F.col("window_end")
    want = W.window_stats(first).filter(end <= F.lit(closed)).unionByName(
        W.window_stats(rows).filter((end > F.lit(closed)) & (end <= F.lit(last)))
    )
    got = recovery.restart_without_checkpoint(spark, folder, scratch)
    assert got.count() == got.select("window_start").distinct().count()
    assert_windows(got, want)


def test_open_windows_are_what_the_stream_has_not_written(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    written = streams.window_stats_stream(spark, folder, scratch)
    checkpoint = f"{scratch}/_checkpoints/stats"
    left = recovery.read_open_windows(spark, checkpoint)
    assert left.count() >= 1 and left.dtypes == written.dtypes
    assert_windows(written.unionByName(left), batch.window_stats(spark, folder))
    # Looking changes nothing: the stream has nothing more to write.
    assert streams.window_stats_stream(spark, folder, scratch).count() == written.count()
    assert recovery.read_open_windows(spark, f"{scratch}/none").count() == 0
