"""Encoded messages decode back to the fields they were made from."""

import math

from pyspark.sql import functions as F

from payscreen.functions import jsonfields as J
from payscreen.plans import batch, streams
from payscreen.schemas import TX_FIELDS

KEYS = {**{f: (J.DOUBLE if f == "amount" else J.STRING) for f in TX_FIELDS}, "status": J.STRING}


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_transaction_messages_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    source = batch.transactions(spark, folder)
    encoded = batch.encode_transaction_messages(spark, folder)
    parsed, decoded = J.decode_object(encoded, F.col("value").cast("string"), KEYS)
    back = J.settle(parsed, ["seq"], {**decoded.fields, "is_object": decoded.is_object, "bad": decoded.any_wrong_type(list(KEYS))})
    got = {r.seq: r for r in back.collect()}
    rows = source.collect()
    assert len(got) == len(rows)
    for r in rows:
        g = got[r.seq]
        assert g.is_object and not g.bad
        for f in [*TX_FIELDS, "status"]:
            assert _same(g[f], r[f]), (r.seq, f, g[f], r[f])


def test_published_decisions_read_back_once_per_record(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    published = streams.publish_decisions(spark, folder, f"{scratch}/pub")
    source = batch.transactions(spark, folder)
    assert published.count() == source.count()
    cols = ["seq", "id", "timestamp", "transaction_type", "source_entity", "status"]
    assert _rows(published.select(*cols)) == _rows(source.select(*cols))


def test_published_window_stats_read_back(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    published = streams.publish_window_stats(spark, folder, f"{scratch}/pub")
    direct = streams.window_stats_stream(spark, folder, f"{scratch}/direct")
    cols = ["window_start", "window_end", "total_transactions", "rejected_count", "min_amount", "max_amount"]
    assert _rows(published.select(*cols)) == _rows(direct.select(*cols))
