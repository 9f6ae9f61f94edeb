"""Builders of small classified-transaction frames for operator tests."""

import datetime as dt

from pyspark.sql import functions as F

from payscreen.functions import rules

DAY = dt.datetime(2024, 1, 1)

CLASSIFIED = (
    "seq bigint, topic string, id string, timestamp string, customer string, "
    "source_entity string, destination_entity string, transaction_type string, "
    "amount double, event_time timestamp"
)


def at(clock: str) -> dt.datetime:
    """2024-01-01 at HH:MM:SS[.ffffff]."""
    fmt = "%H:%M:%S.%f" if "." in clock else "%H:%M:%S"
    t = dt.datetime.strptime(clock, fmt)
    return DAY.replace(hour=t.hour, minute=t.minute, second=t.second, microsecond=t.microsecond)


def classified(spark, rows, threshold=10000.0):
    """rows: dicts with any of the classified columns; the rest are NULL."""
    cols = [c.split()[0] for c in CLASSIFIED.split(", ")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, CLASSIFIED)
    return df.withColumn("status", rules.status(F.col("amount"), threshold))
