"""Payments that stay under the rejection threshold one by one but not together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions.times import event_time
from payscreen.schemas import ACCEPTED, AMOUNT_THRESHOLD

PAIR = ["customer", "destination_entity"]
_HOUR = 3_600_000_000


def split_payments(ledger: DataFrame, hours: int = 24, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Accepted payments that exceed ``threshold`` together with the customer's
    other payments to the same destination in the ``hours`` up to them.

    ``ledger`` has one row per payment. A payment exactly ``hours`` older does
    not count; payments at the same instant count for each other. Amounts are
    summed exactly and rounded to cents. Rows without id, customer, destination
    or valid time, and amounts of zero or less, take no part.

    A busy pair is cut by clock hour. Each hour starts from the total of the
    ``hours`` before it. Its own payments add to that, and those of the hour
    that leaves the span are taken off one by one as their time comes.
    """
    when = F.unix_micros(event_time(F.col("timestamp")))
    amount = F.col("amount").cast("decimal(24,14)")
    rows = ledger.filter((F.col("status") == F.lit(ACCEPTED)) & (F.col("amount") > 0) & F.col("id").isNotNull())
    rows = rows.dropna(subset=PAIR).withColumn("t", when).filter("t IS NOT NULL")
    rows = rows.select("seq", "id", *PAIR, "t", F.floor(F.col("t") / _HOUR).alias("hour"), amount.alias("total"), F.lit(1).alias("payments"))

    hourly = rows.groupBy(*PAIR, "hour").agg(F.sum("total").alias("total"), F.sum("payments").alias("payments"))
    # One row per hour in which the pair has payments.
    earlier = Window.partitionBy(*PAIR).orderBy("hour").rangeBetween(-hours, -1)
    before = hourly.select(*PAIR, "hour", *[F.sum(c).over(earlier).alias(c) for c in ("total", "payments")]).dropna()
    leaving = rows.select(
        *PAIR, (F.col("t") + hours * _HOUR).alias("t"), (F.col("hour") + hours).alias("hour"),
        (-F.col("total")).alias("total"), (-F.col("payments")).alias("payments"),
    )
    steps = rows.unionByName(leaving, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy(*PAIR, "hour").orderBy(F.col("t").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.select("seq", "id", *PAIR, "t", *[F.sum(c).over(so_far).alias(c) for c in ("payments", "total")])
    out = summed.withColumn("total", F.round("total", 2)).filter(F.col("id").isNotNull() & (F.col("total") > F.lit(threshold)))
    return out.select(
        "seq", "id", *PAIR, F.timestamp_micros("t").alias("event_time"), "payments", F.col("total").cast("double").alias("total_amount")
    )
