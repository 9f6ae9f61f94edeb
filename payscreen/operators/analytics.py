"""Monitoring reports over classified transactions and published decisions.

Every report is a grouped aggregate: Spark combines each partition before the
shuffle, so a hot customer or bank contributes one partial row per task
instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions import rules
from payscreen.schemas import ALERT_LIMIT, AMOUNT_THRESHOLD, REJECTED
from payscreen.session import reuse


def _rejected():
    return F.count_if(rules.is_rejected(F.col("status")))


def _hour(col: str = "event_time"):
    return F.date_trunc("hour", F.col(col))


def customer_daily_summary(classified: DataFrame) -> DataFrame:
    """Per customer and UTC day: transactions, rejections, total and largest amount."""
    return (
        classified.filter(F.col("event_time").isNotNull())
        .groupBy("customer", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _rejected().alias("rejected_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def top_customers_by_rejections(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most rejected transactions, ties by name (byte order)."""
    per_customer = (
        classified.filter((F.col("status") == REJECTED) & F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("rejected_count"), F.sum("amount").alias("rejected_amount"))
    )
    top = per_customer.orderBy(F.col("rejected_count").desc(), F.col("customer").asc()).limit(k)
    # ``top`` holds at most k rows, so this ordered pass is small by construction.
    rank = F.row_number().over(Window.orderBy(F.col("rejected_count").desc(), F.col("customer")))
    return top.select(
        rank.cast("int").alias("rank"), "customer", "rejected_count", "rejected_amount"
    )


def entity_flow_matrix(classified: DataFrame) -> DataFrame:
    """Transactions, total amount and rejections per (sending, receiving) bank pair."""
    return classified.groupBy("source_entity", "destination_entity").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        _rejected().alias("rejected_count"),
    )


def type_mix_hourly(classified: DataFrame) -> DataFrame:
    """Per hour and transaction type: count, share of the hour, rejections."""
    per_type = (
        classified.filter(F.col("event_time").isNotNull())
        .groupBy(_hour().alias("hour"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), _rejected().alias("rejected_count"))
    )
    # After the aggregate an hour holds one row per type, so this window is small.
    hour_total = F.sum("transactions").over(Window.partitionBy("hour"))
    return per_type.select(
        "hour",
        "transaction_type",
        "transactions",
        (F.col("transactions") / hour_total).alias("share"),
        "rejected_count",
    )


DELAY_BUCKETS = ["ahead", "under_10s", "under_1m", "under_1h", "over_1h"]


def late_arrival_profile(classified: DataFrame) -> DataFrame:
    """Records per topic and delay bucket (broker arrival minus event time)."""
    delay = F.unix_micros("msg_time") - F.unix_micros("event_time")
    bucket = (
        F.when(delay < 0, F.lit("ahead"))
        .when(delay < 10_000_000, F.lit("under_10s"))
        .when(delay < 60_000_000, F.lit("under_1m"))
        .when(delay < 3_600_000_000, F.lit("under_1h"))
        .otherwise(F.lit("over_1h"))
    )
    return (
        classified.filter(F.col("event_time").isNotNull())
        .select("topic", bucket.alias("bucket"), delay.alias("delay"))
        .groupBy("topic", "bucket")
        .agg(
            F.count(F.lit(1)).alias("records"),
            (F.max("delay") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )


def customer_hourly_alerts(classified: DataFrame, limit: int = ALERT_LIMIT) -> DataFrame:
    """Customers with more than ``limit`` rejections in one clock hour."""
    rejected = classified.filter(
        F.col("event_time").isNotNull()
        & F.col("customer").isNotNull()
        & (F.col("status") == REJECTED)
    )
    return (
        rejected.groupBy("customer", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rejected_count"), F.sum("amount").alias("rejected_amount"))
        .filter(F.col("rejected_count") > F.lit(limit))
        .select(
            "customer",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rejected_count",
            "rejected_amount",
        )
    )


def expected_status(amount_col: str = "amount", threshold: float = AMOUNT_THRESHOLD):
    return rules.status(F.col(amount_col), threshold)


def decision_status_mismatch(decisions: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Published decisions whose status is missing or differs from the rule."""
    expected = expected_status("amount", threshold)
    return (
        decisions.filter(F.col("id").isNotNull())
        .withColumn("expected_status", expected)
        .filter(F.col("status").isNull() | (F.col("status") != F.col("expected_status")))
        .select("seq", "id", "amount", "status", "expected_status")
    )


def bank_daily_rejections(classified: DataFrame) -> DataFrame:
    """Per sending bank and UTC day: transactions, rejections and rejected amount."""
    rejected = rules.is_rejected(F.col("status"))
    return (
        classified.filter(F.col("event_time").isNotNull())
        .groupBy("source_entity", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(rejected).alias("rejected_count"),
            F.sum(F.when(rejected, F.col("amount"))).alias("rejected_amount"),
        )
    )


def decisions_by_entity_hour(decisions: DataFrame) -> DataFrame:
    """Published decisions per hour, sending bank and status: count and amount."""
    return (
        decisions.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(_hour().alias("hour"), "source_entity", "status")
        .agg(F.count(F.lit(1)).alias("decisions"), F.sum("amount").alias("total_amount"))
    )


def delays(rows: DataFrame, percent: int = 95) -> DataFrame:
    """Per hour: transactions, those undecided, and the mean, ``percent``-th percentile and largest delay.

    ``rows`` has hour and delay in microseconds, null when undecided; results
    are in seconds. The percentile is the smallest delay that at least
    ``percent`` in a hundred do not exceed. It is found by counting: first the
    delays of each whole second, then, within the second that holds it, those
    of each microsecond. So no task holds an hour's delays, however many.
    """
    second = F.floor(F.col("delay") / 1_000_000).alias("second")
    rows = reuse(rows.select("hour", "delay", second))
    seconds = rows.groupBy("hour", "second").agg(
        F.count("*").alias("n"), F.sum(F.col("delay") / 1e6).alias("total"), F.max("delay").alias("longest")
    )
    decided = F.sum(F.when(F.col("second").isNotNull(), F.col("n")))
    hours = seconds.groupBy("hour").agg(
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("second").isNull(), F.col("n"))), F.lit(0)).alias("undecided"),
        (F.sum("total") / decided).alias("avg_delay"),
        (F.max("longest") / 1e6).alias("max_delay"),
    )

    def holding(counts: DataFrame, by: str) -> DataFrame:
        """The rows of ``counts`` (one an hour) in which the percentile falls, ``before`` smaller ones."""
        upto = F.col("before") + F.sum("n").over(Window.partitionBy("hour").orderBy(by))
        ranked = counts.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n"))
        reached = lambda c: F.col(c) * 100 >= F.col("of") * percent
        return ranked.filter(reached("upto") & ~reached("before"))

    of = F.sum("n").over(Window.partitionBy("hour")).alias("of")
    whole = seconds.filter("second IS NOT NULL").select("hour", "second", "n", F.lit(0).alias("before"), of)
    within = rows.join(holding(whole, "second").select("hour", "second", "before", "of"), ["hour", "second"])
    exact = holding(within.groupBy("hour", "delay", "before", "of").agg(F.count("*").alias("n")), "delay")
    out = hours.join(exact.select("hour", (F.col("delay") / 1e6).alias("p95_delay")), "hour", "left")
    return out.select("hour", "transactions", "undecided", "avg_delay", "p95_delay", "max_delay")
