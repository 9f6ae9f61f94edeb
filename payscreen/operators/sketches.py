"""Approximate aggregates in bounded memory: distinct customers, amount
quantiles and heavy-hitter customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hour():
    return F.date_trunc("hour", F.col("event_time"))


def distinct_customers_hourly(classified: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers per hour (HyperLogLog++), exact row count.

    ``rsd`` is the relative standard deviation of the estimate; each hour keeps
    a sketch of fixed size whatever the number of customers.
    """
    return (
        classified.filter(F.col("event_time").isNotNull() & F.col("customer").isNotNull())
        .groupBy(_hour().alias("hour"))
        .agg(
            F.approx_count_distinct("customer", rsd).cast("double").alias("distinct_customers"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


QUANTILES = (0.5, 0.95, 0.99)
# How far an amount's rank may be from the one asked for, as a share of the hour.
RANK_ERROR = 0.0099


def amount_quantiles_hourly(classified: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of finite amounts per hour.

    ``percentile_approx`` rounds a rank up. Asking for a rank lower by the
    permitted error keeps the amount within that error of the quantile, above
    or below, however few amounts an hour has.
    """
    amount = F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    asked = [q - RANK_ERROR for q in QUANTILES]
    per_hour = (
        classified.filter(F.col("event_time").isNotNull() & finite)
        .groupBy(_hour().alias("hour"))
        .agg(F.percentile_approx("amount", asked, accuracy).alias("q"), F.count(F.lit(1)).alias("amounts"))
    )
    return per_hour.select("hour", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))], "amounts")


def heavy_hitters(classified: DataFrame, share: float = 0.01, counters: int = 16384) -> DataFrame:
    """Customers sending at least ``share`` of all transactions, with estimated counts.

    A frequent-items sketch of ``counters`` entries estimates every count to
    within about 3.5 / ``counters`` of all rows. A customer is reported from
    three quarters of ``share`` on, so none at ``share`` is missed and none
    below half of it appears. At most 2 / ``share`` customers can reach half.
    """
    named = classified.filter(F.col("customer").isNotNull())
    most = int(2 / share)
    found = named.agg(
        F.expr(f"approx_top_k(customer, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    each = found.select("total", F.inline("top"))
    return each.filter(F.col("count") >= 0.75 * share * F.col("total")).select(
        F.col("item").alias("customer"), F.col("count").alias("transactions")
    )
