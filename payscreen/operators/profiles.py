"""Customer profiles: behaviour segments and per-customer amount anomalies.

Both start from one aggregation per customer. Spark combines each partition
before the shuffle, and the percentile sketches keep a bounded buffer per
customer, so a customer sending a large share of all transactions costs no
more than any other.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.functions import rules
from payscreen.schemas import AMOUNT_THRESHOLD
from payscreen.session import reuse, stored

FEATURES = ["log_transactions", "median_amount_log", "rejection_rate", "banks"]


def _finite(amount):
    return amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))


def customer_features(classified: DataFrame) -> DataFrame:
    """Per customer: transactions, median amount, rejection rate and the
    number of distinct sending banks."""
    named = classified.filter(F.col("customer").isNotNull())
    amount = F.col("amount")
    return named.groupBy("customer").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx(F.when(_finite(amount), amount), 0.5, 1000).alias("median_amount"),
        F.avg(rules.is_rejected(F.col("status")).cast("double")).alias("rejection_rate"),
        F.count_distinct("source_entity").alias("banks"),
    )


def behaviour_segments(classified: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` behaviour segments with k-means.

    Features are the log of the transaction count, the log of the median
    amount, the rejection rate and the bank spread, each scaled to unit
    variance so no single one dominates the distance.
    """
    # Scaling and k-means each pass over the features several times; keep the
    # one-row-per-customer table once rather than decoding the messages again.
    feats = customer_features(classified).select(
        "customer",
        "transactions",
        "median_amount",
        "rejection_rate",
        "banks",
        F.log1p("transactions").alias("log_transactions"),
        F.log1p(F.greatest(F.coalesce("median_amount", F.lit(0.0)), F.lit(0.0))).alias("median_amount_log"),
    )
    feats = reuse(feats)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer",
        F.col("segment").cast("int").alias("segment"),
        "transactions",
        "median_amount",
        "rejection_rate",
        F.col("banks").cast("bigint").alias("banks"),
    )


# Transactions of its own that a customer needs to count as much as everybody's.
PRIOR = 5


def amount_anomalies(classified: DataFrame, cutoff: float = 3.5, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Score every transaction by how far its amount is from the customer's usual.

    The score is |amount - median| / spread, where the spread is the range of
    the middle half of the amounts, scaled to a standard deviation. A customer's
    figures are blended with everybody's by the length of the history, so short
    histories and transactions without customer are scored too. Only amounts
    that are missing or not finite have no score. ``is_outlier`` flags scores
    above ``cutoff`` among amounts the fixed threshold accepts, which the
    screening rule alone misses.
    """
    amount = F.col("amount")
    classified = stored(classified.select("seq", "customer", "amount", "status"), "scored-amounts")
    usable = classified.filter(_finite(amount))
    quarters = lambda name: F.percentile_approx("amount", [0.25, 0.5, 0.75], 10000).alias(name)
    everybody = usable.agg(quarters("all"))
    # Stored tables let Spark broadcast small profiles and split the join of a customer with very many rows.
    own = usable.filter(F.col("customer").isNotNull()).groupBy(F.col("customer").alias("of"))
    profiles = stored(own.agg(quarters("own"), F.count(F.lit(1)).alias("history")), "customer-profiles")
    weight = F.coalesce(F.col("history") / (F.col("history") + PRIOR), F.lit(0.0))
    blend = lambda value: weight * F.coalesce(value("own"), F.lit(0.0)) + (1 - weight) * value("all")
    median = blend(lambda c: F.col(c)[1])
    spread = blend(lambda c: (F.col(c)[2] - F.col(c)[0]) / 1.349)
    scored = classified.join(profiles, F.col("customer") == F.col("of"), "left").join(everybody)
    scored = scored.select("seq", "customer", "amount", "status", median.alias("median_amount"), spread.alias("spread"))
    # Equal amounts throughout give no spread; a cent keeps the score finite.
    score = F.when(_finite(amount), F.abs(amount - F.col("median_amount")) / F.greatest("spread", F.lit(0.01)))
    outlier = F.coalesce((score > F.lit(cutoff)) & (amount <= F.lit(threshold)), F.lit(False))
    return scored.select("*", score.alias("score"), outlier.alias("is_outlier"))
