"""The live feed: the most recent decisions, formatted for display."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions import rules
from payscreen.functions.times import shown_time
from payscreen.schemas import FEED_SIZE

FEED_COLUMNS = [
    "seq",
    "shown_time",
    "transaction_type",
    "amount_text",
    "source_entity",
    "status",
    "row_class",
]


def latest(df: DataFrame, n: int = FEED_SIZE, order: str = "seq") -> DataFrame:
    """The ``n`` rows with the highest ``order``, newest first.

    Each partition keeps its own top ``n`` before one final merge, so the
    whole input is never sorted or gathered.
    """
    return df.orderBy(F.col(order).desc()).limit(n)


def newest(df: DataFrame, n: int = FEED_SIZE, order: str = "seq") -> DataFrame:
    """All rows with one of the ``n`` highest values of ``order``, copies included.

    Every task cuts its rows to its own ``n`` highest values first, so few
    rows are gathered.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col(order).desc()))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def latest_with_ties(df: DataFrame, n: int = FEED_SIZE, order: str = "seq") -> DataFrame:
    """The ``n`` newest rows plus every row tied with the ``n``-th, newest first.

    The cut-off is the ``n``-th highest ``order``, a single value found by a
    distributed top-``n``; the table is then filtered against it.
    """
    top = latest(df.select(order), n, order).agg(F.min(order)).first()
    if top is None or top[0] is None:
        return latest(df, n, order)
    return df.filter(F.col(order) >= F.lit(top[0])).orderBy(F.col(order).desc())


def format_feed(df: DataFrame) -> DataFrame:
    """Display columns: time as yyyy-MM-dd HH:mm:ss, two-decimal amount text,
    and the row class (aceptada only for exactly Aceptada)."""
    return df.select(
        "seq",
        shown_time(F.col("event_time")).alias("shown_time"),
        "transaction_type",
        rules.amount_text(F.col("amount")).alias("amount_text"),
        "source_entity",
        "status",
        rules.row_class(F.col("status")).alias("row_class"),
    )
