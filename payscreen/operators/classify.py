"""Event time and the accept/reject decision for decoded transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.functions import rules
from payscreen.functions.times import event_time
from payscreen.schemas import AMOUNT_THRESHOLD


def with_event_time(df: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add ``event_time``, read from the timestamp text; the text is kept."""
    return df.withColumn("event_time", event_time(F.col(text)))


def classify(df: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Label every row Aceptada or Rechazada by its amount; no row is removed.

    Works on batch and streaming input alike.
    """
    if "event_time" not in df.columns:
        df = with_event_time(df)
    return df.withColumn("status", rules.status(F.col("amount"), threshold))
