"""Data-quality checks of transaction messages: flags, quarantine, report,
retried sends, repeated ids and amended transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions import rules

FLAGS = [
    "bad_payload",
    "wrong_type",
    "missing_id",
    "bad_time",
    "missing_amount",
    "non_finite_amount",
    "negative_amount",
]


def _non_finite(amount: Column) -> Column:
    return F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))


def validate(classified: DataFrame) -> DataFrame:
    """Add one flag per failed check and ``valid`` (no flag but negative_amount).

    A payload that is not a JSON object (or NULL) is ``bad_payload``; its
    decoded fields are all NULL, so it is also missing id, time and amount.
    """
    amount = F.col("amount")
    return classified.select(
        "*",
        (~F.col("is_object")).alias("bad_payload"),
        (F.col("is_corrupt") & F.col("is_object")).alias("wrong_type"),
        F.col("id").isNull().alias("missing_id"),
        F.col("event_time").isNull().alias("bad_time"),
        amount.isNull().alias("missing_amount"),
        F.coalesce(_non_finite(amount), F.lit(False)).alias("non_finite_amount"),
        F.coalesce(amount < 0, F.lit(False)).alias("negative_amount"),
    ).withColumn(
        "valid",
        ~(
            F.col("bad_payload")
            | F.col("wrong_type")
            | F.col("missing_id")
            | F.col("bad_time")
            | F.col("missing_amount")
            | F.col("non_finite_amount")
        ),
    )


def quarantine_reason(validated: DataFrame) -> Column:
    """First failed check among payload, type, id and time; NULL if none."""
    return (
        F.when(F.col("bad_payload"), F.lit("payload"))
        .when(F.col("wrong_type"), F.lit("type"))
        .when(F.col("missing_id"), F.lit("id"))
        .when(F.col("bad_time"), F.lit("time"))
    )


def with_reason(validated: DataFrame) -> DataFrame:
    """``reason``: why a record is quarantined, NULL for good ones."""
    return validated.withColumn("reason", quarantine_reason(validated))


def split_quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): every record lands in exactly one of the two."""
    tagged = with_reason(validated)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def quality_summary(validated: DataFrame) -> DataFrame:
    """Per topic: records, each defect, rejections and records landed twice.

    ``validated`` carries ``copies``, the number of landed rows of each record.
    """
    counts = [F.count_if(F.col(f)).alias(f) for f in FLAGS]
    return validated.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        *counts,
        F.count_if(rules.is_rejected(F.col("status"))).alias("rejected"),
        F.count_if(F.col("copies") > 1).alias("landed_twice"),
    )


def payload_mark() -> Column:
    """A payload's SHA-256 in its place: equal for equal payloads, and short to shuffle."""
    return F.unhex(F.sha2("value", 256)).alias("value")


def retried_sends(records: DataFrame) -> DataFrame:
    """Records whose payload bytes repeat an earlier record on the same topic.

    The first ``seq`` of each (topic, payload) is found by aggregation, which
    combines map-side; a payload repeated very often therefore never gathers
    in one task before the join back, where adaptive skew handling splits it.
    """
    sent = records.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "seq", "topic", "value"
    )
    first = sent.groupBy("topic", "value").agg(F.min("seq").alias("original_seq"))
    return (
        sent.join(first, ["topic", "value"])
        .filter(F.col("seq") > F.col("original_seq"))
        .select("seq", "topic", "original_seq")
    )


def repeated_ids(decoded: DataFrame) -> DataFrame:
    """Ids found in two or more records, with record and payload counts."""
    return (
        decoded.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("value").alias("distinct_payloads"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(F.col("records") >= 2)
    )


def amended(classified: DataFrame) -> DataFrame:
    """Ids whose amount differs between versions, first and last version side
    by side. NULL equals NULL and NaN equals NaN here; all is decided from
    per-id minimum, maximum and NULL counts, which aggregate map-side."""
    version = F.struct("amount", "status")
    per_id = (
        classified.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count("amount").alias("with_amount"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.min_by(version, "seq").alias("first"),
            F.max_by(version, "seq").alias("last"),
        )
    )
    with_null = F.col("with_amount") < F.col("versions")
    same = (F.col("with_amount") == 0) | (~with_null & (F.col("low") == F.col("high")))
    return per_id.filter(~same).select(
        "id",
        "versions",
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("last_amount"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        (F.col("first.status") != F.col("last.status")).alias("status_flipped"),
    )


def copies_per_seq(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record with ``columns`` and ``copies``, its landed row count."""
    others = [c for c in columns if c != "seq"]
    return records.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )

