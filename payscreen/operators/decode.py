"""Decoding of transaction, decision and window-statistics messages.

Each topic has an English and a Spanish dialect of its payload keys; the topic
of a record names its dialect. Decoded columns always use the English names.
The schema of every payload is declared; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions import jsonfields as J
from payscreen.functions.times import event_time, window_bound
from payscreen.schemas import (
    DECISION_KEYS_EN,
    DECISION_KEYS_ES,
    DECISION_TOPIC_ES,
    STATS_KEYS_EN,
    STATS_KEYS_ES,
    STATS_TOPIC_ES,
    TX_FIELDS,
    TX_KEYS_EN,
    TX_KEYS_ES,
    TX_TOPIC_ES,
)

_KIND = {
    "amount": J.DOUBLE,
    "total_transactions": J.LONG,
    "total_amount": J.DOUBLE,
    "avg_amount": J.DOUBLE,
    "min_amount": J.DOUBLE,
    "max_amount": J.DOUBLE,
    "rejected_count": J.WHOLE,
}


def _wire_kinds(*dialects: dict[str, list[str]]) -> dict[str, str]:
    kinds: dict[str, str] = {}
    for dialect in dialects:
        for ours, keys in dialect.items():
            for key in keys:
                kinds[key] = _KIND.get(ours, J.STRING)
    return kinds


def _pick(decoded: J.Decoded, keys: list[str]) -> Column:
    values = [decoded.fields[k] for k in keys]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def _dialect_columns(
    decoded: J.Decoded,
    is_es: Column,
    fields: list[str],
    en: dict[str, list[str]],
    es: dict[str, list[str]],
) -> dict[str, Column]:
    return {
        f: F.when(is_es, _pick(decoded, es[f])).otherwise(_pick(decoded, en[f])) for f in fields
    }


def _wrong_type(decoded: J.Decoded, is_es: Column, en: dict, es: dict) -> Column:
    en_keys = [k for keys in en.values() for k in keys]
    es_keys = [k for keys in es.values() for k in keys]
    return F.when(is_es, decoded.any_wrong_type(es_keys)).otherwise(decoded.any_wrong_type(en_keys))


def decode_transactions(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed transaction columns for each landed record, envelope kept.

    Adds ``id, timestamp, customer, source_entity, destination_entity,
    transaction_type, amount`` and ``is_corrupt``: true when the payload is not
    a JSON object or a listed key holds a non-null value of the wrong type.
    ``is_object`` tells the two cases apart. Unreadable records stay, as rows
    of NULL fields. The English dialect accepts ``Source_entity`` and
    ``Destination_entity`` for the two entity keys.

    ``columns`` names the added columns to build (default: all). Spark does not
    leave out unread ones by itself, and each costs time on every record.
    """
    parsed, decoded = J.decode_object(
        records, J.payload_text(F.col("value")), _wire_kinds(TX_KEYS_EN, TX_KEYS_ES)
    )
    is_es = F.coalesce(F.col("topic") == F.lit(TX_TOPIC_ES), F.lit(False))
    cols = _dialect_columns(decoded, is_es, TX_FIELDS, TX_KEYS_EN, TX_KEYS_ES)
    wrong = _wrong_type(decoded, is_es, TX_KEYS_EN, TX_KEYS_ES)
    keep = [c for c in records.columns if c not in cols and c not in ("is_corrupt", "is_object")]
    added = {
        **{f: cols[f] for f in TX_FIELDS},
        "is_corrupt": ~decoded.is_object | wrong,
        "is_object": decoded.is_object,
    }
    return J.settle(parsed, keep, {c: added[c] for c in (added if columns is None else columns)})


def decode_decisions(records: DataFrame) -> DataFrame:
    """Typed decision columns for each landed decision record, envelope kept.

    Adds ``id, timestamp, transaction_type, amount, source_entity, status``,
    ``event_time`` (by the transaction event-time rule) and ``is_object``.
    Status text is kept exactly as sent: no trimming or re-casing.
    """
    fields = ["id", "timestamp", "transaction_type", "amount", "source_entity", "status"]
    parsed, decoded = J.decode_object(
        records, J.payload_text(F.col("value")), _wire_kinds(DECISION_KEYS_EN, DECISION_KEYS_ES)
    )
    is_es = F.coalesce(F.col("topic") == F.lit(DECISION_TOPIC_ES), F.lit(False))
    cols = _dialect_columns(decoded, is_es, fields, DECISION_KEYS_EN, DECISION_KEYS_ES)
    keep = [c for c in records.columns if c not in cols and c not in ("event_time", "is_object")]
    out = J.settle(parsed, keep, {**{f: cols[f] for f in fields}, "is_object": decoded.is_object})
    return out.withColumn("event_time", event_time(F.col("timestamp")))


def decode_window_stats(records: DataFrame) -> DataFrame:
    """Typed window statistics for each landed statistics record.

    Bounds are read from ISO-like text (T or space, optional fraction, optional
    Z or offset; no zone means UTC). Amount measures take JSON numbers,
    ``total_transactions`` a JSON integer, and ``rejected_count`` any number
    with an integral value; a missing, null or non-numeric count reads as 0.
    """
    fields = list(STATS_KEYS_EN)
    parsed, decoded = J.decode_object(
        records, J.payload_text(F.col("value")), _wire_kinds(STATS_KEYS_EN, STATS_KEYS_ES)
    )
    is_es = F.coalesce(F.col("topic") == F.lit(STATS_TOPIC_ES), F.lit(False))
    cols = _dialect_columns(decoded, is_es, fields, STATS_KEYS_EN, STATS_KEYS_ES)
    typed = J.settle(
        parsed,
        ["seq", "topic"],
        {
            "start_text": cols["window_start"],
            "end_text": cols["window_end"],
            "total_transactions": cols["total_transactions"],
            **{f: cols[f] for f in ("total_amount", "avg_amount", "min_amount", "max_amount")},
            "rejected_count": F.coalesce(cols["rejected_count"], F.lit(0).cast("bigint")),
        },
    )
    return typed.select(
        "seq",
        "topic",
        window_bound(F.col("start_text")).alias("window_start"),
        window_bound(F.col("end_text")).alias("window_end"),
        *STATS_KEYS_EN.keys() - {"window_start", "window_end"},
    ).select("seq", "topic", *fields)
