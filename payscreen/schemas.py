"""Record layouts, wire dialects and the fixed literals of the screening rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Decision labels written by the screening rule.
ACCEPTED = "Aceptada"
REJECTED = "Rechazada"

# Defaults of the screening rules: an amount above 10,000 is rejected, and a
# window with more than 5 rejections raises an alert.
AMOUNT_THRESHOLD = 10000.0
ALERT_LIMIT = 5
WINDOW = "1 minute"
WATERMARK = "10 seconds"
FEED_SIZE = 100

# Topic names of the two dialects of each message kind.
TX_TOPIC_EN = "transactions"
TX_TOPIC_ES = "transacciones"
DECISION_TOPIC_EN = "decisions"
DECISION_TOPIC_ES = "decisiones"
STATS_TOPIC_EN = "window_stats"
STATS_TOPIC_ES = "estadisticas_ventana"

# Landed broker record: one row per record read from a topic.
ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TX_FIELDS = [
    "id",
    "timestamp",
    "customer",
    "source_entity",
    "destination_entity",
    "transaction_type",
    "amount",
]

# Wire keys of a transaction payload per dialect, in the order of TX_FIELDS.
# The English producer also spells the two entity keys with a capital letter.
TX_KEYS_EN = {
    "id": ["id"],
    "timestamp": ["timestamp"],
    "customer": ["customer"],
    "source_entity": ["source_entity", "Source_entity"],
    "destination_entity": ["destination_entity", "Destination_entity"],
    "transaction_type": ["transaction_type"],
    "amount": ["amount"],
}
TX_KEYS_ES = {
    "id": ["id"],
    "timestamp": ["timestamp"],
    "customer": ["cliente"],
    "source_entity": ["entidad_origen"],
    "destination_entity": ["entidad_destino"],
    "transaction_type": ["tipo"],
    "amount": ["monto"],
}

DECISION_FIELDS = ["id", "timestamp", "transaction_type", "amount", "source_entity", "status"]
DECISION_KEYS_EN = {f: [f] for f in DECISION_FIELDS}
DECISION_KEYS_ES = {
    "id": ["id"],
    "timestamp": ["timestamp"],
    "transaction_type": ["tipo"],
    "amount": ["monto"],
    "source_entity": ["entidad_origen"],
    "status": ["estado"],
}

STATS_FIELDS = [
    "window_start",
    "window_end",
    "total_transactions",
    "total_amount",
    "avg_amount",
    "min_amount",
    "max_amount",
    "rejected_count",
]
STATS_KEYS_EN = {f: [f] for f in STATS_FIELDS}
STATS_KEYS_ES = {
    "window_start": ["ventana_inicio"],
    "window_end": ["ventana_fin"],
    "total_transactions": ["total_transacciones"],
    "total_amount": ["monto_total"],
    "avg_amount": ["monto_promedio"],
    "min_amount": ["monto_minimo"],
    "max_amount": ["monto_maximo"],
    "rejected_count": ["rechazados_ventana"],
}

LEDGER_FIELDS = TX_FIELDS + ["status"]

LEDGER = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "amount" else T.StringType()) for f in LEDGER_FIELDS]
    + [T.StructField("seq", T.LongType())]
)

WINDOW_STATS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
        T.StructField("rejected_count", T.LongType()),
    ]
)

