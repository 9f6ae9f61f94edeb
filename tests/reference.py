"""A plain-Python reading of the decoding and screening rules, record by record.

Slow and single-process on purpose: tests compare the Spark jobs with it on
small tables.
"""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

TX_EN = {
    "id": ["id"], "timestamp": ["timestamp"], "customer": ["customer"],
    "source_entity": ["source_entity", "Source_entity"],
    "destination_entity": ["destination_entity", "Destination_entity"],
    "transaction_type": ["transaction_type"], "amount": ["amount"],
}
TX_ES = {
    "id": ["id"], "timestamp": ["timestamp"], "customer": ["cliente"],
    "source_entity": ["entidad_origen"], "destination_entity": ["entidad_destino"],
    "transaction_type": ["tipo"], "amount": ["monto"],
}
DEC_EN = {k: [k] for k in ["id", "timestamp", "transaction_type", "amount", "source_entity", "status"]}
DEC_ES = {"id": ["id"], "timestamp": ["timestamp"], "transaction_type": ["tipo"], "amount": ["monto"],
          "source_entity": ["entidad_origen"], "status": ["estado"]}
STATS_EN = {k: [k] for k in ["window_start", "window_end", "total_transactions", "total_amount",
                             "avg_amount", "min_amount", "max_amount", "rejected_count"]}
STATS_ES = {"window_start": ["ventana_inicio"], "window_end": ["ventana_fin"],
            "total_transactions": ["total_transacciones"], "total_amount": ["monto_total"],
            "avg_amount": ["monto_promedio"], "min_amount": ["monto_minimo"],
            "max_amount": ["monto_maximo"], "rejected_count": ["rechazados_ventana"]}
NUMERIC = {"amount", "total_amount", "avg_amount", "min_amount", "max_amount"}

EVENT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
BOUND = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def records(path):
    """One landed row per seq, in seq order."""
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def payload(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def decode(value, dialect):
    """(fields, is_object, is_corrupt) by the strict typing rules."""
    obj = payload(value)
    out = {k: None for k in dialect}
    if obj is None:
        return out, False, True
    corrupt = False
    for field, keys in dialect.items():
        for key in keys:
            if key not in obj or obj[key] is None:
                continue
            x = obj[key]
            if field in NUMERIC:
                ok = _is_number(x)
                x = float(x) if ok else None
            elif field == "total_transactions":
                ok = isinstance(x, int) and not isinstance(x, bool)
            elif field == "rejected_count":
                ok = _is_number(x)
                x = int(x) if ok and math.isfinite(x) and float(x) == int(x) else None
            else:
                ok = isinstance(x, str)
            if not ok:
                corrupt = True
                continue
            if out[field] is None:
                out[field] = x
    return out, True, corrupt


def event_time(text):
    if text is None or not EVENT.match(text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = text[20:]
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def bound(text):
    m = BOUND.match(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)}T{m.group(2)}", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(3) or ".")[1:7]
    base += dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
    zone = m.group(4)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def status(amount, threshold=10000.0):
    if amount is not None and (math.isnan(amount) or amount > threshold):
        return "Rechazada"
    return "Aceptada"


def transactions(folder):
    out = []
    for r in records(f"{folder}/tx_messages.parquet"):
        fields, is_object, corrupt = decode(r["value"], TX_ES if r["topic"] == "transacciones" else TX_EN)
        fields.update(seq=r["seq"], topic=r["topic"], is_object=is_object, is_corrupt=corrupt,
                      msg_time=r["msg_time"], event_time=event_time(fields["timestamp"]),
                      status=status(fields["amount"]))
        out.append(fields)
    return out


def decisions(folder):
    out = []
    for r in records(f"{folder}/decision_messages.parquet"):
        fields, is_object, _ = decode(r["value"], DEC_ES if r["topic"] == "decisiones" else DEC_EN)
        fields.update(seq=r["seq"], topic=r["topic"], is_object=is_object,
                      event_time=event_time(fields["timestamp"]))
        out.append(fields)
    return out


def window_stats_messages(folder):
    out = []
    for r in records(f"{folder}/stat_messages.parquet"):
        fields, _, _ = decode(r["value"], STATS_ES if r["topic"] == "estadisticas_ventana" else STATS_EN)
        fields["window_start"] = bound(fields["window_start"])
        fields["window_end"] = bound(fields["window_end"])
        fields["rejected_count"] = fields["rejected_count"] or 0
        fields.update(seq=r["seq"], topic=r["topic"])
        out.append(fields)
    return out
