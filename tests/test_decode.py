"""Decoding, event time and classification on hand-built messages."""

import math

import pytest
from pyspark.sql import functions as F

from payscreen.operators.classify import classify
from payscreen.operators.decode import decode_decisions, decode_transactions, decode_window_stats
from tests.conftest import envelope

# All payloads in this file are made up for the test, some deliberately broken.
BASE = (
    '{"id":"t1","timestamp":"2024-01-01T00:00:05","customer":"c1","source_entity":"b1",'
    '"destination_entity":"b2","transaction_type":"dep\\u00f3sito","amount":25.5}'
)


def _one(spark, payload, topic="transactions"):
    df = classify(decode_transactions(envelope(spark, [(1, topic, payload)])))
    return df.collect()[0]


def test_plain_message(spark):
    r = _one(spark, BASE)
    assert (r.id, r.customer, r.source_entity, r.destination_entity) == ("t1", "c1", "b1", "b2")
    assert r.transaction_type == "depósito"
    assert r.amount == 25.5
    assert r.event_time.isoformat().startswith("2024-01-01T00:00:05")
    assert r.status == "Aceptada" and r.is_corrupt is False


@pytest.mark.parametrize(
    "amount, expected, status",
    [
        ("10000.0", 10000.0, "Aceptada"),
        ("10000.01", 10000.01, "Rechazada"),
        ("-5", -5.0, "Aceptada"),
        ("null", None, "Aceptada"),
        ("NaN", "nan", "Rechazada"),
        ("Infinity", float("inf"), "Rechazada"),
        ("12", 12.0, "Aceptada"),
    ],
)
def test_amounts(spark, amount, expected, status):
    r = _one(spark, BASE.replace('"amount":25.5', f'"amount":{amount}'))
    if expected == "nan":
        assert math.isnan(r.amount)
    else:
        assert r.amount == expected
    assert r.status == status
    assert r.is_corrupt is False


@pytest.mark.parametrize("bad", ['"12.5"', '" 7.5"', '"NaN"', "true", '{"x":1}', "[1]"])
def test_amount_of_wrong_type_is_null_and_corrupt(spark, bad):
    r = _one(spark, BASE.replace('"amount":25.5', f'"amount":{bad}'))
    assert r.amount is None and r.is_corrupt is True and r.status == "Aceptada"
    assert r.id == "t1" and r.customer == "c1"


def test_text_of_wrong_type_is_null_and_corrupt(spark):
    r = _one(spark, BASE.replace('"customer":"c1"', '"customer":17'))
    assert r.customer is None and r.is_corrupt is True and r.amount == 25.5


def test_capitalised_entity_keys(spark):
    msg = BASE.replace('"source_entity"', '"Source_entity"').replace(
        '"destination_entity"', '"Destination_entity"'
    )
    r = _one(spark, msg)
    assert (r.source_entity, r.destination_entity) == ("b1", "b2")


def test_spanish_dialect(spark):
    msg = (
        '{"id":"t1","timestamp":"2024-01-01T00:00:05","cliente":"c1","entidad_origen":"b1",'
        '"entidad_destino":"b2","tipo":"dep\\u00f3sito","monto":25.5}'
    )
    r = _one(spark, msg, "transacciones")
    assert (r.customer, r.source_entity, r.transaction_type, r.amount) == ("c1", "b1", "depósito", 25.5)
    # English keys on the Spanish topic are not its keys.
    assert _one(spark, BASE, "transacciones").customer is None


def test_extra_keys_ignored_and_bare_nan_with_text(spark):
    r = _one(spark, BASE.replace('"amount":25.5', '"amount":NaN,"extra":1,"note":"x y"'))
    assert math.isnan(r.amount) and r.customer == "c1" and r.is_corrupt is False


@pytest.mark.parametrize(
    "payload",
    ["junk", "", "   ", "null", "[1,2,3]", '"text"', '{"id": ', '{"id":"x"} trailing', None, b"\xff\xfe{}"],
)
def test_unreadable_payloads(spark, payload):
    r = _one(spark, payload)
    assert r.id is None and r.amount is None and r.customer is None
    assert r.is_corrupt is True and r.is_object is False and r.status == "Aceptada"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T00:00:05.123456", "2024-01-01T00:00:05.123456"),
        ("2024-01-01T00:00:05.5", "2024-01-01T00:00:05.500000"),
        ("2024-01-01 00:00:05", None),
        ("2024-01-01T00:00:05Z", None),
        ("2024-01-01T00:00:05+00:00", None),
        ("2024-02-30T00:00:00", None),
        ("2024-03-01T24:00:00", None),
        (" 2024-03-01T00:00:00", None),
        ("2024-03-01T00:00:00.1234567", None),
    ],
)
def test_event_time_forms(spark, text, expected):
    r = _one(spark, BASE.replace("2024-01-01T00:00:05", text))
    assert r.timestamp == text
    got = r.event_time.replace(tzinfo=None).isoformat(timespec="microseconds") if r.event_time else None
    assert got == expected


def test_chosen_columns_equal_those_of_a_full_decode(spark):
    # Payloads made up for this test, some of them damaged.
    payloads = [
        '{"id": "a", "timestamp": "2024-03-01T10:00:00", "amount": 12.5}',
        '{"id": "a", "timestamp": "2024-03-01T10:00:00", "amount": NaN} \n\t',
        '{"id": "{}", "timestamp": 5, "amount": "12.5"}',
        '{"id": {"é": {}}, "timestamp": "t", "amount": 1}',
        '{"id": "a", "amount": 1}}',
        '{"id": "a", "amount": 1} x',
        "[]",
        None,
    ]
    rows = envelope(spark, [(i, "transactions", p) for i, p in enumerate(payloads)])
    chosen = decode_transactions(rows, ["timestamp", "amount"])
    assert chosen.columns == [*rows.columns, "timestamp", "amount"]
    got = chosen.select("seq", "timestamp", "amount").orderBy("seq").collect()
    want = decode_transactions(rows).select("seq", "timestamp", "amount").orderBy("seq").collect()
    assert repr(got) == repr(want)
    assert [r.amount is not None for r in got] == [True, True, False, True, False, False, False, False]


def test_decisions_keep_status_text(spark):
    rows = [
        (1, "decisiones", '{"id":"a","timestamp":"2024-03-01T00:00:00","tipo":"x","monto":5,"entidad_origen":"b","estado":"Aceptada "}'),
        (2, "decisions", '{"id":"b","timestamp":"2024-03-01T00:00:00","transaction_type":"x","amount":5.5,"source_entity":"b","status":"RECHAZADA"}'),
        (3, "decisions", '{"message":"connecting"}'),
    ]
    got = {r.seq: r for r in decode_decisions(envelope(spark, rows)).collect()}
    assert got[1].status == "Aceptada " and got[1].amount == 5.0
    assert got[2].status == "RECHAZADA" and got[2].transaction_type == "x"
    assert got[3].id is None and got[3].is_object is True


def test_window_stats_messages(spark):
    rows = [
        (1, "estadisticas_ventana", '{"ventana_inicio":"2024-03-01T00:01:00.000Z","ventana_fin":"2024-03-01T00:02:00.000+00:00","total_transacciones":30,"rechazados_ventana":6}'),
        (2, "estadisticas_ventana", '{"ventana_inicio":"2024-03-01 00:01:00","ventana_fin":"2024-03-01T01:02:00+01:00","rechazados_ventana":"7"}'),
        (3, "window_stats", '{"window_start":"2024-03-01T00:01:00.000Z","rejected_count":7.0,"total_transactions":30.0}'),
        (4, "window_stats", '{"window_start":"2024-03-01T00:01:00.000Z","rejected_count":null}'),
        (5, "window_stats", "junk"),
    ]
    got = {r.seq: r for r in decode_window_stats(envelope(spark, rows)).collect()}
    assert got[1].rejected_count == 6 and got[1].total_transactions == 30
    assert got[1].window_start.replace(tzinfo=None).isoformat() == "2024-03-01T00:01:00"
    assert got[2].window_end.replace(tzinfo=None).isoformat() == "2024-03-01T00:02:00"
    assert got[2].rejected_count == 0
    assert got[3].rejected_count == 7 and got[3].total_transactions is None
    assert got[4].rejected_count == 0
    assert got[5].window_start is None and got[5].rejected_count == 0


def test_copies_share_a_seq(spark):
    from payscreen.sources.landed import one_per_seq

    df = envelope(spark, [(1, "transactions", BASE), (1, "transactions", BASE), (2, "transactions", BASE)])
    assert one_per_seq(decode_transactions(df).drop("value")).count() == 2
    assert decode_transactions(df).filter(F.col("seq") == 1).count() == 2
