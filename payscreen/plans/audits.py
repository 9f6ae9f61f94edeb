"""Audit jobs over landed transactions, their published decisions and the ledger.

Each job takes a SparkSession and the folder holding the landed tables.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payscreen.functions import rules
from payscreen.operators import decode, ledger
from payscreen.operators.splitting import split_payments
from payscreen.plans.batch import records, transactions
from payscreen.schemas import ALERT_LIMIT, LEDGER_FIELDS
from payscreen.session import new_run_dir
from payscreen.sources.landed import read_ledger_table

BACKTEST_THRESHOLDS = (1000.0, 2000.0, 5000.0, 10000.0, 20000.0, 50000.0)


def _finite(amount):
    return ~F.isnan(amount) & (F.abs(amount) < float("inf"))


def threshold_backtest(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = BACKTEST_THRESHOLDS, limit: int = ALERT_LIMIT
) -> DataFrame:
    """What each amount threshold would have rejected, and the alerts it would have raised.

    An alert is a minute with more than ``limit`` rejections. All thresholds
    are counted in one pass, per minute first, and each gives one row.
    """
    amount = F.col("amount")
    # NaN ranks above every number, so it is rejected at any threshold.
    rows = transactions(spark, folder, where=amount > min(thresholds))
    minutes = rows.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        *[F.count_if(amount > t).alias(f"n{i}") for i, t in enumerate(thresholds)],
        *[F.sum(F.when((amount > t) & _finite(amount), amount)).alias(f"s{i}") for i, t in enumerate(thresholds)],
    )
    figures = []
    for i, t in enumerate(thresholds):
        n = F.col(f"n{i}")
        alerting = F.col("minute").isNotNull() & (n > limit)
        figures.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rejected_count"),
                F.coalesce(F.sum(f"s{i}"), F.lit(0.0)).alias("rejected_amount"),
                F.count_if(alerting).alias("alert_windows"),
                F.coalesce(F.sum(F.when(alerting, n)), F.lit(0)).cast("long").alias("alerted_count"),
            )
        )
    return minutes.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


@F.pandas_udf(StringType())
def _bank_name(names: pd.Series) -> pd.Series:
    """Composed accents, no spaces at the ends, lower case."""
    return names.map(lambda s: unicodedata.normalize("NFC", s).strip(" ").lower())


def bank_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and bank: accepted amounts sent and received, and their difference.

    Payments count once, in their last version. Amounts are added up per
    spelling of a name before the spellings are brought together, so Python
    sees one row per day and spelling, not every payment.
    """
    rows = transactions(spark, folder, copies=True)
    rows = rows.select("id", "seq", "amount", "status", "source_entity", "destination_entity", "event_time")
    paid = ledger.latest_per_key(rows.filter(F.col("id").isNotNull())).filter(
        ~rules.is_rejected(F.col("status"))
        & _finite(F.col("amount"))
        & F.col("event_time").isNotNull()
        & F.col("source_entity").isNotNull()
        & F.col("destination_entity").isNotNull()
    )
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("source_entity").alias("name"), F.col("amount").alias("sent"), none.alias("received")),
        F.struct(F.col("destination_entity").alias("name"), none.alias("sent"), F.col("amount").alias("received")),
    )
    moved = paid.select(F.to_date("event_time").alias("day"), F.inline(sides))
    spelled = moved.groupBy("day", "name").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    banks = spelled.groupBy("day", _bank_name("name").alias("bank")).agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    return banks.select(
        "day",
        "bank",
        F.round("sent", 2).alias("sent_amount"),
        F.round("received", 2).alias("received_amount"),
        F.round(F.col("received") - F.col("sent"), 2).alias("net_amount"),
    )


def decision_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids whose published decisions do not fit their records.

    Both sides are counted by id in one aggregation, without a join. The first
    problem that applies is reported: no transaction, no decision, fewer
    decisions than records, or a last decision against the amount rule.
    """
    sent = transactions(spark, folder, where=F.col("id").isNotNull()).select("id", "seq", "status", F.lit(True).alias("sent"))
    answers = decode.decode_decisions(records(spark, folder, "tx_decision_messages")).filter(F.col("id").isNotNull())
    answers = answers.select("id", "seq", "status", F.lit(False).alias("sent")).dropDuplicates(["seq"])
    is_sent = F.col("sent")
    per_id = sent.union(answers).groupBy("id").agg(
        F.count_if(is_sent).alias("records"),
        F.count_if(~is_sent).alias("decisions"),
        F.max_by("status", F.when(is_sent, F.col("seq"))).alias("expected_status"),
        F.max_by("status", F.when(~is_sent, F.col("seq"))).alias("last_status"),
    )
    problem = (
        F.when(F.col("records") == 0, "no_transaction")
        .when(F.col("decisions") == 0, "no_decision")
        .when(F.col("decisions") < F.col("records"), "too_few")
        .when(~F.col("last_status").eqNullSafe(F.col("expected_status")), "wrong_status")
    )
    return per_id.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def transaction_history(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every version of each transaction with the arrivals between which it was valid.

    The stored ledger comes first, then the messages in order of arrival. A
    record that repeats the version before it opens none; records without id
    are versions of their own. The table is written to ``history`` in ``work``.
    """
    rows = read_ledger_table(spark, folder).select(*ledger.LEDGER_COLUMNS)
    rows = rows.unionByName(ledger.ledger_rows(transactions(spark, folder, copies=True)))
    per_id = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("seq"))).orderBy("seq")
    fields = F.struct(*LEDGER_FIELDS)
    opened = rows.withColumn("opens", ~fields.eqNullSafe(F.lag(fields).over(per_id))).filter("opens")
    history = opened.select(
        *LEDGER_FIELDS,
        F.row_number().over(per_id).cast("long").alias("version"),
        F.col("seq").alias("valid_from"),
        F.lead("seq").over(per_id).alias("valid_to"),
    )
    path = f"{work or new_run_dir(spark, 'history')}/history"
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def split_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that reach more than 10,000 only together with others of the
    same customer to the same destination within a day."""
    return split_payments(ledger.ledger_latest(transactions(spark, folder, copies=True)))
