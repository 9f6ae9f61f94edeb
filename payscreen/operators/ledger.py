"""The transaction ledger: the last arrived version of every transaction id.

Arrival order is ``seq``: a later arrival replaces the whole row, whatever its
event time, and its NULL fields stay NULL. Rows without an id cannot be
matched, so every one of them stays (once per ``seq``). Grouping NULL-id rows
by their own ``seq`` keeps them out of a single NULL group, which would
otherwise be one hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.schemas import LEDGER_FIELDS

LEDGER_COLUMNS = LEDGER_FIELDS + ["seq"]


def _row_key(key: str, order: str) -> list:
    return [F.col(key), F.when(F.col(key).isNull(), F.col(order))]


def latest_per_key(df: DataFrame, key: str = "id", order: str = "seq", within: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the one with the highest ``order``.

    Rows with a NULL key are kept, one per ``order`` value, which also drops
    repeated landings of one record. Spark limits each window group to its
    first row before the shuffle, so many versions of one id cost little.
    ``within`` names columns that follow from the key; rows already dealt out
    by them are not shuffled again.
    """
    w = Window.partitionBy(*within, *_row_key(key, order)).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_with_ties(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Like :func:`latest_per_key`, but every row sharing the highest order stays."""
    w = Window.partitionBy(*_row_key(key, order)).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter("_rank = 1").drop("_rank")


def ledger_rows(classified: DataFrame) -> DataFrame:
    """Project classified transactions to ledger rows: eight fields and ``seq``."""
    return classified.select(*LEDGER_COLUMNS)


def ledger_latest(classified: DataFrame) -> DataFrame:
    """The ledger built from classified transactions alone (starting empty)."""
    return latest_per_key(ledger_rows(classified))


def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert new ids and replace stored ones by later arrivals.

    ``stored`` and ``changes`` are ledger rows; the higher ``seq`` wins per id.
    """
    return latest_per_key(stored.select(*LEDGER_COLUMNS).unionByName(changes.select(*LEDGER_COLUMNS)))


def as_of(stored: DataFrame, changes: DataFrame, seq: int) -> DataFrame:
    """The ledger as it stood right after arrival ``seq``."""
    return upsert(stored, changes.filter(F.col("seq") <= F.lit(int(seq))))


def upsert_summary(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """What an upsert does: ids inserted, replaced and untouched, rows without
    id, and change records superseded by a later version of the same id.

    ``changes`` holds one row per record. One aggregation per id (NULL-id rows
    each form their own group), then one global sum; no row-level join.
    """
    keyed = stored.select("id", "seq", F.lit(True).alias("stored")).unionByName(
        changes.select("id", "seq", F.lit(False).alias("stored"))
    )
    per_id = keyed.groupBy(*_row_key("id", "seq")).agg(
        F.first(F.col("id").isNull()).alias("no_id"),
        F.max("stored").alias("in_store"),
        F.count_if(~F.col("stored")).alias("versions"),
    )
    has_id = ~F.col("no_id")
    return per_id.agg(
        F.count_if(has_id & ~F.col("in_store") & (F.col("versions") > 0)).alias("inserted"),
        F.count_if(has_id & F.col("in_store") & (F.col("versions") > 0)).alias("replaced"),
        F.count_if(has_id & F.col("in_store") & (F.col("versions") == 0)).alias("untouched"),
        F.count_if(F.col("no_id")).alias("null_id_rows"),
        F.coalesce(
            F.sum(F.when(has_id, F.greatest(F.col("versions") - 1, F.lit(0)))), F.lit(0)
        )
        .cast("bigint")
        .alias("versions_superseded"),
    )


def status_totals(ledger: DataFrame) -> DataFrame:
    """Rows, rows with id, amount total and NULL amounts per decision status."""
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("id").alias("with_id"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )
