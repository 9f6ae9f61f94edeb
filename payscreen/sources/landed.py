"""Batch reads of broker topics landed as Parquet, one row per broker record.

A landed table has the record envelope (``seq``, ``topic``, ``msg_partition``,
``msg_offset``, ``msg_time``, ``msg_key``, ``value``). The lander may write a
record twice; both copies carry the same ``seq`` and are identical, so a record
is identified by its ``seq``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.schemas import ENVELOPE, LEDGER
from payscreen.session import use_utc


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_topic_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Landed records of one topic table, read with the declared envelope schema."""
    use_utc(spark)
    return spark.read.schema(ENVELOPE).parquet(table_path(folder, table))


def read_ledger_table(spark: SparkSession, folder: str, table: str = "ledger_base") -> DataFrame:
    """A stored ledger: eight ledger fields and the ``seq`` of each stored version."""
    use_utc(spark)
    return spark.read.schema(LEDGER).parquet(table_path(folder, table))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop repeated landings: rows sharing a ``seq`` are copies of one record.

    Call this after projecting to the columns a query needs, so the shuffle on
    ``seq`` moves narrow rows instead of raw payloads.
    """
    return df.dropDuplicates(["seq"])


def replay_from_offsets(records: DataFrame, starts: Mapping[tuple[str, int], int]) -> DataFrame:
    """Records at or after a starting offset of their topic partition.

    ``starts`` maps ``(topic, msg_partition)`` to the first offset to replay.
    A partition missing from it starts after its latest offset, as a consumer
    that starts at the latest position does, and so yields nothing. The map has
    one entry per topic partition, so it travels inside the plan as a literal.
    """
    if not starts:
        return records.limit(0)
    pairs = []
    for (topic, partition), offset in sorted(starts.items()):
        pairs += [F.lit(f"{topic}\u0000{int(partition)}"), F.lit(int(offset))]
    start_of = F.create_map(*pairs)
    key = F.concat(F.col("topic"), F.lit("\u0000"), F.col("msg_partition").cast("string"))
    start = F.try_element_at(start_of, key)
    return records.filter(start.isNotNull() & (F.col("msg_offset") >= start))
