"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size (an offset and a step, both hashed from its name). Shards take turns, each
claiming the first free slot of its order, until the table is full. A document
belongs to the shard of the slot that its key hashes to. Shards differ by at
most one slot, and adding or removing a shard moves few other documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, functions as F

#: Slots of the table: a prime well over a hundred times the usual shard count.
SLOTS = 65537


def _hash(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt}:{name}".encode()).digest()[:8], "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that owns it. ``slots`` is a prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    at = [_hash(s, "offset") % slots for s in shards]
    step = [_hash(s, "step") % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, the shard's name.

    The table of ``slots`` rows is broadcast, so nothing is shuffled, whatever
    the keys' frequencies. Rows with equal keys share a shard; rows without a
    key go by their text, and those without either to one fixed shard. Columns
    of ``docs`` named ``slot`` or ``shard`` are replaced.
    """
    spark = docs.sparkSession
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))]
    table = spark.createDataFrame(rows, "slot int, shard string")
    hashed = F.coalesce(F.xxhash64(F.col(key).cast("string")), F.lit(0))
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.col(text))).otherwise(hashed)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("slot", "shard")]
    return (
        docs.select(F.struct("*").alias("doc"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
        .join(F.broadcast(table), "slot")
        .select(*kept, "slot", "shard")
    )


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard; large shards are split over tasks and files."""
    writer = placed.hint("rebalance", "shard").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
