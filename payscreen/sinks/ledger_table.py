"""A ledger table on plain Parquet: hash buckets and a change log.

Layout under the table folder::

    data/<name>/bucket=K/   rows of bucket K as one merge wrote them
    commits/commit=N/       which folder holds each bucket after commit N
    changes/batch=B/        rows upserted by streaming batch B

Rows are dealt to buckets by id. A merge rewrites only the buckets that its
changes fall into; the new commit points to the old folders of all others.
Readers take the newest commit with the change batches it has not folded in,
and keep the latest row per id. Committed folders are never written again: a
retried batch finds its own and leaves it, and readers of an earlier commit
keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscreen.operators.ledger import latest_per_key
from payscreen.schemas import LEDGER
from payscreen.session import stored
from payscreen.sinks import fs

COMMIT = "commit="
BATCH = "batch="
BUCKET = "bucket"
#: Buckets of a new table; choose about one for every 200 MB that it will hold.
BUCKETS = 16

_COMMIT = "bucket int, folder string, buckets int, folded bigint"


def _bucket(buckets: int, order: str) -> Column:
    """Bucket of a row; rows without id are spread by their place in the order."""
    return F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col(order))), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, path: str) -> list[int]:
    return fs.numbered_dirs(spark, f"{path}/commits", COMMIT)


def _newest(spark: SparkSession, path: str) -> tuple[dict[int, str], int, int]:
    """Folder of each bucket with rows, number of buckets, and of batches folded in."""
    commits = _commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"no ledger table at {path}")
    rows = spark.read.schema(_COMMIT).parquet(f"{path}/commits/{COMMIT}{commits[-1]}").collect()
    return {r.bucket: r.folder for r in rows if r.folder}, rows[0].buckets, rows[0].folded


def _commit(spark: SparkSession, path: str, rows: DataFrame, held: dict[int, str], buckets: int, folded: int) -> None:
    """Write ``rows``, which have their bucket, and a commit that adds them to the folders ``held``."""
    folder = f"data/{uuid.uuid4().hex}"
    rows.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    found = [int(name.removeprefix(f"{BUCKET}=")) for name in fs.child_dirs(spark, f"{path}/{folder}") if name.startswith(f"{BUCKET}=")]
    held = held | {k: f"{folder}/{BUCKET}={k}" for k in found}
    listed = [(k, held.get(k), buckets, folded) for k in range(buckets)]
    number = max([-1, *_commits(spark, path)]) + 1
    spark.createDataFrame(listed, _COMMIT).coalesce(1).write.mode("overwrite").parquet(f"{path}/commits/{COMMIT}{number}")


def _rows(spark: SparkSession, path: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])


def _open_batches(spark: SparkSession, path: str, folded: int) -> list[int]:
    return [b for b in fs.numbered_dirs(spark, f"{path}/changes", BATCH) if b >= folded]


def create_if_absent(
    spark: SparkSession,
    path: str,
    initial: DataFrame | None = None,
    schema: StructType = LEDGER,
    order: str = "seq",
    buckets: int = BUCKETS,
) -> None:
    """Create the table with ``initial`` rows (or empty) unless it exists.

    ``order`` names the column whose highest value marks the latest row of an id.
    """
    if _commits(spark, path):
        return
    rows = initial.select(*schema.names) if initial is not None else spark.createDataFrame([], schema)
    dealt = rows.withColumn(BUCKET, _bucket(buckets, order)).repartition(BUCKET)
    _commit(spark, path, latest_per_key(dealt, order=order, within=[BUCKET]), {}, buckets, 0)


def read(spark: SparkSession, path: str, schema: StructType = LEDGER, order: str = "seq") -> DataFrame:
    """The current ledger: latest row per id over all buckets and the open change batches."""
    held, _, folded = _newest(spark, path)
    base = _rows(spark, path, list(held.values()), schema)
    batches = _open_batches(spark, path, folded)
    if not batches:
        return base
    changes = _rows(spark, path, [f"changes/{BATCH}{b}" for b in batches], schema)
    return latest_per_key(base.unionByName(changes), order=order)


def _fold(spark: SparkSession, path: str, changes: DataFrame | None, schema: StructType, order: str) -> DataFrame:
    """Fold the open batches and ``changes``, which are stored, into the buckets they fall into."""
    held, buckets, folded = _newest(spark, path)
    batches = _open_batches(spark, path, folded)
    rows = _rows(spark, path, [f"changes/{BATCH}{b}" for b in batches], schema)
    rows = (rows if changes is None else rows.unionByName(changes)).withColumn(BUCKET, _bucket(buckets, order))
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    if touched:
        base = _rows(spark, path, [held[k] for k in touched if k in held], schema)
        dealt = rows.unionByName(base.withColumn(BUCKET, _bucket(buckets, order))).repartition(BUCKET)
        _commit(spark, path, latest_per_key(dealt, order=order, within=[BUCKET]), held, buckets, max([folded - 1, *batches]) + 1)
    return read(spark, path, schema, order)


def merge(spark: SparkSession, path: str, changes: DataFrame, schema: StructType = LEDGER, order: str = "seq") -> DataFrame:
    """Upsert ``changes`` (ledger rows) into the table and return it as read back.

    Buckets without changes keep their files.
    """
    create_if_absent(spark, path, schema=schema, order=order)
    return _fold(spark, path, stored(latest_per_key(changes.select(*schema.names), order=order), "ledger-changes"), schema, order)


def append_batch(batch: DataFrame, path: str, batch_id: int, schema: StructType = LEDGER, order: str = "seq") -> None:
    """Write one streaming batch's ledger rows to the change log, unless it is empty.

    The folder is named by the batch id. A batch that is run again after its
    folder was committed changes nothing.
    """
    target = f"{path}/changes/{BATCH}{batch_id}"
    if not fs.committed(batch.sparkSession, target) and not batch.isEmpty():
        latest_per_key(batch.select(*schema.names), order=order).write.mode("overwrite").parquet(target)


def compact(spark: SparkSession, path: str, schema: StructType = LEDGER, order: str = "seq") -> DataFrame:
    """Fold the change log into the buckets it touches and return the ledger.

    Readers keep working throughout: folders of earlier commits and the change
    log stay in place. Later reads leave the folded batches alone.
    """
    return _fold(spark, path, None, schema, order)
