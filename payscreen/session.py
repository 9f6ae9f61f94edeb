"""Session settings and shared storage locations.

All times in this library are UTC. Jobs that write state or outputs place them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor can reach; a machine-local temporary folder would be lost with
its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone of every timestamp here."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names.

    When ``spark.checkpoint.dir`` is unset, a folder beside the session's
    tables in the warehouse, which all executors reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a named job.

    The folder goes when the application ends; give a job its own ``work``
    folder to keep what it writes.
    """
    path = f"{shared_root(spark)}/payscreen/{name}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later reads neither repeat the upstream work nor depend on executors that
    may be lost, and Spark knows the size of what it reads.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once, reliably, for jobs that read it several times."""
    return stored(df, "reuse")
