"""Intermediate tables of a job, removed as soon as nothing needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen.session import new_run_dir


class Scratch:
    """Tables that a job with many steps writes to the shared folder.

    A job that repeats steps until nothing changes would otherwise hold the
    tables of all its turns. Only folders made here are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._root = spark, new_run_dir(spark, job)
        self._made: list[tuple[DataFrame, str]] = []
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        self._count += 1
        path = f"{self._root}/{self._count:04d}-{name}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove ``tables``, which ``keep`` returned and no later step reads."""
        for path in [p for t, p in self._made if any(t is x for x in tables)]:
            target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
        self._made = [(t, p) for t, p in self._made if not any(t is x for x in tables)]
