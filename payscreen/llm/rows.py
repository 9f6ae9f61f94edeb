"""Adding columns that Python computes from a text column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def add_columns(
    df: DataFrame, text: str, made: str, function: Callable[[list[str]], list[tuple]], keep: list[str] | None = None
) -> DataFrame:
    """``keep`` (default: all columns) of ``df``, and the columns ``made``.

    ``function`` takes the texts of a batch, nulls as empty ones, and returns a
    tuple for each. Existing columns with the names of made ones are replaced.
    """
    new = _parse_datatype_string(made)
    names = {f.name.lower() for f in new}
    kept = [c for c in (keep or df.columns) if c.lower() not in names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    source = df.select(*[df[c] for c in kept], df[text].alias("\0text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new]
        for batch in batches:
            out = function([t or "" for t in batch.column(len(kept)).to_pylist()])
            columns = list(zip(*out)) or [[] for _ in types]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *arrays], schema.names)

    return source.mapInArrow(run, schema)
