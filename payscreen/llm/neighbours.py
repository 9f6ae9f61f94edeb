"""Nearest neighbours through collision counting on single projections.

Vectors are projected on random directions, and each projection's values are
sorted. For a query, a window centred on its own value opens in every sorted
array and grows in steps (a larger bucket width over the same array, so nothing
is hashed again). A vector that falls in enough windows is verified by its true
distance. Windows grow until the k-th best distance lies within their width:
a vector that near falls in each window with known probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Random directions.
PROJECTIONS = 40
#: A window's growth per step.
GROWTH = 1.25
#: Standard deviations below the expected number of collisions that still count.
SLACK = 1.5
#: Vectors that share sorted arrays, and queries that are sent out together.
BLOCK_VECTORS = 25_000
BLOCK_QUERIES = 20_000


class Index:
    """Sorted projections of a block of vectors (float64 rows of one length)."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        rng = np.random.default_rng(vectors.shape[1])
        self.vectors, self.ids = vectors, ids
        self.short, self.norms = vectors.astype(np.float32), (vectors**2).sum(1)
        self.directions = rng.standard_normal((vectors.shape[1], PROJECTIONS))
        values = (vectors @ self.directions).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, 1)
        self.distinct = len(np.unique(ids)) == len(ids)
        self.scale = float(values.std()) or 1.0
        # At a distance equal to the half width, a window holds a vector with this probability.
        inside = math.erf(math.sqrt(0.5))
        self.least = math.ceil(PROJECTIONS * inside - SLACK * math.sqrt(PROJECTIONS * inside * (1 - inside)))

    def closest(self, rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Those of ``rows`` that may be among their k nearest, by a first look in single precision."""
        if len(rows) <= 4 * k or not self.distinct:
            return rows
        with np.errstate(over="ignore", invalid="ignore"):
            rough = self.norms[rows] - 2.0 * (self.short[rows] @ query.astype(np.float32))
            error = 1e-5 * (self.norms[rows].max() + query @ query)
        if not np.isfinite(rough).all():
            return rows
        return rows[rough <= np.partition(rough, 2 * k)[2 * k] + error]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found, without rows of id ``own``.

        Ties go to the smaller id, and an id that repeats counts once.
        """
        centre = query @ self.directions
        hits = np.zeros(len(self.ids), np.int16)
        waiting = self.ids != own
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        width = self.scale / 4
        while True:
            wide = np.array([np.searchsorted(v, (c - width, c + width)) for v, c in zip(self.values, centre)])
            below, above = np.minimum(wide[:, 0], low), np.maximum(wide[:, 1], high)
            for order, a, b, c, d in zip(self.order, below, low, high, above):
                hits[order[a:b]] += 1
                hits[order[c:d]] += 1
            low, high = below, above
            found = np.flatnonzero((hits >= self.least) & waiting)
            waiting[found] = False
            found = self.closest(found, query, k)
            ids = np.concatenate([ids, self.ids[found]])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[found] - query) ** 2).sum(1))])
            best = np.lexsort((ids, distances))
            best = best[np.sort(np.unique(ids[best], return_index=True)[1])[:k]]
            if len(best) == k and distances[best[-1]] <= width or not waiting.any():
                return ids[best], distances[best]
            ids, distances = ids[best], distances[best]
            width *= GROWTH


def usable(vector: str) -> Column:
    """Whether a vector is there, has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat, ids = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), ids.to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(length)]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors of each query.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Rows with a query's own id are no candidates of it. Vectors that
    are null, zero or not finite, rows without id, and vectors of another length
    than the query's take no part. A repeated id counts once, with its nearest
    vector; a repeated query id asks with the smallest. Other columns are
    ignored.

    The vectors are dealt evenly over blocks and the queries are broadcast
    ``block_queries`` at a time, so no task or broadcast grows with the data.
    """
    spark = vectors.sparkSession
    take = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).filter(F.col("id").isNotNull() & usable("v"))
    asked = take(queries).groupBy("id").agg(F.min("v").alias("v"))
    rows = take(vectors)
    blocks = math.ceil(rows.count() / block_vectors) or 1
    turns = math.ceil(asked.count() / block_queries) or 1
    dealt = rows.repartition(blocks)
    schema = "query_id long, vec_id long, score double"

    def searched(turn: int) -> DataFrame:
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).toArrow().combine_chunks()
        columns = [part[c].combine_chunks() if part.num_rows else part.schema.field(c).type for c in ("id", "v")]
        shared = spark.sparkContext.broadcast(list(_matrices(*columns)) if part.num_rows else [])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches) or [pa.record_batch({"id": pa.array([], pa.int64()), "v": pa.array([], pa.list_(pa.float32()))})])
            for ids, matrix in _matrices(table["id"].combine_chunks(), table["v"].combine_chunks()):
                index = Index(matrix, ids)
                for query_ids, wanted in shared.value:
                    if wanted.shape[1] != matrix.shape[1]:
                        continue
                    found = [index.search(q, i, k) for i, q in zip(query_ids, wanted)]
                    repeat = np.repeat(query_ids, [len(f[0]) for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(repeat), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                        ["query_id", "vec_id", "score"],
                    )

        return dealt.mapInArrow(run, schema)

    found = searched(0)
    for turn in range(1, turns):
        found = found.union(searched(turn))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
