"""The tree of beginnings that conversations share.

Conversations that start with the same turns can share their cached model
state up to there. Every distinct beginning is a node, from the one without
turns down to whole conversations.

Conversations are cut into blocks of a few turns, and each block is named by a
digest chained from the blocks before it, so equal names mean equal beginnings.
Conversations are grouped by whole blocks first. Turns are looked at one by one
only in blocks that differ from another block after the same beginning; in all
others, every turn has the members of its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from payscreen.llm.scratch import Scratch

#: Turns in a block. The first block also holds the beginning without turns.
BLOCK = 4

_DIGEST = 16
_START = bytes(_DIGEST)
_PATHS = "conv_id bigint, above binary, path binary, sizes array<bigint>, depth bigint, before bigint, ends boolean"
_BLOCK = ["above", "path", "sizes", "depth", "before"]
#: Conversation ids are joined to texts of about this many bytes, of which each is hashed in turn.
_RUN_BYTES = 1 << 16


def _arrow(names: str, rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names.split())


def _cut(block: int):
    """A function that turns sorted (conv_id, digest, size) rows into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.bool_()]
        names = "conv_id above path sizes depth before ends"
        conv, above, path, sizes, depth, before = None, b"", b"", [], 0, 0
        for batch in batches:
            rows = []
            for c, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
                if c != conv:
                    if conv is not None:
                        rows.append((conv, above, path, sizes, depth, before, True))
                    conv, above, path, sizes, depth, before = c, b"", _START, [0], 0, 0
                if digest is None:
                    continue
                if len(sizes) == block:
                    rows.append((conv, above, path, sizes, depth, before, False))
                    above, depth, before = hashlib.md5(above + path).digest(), depth + block, before + sum(sizes)
                    path, sizes = b"", []
                path, sizes = path + digest, [*sizes, size]
            yield _arrow(names, rows, types)
        if conv is not None:
            yield _arrow(names, [(conv, above, path, sizes, depth, before, True)], types)

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as comma-joined runs (node, first id, text)."""
    types, names = [pa.binary(), pa.int64(), pa.string()], "node first text"
    node, ids, size = None, [], 0
    for batch in batches:
        rows = []
        for n, c in zip(*(column.to_pylist() for column in batch.columns)):
            if n != node or size > _RUN_BYTES:
                if ids:
                    rows.append((node, ids[0], ",".join(map(str, ids))))
                node, ids, size = n, [], 0
            ids.append(c)
            size += len(str(c)) + 1
        yield _arrow(names, rows, types)
    if ids:
        yield _arrow(names, [(node, ids[0], ",".join(map(str, ids)))], types)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs as one SHA-256 per node, without holding a node's whole text."""
    types, names = [pa.binary(), pa.string()], "node ends_sha256"
    node, sha = None, None
    for batch in batches:
        rows = []
        for n, text in zip(*(batch.column(k).to_pylist() for k in (0, 2))):
            if n != node:
                if sha:
                    rows.append((node, sha.hexdigest()))
                node, sha = n, hashlib.sha256(text.encode())
            else:
                sha.update(f",{text}".encode())
        yield _arrow(names, rows, types)
    if sha:
        yield _arrow(names, [(node, sha.hexdigest())], types)


def _name(turns: Column | int | None = None) -> Column:
    """Name of the beginning that ends after some (default: all) turns of a block."""
    path = F.col("path") if turns is None else F.expr(f"substring(path, 1, {_DIGEST} * ({turns}))")
    return F.unhex(F.md5(F.concat("above", path)))


def _sum(sizes: str) -> Column:
    return F.expr(f"aggregate({sizes}, 0L, (a, b) -> a + b)")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns count in the order of
    ``turn``, nulls first; equal ones in any order that is the same for equal
    turns. A null role or text counts as empty, and turns without a
    conversation do not count. ``conversations`` names (conv_id) conversations
    that may have no turns. Without any conversation there are no rows. Other
    columns are ignored.

    Columns: conv_id, the smallest conversation that starts so; depth, its
    turns; parent_conv_id, that of the beginning one turn shorter (null at the
    top); n_convs; n_children and n_leaves, the next longer beginnings and the
    longest ones under it; saved_tokens, characters that need not be computed
    again when conversations share all turns under and at this one; ends_sha256,
    the hash of the ids, in order and comma-joined, of conversations that end here.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("bigint").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.filter("conv_id IS NOT NULL").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    paths = ordered.select("conv_id", "digest", "size").mapInArrow(_cut(block), _PATHS)
    paths = scratch.keep(paths, "paths")

    blocks = paths.groupBy(*_BLOCK).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    blocks = scratch.keep(blocks.withColumn("here", _name()), "blocks")
    # First blocks all follow the same beginning; the others differ where that has several.
    forks = blocks.filter("depth > 0").groupBy("above").agg((F.count("*") > 1).alias("fork"))
    later = blocks.filter("depth > 0").join(forks, "above")
    blocks = scratch.keep(blocks.filter("depth = 0").withColumn("fork", F.lit(True)).unionByName(later), "forks")

    each = F.explode(F.sequence(F.lit(1), F.size("sizes"))).alias("j")
    start = (F.col("before") + _sum("slice(sizes, 1, j - 1)")).alias("start")
    node = [_name("j").alias("node"), F.when(F.col("j") == 1, F.col("above")).otherwise(_name("j - 1")).alias("up")]
    steps = blocks.select("*", each).select(*node, (F.col("depth") + F.col("j") - 1).alias("depth"), start, "conv_id", "n", "fork")
    same = ["node", "up", "depth", "start"]
    shared = steps.filter("fork").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"))
    alone = steps.filter("NOT fork").select(*same, "conv_id", F.col("n").alias("n_convs"))
    nodes = scratch.keep(shared.unionByName(alone), "nodes")
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = scratch.keep(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "children")

    # A conversation is the smallest of its beginnings from some turn on. The texts
    # before that turn are borrowed: under a node, what members borrow is what they save.
    owned = nodes.select("conv_id", "start", (F.col("n_children") == 0).cast("bigint").alias("leaf"))
    whole = paths.filter("ends").select("conv_id", (F.col("before") + _sum("sizes")).alias("start"), F.lit(0).cast("bigint").alias("leaf"))
    facts = owned.unionByName(whole).groupBy("conv_id").agg(F.min("start").alias("borrowed"), F.max("leaf").alias("leaf"))
    end = F.col("before") + _sum("sizes")
    below = paths.select("conv_id", _name().alias("here"), end.alias("end")).join(facts, "conv_id").groupBy("here").agg(
        F.sum(F.greatest(F.col("borrowed") - F.col("end"), F.lit(0))).alias("below"),
        F.min("borrowed").alias("borrowed"),
        F.sum("leaf").alias("leaves"),
    )
    ends = F.col("end") - F.col("start")
    own = F.greatest(F.least("borrowed", "end") - F.col("start"), F.lit(0))
    saved = (F.col("below") + (F.col("n") - 1) * ends + own).alias("saved")
    parts = blocks.join(below, "here").select("*", end.alias("end"), each).select("*", start, _name("j").alias("node"))
    parts = parts.select("node", "fork", saved, "leaves")
    added = parts.filter("fork").groupBy("node").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    sums = added.unionByName(parts.filter("NOT fork").drop("fork"))

    last = paths.filter("ends").select(_name().alias("node"), "conv_id")
    runs = last.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = runs.mapInArrow(_joined, "node binary, first bigint, text string").repartition("node")
    hashes = runs.sortWithinPartitions("node", "first").mapInArrow(_hashed, "node binary, ends_sha256 string")

    above = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(sums, "node").join(hashes, "node", "left").join(above, "up", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
