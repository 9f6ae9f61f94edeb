"""Which tokens of two tokenizers cover the same text.

Every text is tokenised as a whole by a byte-level BPE and by a sentencepiece
model. Wherever a token that starts with a space begins at the same byte in
both, all tokens before have ended there, so the texts fall into short windows.
A window's alignment depends on its token ids alone and is worked out once for
each pair of id tuples. Links between two ids are then counted over all texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from payscreen.llm.scratch import Scratch
from payscreen.llm.tokens import mix

#: How a byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id pairs whose counts are sent to all tasks at once, 17 bytes each; further ones follow in later passes.
PAIRS = 1 << 22
#: Window alignments that a task remembers before it starts anew, about 400 bytes each.
WINDOWS = 1 << 18
#: Texts are aligned in blocks of about this many characters.
_BLOCK = 1 << 20

_MADE = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>, n_best bigint, count_sum bigint"


def byte_tokens(path: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE; ids must follow the order of merges."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {t["id"] for t in found["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in found["model"]["vocab"].items() if i not in special}


class Aligner:
    """Aligns texts, and remembers the windows it has met."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.lengths = [[len(t) for t in side] for side in (self.bytes_a, self.bytes_b)]
        self.sizes = [np.array(side) for side in self.lengths]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.windows: dict[int, int] = {}
        self.groups: list[str] = []
        self.n_groups, self.at, self.links = array("q"), array("q", [0]), array("q")

    def _learn(self, mark: int, a: list[int], b: list[int]) -> int:
        """Number of a new window, given as its hash and its ids of both tokenizers."""
        sizes_a, sizes_b = self.lengths
        n, i, k, links = 1, 0, 0, []
        groups, others = str(a[0]), str(b[0])
        ahead = sizes_a[a[0]] - sizes_b[b[0]]
        while True:
            links.append(a[i] * len(sizes_b) + b[k])
            if ahead < 0:
                i += 1
                ahead += sizes_a[a[i]]
                groups += f",{a[i]}"
            elif ahead > 0:
                k += 1
                ahead -= sizes_b[b[k]]
                others += f",{b[k]}"
            else:
                i, k = i + 1, k + 1
                if i == len(a):
                    break
                n += 1
                ahead = sizes_a[a[i]] - sizes_b[b[k]]
                groups, others = f"{groups}|{others};{a[i]}", str(b[k])
        self.links.extend(links)
        self.groups.append(f"{groups}|{others}")
        self.n_groups.append(n)
        self.at.append(len(self.links))
        self.windows[mark] = len(self.groups) - 1
        return len(self.groups) - 1

    def _tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both kinds; none where they do not spell the text."""
        raw = f" {text}".encode() if text else b""
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text, num_threads=1)
        same = all(b"".join(map(side.__getitem__, ids)) == raw for side, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else ([], [])

    def _windows(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows of a block of texts, and the byte where each starts.

        Every text starts with a space in both kinds of tokens, so with a window.
        """
        starts = [np.cumsum(self.sizes[k][x]) - self.sizes[k][x] for k, x in enumerate(ids)]
        spaced = [np.flatnonzero(self.spaced[k][x]) for k, x in enumerate(ids)]
        cuts, *first = np.intersect1d(*[s[x] for s, x in zip(starts, spaced)], assume_unique=True, return_indices=True)
        if not len(cuts):
            return cuts, cuts
        # Windows are told apart by a hash of their ids, which takes far less room than the ids.
        marks, edges = np.zeros(len(cuts), np.uint64), []
        for k, x in enumerate(ids):
            edge = np.append(spaced[k][first[k]], len(x))
            place = np.arange(len(x)) - np.repeat(edge[:-1], np.diff(edge))
            marks = mix(marks) + np.add.reduceat(mix((x + (place << 32)).astype(np.uint64)), edge[:-1])
            edges.append(edge)
        marks, one, same = np.unique(marks, return_index=True, return_inverse=True)
        (a, b), numbers = ids, []
        bounds = [e[one + step].tolist() for e in edges for step in (0, 1)]
        for mark, p, q, r, s in zip(marks.tolist(), *bounds):
            number = self.windows.get(mark)
            numbers.append(self._learn(mark, a[p:q].tolist(), b[r:s].tolist()) if number is None else number)
        return np.array(numbers)[same], cuts

    def block(self, texts: list[str]) -> list[pa.Array]:
        """The made columns of some texts, without counts over all texts."""
        if len(self.groups) > WINDOWS:
            self.forget()
        tokens = [self._tokens(text) for text in texts]
        sides = [[np.array(t[k], np.int64) for t in tokens] for k in (0, 1)]
        n_a, n_b = (np.array([len(x) for x in side]) for side in sides)
        found, cuts = self._windows([np.concatenate(side) for side in sides])
        bytes_before = np.cumsum([0, *[self.sizes[0][x].sum() for x in sides[0]]])
        ends = np.searchsorted(cuts, bytes_before)
        names = list(map(self.groups.__getitem__, found.tolist()))
        joined = [";".join(names[p:q]) for p, q in zip(ends, ends[1:])]
        sha = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in joined]

        doc, at = np.repeat(np.arange(len(texts)), np.diff(ends)), np.array(self.at)
        size = np.diff(at)[found] if len(found) else found
        place = np.repeat(at[found] - np.cumsum(size) + size, size) + np.arange(size.sum()) if len(found) else found
        pairs, number = np.unique(np.array(self.links, np.int64)[place], return_inverse=True)
        both, times = np.unique(np.repeat(doc, size) * max(1, len(pairs)) + number, return_counts=True)
        of, pair = np.divmod(both, max(1, len(pairs)))
        offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (pairs[pair], times)]
        groups = np.array(self.n_groups)[found] if len(found) else found
        sums = [np.bincount(doc, w, len(texts)).astype(np.int64) for w in (groups, size)]
        none = np.zeros(len(texts), np.int64)
        return [*map(pa.array, (n_a, n_b, *sums, sha)), *lists, *map(pa.array, (none, none))]


def _aligned(ranks: dict[bytes, int], model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(batch.num_columns - 1)), 0).to_numpy())
            start = done = 0
            while start < len(batch):
                end = min(len(batch), int(np.searchsorted(ends, done + _BLOCK)) + 1)
                *kept, texts = batch.slice(start, end - start).columns
                names = [*batch.schema.names[:-1], *[c.split()[0] for c in _MADE.split(", ")]]
                yield pa.RecordBatch.from_arrays([*kept, *aligner.block([t or "" for t in texts.to_pylist()])], names)
                start, done = end, ends[end - 1]

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every id pair in each batch of texts."""
    for batch in batches:
        pairs, number = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
        links = np.bincount(number, batch.column(1).flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])


def _summed(table) -> Callable:
    """Add to every text what the id pairs of ``table`` (pairs, links, best) give it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = table.value
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            lists = columns["pairs"]
            pairs, times = lists.flatten().to_numpy(), columns["times"].flatten().to_numpy()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[place] == pairs, times, 0)
            ends = np.searchsorted(text, np.arange(len(lists) + 1))
            for name, value in (("n_best", best), ("count_sum", links)):
                total = np.concatenate([[0], np.cumsum(times * value[place])])
                columns[name] = pa.array(columns[name].to_numpy() + np.diff(total[ends]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def link_tokens(
    docs: DataFrame, keep: list[str] | None = None, text: str = "text", byte_bpe: str | None = None, pieces: str | None = None
) -> DataFrame:
    """``keep`` (default: all columns) of ``docs`` and how the tokens of each text align.

    ``byte_bpe`` and ``pieces`` are files of a byte-level BPE and a
    sentencepiece model, by default those in the folder TOKENIZER_DIR. Both
    read a text with a space before it.

    Made columns: n_a and n_b, tokens of either kind; n_groups, parts between
    places where tokens of both kinds end; n_links, pairs of tokens that
    overlap; groups_sha256, hash of the ids of all groups; count_sum, over all
    links, how often their two ids are linked in ``docs``; n_best, links whose
    ids are linked as often as that of the second kind is with any. A null or
    empty text, and one that the tokens do not spell exactly, has no tokens:
    zeros and an empty hash. Columns of ``docs`` with the names of made ones
    are replaced.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = byte_tokens(byte_bpe or os.path.join(folder, "byte_bpe_50k.json"))
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    made = {c.split()[0] for c in _MADE.split(", ")}
    kept = [c for c in (keep or docs.columns) if c.lower() not in made]
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept], _MADE])
    scratch = Scratch(spark, "token-links")
    source = docs.select(*[docs[c] for c in kept], docs[text].alias("\0text"))
    linked = scratch.keep(source.mapInArrow(_aligned(ranks, model), schema), "texts")

    counts = linked.select("pairs", "times").mapInArrow(_counted, "pair bigint, links bigint")
    counts = counts.groupBy("pair").agg(F.sum("links").alias("links"))
    second = Window.partitionBy(F.col("pair") % _piece_count(model))
    counts = scratch.keep(counts.withColumn("best", F.col("links") == F.max("links").over(second)), "counts")
    passes = -(-counts.count() // PAIRS)
    for k in range(passes):
        part = counts.filter(F.col("pair") % passes == k).orderBy("pair").toArrow()
        table = spark.sparkContext.broadcast(tuple(part[c].to_numpy() for c in ("pair", "links", "best")))
        linked = linked.mapInArrow(_summed(table), schema)
        linked = linked if k == passes - 1 else scratch.keep(linked, "sums")
    return linked.drop("pairs", "times")


def _piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
