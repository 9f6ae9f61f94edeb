"""Text quality classifier with supervised subword embeddings.

A document is the average of learned vectors of its features: its words and the
character n-grams inside them, hashed into a fixed number of rows. A softmax
layer turns the average into class probabilities. Vectors and layer are trained
together by stochastic gradient descent in numpy, on a sample of labelled
documents of bounded size.

With two classes the layer's difference can be applied to each row beforehand,
so scoring reads one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from payscreen.llm.rows import add_columns
from payscreen.llm.tokens import mix

#: Rows of the embedding table, a power of two.
BITS = 18
#: Lengths in characters of the n-grams; a word's n-grams see the white space at its edges.
NGRAMS = (3,)
#: Characters hashed together.
BLOCK = 1 << 20

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, max(NGRAMS) + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (embedding row, document) of all features of ``texts``.

    Two rows stand for what no n-gram can say: one that every document has once,
    so that an empty text has an average too, and one for each word that repeats
    the word before it.
    """
    lengths = np.array([len(t) for t in texts])
    yield np.zeros(len(texts), np.int32), np.arange(len(texts))
    # A line break on either side of each text keeps n-grams and words inside it.
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    doc = np.repeat(np.arange(len(texts)), lengths + 1)
    doc = np.concatenate([[0], doc])
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP)
    mixed ^= mixed >> np.uint64(29)
    gaps = np.concatenate([[0], np.cumsum(space)])
    for n in NGRAMS:
        size = len(codes) - n + 1
        if size <= 0:
            continue
        hashed = mixed[:size] * _FACTORS[0]
        for k in range(1, n):
            hashed += mixed[k : k + size] * _FACTORS[k]
        # White space may stand at the n-gram's ends, not inside it.
        inside = gaps[n - 1 : n - 1 + size] == gaps[1 : 1 + size]
        inside &= ~(space[:size] & space[n - 1 : n - 1 + size])
        yield _rows(hashed[inside] * np.uint64(_STEP)), doc[1 : 1 + size][inside]
    edges = np.flatnonzero(space)
    long = np.flatnonzero(np.diff(edges) > 1)
    up = np.multiply.accumulate(np.full(len(codes), _FACTORS[-1]))
    total = np.cumsum(mixed * up)
    starts, ends = edges[long], edges[long + 1] - 1
    down = np.multiply.accumulate(np.full(len(codes), pow(int(_FACTORS[-1]), -1, 1 << 64), np.uint64))
    words = mix((total[ends] - total[starts]) * down[starts])
    yield _rows(words), doc[ends]
    again = np.flatnonzero((words[1:] == words[:-1]) & (doc[ends[1:]] == doc[ends[:-1]])) + 1
    yield np.ones(len(again), np.int32), doc[ends[again]]


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


@dataclass
class Model:
    """Per embedding row, how much it speaks for label 1; and the constant."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 of each text."""
        out = np.zeros(len(texts))
        for start, block in _blocks(texts):
            total, count = np.zeros(len(block)), np.zeros(len(block))
            for rows, doc in features(block):
                total += np.bincount(doc, self.weight[rows], len(block))
                count += np.bincount(doc, minlength=len(block))
            out[start : start + len(block)] = total / count
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -500, 500)))


def train(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 0) -> Model:
    """Learn vectors and softmax layer from labelled texts (labels 0 and 1)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        rows = np.concatenate([rows for rows, _ in features([text])])
        rows, count = np.unique(rows, return_counts=True)
        docs.append((rows, (count / count.sum()).astype(np.float32)))
    steps = epochs * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        i = order[step % len(docs)]
        rows, share = docs[i]
        speed = rate * (1 - step / steps)
        hidden = share @ vectors[rows]
        odds = layer @ hidden + bias
        off = np.exp(odds - odds.max())
        off /= off.sum()
        off[labels[i]] -= 1
        back = off @ layer
        layer -= speed * np.outer(off, hidden)
        bias -= speed * 0.1 * off
        vectors[rows] -= speed * np.outer(share, back)
    towards = layer[1] - layer[0]
    return Model(vectors @ towards, float(bias[1] - bias[0]))


def held_out(key: str = "doc_id"):
    """Whether a row's label is kept from training: crc32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, target: str = "quality", sample: int = 4000, **training) -> Model:
    """Train on at most ``sample`` labelled documents that are not held out.

    The sample holds the ids with the smallest hashes, so it is the same in
    every run. Labels of a repeated id are averaged, unlabelled rows and ids
    without a document are passed over; without any labelled document every
    score is one half.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.round(F.avg(target)).cast("int").alias("label"))
    )
    present = chosen.join(docs.select("doc_id").filter("doc_id IS NOT NULL"), "doc_id", "left_semi")
    present = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(present), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))
    found = sorted(rows.collect(), key=lambda r: r["doc_id"])
    if not found:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    return train([r["text"] or "" for r in found], [r["label"] for r in found], **training)


def score(docs: DataFrame, model: Model, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of ``docs`` with the probability of label 1 of the whole ``text``.

    Null texts score as empty ones. An input column named ``column`` is
    replaced; the score reads no column but the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, "text", f"`{column}` double", lambda texts: [(float(x),) for x in shared.value.score(texts)], keep)
