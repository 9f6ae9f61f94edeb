"""Benchmark items in training text, also in edited or paraphrased form.

Items and documents meet through seeds, the pairs of neighbouring words of an
item. Edits cut a copy into runs of intact words, one more than there are edits
at most, so a copy that scores high enough keeps a known number of seeds close
together. Wherever a document has that many, the words around them are aligned
with the item by Smith-Waterman, and the share of the item that the best
alignment recovers is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from payscreen.llm.tokens import ngram_hashes, text_blocks, word_hashes

#: Words in a seed.
SEED = 2
#: Share of an item's words (matches less edits) from which a document is contaminated.
THRESHOLD = 0.5
#: Characters of items that are sent out together.
BLOCK_CHARS = 16 << 20


@dataclass
class Items:
    """Benchmark items as word hashes, and their seeds in order.

    A copy that reaches the threshold has ``need`` of its item's seeds at least,
    and its edits shift words by ``shift`` places at most.
    """

    ids: list[int]
    words: list[np.ndarray]
    size: np.ndarray
    need: np.ndarray
    shift: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str], threshold: float = THRESHOLD) -> Items:
        words = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            found, at = word_hashes(data, offsets, marks=False)
            words += [found[a:b] for a, b in zip(at, at[1:])]
        size = np.array([len(w) for w in words], np.int64)
        # Matches less edits reach threshold * size, and each edit parts one pair of matches.
        need = np.maximum(1, np.ceil(threshold * size - 1e-9).astype(np.int64) - 1)
        shift = np.floor((1 - threshold) * size + 1e-9).astype(np.int64)
        grams = [ngram_hashes(w, min(SEED, max(1, len(w)))) for w in words]
        seeds = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        # Without its seeds that most items share, a copy needs as many fewer.
        _, same, count = np.unique(seeds, return_inverse=True, return_counts=True)
        order = np.lexsort((place, -count[same], item))
        rank = np.arange(len(seeds)) - np.searchsorted(item, item)
        common = order[(rank < (need[item] - 1) // 2) & (count[same[order]] > 1)]
        need -= np.bincount(item[common], minlength=len(size))
        keep = np.ones(len(seeds), bool)
        keep[common] = False
        seeds, item, place = seeds[keep], item[keep], place[keep]
        order = np.argsort(seeds, kind="stable")
        return cls(ids, words, size, need, shift, seeds[order], item[order], place[order])


def seed_hits(items: Items, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a block's words where a seed begins, and the seed's first index.

    A seed counts only if it lies in one document.
    """
    found: list[np.ndarray] = []
    sizes = {min(SEED, max(1, len(w))) for w in items.words}
    filled = np.zeros(1 << 20, bool)
    filled[items.seeds >> np.uint64(44)] = True
    index: list[np.ndarray] = []
    for n in sizes:
        grams = ngram_hashes(words, n)
        if not len(grams) or not len(items.seeds):
            continue
        places = np.flatnonzero(filled[grams >> np.uint64(44)])
        first = np.searchsorted(items.seeds, grams[places])
        same = items.seeds[np.minimum(first, len(items.seeds) - 1)] == grams[places]
        places, first = places[same], first[same]
        inside = np.searchsorted(at, places, "right") == np.searchsorted(at, places + n - 1, "right")
        found.append(places[inside])
        index.append(first[inside])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(index)


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its text, over the item's length.

    A word that matches counts 1, a replaced, missing or added one -1. All
    pairs advance together, one word of the items at a time.
    """
    length = np.array([len(i) for i in items])
    first = np.zeros((len(items), length.max()), np.uint64)
    second = np.zeros((len(items), max(len(t) for t in texts)), np.uint64)
    for row, (a, b) in enumerate(zip(items, texts)):
        first[row, : len(a)], second[row, : len(b)] = a, b
    slope = np.arange(second.shape[1] + 1, dtype=np.int32)
    score = np.zeros((len(items), second.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for k in range(first.shape[1]):
        same = (first[:, k : k + 1] == second) & (first[:, k : k + 1] != 0)
        new = np.maximum(score - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + np.where(same, 1, -1))
        # A gap along the text costs 1 a word: a running maximum of score plus position.
        score = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, score.max(1))
    return best / np.maximum(length, 1)


def _candidates(items: Items, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, first word, end) of each stretch that may hold a copy of an item."""
    places, first = seed_hits(items, words, at)
    last = np.searchsorted(items.seeds, items.seeds[first], "right") if len(first) else first
    count = last - first
    places = np.repeat(places, count)
    seed = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    item, begin = items.item[seed], places - items.place[seed]
    doc = np.searchsorted(at, places, "right") - 1
    order = np.lexsort((begin, item, doc))
    doc, item, begin = doc[order], item[order], begin[order]
    # The first seed of a copy has the others it needs within the copy's shift.
    other = np.arange(len(doc)) + items.need[item] - 1
    inside = np.flatnonzero(other < len(doc))
    other = other[inside]
    near = (doc[other] == doc[inside]) & (item[other] == item[inside]) & (begin[other] - begin[inside] <= items.shift[item[inside]])
    doc, item, begin = (x[inside[near]] for x in (doc, item, begin))
    start, end = begin - items.shift[item], begin + items.size[item] + items.shift[item]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(doc))[: len(heads)] - 1
    for a, b in zip(heads, tails):
        yield int(doc[a]), int(item[a]), max(int(start[a]), int(at[doc[a]])), min(int(end[b]), int(at[doc[a] + 1]))


def _scores(items: Items, words: np.ndarray, at: np.ndarray) -> dict[tuple[int, int], float]:
    """Best score of each (document, item) pair that shares enough seeds."""
    found = sorted(_candidates(items, words, at), key=lambda c: c[3] - c[2])
    out: dict[tuple[int, int], float] = {}
    while found:
        widest = found[-1][3] - found[-1][2] + 1
        group = found[-max(1, 400_000 // widest) :]
        del found[-len(group) :]
        for c, score in zip(group, align([items.words[c[1]] for c in group], [words[c[2] : c[3]] for c in group])):
            out[c[:2]] = max(out.get(c[:2], 0.0), float(score))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id and score of each document that holds a benchmark item.

    ``score`` is the share of the item's words that the best alignment recovers,
    less edits; all pairs that reach ``threshold`` are found, if two words in a
    row match (or the only word of an item). Words are compared without case and
    punctuation. Null and empty texts, and items without words, match nothing;
    rows without id are compared like others. Repeated rows give repeated
    results; other columns are ignored.

    The benchmark is broadcast ``block_chars`` characters at a time, and the
    documents are read once for each such block.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) + 1
    results = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        shared = spark.sparkContext.broadcast(Items.of([r["item_id"] for r in rows], [r["text"] for r in rows], threshold))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in text_blocks(batch.column(1)):
                    words, at = word_hashes(data, offsets, marks=False)
                    found = [(row + d, shared.value.ids[i], s) for (d, i), s in sorted(_scores(shared.value, words, at).items()) if s >= threshold]
                    doc, item, value = zip(*found) if found else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()), pa.array(value, pa.float64())],
                        ["doc_id", "item_id", "score"],
                    )

        results.append(texts.mapInArrow(score, texts.select("doc_id").schema.add("item_id", "long").add("score", "double")))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
