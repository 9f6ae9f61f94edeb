"""Scores texts with a bigram model that backs off to single words.

Katz's model: a word pair seen in training keeps its share of what follows the
first word, less a Good-Turing discount; what the discounts free goes to unseen
followers in proportion to their own probability, and the weight that does so
is exact, as all followers of a word are summed.

Words never travel one by one. Texts are kept in blocks, and every block asks
once for the count of each of its different words. Its word pairs then go to
the part of the model that holds their first word, where they are counted and
scored, and one sum per text comes back. A first word with very many followers
is spread over several parts. Before they score, the parts therefore exchange
what they know of such words, and how many pairs have each count, so a score
does not depend on the number of parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from payscreen.llm.scratch import Scratch
from payscreen.llm.tokens import mix, text_blocks, word_hashes

#: Tokens in a block of texts.
BLOCK = 1 << 21
#: Tokens whose pairs meet in one part of the model, about.
PART = 1 << 21
#: Words of blocks whose counts are found by one task, about.
ASKED = 1 << 20
#: Counts above this one are not discounted.
TRUSTED = 5
#: Sections of the vocabulary, over which the followers of a frequent word can be spread.
SECTIONS = 1024

#: Sums of scores travel as multiples of this.
UNIT = 1e-9
#: Sums of probabilities travel as multiples of this.
SHARE = 2.0**-52

#: Stands for the end of a text, and for the start of the next one.
_END = np.uint64(0x5A17)
_BLOCKS = "block bigint, keys array<{key}>, trained array<boolean>, sizes array<int>, words array<bigint>, times array<int>, tokens binary"
_PAIRS = (
    "part bigint, block bigint, first binary, seen binary, followers binary, second binary, known binary, "
    "follower binary, times binary, uses binary, text binary, base array<double>, n_known array<int>"
)
_ASKED = "share bigint, block bigint, place binary, words binary, times binary"
_FOUND = "block bigint, place binary, ids binary, counts binary, kinds array<bigint>"
_PACKED = [c.split()[0] for c in _PAIRS.split(", ") if c.endswith(" binary")]
_SCORES = "block bigint, text binary, score binary, base array<double>, n_known array<int>"
_SCORED = [c.split()[0] for c in _SCORES.split(", ")]
_SUMS = [*[f"n_{r}" for r in range(1, TRUSTED + 2)], "held"]
_FOLLOWED = ", ".join(f"{c} bigint" for c in ("part", "word", *_SUMS))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: their lowest bytes first, then all next ones, compressed."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _steps(numbers: np.ndarray) -> np.ndarray:
    """Differences between neighbours, as small numbers from zero on; ``_totals`` undoes it."""
    step = np.diff(numbers.astype(np.int64), prepend=0)
    return (step << 1) ^ (step >> 63)


def _totals(steps: np.ndarray) -> np.ndarray:
    return np.cumsum((steps >> 1) ^ -(steps & 1))


def _row(schema: str, values: list) -> pa.RecordBatch:
    """One row; arrays become lists."""
    columns = []
    for v in values:
        if isinstance(v, bytes):
            v = pa.array([v], pa.binary())
            columns.append(v)
            continue
        if isinstance(v, (np.ndarray, pa.Array)):
            v = pa.array(v)
            v = pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
        columns.append(v if isinstance(v, pa.Array) else pa.array([v], pa.int64()))
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (task, key, trained, text) as blocks of numbered words."""
    number = 0
    for batch in batches:
        task, keys, trained, text = batch.columns
        trained = trained.to_numpy(zero_copy_only=False)
        held, size, start = [], 0, 0
        for row, data, offsets in text_blocks(text):
            words, at = word_hashes(data, offsets)
            held.append((np.insert(words, at[1:], _END), np.diff(at) + 1))
            size, end = size + len(words), row + len(offsets) - 1
            if size < BLOCK and end < len(batch):
                continue
            tokens, sizes = (np.concatenate(x) for x in zip(*held))
            words, token = np.unique(tokens, return_inverse=True)
            # The most frequent words get the smallest numbers, which take the least room.
            order = np.argsort(-np.bincount(token), kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            token = place[token]
            times = np.bincount(token, np.repeat(trained[start:end], sizes)).astype(np.int32)
            block = (task[0].as_py() << 32) + number
            parts = [keys.slice(start, end - start), trained[start:end], sizes.astype(np.int32), words[order].view(np.int64), times, _packed(token)]
            yield _row(_BLOCKS, [block, *parts])
            held, size, start, number = [], 0, end, number + 1


def _asked(shares: int) -> Callable:
    """Blocks as one row for each share of the vocabulary, with their words in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, times in zip(*batch.columns):
                words, times = words.values.to_numpy(), times.values.to_numpy()
                share = (mix(words.view(np.uint64)) % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                edges = np.flatnonzero(np.diff(share[order], prepend=-1, append=-1))
                for p, q in zip(edges, edges[1:]):
                    at = order[p:q]
                    yield _row(_ASKED, [int(share[at[0]]), block.as_py(), _packed(_steps(at)), _packed(words[at]), _packed(times[at])])

    return run


def _found(shares: int) -> Callable:
    """Number and count the words of one share of the vocabulary, and tell every block those it asked for.

    A row without block says how many words, and tokens, there are by count.
    """

    def run(table: pa.Table) -> pa.Table:
        words, times = ([_unpacked(v) for v in table[c].to_pylist()] for c in ("words", "times"))
        different, word = np.unique(np.concatenate(words), return_inverse=True)
        count = np.bincount(word, np.concatenate(times)).astype(np.int64)
        ids = np.arange(len(different)) * shares + table["share"][0].as_py()
        kinds = [np.bincount(np.minimum(count, TRUSTED + 1), w, TRUSTED + 2).astype(np.int64) for w in (None, count)]
        ends = np.cumsum([len(w) for w in words])[:-1]
        told = [[_packed(v[w]) for w in np.split(word, ends)] for v in (ids, count)]
        names = [c.split()[0] for c in _FOUND.split(", ")]
        rows = pa.table([table["block"], table["place"], *told, pa.nulls(len(words), pa.list_(pa.int64()))], names)
        return pa.concat_tables([rows, pa.Table.from_pydict(dict(zip(names, [[None]] * 4 + [[np.concatenate(kinds)]])), rows.schema)])

    return run


def discounts(counts: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for counts 0 to ``TRUSTED`` + 1, from how many things have each count.

    A count whose own estimate is unusable, as with few things, loses a half.
    """
    r = np.arange(1, TRUSTED + 1)
    n = counts[: TRUSTED + 2].astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
        found = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest)
    found = np.where(np.isfinite(found) & (found > 0) & (found < 1), found, (r - 0.5) / r)
    return np.concatenate([[0.0], found, [1.0]])


class Words:
    """The single-word model: its size, its discounts and what they leave to unknown words."""

    def __init__(self, table: np.ndarray) -> None:
        """``table``: words, then tokens, by count up to ``TRUSTED`` + 1."""
        self.types, self.tokens = int(table[0, 1:].sum()), int(table[1].sum())
        self.kept = discounts(table[0])
        self.unknown = 1 - table[1] @ self.kept / (self.tokens + 1)

    def probability(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, self.kept[np.minimum(count, TRUSTED + 1)] * count / (self.tokens + 1), self.unknown)


def _section(words: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, words & (SECTIONS - 1), 0)


def _spread(count: np.ndarray, model: Words, parts: int) -> np.ndarray:
    """Over how many parts (a power of two) the followers of words with ``count`` go."""
    wanted = 4 * count * parts / max(1, model.tokens)
    return 1 << np.ceil(np.log2(np.clip(wanted, 1, SECTIONS))).astype(np.int64)


def _place(first: np.ndarray, second: np.ndarray, seen: np.ndarray, known: np.ndarray, model: Words, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part of the model that holds each pair, and over how many its first word is spread."""
    spread = _spread(seen, model, parts)
    part = (mix(first.view(np.uint64)) >> np.uint64(1)).astype(np.int64) + (_section(second, known) & (spread - 1))
    return part % parts, spread


def _pairs(model: Words, parts: int) -> Callable:
    """Blocks as one row with the single-word sums of their texts and one with pairs for each part of the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.column(0)[i].as_py()
                trained, sizes = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns[1:3])
                token = _unpacked(batch.column(3)[i].as_py()).astype(np.int32)
                words, counts = np.zeros((2, int(token.max()) + 1), np.int64)
                for told in batch.column(4)[i].as_py():
                    place = _totals(_unpacked(told["place"]))
                    words[place], counts[place] = _unpacked(told["ids"]), _unpacked(told["counts"])
                text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
                sums = np.bincount(text, base[token], len(sizes)), np.bincount(text, (counts > 0)[token], len(sizes)).astype(np.int32)
                yield _row(_PAIRS, [-1 - block, block, *[b""] * len(_PACKED), *sums])

                # Uses of pairs sorted by pair, each with its text; then pairs sorted by part of the model.
                pair = token.astype(np.int64)
                pair[1:] += token[:-1].astype(np.int64) * len(words)
                pair[0] += int(token[sizes[0] - 1]) * len(words)
                order = np.argsort(pair, kind="stable").astype(np.int32)
                text, learned = text[order], np.repeat(trained, sizes)[order]
                pair = pair[order]
                starts = np.flatnonzero(np.diff(pair, prepend=-1))
                uses, times = np.diff(starts, append=len(pair)), np.add.reduceat(learned, starts, dtype=np.int64)
                first, second = np.divmod(pair[starts], len(words))
                del pair, order, learned, token
                part, _ = _place(words[first], words[second], counts[first], counts[second], model, parts)
                order = np.argsort(part, kind="stable")
                place = np.repeat(starts[order] - np.cumsum(uses[order]) + uses[order], uses[order]) + np.arange(len(text))
                text, first, second, part, uses, times = text[place], first[order], second[order], part[order], uses[order], times[order]
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                ends = np.concatenate([[0], np.cumsum(uses)])
                for p, q in zip(edges, edges[1:]):
                    heads = np.flatnonzero(np.diff(first[p:q], prepend=-1))
                    followers = np.diff(heads, append=q - p)
                    head, (tail, follower) = first[p:q][heads], np.unique(second[p:q], return_inverse=True)
                    sent = words[head], counts[head], followers, words[tail], counts[tail], follower, times[p:q], uses[p:q], _steps(text[ends[p] : ends[q]])
                    yield _row(_PAIRS, [int(part[p]), block, *map(_packed, sent), np.zeros(0), np.zeros(0, np.int32)])

    return run


class Pairs:
    """The different pairs sent to one part of the model, with their counts."""

    def __init__(self, table: pa.Table, model: Words) -> None:
        sent = {c: [_unpacked(v) for v in table[c].to_pylist()] for c in _PACKED if c not in ("uses", "text")}
        for c in ("second", "known"):
            sent[c] = [v[at] for v, at in zip(sent[c], sent["follower"])]
        self.sizes = [len(v) for v in sent["second"]]
        values = {c: np.concatenate(v) for c, v in sent.items() if c != "follower"}
        first, seen = (np.repeat(values[c], values["followers"]) for c in ("first", "seen"))
        mark = mix(first.view(np.uint64)) + values["second"].view(np.uint64)
        # ``pair`` tells which of the different pairs each one sent is.
        _, one, self.pair = np.unique(mark, return_index=True, return_inverse=True)
        self.count = np.bincount(self.pair, values["times"]).astype(np.int64)
        self.kind = np.minimum(self.count, TRUSTED + 1)
        self.alone = model.probability(values["known"][one])
        self.words, at, self.word = np.unique(first[one], return_index=True, return_inverse=True)
        self.seen = seen[one][at]

    def sums(self) -> np.ndarray:
        """For each first word, its followers by count, and their probability as single words."""
        size = len(self.words) * (TRUSTED + 2)
        kinds = np.bincount(self.word * (TRUSTED + 2) + self.kind, minlength=size).reshape(-1, TRUSTED + 2)
        held = np.bincount(self.word, np.where(self.count > 0, np.rint(self.alone / SHARE), 0), len(self.words))
        return np.column_stack([kinds[:, 1:], held.astype(np.int64)])


def _followed(model: Words, parts: int) -> Callable:
    """What one part of the model knows of first words that others hold as well and, without word, of all its pairs."""

    def run(table: pa.Table) -> pa.Table:
        part, names = table["part"][0].as_py(), [c.split()[0] for c in _FOLLOWED.split(", ")]
        if part < 0:
            return pa.table([pa.array([], pa.int64())] * len(names), names)
        pairs = Pairs(table, model)
        sums, spread = pairs.sums(), _spread(pairs.seen, model, parts) > 1
        words = pa.array([None, *pairs.words[spread].tolist()], pa.int64())
        sums = np.concatenate([sums.sum(0, keepdims=True), sums[spread]])
        sums[0, -1] = 0
        return pa.table([pa.array([part] * len(words), pa.int64()), words, *map(pa.array, np.ascontiguousarray(sums.T))], names)

    return run


def _scores(model: Words) -> Callable:
    """Score each block's uses of the pairs of one part of the model.

    The second table has the sums of ``_followed`` over all parts.
    """

    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            none = pa.array([_packed(np.zeros(0))] * len(table))
            return pa.table([table["block"], none, none, table["base"], table["n_known"]], _SCORED)
        pairs = Pairs(table, model)
        sums, everywhere = pairs.sums(), np.column_stack([told[c].to_numpy() for c in _SUMS])
        total = told["word"].is_null().to_numpy()
        sums[np.searchsorted(pairs.words, told["word"].drop_null().to_numpy())] = everywhere[~total]
        kept = discounts(np.concatenate([[0], everywhere[total][0, :-1]]))

        # What the discounts of a word's followers free goes to words that never followed it.
        freed = sums[:, :TRUSTED] @ (np.arange(1, TRUSTED + 1) * (1 - kept[1:-1]))
        unseen = model.types + 1 - sums[:, :-1].sum(1)
        least = min(model.unknown, model.kept[1] / (model.tokens + 1))
        rest = np.maximum(1 - sums[:, -1] * SHARE, np.maximum(unseen, 1) * least)
        # Where every word has followed, those words keep all.
        more = np.where(unseen > 0, 1, 1 + (freed + 1) / np.maximum(pairs.seen - freed, least))
        known = kept[pairs.kind] * pairs.count * more[pairs.word]
        score = np.where(pairs.count > 0, known, ((freed + 1) / rest)[pairs.word] * pairs.alone)
        score = np.log10(score / (pairs.seen + 1)[pairs.word])[pairs.pair]
        uses, text = ([_unpacked(v) for v in table[c].to_pylist()] for c in ("uses", "text"))

        texts, sums = [], []
        for one, times, used in zip(np.split(score, np.cumsum(pairs.sizes)[:-1]), uses, map(_totals, text)):
            which, at = np.unique(used, return_inverse=True)
            texts.append(_packed(_steps(which)))
            sums.append(_packed(np.rint(np.bincount(at, np.repeat(one, times)) / UNIT)))
        none = [pa.array([[]] * len(texts), pa.list_(t)) for t in (pa.float64(), pa.int32())]
        return pa.table([table["block"], pa.array(texts), pa.array(sums), *none], _SCORED)

    return run


def _summed(table: pa.Table) -> pa.Table:
    """All sums of one block's texts."""
    base, known = (table[c].combine_chunks().flatten().to_numpy() for c in ("base", "n_known"))
    text, score = ([_unpacked(v) for v in table[c].to_pylist()] for c in ("text", "score"))
    total = np.bincount(np.concatenate(list(map(_totals, text))), np.concatenate(score), len(base)) * UNIT
    return pa.Table.from_batches([_row("block bigint, score x, base x, n_known x", [table["block"][0].as_py(), total, base, known])])


def score_texts(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs``, learning from those for which ``trained`` holds.

    Words are runs of characters other than ASCII white space, with A-Z read as
    a-z; the end of a text is a token as well. One row per text, also for
    repeated keys: ``key``, trained, n_tokens, n_known (tokens met in training),
    train_tokens (of all training texts), base_score (log10 probability under
    single words, each counted half a time more) and score (that of the model).
    A null text is empty, a null ``trained`` does not hold. With nothing to
    learn from, all words are equally unknown.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "katz")
    source = docs.select(F.spark_partition_id().cast("bigint"), docs[key], F.coalesce(trained, F.lit(False)), docs[text])
    schema = _BLOCKS.replace("{key}", docs.schema[key].dataType.simpleString())
    blocks = scratch.keep(source.toDF("task", "key", "trained", "text").mapInArrow(_blocks, schema), "blocks")

    tokens = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    size = blocks.select(F.sum(tokens), F.sum(F.size("words"))).first()
    parts, shares = (1 + (n or 0) // each for n, each in zip(size, (PART, ASKED)))

    asked = blocks.select("block", "words", "times").mapInArrow(_asked(shares), _ASKED)
    found = scratch.keep(asked.groupBy("share").applyInArrow(_found(shares), _FOUND), "words")
    kinds = np.zeros(2 * (TRUSTED + 2))
    for place, n in found.select(F.posexplode("kinds")).groupBy("pos").agg(F.sum("col")).collect():
        kinds[place] = n
    model = Words(kinds.reshape(2, TRUSTED + 2))

    told = found.filter("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("place", "ids", "counts")).alias("told"))
    known = blocks.select("block", "trained", "sizes", "tokens").join(told, "block")
    pairs = known.mapInArrow(_pairs(model, parts), _PAIRS)
    followed = pairs.groupBy("part").applyInArrow(_followed(model, parts), _FOLLOWED)
    everywhere = [F.sum(c).over(Window.partitionBy("word")).alias(c) for c in _SUMS]
    told = followed.select("part", "word", *everywhere).groupBy("part")
    scores = pairs.groupBy("part").cogroup(told).applyInArrow(_scores(model), _SCORES)
    sums = scores.groupBy("block").applyInArrow(_summed, "block bigint, score array<double>, base array<double>, n_known array<int>")
    rows = blocks.select("block", "keys", "trained", "sizes").join(sums, "block")
    rows = rows.select(F.inline(F.arrays_zip("keys", "trained", "sizes", "n_known", "base", "score")))
    return rows.select(
        F.col("keys").alias(key), "trained", F.col("sizes").cast("bigint").alias("n_tokens"), F.col("n_known").cast("bigint").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )
