"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form a class. Every class gets a parity
sketch: each n-gram flips one bit, so the Hamming distance of two sketches is
at most the size of the sets' symmetric difference, which a given similarity
bounds. Differing n-grams are few, so most small blocks of two similar sets'
sketches agree, and by the pigeonhole principle some must. Blocks are cut per
band of set sizes, and their contents are the keys of an equality join.

Candidate pairs are judged by their whole sketches: too distant ones are
dropped, those that are certainly within the bound are linked, and the few in
between are compared n-gram by n-gram.

That joins large groups with few comparisons, as each class meets only some
others. What is then still apart is settled by a join over rare n-grams: two
similar sets share one of their rarest, if a quarter of each is looked at. Every
such pair from different components is judged, but for those whose marks differ
far more than similar sets' marks do, which costs less than one link in 10**9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType

from payscreen.llm.components import components
from payscreen.llm.scratch import Scratch
from payscreen.llm.tokens import mix, ngram_hashes, text_blocks, word_hashes

#: Words in an n-gram.
WORDS = 5
#: Keys of a class in each size band. Two sets that are just similar enough
#: share a key with a chance of 0.45 or better, so one pair in 400 shares none.
#: The last join finds those.
KEYS = 10
#: N-grams in a sketch block on average, at the lower end of a band; twice as
#: many at its upper end. Fewer leave blocks empty, more let them differ.
BLOCK_GRAMS = 1.25
#: Bits of 64 in which the marks of classes that meet over a key may differ; 8
#: are expected at the least similarity, 32 for unrelated sets.
MARK_BITS = 20
#: The same for the last join, of 128 bits: 16 are expected at the least
#: similarity, and more than 44 come up less than once in 10**9 pairs. Of
#: unrelated pairs, one in 3,000 stays below.
LAST_MARK_BITS = 44
#: Standard deviations of the number of bits hit twice that a sure link allows.
SURE = 8.0
#: Turns end when less than one in so many of their pairs is linked.
FEW = 20
#: Documents from which the common n-grams are learnt. They only decide which
#: n-grams are looked up, so a poor sample costs time but no pair.
SAMPLE = 20_000
#: Common n-grams that are sent out at most.
COMMON = 1 << 20
#: N-grams of the corpus for each part of the last join, which sees a quarter.
PART_GRAMS = 1_000_000
#: Pairs that are looked at together.
PAIRS = 1 << 21

_LOW = np.uint64((1 << 54) - 1)
_TURNS = np.random.default_rng(5).integers(1, 1 << 62, KEYS, np.uint64) * np.uint64(2) + np.uint64(1)


def _band(size: np.ndarray) -> np.ndarray:
    """Number of the band of a set size; each band ends at twice its start."""
    return np.floor(np.log2(np.maximum(size, 1)) + 1e-9).astype(np.int64)


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (54-bit hashes, sorted) of a block's documents, and where each begins.

    A document with fewer than WORDS words has its word sequence as its only one.
    """
    words, at = word_hashes(data, offsets)
    grams = ngram_hashes(words, WORDS)
    doc = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    whole = np.searchsorted(at, np.arange(len(grams)), "right") == np.searchsorted(at, np.arange(len(grams)) + WORDS - 1, "right")
    held = [(doc[: len(grams)][whole] << np.uint64(54)) | (grams[whole] >> np.uint64(10))]
    for i in np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < WORDS)):
        short = words[at[i] : at[i + 1]]
        held.append((np.uint64(i) << np.uint64(54)) | (mix(ngram_hashes(short, len(short)) + np.uint64(len(short))) >> np.uint64(10)))
    held = np.sort(np.concatenate(held))
    held = held[np.concatenate([[True], held[1:] != held[:-1]])] if len(held) else held
    return held & _LOW, np.searchsorted(held >> np.uint64(54), np.arange(len(at), dtype=np.uint64))


def block_keys(grams: np.ndarray, doc: np.ndarray, size: np.ndarray, band: np.ndarray) -> np.ndarray:
    """KEYS keys of each document for its ``band``; 0 where a block is empty.

    The sketch of a band has so many blocks that each holds a few n-grams. If
    those are fewer than KEYS, the n-grams are dealt anew for more.
    """
    blocks = np.maximum(2, np.round(2.0**band / BLOCK_GRAMS)).astype(np.uint64)
    out = np.zeros(len(size) * KEYS, np.uint64)
    place, mixed = doc, grams
    for turn in range(-(-KEYS // int(blocks.min())) if len(blocks) else 0):
        more = blocks[place] * np.uint64(turn) < KEYS
        place, mixed = place[more], mixed[more]
        dealt = mix(mixed * _TURNS[turn])
        key = (((dealt >> np.uint64(32)) * blocks[place]) >> np.uint64(32)) + blocks[place] * np.uint64(turn)
        used = key < KEYS
        np.bitwise_xor.at(out, place[used] * KEYS + key[used].astype(np.int64), mix(dealt[used]))
    out = out.reshape(-1, KEYS)
    salt = np.arange(KEYS, dtype=np.uint64) + (band.astype(np.uint64) << np.uint64(8))[:, None]
    return np.where(out == 0, np.uint64(0), mix(out + mix(salt + np.uint64(1))))


def marks(grams: np.ndarray, doc: np.ndarray, count: int, words: int = 1) -> np.ndarray:
    """A mark of each set, ``words`` times 64 bits: one bit of the largest hash in each of as many bins.

    Half of the bins in which two sets' largest hashes differ show it, and a
    bin's differ with a chance of one minus the similarity.
    """
    bins = 64 * words
    mixed = mix(grams + np.uint64(0x632BE59BD9B4E019))
    most = np.zeros(count * bins, np.uint64)
    np.maximum.at(most, doc * bins + (mixed & np.uint64(bins - 1)).astype(np.int64), mixed)
    bits = (mix(most) & np.uint64(1)) * (most != 0)
    return np.bitwise_or.reduce(bits.reshape(-1, words, 64) << np.arange(64, dtype=np.uint64), axis=2)


def sketches(grams: np.ndarray, doc: np.ndarray, size: np.ndarray) -> list[bytes]:
    """Parity sketch of each document, with 4 to 8 bits per n-gram, 64 at least."""
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(4 * size, 1))).astype(np.int64))
    start = np.concatenate([[0], np.cumsum(bits // 8)])
    out = np.zeros(start[-1], np.uint8)
    bit = mix(grams ^ np.uint64(0x5BD1E995)).astype(np.int64) & (bits[doc] - 1)
    np.bitwise_xor.at(out, start[doc] + (bit >> 3), np.left_shift(1, bit & 7).astype(np.uint8))
    return [out[a:b].tobytes() for a, b in zip(start, start[1:])]


def _class(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets."""
    size = np.diff(at)
    total = np.zeros(len(size), np.uint64)
    np.add.at(total, np.repeat(np.arange(len(size)), size), mix(grams))
    return mix(total + size.astype(np.uint64)).astype(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """class, size, mark, sketch and keys of each text, after the other columns."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(0)):
            grams, at = gram_sets(data, offsets)
            size = np.diff(at)
            doc = np.repeat(np.arange(len(size)), size)
            # A partner may have three quarters of the n-grams, and so stand in the band below.
            own, below = _band(size), _band(np.ceil(0.75 * size))
            keys = np.stack([block_keys(grams, doc, size, own), block_keys(grams, doc, size, below)], 1)
            keys[own == below, 1] = 0
            keys = keys.reshape(len(size), -1)
            held = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum((keys != 0).sum(1))]).astype(np.int32), pa.array(keys[keys != 0].astype(np.int64)))
            made = [pa.array(_class(grams, at)), pa.array(size), pa.array(marks(grams, doc, len(size))[:, 0].astype(np.int64)), pa.array(sketches(grams, doc, size), pa.binary()), held]
            rest = batch.slice(row, len(size)).columns[1:]
            yield pa.RecordBatch.from_arrays([*rest, *made], [*batch.schema.names[1:], "class", "size", "mark", "sketch", "keys"])


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """A sketch as it would be with fewer bits."""
    while len(sketch) > size:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def judge(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> int | None:
    """1 if two sets are surely similar enough, 0 if surely not, None if unsure."""
    # similarity >= s means difference <= (1 - s) / (1 + s) * (size_a + size_b)
    limit = (100 - percent) * (size_a + size_b) // (100 + percent)
    if abs(size_a - size_b) > limit:
        return 0
    length = min(len(a), len(b))
    one, two = (_fold(np.frombuffer(x, np.uint8), length) for x in (a, b))
    distance = int(np.bitwise_count(one ^ two).sum())
    if distance > limit:
        return 0
    # The distance that a difference just over the limit would show.
    bits, over = 8 * length, limit + 1
    expected = bits / 2 * (1 - (1 - 2 / bits) ** over)
    return 1 if distance < expected - SURE * over * (2 / bits) ** 0.5 - 2 else None


def _classes_of(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The class of each text and its n-grams."""
    names, sets = [], []
    for _, data, offsets in text_blocks(texts):
        grams, at = gram_sets(data, offsets)
        names.append(_class(grams, at))
        sets += [grams[a:b] for a, b in zip(at, at[1:])]
    return np.concatenate([*names, np.zeros(0, np.int64)]), sets


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """class and a text of each class in ``wanted`` (class, wanted_id)."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows may share an id and yet differ in text.
            same = _classes_of(batch["text"])[0] == batch["class"].to_numpy()
            yield batch.filter(pa.array(same))

    found = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"])).select("class", "text")
    return found.mapInArrow(own, "class long, text string").dropDuplicates(["class"])


def _pairs_with(pairs: DataFrame, classes: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with ``columns`` of both their classes, suffixed _a and _b."""
    for side in ("a", "b"):
        one = classes.select(F.col("class").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        pairs = pairs.join(one, side)
    return pairs


def _judged(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar enough by their sketches; ``sure`` is 1 or null."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = (b[c].to_pylist() for c in ("sketch_a", "sketch_b", "size_a", "size_b"))
            sure = [judge(*x, percent) for x in zip(*columns)]
            batch = pa.record_batch({"a": b["a"], "b": b["b"], "sure": pa.array(sure, pa.int32())})
            yield batch.filter(pa.array([s != 0 for s in sure], pa.bool_()))

    return _pairs_with(pairs, classes, ["sketch", "size"]).mapInArrow(judged, "a long, b long, sure int")


def _compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are similar enough by their texts."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(_classes_of(b["text_a"])[1], _classes_of(b["text_b"])[1]):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch({"a": b["a"], "b": b["b"]}).filter(pa.array(keep, pa.bool_()))

    names = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    wanted = names.join(classes, "class").select("class", F.col("first_id").alias("wanted_id"))
    texts = scratch.keep(_texts_of(docs, wanted), "unsure-texts")
    links = scratch.keep(_pairs_with(pairs, texts, ["text"]).mapInArrow(compared, "a long, b long"), "links")
    scratch.drop(texts)
    return links


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (a, b) that no chain of links joins yet."""
    for side in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _common(docs: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that recur most in a sample of documents, in order, and how often."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                yield pa.record_batch({"gram": gram_sets(data, offsets)[0].astype(np.int64)})

    some = docs.select("text").sample(min(1.0, SAMPLE / max(1, count)), seed=1).mapInArrow(held, "gram long")
    often = some.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 2").orderBy(F.desc("n"), "gram").limit(COMMON).toArrow()
    gram, n = often["gram"].to_numpy().astype(np.uint64), often["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def rarest(grams: np.ndarray, at: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest n-grams of each set, in one order for all sets, and where each set's begin.

    They are so many that the others are too few for a similar set.
    """
    size = np.diff(at)
    known, n = common
    often = np.zeros(len(grams), np.int64)
    if len(known):
        near = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        often = np.where(known[near] == grams, n[near], 0)
    doc = np.repeat(np.arange(len(size)), size)
    # N-grams of a set are sorted already, which a stable order keeps.
    order = np.argsort((doc << 32) + often, kind="stable")
    first = np.where(size > 0, size + (-percent * size // 100) + 1, 0)
    place = np.arange(len(grams)) - at[:-1][doc]
    return grams[order[place < first[doc]]], np.concatenate([[0], np.cumsum(first)])


_ENTRY = np.dtype([("key", "<u4"), ("class", "<i8"), ("component", "<i8"), ("size", "<u4"), ("place", "<u4"), ("mark", "<u8", 2)])


def meetings(entries: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of classes from different components that share a key and may be similar enough."""
    entries = entries[np.lexsort((entries["component"], entries["key"]))]
    key, component = entries["key"], entries["component"]
    run = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (component[1:] != component[:-1])]))
    length = np.diff(np.append(run, len(key)))
    # Every pair has a side outside the component that holds most of the key.
    order = np.lexsort((length, key[run]))
    last = np.append(key[run][order][1:] != key[run][order][:-1], True)
    most = np.zeros(len(run), bool)
    most[order[last]] = True
    other = ~np.repeat(most, length)
    mixed = np.isin(key, key[other])
    entries, other = entries[mixed], other[mixed]
    both = (entries["key"].astype(np.uint64) << np.uint64(32)) + entries["size"]
    order = np.argsort(both, kind="stable")
    entries, other, both = entries[order], np.flatnonzero(other[order]), both[order]
    size, place = entries["size"].astype(np.int64), entries["place"].astype(np.int64)
    base = both[other] - entries["size"][other]
    low = np.searchsorted(both, base + (-(-percent * size[other] // 100)).astype(np.uint64))
    high = np.searchsorted(both, base + np.minimum(100 * size[other] // percent, (1 << 32) - 1).astype(np.uint64), "right")
    total = np.concatenate([[0], np.cumsum(high - low)])
    at = 0
    while at < len(other):
        end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, "right")) - 1)
        count = (high - low)[at:end]
        a = np.repeat(other[at:end], count)
        b = np.arange(count.sum()) + np.repeat(low[at:end] - (total[at:end] - total[at]), count)
        # All n-grams in common stand from the first shared one on.
        least = -(-percent * (size[a] + size[b]) // (100 + percent))
        fit = (np.minimum(size[a] - place[a], size[b] - place[b]) >= least) & (entries["component"][a] != entries["component"][b])
        a, b = a[fit], b[fit]
        fit = np.bitwise_count(entries["mark"][a] ^ entries["mark"][b]).sum(1) <= LAST_MARK_BITS
        one, two = entries["class"][a[fit]], entries["class"][b[fit]]
        pairs = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)], 1), axis=0)
        yield pairs[:, 0], pairs[:, 1]
        at = end


def _left_apart(docs: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of classes from different components that may be similar enough.

    ``named`` has class, first_id, size and component.
    """
    count, total = named.agg(F.count("*"), F.sum("size")).first()
    parts = (total or 0) // PART_GRAMS + 1
    common = docs.sparkSession.sparkContext.broadcast(_common(docs, count))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                grams, at = gram_sets(data, offsets)
                count = len(at) - 1
                rare, start = rarest(grams, at, common.value, percent)
                held = pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer((start * 8).astype(np.int64)), pa.py_buffer(rare)])
                mark = marks(grams, np.repeat(np.arange(count), np.diff(at)), count, 2).astype(np.int64)
                made = [pa.array(_class(grams, at)), pa.array(mark[:, 0]), pa.array(mark[:, 1]), held.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, count), *made], ["doc_id", "of", "mark_0", "mark_1", "rare"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x, np.uint64) for x in batch["rare"].to_pylist()]
            length = np.array([len(x) for x in sets], np.int64)
            mixed = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]))
            entries = np.zeros(len(mixed), _ENTRY)
            entries["key"] = mixed & np.uint64(0xFFFFFFFF)
            for name in ("class", "component", "size"):
                entries[name] = np.repeat(batch[name].to_numpy(), length)
            entries["place"] = np.arange(len(mixed)) - np.repeat(np.cumsum(length) - length, length)
            for k in (0, 1):
                entries["mark"][:, k] = np.repeat(batch[f"mark_{k}"].to_numpy().view(np.uint64), length)
            part = (((mixed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            entries = entries[order]
            used = np.flatnonzero(np.diff(edges))
            # Bytes of equal weight side by side, since most are zero.
            packed = [entries[edges[p] : edges[p + 1]].view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes() for p in used]
            yield pa.record_batch({"part": pa.array(used, pa.int64()), "entries": pa.array(packed, pa.binary())})

    def met(group: pa.Table) -> pa.Table:
        parted = [np.frombuffer(x, np.uint8).reshape(_ENTRY.itemsize, -1).T for x in group["entries"].to_pylist()]
        found = list(meetings(np.ascontiguousarray(np.concatenate(parted)).view(_ENTRY)[:, 0], percent))
        a, b = (np.concatenate([*(f[k] for f in found), np.zeros(0, np.int64)]) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    schema = docs.select("doc_id").schema.add("of", "long").add("mark_0", "long").add("mark_1", "long").add("rare", "binary")
    rare = docs.select("doc_id", "text").mapInArrow(looked_up, schema)
    one = rare.join(named, (F.col("of") == F.col("class")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    entries = one.select("class", "component", "size", "mark_0", "mark_1", "rare").mapInArrow(dealt, "part long, entries binary")
    return entries.groupBy("part").applyInArrow(met, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Rows are linked if 100 * intersection >= ``percent`` * union of their
    n-gram sets (75 at least), and ``component_id`` is the smallest doc_id that
    links reach. Documents without words are linked with nothing. Repeated rows
    and ids are rows like others; a null doc_id is never the smallest. Columns
    other than doc_id and text are ignored.

    The classes that share a key are not compared with each other but with one
    of them, so very many similar documents give no more pairs than documents.
    First each class meets the likeliest of its keys' first classes. In each
    later turn, a class that shares keys with others it is still apart from meets
    two: the likeliest of the keys' best linked classes, and the likeliest of one
    random class of each key. Pairs that their sketches leave open
    wait until a turn links hardly anything; those still apart are then compared
    by their texts. When this links hardly anything either, all pairs of classes
    that are still apart and share a rare n-gram are judged, so none is missed.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("text", "doc_id")
    schema = docs.select("doc_id").schema.add("class", "long").add("size", "long").add("mark", "long").add("sketch", "binary").add("keys", ArrayType(LongType()))
    described = scratch.keep(docs.mapInArrow(_described, schema), "described-documents")
    rows = scratch.keep(described.select("doc_id", "class", "size"), "documents")
    classes = scratch.keep(
        described.filter("size > 0").groupBy("class").agg(
            F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("size", "mark", "sketch", "keys")]
        ),
        "classes",
    )
    scratch.drop(described)
    keyed = classes.select("class", "mark", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(
        F.min("class").alias("hub"), F.max("class").alias("last"), F.min_by("mark", "class").alias("hub_mark")
    )
    shared = scratch.keep(shared.filter("hub < last").drop("last"), "shared-keys")
    # Unrelated sets share a key where its block holds only a common passage. They
    # go at once: a similar set shares most of its keys for better reasons.
    away = F.bit_count(F.col("mark").bitwiseXOR(F.col("hub_mark")))
    met = scratch.keep(keyed.join(shared, "key").filter(away <= MARK_BITS), "key-members")
    scratch.drop(shared)
    closest = met.filter("class <> hub").groupBy("class").agg(F.min(F.struct(away.alias("away"), "hub")).alias("to"))
    tested = scratch.keep(closest.select(F.least("class", "to.hub").alias("a"), F.greatest("class", "to.hub").alias("b")).distinct(), "pairs")
    seen = scratch.keep(_judged(tested, classes, percent), "judged-pairs")
    links, unsure = seen.filter("sure = 1").select("a", "b"), seen.filter("sure IS NULL").select("a", "b")
    members, held = met.select("key", "class", "mark"), met
    labels = components(links, scratch)
    turn = 0
    while True:
        turn += 1
        degree = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("degree"))
        nodes = labels.join(degree, "node")
        state = members.join(nodes, F.col("class") == F.col("node"), "left").select(
            "key", "class", "mark", F.coalesce("component", "class").alias("component"), F.coalesce("degree", F.lit(0)).alias("degree")
        )
        state = scratch.keep(state, "key-states")
        scratch.drop(held)
        hub = lambda order: F.max(F.struct(order.alias("order"), "class", "component", "mark"))
        mixed = state.groupBy("key").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            hub(F.col("degree")).alias("best"),
            hub(F.xxhash64("key", "class", F.lit(turn))).alias("any"),
        )
        # Keys whose classes are all linked by now have done their work.
        left = scratch.keep(state.join(mixed.filter("low < high").drop("low", "high"), "key"), "key-members")
        scratch.drop(state)
        members, held = left.select("key", "class", "mark"), left
        likeliest = []
        for name in ("best", "any"):
            far = F.bit_count(F.col("mark").bitwiseXOR(F.col(f"{name}.mark")))
            fit = (F.col("component") != F.col(f"{name}.component")) & (far <= MARK_BITS)
            likeliest.append(F.min(F.when(fit, F.struct(far.alias("far"), F.col(f"{name}.class").alias("hub")))))
        partners = left.groupBy("class").agg(F.array(*likeliest).alias("to")).select("class", F.explode("to.hub").alias("hub")).filter("hub IS NOT NULL")
        apart = partners.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))
        apart = scratch.keep(apart.distinct().join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = tested.union(apart)
        seen = scratch.keep(_judged(apart, classes, percent), "judged-pairs")
        new = seen.filter("sure = 1").select("a", "b")
        unsure = unsure.union(seen.filter("sure IS NULL").select("a", "b"))
        # Turns that hardly link anything cost more than they save the last join.
        least = apart.count() / FEW
        if new.count() <= least:
            open_pairs = scratch.keep(_apart(unsure, labels), "open-pairs")
            if open_pairs.isEmpty():
                break
            new, unsure = new.union(_compared(open_pairs, classes, docs, percent, scratch)), open_pairs.limit(0)
            if new.count() <= least:
                links = links.union(new)
                scratch.drop(labels)
                labels = components(links, scratch)
                break
        links = links.union(new)
        scratch.drop(labels)
        labels = components(links, scratch)

    def with_components() -> DataFrame:
        named = classes.select("class", "first_id", "size").join(labels, F.col("class") == F.col("node"), "left")
        return scratch.keep(named.select("class", "first_id", "size", F.coalesce("component", "class").alias("component")), "named-classes")

    named = with_components()
    apart = scratch.keep(_left_apart(docs, named, percent), "pairs")
    seen = scratch.keep(_judged(apart, classes, percent), "judged-pairs")
    for sure in (True, False):
        new = seen.filter("sure = 1").select("a", "b")
        if not sure:
            new = _compared(scratch.keep(_apart(seen.filter("sure IS NULL"), labels), "open-pairs"), classes, docs, percent, scratch)
        if not new.isEmpty():
            links = links.union(new)
            scratch.drop(labels, named)
            labels = components(links, scratch)
            named = with_components()
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = scratch.keep(named.join(smallest, "component").select(F.col("class").alias("of"), "component_id"), "class-components")
    scratch.drop(classes, labels, held, named)
    result = rows.join(of, (F.col("class") == F.col("of")) & (F.col("size") > 0), "left")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
