"""Near duplicates, mixing, shards, benchmark leaks, archives and nearest vectors against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payscreen.llm import decontaminate, mixing, neighbours, ngram_join, sharding, stages, warc
from payscreen.llm.tokens import text_blocks, word_hashes

DOCS = "doc_id bigint, text string, source string"


def words(rng, n):
    return [f"w{rng.randrange(10**5)}" for _ in range(n)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_word_hashes_tell_words_apart():
    texts = ["Ab ab x\n\x0bAB", None, "", " ab ", "é É"]
    hashes, counts = [], []
    for _, data, offsets in text_blocks(pa.array(texts)):
        found, at = word_hashes(data, offsets)
        hashes += found.tolist()
        counts += np.diff(at).tolist()
    assert counts == [3, 0, 0, 1, 2]
    assert hashes[0] == hashes[2] == hashes[3] and len(set(hashes)) == 4


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    common = words(rng, 40)
    texts = [None, "", "One two", "one TWO", "one", "a b c d e"]
    for size in (6, 12, 30, 80, 300):
        for _ in range(6):
            base = words(rng, size) + (common if size > 50 else [])
            texts.append(" ".join(base))
            for _ in range(4):
                edited = list(base)
                for _ in range(rng.randrange(1 + len(base) // 25)):
                    edited[rng.randrange(len(edited))] = "new"
                texts.append(" ".join(edited + words(rng, rng.choice([0, 0, len(base) // 4]))))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[6], "x"), (7, texts[7], "x")]
    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "class")).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [group[6]]
    kept = stages.one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(group[r.doc_id] if r.doc_id is not None else group[6] for r in kept) == Counter(set(group.values()))


def test_large_groups_of_edited_copies_equal_brute_force(spark):
    rng = random.Random(8)
    base, texts = words(rng, 127), []
    for _ in range(900):
        edited = list(base)
        for k in rng.sample(range(len(base)), 3):
            edited[k] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    number = {g: k for k, g in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(number)), np.float32)
    for i, s in enumerate(sets):
        held[i, [number[g] for g in s]] = 1
    both, size = held @ held.T, held.sum(1)
    alike = 100 * both >= 75 * (size[:, None] + size - both)
    group = np.arange(len(sets))
    while (lower := np.where(alike, group, len(sets)).min(1)).tolist() != group.tolist():
        group = lower
    got = ngram_join.near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert len(set(group.tolist())) > 1
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group.tolist()))


def test_shares_of_sources_stop_at_their_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, None: 90}
    docs = spark.createDataFrame([(i, " ".join(["w"] * 10), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))], DOCS)
    got = mixing.mix(docs).collect()
    left, free, target = 1.5 * 1500, {"a": 3, "b": 1, "c": 2, None: 3}, {}
    while over := [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]:
        target |= {s: 2.0 * sizes[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
        left = 2250 - sum(target.values())
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.repeat(mixing.mix(docs), docs.columns).count() == sum(r.copies for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 250
    docs = spark.createDataFrame([(i, "t", "x") for i in range(500)] + [(None, f"t{i}", "x") for i in range(50)], DOCS).withColumnRenamed("source", "shard")
    got = sharding.place(docs, names).collect()
    assert len(got) == 550 and set(got[0].asDict()) == {"doc_id", "text", "slot", "shard"}
    assert {r.shard for r in got} == set(names) and len({r.shard for r in got if r.doc_id is None}) > 5


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [words(rng, 40) for _ in range(5)]
    edited = [w if k % 7 else "changed" for k, w in enumerate(items[1])]
    texts = [words(rng, 3000) + items[0], [w.upper() + "," for w in edited], words(rng, 500) + items[2][:8], words(rng, 50), items[0] + items[3]]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(9, None, "x"), (10, "", "x")], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")], "item_id bigint, text string")
    want = {(0, 0): 1.0, (1, 1): pytest.approx(28 / 40, abs=0.03), (4, 0): 1.0, (4, 3): 1.0}
    for block in (decontaminate.BLOCK_CHARS, 500):
        assert {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs, benchmark, block_chars=block).collect()} == want
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_every_copy_above_the_threshold_is_found(spark):
    rng = random.Random(7)
    items = [words(rng, n) for n in (40, 41, 12, 5, 4)]
    texts = []
    for item in items:
        texts.append([w if k % 5 else "changed" for k, w in enumerate(item)])
        for step in (2, 3):
            texts.append([x for k, w in enumerate(item) for x in ([w, "added"] if k % step == step - 1 else [w])])
        for share in (0.1, 0.2, 0.25):
            for _ in range(8):
                edits = [rng.choice(([], ["new"], [w, "new"])) if rng.random() < share else [w] for w in item]
                texts.append(words(rng, 30) + [x for e in edits for x in e] + words(rng, 30))
    # An exact copy elsewhere must not hide the edited ones.
    texts += items
    hashed = lambda t: next(word_hashes(d, o, marks=False)[0] for _, d, o in text_blocks(pa.array([" ".join(t)])))
    pairs = [(d, i) for d in range(len(texts)) for i in range(len(items))]
    scores = decontaminate.align([hashed(items[i]) for _, i in pairs], [hashed(texts[d]) for d, _ in pairs])
    want = {p: s for p, s in zip(pairs, scores.tolist()) if s >= decontaminate.THRESHOLD}
    docs = spark.createDataFrame([(d, " ".join(t), "x") for d, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs, benchmark).collect()} == want


def test_archives_give_back_what_was_written(spark, scratch):
    long = "".join(chr(33 + i % 90) for i in range(5000)) + "é\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/1", long), (2, "http://a/\r\nX: y", "short"), (3, None, "short"), (4, "u", None), (5, "u", long), (6, "u", "é" * 60), (7, "u", "é" * 60), (7, "u", "é" * 60)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(df, f"{scratch}/warc", segment=700, chunk=64)
    got = sorted(warc.read_archives(spark, f"{scratch}/warc").collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (1, "response", None), (2, "response", None), (3, "response", None), (4, "response", None), (5, "revisit", 1), (6, "response", None), (7, "revisit", 6), (7, "revisit", 6)
    ]
    for r, (_, _, html) in zip(got, pages):
        assert r.complete and r.payload_bytes == len((html or "").encode())
        assert r.record_type == "revisit" or bytes(r.payload).decode() == (html or "")
    assert got[4].payload_digest == got[0].payload_digest


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    matrix = rng.standard_normal((3000, 16)).astype(np.float32)
    matrix[100:130] = matrix[0]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [1.0, 2.0]), (None, [1.0] * 16), (3, rows[3][1])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(df, df.filter("vec_id % 100 = 0"), block_vectors=1000, block_queries=20).collect()
    wide, hits = matrix.astype(float), 0
    for q in range(0, 3000, 100):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(r.score == pytest.approx(distance[r.vec_id], rel=1e-12) for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 0), key=lambda r: r.rank)] == list(range(100, 110))
    assert {r.query_id for r in got} == set(range(0, 3000, 100))
