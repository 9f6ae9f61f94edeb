"""The backoff model against plain counts, and its probabilities against their sum."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from payscreen.llm import katz

DOCS = "doc_id bigint, text string, Score int"


def tokens(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None]


def scored(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    return {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 3 != 1).collect()}


def test_base_scores_and_counts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("The the cat Sat on É é mat x".split(" "), k=rng.randrange(30))), 1) for i in range(90)]
    rows += [(91, None, 1), (93, "", 1), (94, "never\tmet\nbefore", 1), (95, "far " * 5000, 1)]
    counts = Counter(t for i, text, _ in rows if i % 3 != 1 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    got = scored(spark, rows)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        r, found = got[i], tokens(text)
        assert (r.trained, r.n_tokens, r.train_tokens) == (i % 3 != 1, len(found), total)
        assert r.n_known == sum(counts[t] > 0 for t in found)
        want = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in found)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0


def plain_model(texts):
    """The model as a function of (first word, second word), and its words; None is an end."""
    pairs = Counter((h, w) for t in texts for h, w in zip([None, *t], t))
    single = Counter(w for t in texts for w in t)
    kept, kept_pairs = (katz.discounts(np.bincount(np.minimum(list(c.values()), 6), minlength=7)) for c in (single, pairs))
    total = sum(single.values()) + 1
    alone = {w: kept[min(n, 6)] * n / total for w, n in single.items()}
    alone["unknown"] = 1 - sum(alone.values())

    def probability(h, w):
        less = {x: kept_pairs[min(pairs[h, x], 6)] * pairs[h, x] for x in alone if pairs[h, x]}
        if w in less:
            return less[w] / (single[h] + 1)
        free = 1 + sum(pairs[h, x] - n for x, n in less.items())
        return free / (1 - sum(alone[x] for x in less)) * alone[w] / (single[h] + 1)

    return probability, alone


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(9)
    common = [1 / (k + 5) for k in range(40)]
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(40)], common, k=40)), 0) for i in range(60)]
    rows += [(61, "w1 unknown w2 unknown unknown", 0), (64, "", 0)]
    probability, words = plain_model([tokens(t) for i, t, _ in rows if i % 3 != 1])
    for h in (None, "w0", "w39", "unknown"):
        assert math.isclose(sum(probability(h, w) for w in words), 1, rel_tol=1e-9)
    got = scored(spark, rows)
    for i, text, _ in rows:
        found = tokens(text)
        assert math.isclose(got[i].score, sum(math.log10(probability(h, w)) for h, w in zip([None, *found], found)), rel_tol=1e-9)


def test_followers_add_up_to_one_however_they_are_spread():
    """Every word after every word, each as a text of its own; the last word is unknown."""
    rng, n = random.Random(4), 50
    walk = [*range(n), *[rng.randrange(n) ** 2 // n for _ in range(4000)]]
    drawn, seen = Counter(zip(walk, walk[1:] + walk[:1])), np.bincount([*walk, n]) - np.eye(n + 1, dtype=int)[n]
    table = np.zeros((2, 7))
    for c in seen:
        table[:, min(c, 6)] += 1, c
    model = katz.Words(table)
    first, second = np.divmod(np.arange((n + 1) ** 2), n + 1)
    times = np.array([drawn[h, w] for h, w in zip(first.tolist(), second.tolist())])
    for parts in (1, 4, 30):
        place, spread = katz._place(first, second, seen[first], seen[second], model, parts)
        total, rows, known = np.zeros(n + 1), {}, []
        for part in np.unique(place):
            here = np.flatnonzero(place == part)
            one = np.ones(len(here))
            columns = first[here], seen[first[here]], one, second[here], seen[second[here]], np.arange(len(here)), times[here], one, katz._steps(np.arange(len(here)))
            row = katz._row(katz._PAIRS, [int(part), 0, *[katz._packed(c) for c in columns], np.zeros(0), np.zeros(0, np.int32)])
            rows[part] = pa.Table.from_batches([row]), here
            known.append(katz._followed(model, parts)(rows[part][0]).to_pandas())
        known = pd.concat(known)
        known[katz._SUMS] = known.groupby("word", dropna=False)[katz._SUMS].transform("sum")
        for part, (row, here) in rows.items():
            told = pa.Table.from_pandas(known[known["part"] == part].astype({"word": "Int64"}), preserve_index=False)
            score = katz._unpacked(katz._scores(model)(row, told)["score"][0].as_py()) * katz.UNIT
            total += np.bincount(first[here], 10**score, n + 1)
        assert np.allclose(total, 1, rtol=1e-8) and (spread.max() > 1) == (parts > 1)


def test_scores_do_not_depend_on_the_number_of_parts(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(60)), 0) for i in range(90)]
    whole = scored(spark, rows)
    monkeypatch.setattr(katz, "PART", 300)
    spread = scored(spark, rows)
    assert all(math.isclose(whole[i].score, spread[i].score, rel_tol=1e-7) for i in whole)


def test_held_out_texts_score_better_than_by_single_words(spark):
    rng = random.Random(1)
    after = {w: rng.sample(range(200), 4) for w in range(200)}
    rows = []
    for i in range(600):
        word, text = rng.randrange(200), []
        for _ in range(50):
            text.append(f"w{word}")
            word = rng.choice(after[word])
        rows.append((i, " ".join(text), 0))
    got = scored(spark, rows)
    held = [r for r in got.values() if not r.trained]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    assert scored(spark, []) == {}
    assert scored(spark, [(1, "a b", 0), (4, None, 0)])[1].n_known == 0
