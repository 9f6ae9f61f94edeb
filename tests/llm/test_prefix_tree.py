"""The tree of shared beginnings against a plain walk over all beginnings."""

import hashlib
import random
from collections import defaultdict

from payscreen.llm.prefix_tree import prefix_tree

TURNS = "conv_id bigint, turn bigint, role string, text string, n_convs string"


def plain(conversations):
    """The same rows, from every beginning of every conversation (id: list of turns)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[x] for x in children[p]) or 1
        saved[p] = sum(saved[x] for x in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    out = set()
    for p, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(p))))
        parent = min(members[p[:-1]]) if p else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(ids), len(p), parent, len(ids), len(children[p]), leaves[p], saved[p], sha))
    return out


def rows(conversations):
    return [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]


def test_tree_equals_plain_walk(spark):
    rng = random.Random(3)
    # Made-up chat turns: few different ones, so conversations often agree for long.
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é𝄞x" * 9), ("user", "hi there")]
    made = [[]]
    for _ in range(299):
        made.append(rng.choice(made)[: rng.randrange(12)] + rng.choices(said, k=rng.choice([0, 0, 1, 2, 9])))
    rng.shuffle(made)
    conversations = dict(enumerate(made, 95))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_tree(spark.createDataFrame(rows(conversations), TURNS), ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(conversations)


def test_copies_nulls_and_repeated_turns(spark):
    turns = [(1, None, None, None, None), (1, 0, "user", "a", None), (2, -5, "", "", None), (2, 9, "user", "a", None)]
    turns += [(3, 1, "user", "b", None)] * 2 + [(None, 1, "user", "lost", None)]
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(turns, TURNS)).collect()}
    assert got == plain({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("user", "b")] * 2})


def test_many_ids_at_one_end(spark):
    ids = spark.range(30_000).withColumnRenamed("id", "conv_id")
    turns = ids.selectExpr("conv_id", "0L turn", "'user' role", "if(conv_id < 29000, 'a', 'b') text")
    got = {r.depth * 10 + r.n_children: r for r in prefix_tree(turns).collect() if r.conv_id == 0}
    assert got[2].n_leaves == 2 and got[2].saved_tokens == 29_998 and got[10].n_convs == 29_000
    assert got[10].ends_sha256 == hashlib.sha256(",".join(map(str, range(29_000))).encode()).hexdigest()


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
