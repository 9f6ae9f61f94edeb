"""Aligned tokens against a plain reading with the tokenizers' own libraries."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from payscreen.llm import token_links

FOLDER = os.environ["TOKENIZER_DIR"]


def plain(texts):
    """(n_a, n_b, n_groups, n_links, hash, n_best, count_sum) of every text."""
    a_tok = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_tok.encode_special_tokens = True
    b_tok = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    size = {i: len(t) for t, i in token_links.byte_tokens(f"{FOLDER}/byte_bpe_50k.json").items()}
    made = []
    for text in texts:
        a = a_tok.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        pieces = [b_tok.id_to_piece(i) for i in b]
        spelt = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(spelt) != f" {text}".encode():
            made.append((0, 0, [], []))
            continue
        ends_a, ends_b = [0], [0]
        for i in a:
            ends_a.append(ends_a[-1] + size[i])
        for s in spelt:
            ends_b.append(ends_b[-1] + len(s))
        links = [(a[i], b[k]) for i in range(len(a)) for k in range(len(b)) if ends_a[i] < ends_b[k + 1] and ends_b[k] < ends_a[i + 1]]
        cuts = sorted(set(ends_a) & set(ends_b))
        inside = lambda ids, ends, p, q: ",".join(str(x) for x, e in zip(ids, ends[1:]) if p < e <= q)
        groups = [inside(a, ends_a, p, q) + "|" + inside(b, ends_b, p, q) for p, q in zip(cuts, cuts[1:])]
        made.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in made for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for n_a, n_b, groups, links in made
    ]


def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "a", "  two  spaces\n\n\tand tabs ", "<|endoftext|> </s> <s>", "▁mark", "é é 𝄞𝄞  x　", "don't 12345", "\x00\x07 nul"]
    parts = ["ther", "ing", " the", " ", "é", "\n", "qu", ".", " 42", "漢字", "!!", " it's", "ß"]
    return odd + ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(60)] + ["so far " * 900, "so far so"]


def test_links_equal_plain_reading(spark, monkeypatch):
    rows = [(i, t, 7) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Pairs int")
    want = plain([t or "" for _, t, _ in rows])
    columns = "n_a n_b n_groups n_links groups_sha256 n_best count_sum".split()
    for pairs in (token_links.PAIRS, 100):
        monkeypatch.setattr(token_links, "PAIRS", pairs)
        got = {r.doc_id: tuple(r[c] for c in columns) for r in token_links.link_tokens(docs, keep=["doc_id", "Pairs"]).collect()}
        assert [got[i] for i, *_ in rows] == want


def test_without_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_links.link_tokens(empty).collect() == []
    blank = spark.createDataFrame([(None, None), (1, "")], "doc_id bigint, text string")
    assert [(r.n_a, r.n_links, r.groups_sha256, r.count_sum) for r in token_links.link_tokens(blank).collect()] == [(0, 0, "", 0)] * 2


def test_remembered_windows_take_little_room():
    rng = random.Random(6)
    # Words made up for the test, so that hardly any window recurs.
    words = [" ".join("".join(rng.choices("aeioubdgklmnprst", k=9)) for _ in range(500)) for _ in range(20)]
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        aligner = token_links.Aligner(token_links.byte_tokens(f"{FOLDER}/byte_bpe_50k.json"), file.read())
    aligner.block(words[:1])
    tracemalloc.start()
    before = len(aligner.groups)
    aligner.block(words[1:])
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 500 * (len(aligner.groups) - before)
