"""Personal data in texts: fixed patterns, and a trained tagger for the rest.

Emails, IP addresses, card numbers and phone numbers in their usual forms are
found by pattern. A linear-chain conditional random field over word shapes adds
what people write differently ("jane at mail dot example dot org", a phone
number without country code). It is trained from a small labelled table and
decoded by Viterbi for many stretches of text at once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from payscreen.llm.crf_examples import EXAMPLES
from payscreen.llm.rows import add_columns

KINDS = ("email", "ip", "card", "phone")
#: What the tagger finds is reported under names of its own.
TAGS = ("", *(f"likely_{k}" for k in KINDS))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins where its run of digits does, so later digits need no look.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost emails; each @ is looked at once, with the characters before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def patterns(text: str) -> dict[str, list[Span]]:
    """Spans (start, end) of each kind; a match that fails its check is dropped."""
    parts = lambda m: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
    card = lambda d: 16 <= len(d) <= 19 and luhn(d)
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if parts(m)],
        "card": [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and card(_digits(m[0]))],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }


_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
# Personal data that the tagger knows holds a digit or some form of @.
_MARK = re.compile(r"[0-9]+|@|[\[({]\s?at\s?[\])}]|\bat\s[\w.-]+\s(?:dot|\.)\s", re.ASCII | re.IGNORECASE)
#: Characters around a mark that the tagger reads.
REACH = 40


def _stretches(text: str) -> Iterator[list[re.Match]]:
    """Tokens of each stretch of text that lies within reach of a mark."""
    start = end = -1
    for m in _MARK.finditer(text):
        if m.start() - REACH > end:
            if end >= 0:
                yield list(_TOKEN.finditer(text, start, end))
            start = max(0, m.start() - REACH)
        end = m.end() + REACH
    if end >= 0:
        yield list(_TOKEN.finditer(text, start, end))


def _views(token: str) -> tuple[str, str]:
    """A token's shape, and its word if that is short."""
    if token.isdigit():
        return f"d{min(len(token), 9)}", "0"
    if not token.isalpha():
        return token, token
    case = "X" if token.isupper() else "Xx" if token[0].isupper() else "x"
    return case + str(min(len(token), 6)), token.lower() if len(token) <= 9 else "long"


class Tagger:
    """The random field: scores of views at offsets -2 to 2, and of tag pairs."""

    def __init__(self) -> None:
        self.row: dict[tuple[int, str], int] = {}
        self.weight = np.zeros((1, len(TAGS)))
        self.pair = np.zeros((len(TAGS), len(TAGS)))

    def rows(self, tokens: list[str], grow: bool = False) -> np.ndarray:
        """For each token, the weight rows of what it sees; 0 for the unknown."""
        seen = [_views(t) for t in tokens]
        out = np.zeros((len(tokens), 10), np.int64)
        for i in range(len(tokens)):
            for k in range(10):
                j = i + k // 2 - 2
                key = (k, seen[j][k % 2] if 0 <= j < len(seen) else "")
                out[i, k] = self.row.setdefault(key, len(self.row) + 1) if grow else self.row.get(key, 0)
        return out

    def fit(self, examples: list[tuple[list[str], list[int]]], epochs: int = 40, rate: float = 0.2, decay: float = 1e-3) -> None:
        """Gradient ascent on the likelihood, example by example."""
        data = [(self.rows(tokens, grow=True), np.array(tags)) for tokens, tags in examples]
        self.weight = np.zeros((len(self.row) + 1, len(TAGS)))
        rng = np.random.default_rng(0)
        for epoch in range(epochs):
            step = rate / (1 + epoch / 10)
            for i in rng.permutation(len(data)):
                rows, tags = data[i]
                score = self.weight[rows].sum(1)
                ahead, behind = score.copy(), np.zeros_like(score)
                for t in range(1, len(tags)):
                    ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.pair, 0)
                for t in range(len(tags) - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(self.pair + score[t + 1] + behind[t + 1], 1)
                total = np.logaddexp.reduce(ahead[-1])
                miss = -np.exp(ahead + behind - total)
                miss[np.arange(len(tags)), tags] += 1
                np.add.at(self.weight, rows, step * miss[:, None])
                both = ahead[:-1, :, None] + self.pair + (score + behind)[1:, None] - total
                self.pair -= step * np.exp(both).sum(0)
                np.add.at(self.pair, (tags[:-1], tags[1:]), step)
                self.weight *= 1 - step * decay
        self.weight[0] = 0

    def decode(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each sequence, all sequences at once."""
        length = np.array([len(r) for r in rows])
        score = np.zeros((len(rows), length.max(), len(TAGS)))
        for i, r in enumerate(rows):
            score[i, : len(r)] = self.weight[r].sum(1)
        came = np.zeros(score.shape, np.int8)
        best = score[:, 0]
        last = best.copy()
        for t in range(1, score.shape[1]):
            ways = best[:, :, None] + self.pair
            came[:, t] = ways.argmax(1)
            best = ways.max(1) + score[:, t]
            last[length == t + 1] = best[length == t + 1]
        tags = np.zeros(score.shape[:2], np.int8)
        at = last.argmax(1)
        for t in range(score.shape[1] - 1, -1, -1):
            tags[:, t] = at
            at = np.where(t < length, came[np.arange(len(rows)), t, at], at) if t else at
        return [tags[i, :n] for i, n in enumerate(length)]


def plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a span that the tagger chose has the parts that its kind needs."""
    span = text[start:end]
    if kind == "likely_email":
        return bool(re.search(r"@|\bat\b", span, re.IGNORECASE)) and bool(re.search(r"\w[^\w]*\.[^\w]*\w|\bdot\b", span, re.IGNORECASE)) and "\n" not in span
    if re.search(r"[^\W\d]", span) or text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    digits, numbers = _digits(span), re.findall("[0-9]+", span)
    if kind == "likely_ip":
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return (13 <= len(digits) <= 19 if kind == "likely_card" else 7 <= len(digits) <= 15) and len(numbers) > 1


def labelled(table: str) -> list[tuple[list[str], list[int]]]:
    """Tokens and tags of marked-up example sentences."""
    out = []
    for line in table.strip().splitlines():
        tokens: list[str] = []
        tags: list[int] = []
        for kind, inside, plain in re.findall(r"\{(\w+)\|((?:[^{}]|\{\w+\})*)\}|((?:[^{]|\{(?!\w+\|))+)", line):
            found = [m[0] for m in _TOKEN.finditer(inside or plain)]
            tokens += found
            tags += [KINDS.index(kind) + 1 if kind else 0] * len(found)
        out.append((tokens, tags))
    return out


@lru_cache(1)
def default_tagger() -> Tagger:
    tagger = Tagger()
    tagger.fit(labelled(EXAMPLES))
    return tagger


def likely(texts: list[str], tagger: Tagger) -> list[dict[str, list[Span]]]:
    """Spans that the tagger finds in each text; neighbours with one tag form a span."""
    found: list[dict[str, list[Span]]] = [{} for _ in texts]
    held = [(i, tokens) for i, text in enumerate(texts) for tokens in _stretches(text) if tokens]
    held.sort(key=lambda x: len(x[1]))
    while held:
        longest = len(held[-1][1])
        group = held[-max(1, 100_000 // longest) :]
        del held[-len(group) :]
        for (i, tokens), tags in zip(group, tagger.decode([tagger.rows([m[0] for m in t]) for _, t in group])):
            cuts = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                kind, span = TAGS[tags[a]], (tokens[a].start(), tokens[b - 1].end())
                if kind and plausible(kind, texts[i], *span):
                    found[i].setdefault(kind, []).append(span)
    return found


def clear_of(taken: list[Span]) -> Callable[[Span], bool]:
    """A test whether a span overlaps none of ``taken``."""
    taken = sorted(taken)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def clear(span: Span) -> bool:
        before = bisect_left(starts, span[1])
        return not before or reach[before - 1] <= span[0]

    return clear


def digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find(texts: list[str], tagger: Tagger) -> list[tuple]:
    out = []
    for text, more in zip(texts, likely(texts, tagger)):
        base = patterns(text)
        spans = [(k, *s) for k in KINDS for s in base[k]]
        clear = clear_of([s for k in KINDS for s in base[k]])
        extra = [(k, *s) for k in TAGS[1:] for s in more.get(k, []) if clear(s)]
        line = digest(spans)
        out.append((*(len(base[k]) for k in KINDS), hashlib.sha256(line.encode()).hexdigest(), digest(spans + extra)))
    return out


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, tagger: Tagger | None = None) -> DataFrame:
    """``keep`` (default: all columns) of ``docs`` with the personal data in ``text``.

    n_email, n_ip, n_card and n_phone count the pattern matches, ``base_sha256``
    digests them, and ``spans`` lists them and then the tagger's additions as
    kind:start:end in code points. An addition never overlaps a pattern match.
    Null and empty texts hold nothing. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    made = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return add_columns(docs, "text", made, lambda texts: find(texts, shared.value), keep)
