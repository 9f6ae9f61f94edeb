"""Secrets in texts: fixed patterns, and credentials whose parts stand together.

Assigned secrets, cloud access keys and long hexadecimal strings are found by
pattern. A credential also comes in parts that mean little alone: an account or
client identifier, a random-looking string, a service address. Such weak
candidates are joined with each other and with the pattern matches by interval:
each part reaches a fixed number of characters to both sides within its scope,
the lines between two blank ones. A weak candidate is reported only where the
reach of a part of another role meets its own.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from payscreen.llm.pii import Span, clear_of, digest
from payscreen.llm.rows import add_columns

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Shorter runs would be dropped, so only long ones are looked for.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_ENDPOINT = re.compile(r"\b(?:https?|s3|ftp|jdbc|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]++")
_IDENTIFIER = re.compile(
    r"(?ai:\b(?:user(?:name)?|login|account|client_?id|access_?id|key_?id|tenant))[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9@_.-]{3,})"
)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_-])")
_SCOPE = re.compile(r"\n[\t\r ]*+\n")

#: Role of each kind in a credential.
ROLES = {"assign": "secret", "hex": "secret", "weak_secret": "secret", "access": "id", "weak_id": "id", "endpoint": "endpoint"}
#: Characters to either side within which parts belong together.
REACH = 100


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches (kind, start, end) by start, then kind as listed."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def random_looking(word: str) -> bool:
    """Letters of both cases and digits, spread as in a random string."""
    if not (re.search("[a-z]", word) and re.search("[A-Z]", word) and len(re.findall("[0-9]", word)) > 1):
        return False
    entropy = -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values())
    return entropy > 0.8 * math.log2(min(len(word), 62))


def weak_parts(text: str) -> list[tuple[str, int, int]]:
    """Parts that are reported only together with others."""
    found = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
    if "=" in text or ":" in text:
        found += [("weak_id", *m.span(1)) for m in _IDENTIFIER.finditer(text)]
    return found + [("weak_secret", *m.span()) for m in _RANDOM.finditer(text) if random_looking(m[0])]


def _follows(parts: list[tuple[int, int, int, str]]) -> list[bool]:
    """Whether each (start, end, scope, role), in order of start, has a part of another role shortly before it.

    Only parts that end before it starts count: a link and a piece of the same
    link say nothing about each other.
    """
    open_parts: list[tuple[int, int, str]] = []
    ended: dict[tuple[int, str], int] = {}
    found = []
    for start, end, scope, role in parts:
        while open_parts and open_parts[0][0] <= start:
            at, *where = heapq.heappop(open_parts)
            ended[tuple(where)] = at
        others = (ended.get((scope, r)) for r in set(ROLES.values()) - {role})
        found.append(any(at is not None and start - at <= 2 * REACH for at in others))
        heapq.heappush(open_parts, (end, scope, role))
    return found


def linked(text: str, base: list[tuple[str, int, int]], weak: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The weak parts that another role's part meets in their scope, without overlapping it.

    One sweep in each direction keeps the nearest part of every role, so the
    join does not compare all parts of a scope.
    """
    breaks = [m.start() for m in _SCOPE.finditer(text)]
    parts = [(start, end, bisect.bisect_left(breaks, start), ROLES[kind], (kind, start, end)) for kind, start, end in base + weak]
    met = set()
    for way in (parts, [(-end, -start, *rest) for start, end, *rest in parts]):
        way = sorted(way)
        met |= {p[4] for p, near in zip(way, _follows([p[:4] for p in way])) if near}
    return [part for part in weak if part in met]


def find(texts: list[str]) -> list[tuple]:
    out = []
    for text in texts:
        base = patterns(text)
        clear = clear_of([s[1:] for s in base])
        weak = [s for s in weak_parts(text) if clear(s[1:])]
        extra = linked(text, base, weak) if weak else []
        count = Counter(s[0] for s in base)
        spans = sorted(base + extra, key=lambda s: (s[1], list(ROLES).index(s[0])))
        line = digest(base)
        out.append((*(count[k] for k in KINDS), hashlib.sha256(line.encode()).hexdigest(), digest(spans)))
    return out


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of ``docs`` with the secrets in ``text``.

    n_assign, n_access and n_hex count the pattern matches, ``base_sha256``
    digests them, and ``spans`` lists them together with the linked weak parts
    (endpoint, weak_id, weak_secret) as kind:start:end in code points, by start.
    A weak part never overlaps a pattern match. Null and empty texts hold
    nothing. Columns with these names are replaced.
    """
    made = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return add_columns(docs, "text", made, find, keep)
