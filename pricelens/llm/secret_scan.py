"""Secrets in texts: known forms, and strings that look random.

Besides assignments, access keys and hex strings, every long enough string of
token characters is a candidate.  A window slides over it, and the Shannon
entropy of the window's characters is kept up by adjusting two counts per step.
What counts as random depends on the character class, as 16 hex digits cannot
be as varied as 64 characters.  Candidates on the allow-list are suppressed.
A secret is often glued to a name, a path or a placeholder, as in ``KEY=``, so
the parts of a string are candidates too, each with its own class.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind: string, start: long, end: long>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SEPARATE = bytes(c if c in _TOKEN else 32 for c in range(256))

#: Characters in the sliding window.
WINDOW = 20
#: Character classes, narrowest first, with the least bits per character that count as random.
#: Lower-case hex digits are a known form.
CLASSES = tuple((re.compile(r"[%s]{%d,}" % (kind, WINDOW)), least) for kind, least in (("0-9A-F", 3.0), ("A-Za-z0-9", 3.6), ("A-Za-z0-9+/_=-", 3.7)))
#: What parts a string into names and values: equals signs that are no padding, and whole words that are no hex digits.
_BETWEEN = re.compile(r"=+(?=[^=])|(?<![A-Za-z0-9+])(?=[A-Fa-f]*[G-Zg-z])(?:[A-Z]?[a-z]{3,}|[A-Z]{3,})(?![A-Za-z0-9+])")
#: Candidates that are no secrets: words and names without digits, numbers, UUIDs, paths of words, placeholders.
ALLOWED = (r"[A-Za-z+/_=-]+", r"[0-9+/_=-]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
           r"([a-z]+|[0-9]+)([/_=-]+([a-z]+|[0-9]+))+", r".*(EXAMPLE|example|XXXX|xxxx|placeholder).*")

_SHARE = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def random_parts(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Joined windows whose entropy is ``least_bits`` per character or more."""
    most = (math.log2(WINDOW) - least_bits) * WINDOW + 1e-9  # entropy falls as the sum of n log n over the counts rises
    counts = Counter(text[:WINDOW])
    total, start, end = sum(_SHARE[n] for n in counts.values()), None, 0
    for at in range(len(text) - WINDOW + 1):
        if at:
            old, new = text[at - 1], text[at + WINDOW - 1]
            n = counts[old]
            counts[old] = n - 1
            total += _SHARE[n - 1] - _SHARE[n]
            n = counts[new]
            counts[new] = n + 1
            total += _SHARE[n + 1] - _SHARE[n]
        if total <= most:
            if start is not None and at > end:
                yield start, end
                start = None
            start, end = at if start is None else start, at + WINDOW
    if start is not None:
        yield start, end


def candidates(text: str) -> Iterator[tuple[int, int, float]]:
    """All strings (start, end) that may be random, with the least bits of their
    class: the longest of each class, and the values in those of the widest."""
    for kind, least in CLASSES:
        for m in kind.finditer(text):
            yield *m.span(), least
            if kind is not CLASSES[-1][0] or not (between := [x.span() for x in _BETWEEN.finditer(text, *m.span())]):
                continue
            start = m.start()
            for stop, following in [*between, (m.end(), m.end())]:
                value = text[start:stop].lstrip("/_=-")
                if len(value) >= WINDOW:
                    yield stop - len(value), stop - len(value) + len(value.rstrip("/_-")), least
                start = following


def find_spans(text: str, raw: bytes, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by start and then kind."""
    found = []
    lowered = raw.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if max(map(len, raw.translate(_SEPARATE).split()), default=0) >= 16:
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        known, parts = list(found), set()
        for start, end, bits in candidates(text):
            if not allowed.fullmatch(text, start, end):
                parts.update((a + start, b + start) for a, b in random_parts(text[start:end], bits))
        last = None
        for a, b in sorted(parts):
            if any(start <= a and b <= end for _, start, end in known):
                continue
            if last and a <= last[2]:
                last = found[-1] = ("entropy", last[1], max(b, last[2]))
            else:
                found.append(last := ("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """A column with the spans of all secrets in ``text``: kind, start and end in
    code points, end exclusive, by start and then kind.

    Kinds are ``assign`` (a named secret with its value of 12 characters or more),
    ``access`` (AKIA keys of 18 or more), ``hex`` (16 or more digits), and
    ``entropy`` (random parts of other strings, or of values in them, that no
    pattern of ``allowed`` matches whole, and that lie in none of the other
    spans).  A null text has none.
    """
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = re.compile(pattern)
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                rows.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(text, text.encode(), known)])
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(scan, SPANS)(text)
