"""Benchmark passages in training texts, found by Wu-Manber search over words.

All windows of the benchmark's items are searched for at once.  A search
position looks at its last two words alone: a shift table says how far it can
move on without missing a window, which is nearly a whole window for most text.
Where the shift is zero, the hash of the two words selects the bucket of windows
that end with them, and those with the text's hash are compared directly.  Many
positions in different parts of the texts move in step, as numpy arrays.

A window is a place in the benchmark's text, so a benchmark takes about 15 times
its size in memory.  Larger ones are searched for in parts, one after the other,
and words that several parts hit count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import WordHashes, scramble
from pricelens.session import reliable_checkpoint

#: Words are runs of a-z, 0-9 and all beyond ASCII; A-Z becomes lower case.
_LETTERS = bytes(c if c in b"abcdefghijklmnopqrstuvwxyz0123456789" or c > 127 else 32 for c in bytes(range(256)).lower())
#: Positions that one search pointer covers, and bytes of text searched at once.
_PIECE, _AT_ONCE = 512, 2 << 20

#: Most places in a shift table.
_MOST_SHIFTS = 1 << 27

#: n_words, first and last word of each stretch that was hit, and the items' ids.
_PART = "struct<n_words: long, hits: array<long>, items: array<string>>"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


class Passages:
    """The words of benchmark items, one after the other."""

    def __init__(self, items: list[tuple[str | None, bytes]], hashes: WordHashes):
        self.ids = [item for item, _ in items]
        self.text = b" ".join(text for _, text in items)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *[hashes.of(text.split()) for _, text in items]])
        self.firsts = np.cumsum([0, *[text.count(b" ") + 1 for _, text in items]])
        gaps = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32)
        self.at = np.concatenate([[0], gaps + 1, [len(self.text) + 1]]).astype(np.uint32 if len(self.text) < 2**32 - 1 else np.int64)

    def windows(self, most: int) -> dict[int, np.ndarray]:
        """Where windows begin, by length: ``most`` words, or all of a shorter item."""
        sizes = np.diff(self.firsts)
        out = {n: self.firsts[:-1][sizes == n] for n in np.unique(sizes[sizes < most]).tolist()}
        if (long := sizes >= most).any():
            places = np.ones(len(self.hashes), bool)
            for back in range(1, most):  # a window does not reach into the next item
                places[self.firsts[1:][sizes >= back] - back] = False
            out[most] = np.flatnonzero(places & np.repeat(long, sizes))
        return out

    def words(self, first: int, n: int) -> bytes:
        return self.text[self.at[first]:self.at[first + n] - 1]

    def items(self, firsts: np.ndarray) -> set[str]:
        found = (self.ids[i] for i in np.unique(np.searchsorted(self.firsts, firsts, side="right") - 1).tolist())
        return {item for item in found if item is not None}


class WindowSearch:
    """Search for the windows of one length that begin at ``firsts``."""

    def __init__(self, passages: Passages, firsts: np.ndarray, length: int):
        self.passages, self.length, self.block = passages, length, min(2, length)
        most = length - self.block + 1
        entries = most * len(firsts)  # a large benchmark gets a fuller table
        size = min(_MOST_SHIFTS, 1 << max(12, min(8 * entries, max(1 << 22, entries)).bit_length()))
        self.mask, self.shift = np.uint64(size - 1), np.full(size, most, np.min_scalar_type(most))
        for shift in range(most - 1, -1, -1):  # smaller shifts replace larger ones
            blocks = self._blocks(passages.hashes, firsts + length - 1 - shift)
            self.shift[(blocks & self.mask).astype(np.int64)] = shift
        whole = self._whole(passages.hashes, firsts)
        order = np.lexsort((whole, blocks))
        self.suffixes, self.whole, self.firsts = blocks[order], whole[order], firsts[order]

    def _blocks(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = hashes[ends]
        return scramble(last if self.block == 1 else scramble(hashes[ends - 1]) + last)

    def _whole(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        out = hashes[firsts]
        for i in range(1, self.length):
            out = scramble(out) + hashes[firsts + i]
        return out

    def find(self, words: list[bytes], hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(first word, equal windows) for each window found in the documents between ``starts`` and ``ends``."""
        spans = [(i, min(i + _PIECE, b)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
                 for i in range(a + self.length - 1, b, _PIECE)]
        if not spans:
            return
        at, stop = np.array(spans, np.int64).T
        while len(at):
            blocks = self._blocks(hashes, at)
            shift = self.shift[(blocks & self.mask).astype(np.int64)]
            ending = np.flatnonzero(shift == 0)
            low, high = (np.searchsorted(self.suffixes, blocks[ending], side=side) for side in ("left", "right"))
            some = low < high
            firsts = at[ending[some]] - self.length + 1
            for first, a, b, own in zip(firsts.tolist(), low[some].tolist(), high[some].tolist(), self._whole(hashes, firsts), strict=True):
                same = self.firsts[a + np.searchsorted(self.whole[a:b], own):a + np.searchsorted(self.whole[a:b], own, side="right")]
                if len(same):
                    text = b" ".join(words[first:first + self.length])
                    equal = [i for i in same.tolist() if self.passages.words(i, self.length) == text]
                    if equal:
                        yield first, np.array(equal)
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """(id, words) of the items with any words, in parts of about ``part_bytes``."""
    part, size = [], 0
    for item, text in benchmark.toLocalIterator():
        words = b" ".join(split_words(text.encode() if text else None))
        if part and size + len(words) > part_bytes:
            yield part
            part, size = [], 0
        if words:
            part.append((item, words))
            size += len(words)
    yield part


def _search(items: list[tuple[str | None, bytes]], window: int):
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = WordHashes()
        passages = Passages(items, table)
        searches = [WindowSearch(passages, firsts, n) for n, firsts in passages.windows(window).items()]
        for texts, before in batches:
            rows, part, size = [], [], 0
            for text, own in zip(texts.cast(pa.binary()), before, strict=True):
                part.append((text.as_py(), own.as_py()))
                size += len(part[-1][0] or b"")
                if size > _AT_ONCE:
                    rows += search_texts(part, searches, table)
                    part, size = [], 0
            rows += search_texts(part, searches, table)
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(search, _PART)


def search_texts(texts: list[tuple[bytes | None, dict | None]], searches: list[WindowSearch], table: WordHashes) -> list[dict]:
    """What each text has of the windows, added to what was found in it before."""
    split = [split_words(t) for t, _ in texts]
    words = [w for own in split for w in own]
    ends = np.cumsum([len(own) for own in split], dtype=np.int64)
    starts = ends - [len(own) for own in split]
    hit, items = np.zeros(len(words), bool), defaultdict(set)
    hashes = table.of(words)
    for i, (_, before) in enumerate(texts):
        if before:
            items[i].update(before["items"])
            for a, b in zip(before["hits"][::2], before["hits"][1::2], strict=True):
                hit[starts[i] + a:starts[i] + b + 1] = True
    for search in searches:
        for first, found in search.find(words, hashes, starts, ends):
            hit[first:first + search.length] = True
            items[int(np.searchsorted(ends, first, side="right"))].update(search.passages.items(found))
    rows = []
    for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0))
        edges[1::2] -= 1
        rows.append({"n_words": b - a, "hits": edges.tolist(), "items": sorted(items.get(i, ()))})
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 10, part_bytes: int = 32 << 20, into: str = "found") -> DataFrame:
    """Add column ``into`` with what a text shares with the benchmark: n_words, n_hit
    (words inside any occurrence of a window) and items (their ids as text, sorted).

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one.  Null texts have no words, and an item without an id counts in n_hit alone.
    Every task gets ``part_bytes`` of the benchmark's text at once; the documents are
    searched once for each part, whose results are stored in between.
    """
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(_PART).alias("found"))
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))
    for number, part in enumerate(_parts(items, part_bytes)):
        rows = reliable_checkpoint(rows) if number else rows
        rows = rows.select("row", _search(part, window)(F.col("row")[text_col], F.col("found")).alias("found"))
    hits = F.aggregate("found.hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("sign")), lambda got, x: F.struct(
        (got["n"] - got["sign"] * x + F.when(got["sign"] < 0, 1).otherwise(0)).alias("n"), (-got["sign"]).alias("sign")))["n"]
    return rows.select("row.*", F.struct("found.n_words", hits.alias("n_hit"), "found.items").alias(into))
