"""Removal of passages that an earlier document already has.

A window of consecutive words can only be repeated if shorter runs inside it
are.  So the search goes by levels of doubling length: each window stands for
its smallest-hashed run of the level's length; windows whose run occurs in one
document alone are given up, and the others go on to runs of twice that length,
until the windows themselves are compared or none is left.  Only about a
quarter of all positions have such a run at the first level, and unrepeated text ends there.
Longer repeats need no further level, as their windows cover them.

Runs are compared by 64-bit hashes of whole word sequences; a window is removed
only if its hashes at every level are found again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm import shards
from pricelens.llm.words import WordHashes, runs, scramble, sliding_min

#: Shorter runs are too common to rule anything out.
SHORTEST_RUN = 6

RESULT = "kept_text string, n_words long, n_removed long"


def run_lengths(window: int) -> list[int]:
    """The levels' lengths, each about twice the one before; the last is ``window``."""
    lengths = [window]
    while math.ceil(lengths[0] / 2) >= SHORTEST_RUN:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


class _Windows:
    """All windows of a shard: their run at a level, and their document's rank by id."""

    def __init__(self, shard: pa.Table, window: int):
        self.window, table = window, WordHashes()
        self.ids, self.words, self.hashes, ranks = [], [], [], []
        for doc_id, text in shards.documents(shard):
            words = text.split()
            ranks.append(ranks[-1] + (doc_id != self.ids[-1]) if ranks else 0)
            self.ids.append(doc_id)
            self.words.append(words)
            self.hashes.append(table.of(words))
        counts = [max(0, len(h) - window + 1) for h in self.hashes]
        self.ends = np.cumsum(counts)
        self.rank = np.repeat(np.array(ranks, np.int32), counts)

    def keys(self, length: int) -> np.ndarray:
        found = [sliding_min(runs(h, length), self.window - length + 1) for h in self.hashes if len(h) >= self.window]
        return scramble(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _known(answers: pa.Table) -> np.ndarray:
    """The sorted keys in a shard's answers; buckets are ranges of keys."""
    rows = sorted(zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist(), strict=True))
    return np.concatenate([shards.unpack_sorted(x) for _, x in rows]) if rows else np.empty(0, np.uint64)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _ask(length: int, before: int | None, window: int, buckets: int):
    """A level's requests from the windows that the level before has left."""
    def ask(shard: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        if not len(shard):
            return shards.requests(0, np.empty(0, np.uint64), np.empty(0, np.uint8), buckets)
        all_windows = _Windows(shard, window)
        keys, rank = all_windows.keys(length), all_windows.rank
        if before:
            left = _among(all_windows.keys(before), _known(answers))
            keys, rank = keys[left], rank[left]
        distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
        last = np.zeros(len(distinct), np.int32)
        last[place] = rank  # ranks rise, so the last document's stays
        return shards.requests(shard["shard"][0].as_py(), distinct, (last != rank[first]).astype(np.uint8), buckets)
    return (lambda shard: ask(shard)) if before is None else ask


def _resolve(earlier: bool, nulls: int):
    """Each shard's keys that a shard before it has (``earlier``), or that two
    documents anywhere have.  Nothing is before the first ``nulls`` shards."""
    def resolve(bucket: pa.Table) -> pa.Table:
        rows = sorted(zip(bucket["shard"].to_pylist(), bucket["keys"].to_pylist(), bucket["extra"].to_pylist(), strict=True))
        keys = [shards.unpack_sorted(k) for _, k, _ in rows]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        found = np.zeros(len(every), bool)
        found[order[1:]] = same
        if earlier:
            found[:sum(len(k) for (shard, _, _), k in zip(rows, keys, strict=True) if shard < nulls)] = False
        else:
            found[order[:-1]] |= same
            found |= np.concatenate([shards.unpack(x, np.uint8) for _, _, x in rows]).astype(bool)
        number, at, out = bucket["bucket"][0].as_py(), 0, []
        for (shard, _, _), own in zip(rows, keys, strict=True):
            if (hit := found[at:at + len(own)]).any():
                out.append((shard, number, shards.pack_sorted(own[hit])))
            at += len(own)
        return shards.answers(out)
    return resolve


def _cut(window: int):
    """Take out every word covered by a window that an earlier document has."""
    def cut(shard: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts, totals, removed = [], [], [], []
        if len(shard):
            w = _Windows(shard, window)
            keys = w.keys(window)
            hit = _among(keys, _known(answers))
            _, first, place = np.unique(keys, return_index=True, return_inverse=True)
            hit |= w.rank[first][place] < w.rank
            at = 0
            for doc_id, words, end in zip(w.ids, w.words, w.ends.tolist(), strict=True):
                starts = np.flatnonzero(hit[at:end])
                at = end
                if len(starts):
                    edges = np.zeros(len(words) + 1, np.int32)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    covered = np.cumsum(edges[:-1]) > 0
                    kept = [x for x, c in zip(words, covered.tolist(), strict=True) if not c]
                else:
                    kept = words
                ids.append(doc_id)
                texts.append(b" ".join(kept))
                totals.append(len(words))
                removed.append(len(words) - len(kept))
        return pa.table({"id": pa.array(ids, pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur
    in a document with a smaller id.

    Returns one row per document: the id, kept_text (words joined by one
    space), n_words and n_removed.  Words are separated by ASCII white space and
    compared as they are.  Windows are judged on the input, not on what is left.
    A null text has no words; rows with equal ids count as one document, and a
    null id as the smallest.  Other columns are ignored.
    """
    texts, buckets, nulls = shards.pack_documents(docs, id_col, text_col)
    by_shard, answers, before = texts.groupBy("shard"), None, None
    for length in run_lengths(window):
        ask = _ask(length, before, window, buckets)
        asked = (by_shard.applyInArrow(ask, shards.REQUESTS) if before is None
                 else by_shard.cogroup(answers.groupBy("shard")).applyInArrow(ask, shards.REQUESTS))
        answers = asked.groupBy("bucket").applyInArrow(_resolve(length == window, nulls), shards.ANSWERS)
        before = length
    return (by_shard.cogroup(answers.groupBy("shard")).applyInArrow(_cut(window), f"id long, {RESULT}")
            .withColumnRenamed("id", id_col))
