"""Deduplication of texts, passages and near-copies against brute force."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from pricelens.llm import shards, simhash
from pricelens.llm.exact_dedup import chunks, deduplicate
from pricelens.llm.simhash import near_duplicate_groups
from pricelens.llm.substring_dedup import remove_repeated_passages, run_lengths

from . import corpus


@pytest.mark.parametrize("bits", [64, 3], ids=["identifiers", "clashing identifiers"])
def test_exact_copies(spark, bits):
    groups = {}
    for doc_id, text, *_ in corpus.rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    got = {r.doc_id: tuple(r)[1:] for r in deduplicate(corpus.frame(spark), identifier_bits=bits).collect()}
    assert got == {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}


def test_exact_copies_without_ids(spark):
    found = [(None, "a b", "", "", 0), (4, "a  b", "", "", 0), (None, "c", "", "", 0)]
    got = sorted(map(str, (tuple(r)[:4] for r in deduplicate(corpus.frame(spark, found)).collect())))
    assert got == ["(4, 4, 2, True)", "(None, 4, 2, False)", "(None, None, 1, True)"]


def test_chunks_follow_the_text():
    data = np.random.default_rng(3).integers(97, 123, 200_000, dtype=np.uint8).tobytes()
    cut, moved = chunks(data), chunks(b"some words before " + data)
    assert b"".join(cut) == data and len(cut) > 8
    assert len(set(cut) & set(moved)) >= len(cut) - 2


@pytest.mark.parametrize("window", [13, 2, 30])
def test_repeated_passages(spark, window):
    docs = [(i, (text or "").encode().split()) for i, text, *_ in corpus.rows()]
    first = {}
    for doc_id, words in docs:
        for a in range(len(words) - window + 1):
            first.setdefault(tuple(words[a:a + window]), doc_id)
    want = {}
    for doc_id, words in docs:
        gone = {a + k for a in range(len(words) - window + 1) if first[tuple(words[a:a + window])] < doc_id for k in range(window)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        want[doc_id] = (b" ".join(kept).decode(), len(words), len(gone))
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(corpus.frame(spark), window=window).collect()}
    assert got == want and any(n for _, _, n in want.values())


def test_shards_have_equal_text(spark, monkeypatch):
    monkeypatch.setattr(shards, "MIN_SHARD", 6_000)
    monkeypatch.setattr(shards, "MAX_SHARD", 9_000)
    found = [(i, f"{i:050}" * (50 if 700 <= i < 720 else 1)) for i in range(2000)] + [(None, f"{i:050}") for i in range(1000)]
    docs = spark.createDataFrame(found, "doc_id long, text string").repartition(5)
    rows, _, nulls = shards.pack_documents(docs, "doc_id", "text")
    sizes, ids = {}, {}
    for r in rows.collect():
        sizes[r.shard] = sizes.get(r.shard, 0) + sum(r.lengths)
        ids.setdefault(r.shard, set()).update(r.ids)
    assert max(sizes.values()) <= 9_000 + 2_500 and sum(sizes.values()) == sum(len(t) for _, t in found)
    assert nulls > 5 and all(ids[i] == {None} for i in range(nulls))
    ranges = [(min(ids[i]), max(ids[i])) for i in sorted(ids) if i >= nulls]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    known = [sizes[i] for i in sorted(sizes) if i >= nulls]
    assert max(known) <= 9_000 and all(a + b > 6_000 for a, b in zip(known, known[1:], strict=False))


def test_passages_of_rows_without_ids(spark, monkeypatch):
    monkeypatch.setattr(shards, "MIN_SHARD", 500)
    shared = " ".join(f"w{i}" for i in range(20))
    found = [(None, f"{shared} n{i}") for i in range(60)] + [(i, f"{shared} d{i}") for i in range(-3, 30)]
    docs = spark.createDataFrame(found, "doc_id long, text string").repartition(5)
    got = sorted((r.doc_id is None, r.kept_text, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == sorted((i is None, t, 0) if i is None else (False, t.split()[-1], 20) for i, t in found)


def test_run_lengths_double():
    assert run_lengths(13) == [7, 13] and run_lengths(50) == [7, 13, 25, 50] and run_lengths(4) == [4]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius, batch, share", [(0, 10_000, 16), (2, 10_000, 16), (9, 10_000, 16), (2, 3, 1), (9, 3, 2)])
def test_near_copies(spark, monkeypatch, radius, batch, share):
    monkeypatch.setattr(simhash, "SHARE", share)
    bits = {i: _fingerprint(text) for i, text, *_ in corpus.rows()}
    group = {i: i for i in bits}
    changed = True
    while changed:
        new = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= radius) for i in bits}
        changed, group = new != group, new
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small batches cut cells into several tiles
    try:
        got = near_duplicate_groups(corpus.frame(spark), radius=radius).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (bits[i], group[i]) for i in bits}


@pytest.mark.parametrize("operator", [deduplicate, remove_repeated_passages, near_duplicate_groups])
def test_empty_table(spark, operator):
    assert operator(corpus.frame(spark, [])).collect() == []
