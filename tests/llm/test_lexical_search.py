"""Ranked search against scoring every pair."""

import random
import re
from collections import Counter
from math import floor, log

from pricelens.llm import lexical_search
from pricelens.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(docs, queries, k=20):
    own = [(d, Counter(_terms(t))) for d, t in docs if _terms(t)]
    n, length = len(own), sum(sum(c.values()) for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    out = []
    for query, text in queries:
        scores, wanted = [], Counter(_terms(text))
        for d, counts in own:
            m = 100 - 25 + 25 * sum(counts.values()) * n // length
            score = sum(times * floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t, times in wanted.items() if t in counts)
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out += [(query, i, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:k], 1)]
    return out


def _found(spark, docs, queries):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = search_documents(docs, spark.createDataFrame(queries, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return [tuple(r) for r in found.collect()]


def _texts(seed, n, most):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Größe", "x-y", "É", "THE", "the", "the"]
    return [rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randrange(most))) for _ in range(n)]


def test_equals_scoring_every_pair(spark, monkeypatch):
    docs = list(enumerate(_texts(1, 900, 60)))
    docs += [(2000, None), (2001, ""), (2002, "?!"), docs[5], docs[5], (None, docs[6][1]), (2003, "the w1 " * 20_000)]
    docs += [(3000 + i, docs[7][1]) for i in range(30)]  # ties beyond the last rank
    queries = [(f"q{i}", t) for i, t in enumerate(_texts(2, 150, 30))]
    queries += [("none", None), ("empty", ""), ("unknown", "zzz"), ("tied", docs[7][1]), (None, "w1 w1 w2")]
    want = sorted(_plain(docs, queries), key=str)
    assert sorted(_found(spark, docs, queries), key=str) == want
    monkeypatch.setattr(lexical_search, "_WEIGHTS", 3000)  # many blocks of queries
    assert sorted(_found(spark, docs, queries[::9]), key=str) == sorted(_plain(docs, queries[::9]), key=str)


def test_whole_numbers_beyond_doubles_stay_exact(spark):
    docs, queries = [(i, "often " * i + "other") for i in range(1, 40)], [("long", "often other " * 3_000_000)]
    assert sorted(_found(spark, docs, queries)) == _plain(docs, queries)


def test_bounds_skip_most_pairs():
    import numpy as np
    rng = np.random.default_rng(3)
    weights = np.zeros((64, 64))
    weights[np.arange(64), np.arange(64)] = 5.0  # each query has a term of its own
    search = lexical_search.DualTreeSearch(weights, 3)
    for batch in range(20):
        values = np.zeros((640, 64))
        values[np.arange(640), rng.integers(0, 64, 640)] = rng.integers(1, 1000, 640)
        search.add(np.arange(640) + 640 * batch, values)
    assert search.pairs < 20 * 640 * 64 / 8


def test_nothing_to_search(spark):
    assert _found(spark, [], [("a", "b")]) == []
    assert _found(spark, [(1, "b")], []) == []
