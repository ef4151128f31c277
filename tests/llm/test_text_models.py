"""Language identification, text scores and token packing."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.language_id import CrossParser, letters, predict_language, sample_languages
from pricelens.llm.language_model import learn_weights, score_texts
from pricelens.llm.packing import pack_documents, plan
from pricelens.llm.tokens import TokenIds

from . import corpus


def _phrases(text: bytes, sample: bytes) -> int:
    """Longest matches one after the other, each piece of 256 bytes for itself."""
    count = 0
    for at in range(0, len(text), 256):
        piece, start = text[at:at + 256], 0
        while start < len(piece):
            end = start + 1
            while end < len(piece) and piece[start:end + 1] in sample:
                end += 1
            count, start = count + 1, end
    return count


def test_phrases_are_longest_matches():
    draw = random.Random(2)
    text = lambda letters, n: "".join(draw.choice(letters) for _ in range(n)).encode()
    samples = {"a": text("abc ", 300), "b": text("bcdé ", 200)}
    texts = [text("abcdé ", n) for n in (0, 1, 5, 255, 256, 257, 900)] + [b"zzz"]
    want = [[_phrases(t, samples[lang]) for lang in "ab"] for t in texts]
    assert CrossParser(samples).phrases(texts).tolist() == want


def test_languages(spark):
    draw = random.Random(5)
    vocabulary = {"x": ["lorem", "ipsum", "dolor", "amet"], "y": ["garok", "tuvik", "zhenka", "prosk"]}
    text = lambda lang, n: " ".join(draw.choice(vocabulary[lang]) for _ in range(n))
    rows = [(i, text("xy"[i % 2], 30), "xy"[i % 2]) for i in range(40)]
    odd = [(100, None, "x"), (101, "12 34!", "x"), (102, "", None), (103, text("y", 4000), None), (104, text("x", 5), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = docs.select("doc_id", "lang", predict_language(docs.where("doc_id < 20"), F.col("text")).alias("p")).collect()
    got = {r.doc_id: r.p for r in found}
    assert all(got[i].lang == lang and 0 < got[i].score <= 1 for i, _, lang in rows)
    assert [(got[i].lang, got[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert (got[103].lang, got[104].lang) == ("y", "x")
    nothing = docs.select(predict_language(docs.limit(0), F.col("text")).alias("p")).collect()
    assert {r.p.lang for r in nothing} == {"und"}
    assert letters("Ab, É1\n ") == "ab é".encode()


def test_every_language_is_sampled(spark):
    # long texts, of which few are needed, and many rows without an id
    found = [(i, f"{lang} {i} " + lang * 400, lang) for lang in map(chr, range(97, 123)) for i in range(30)]
    found += [(None, f"é {i} " + "é" * 40, "é") for i in range(300)] + [(None, "ß" * 40, "ß")] * 300 + [(1, "1 " * 400 + "ö", "ö")]
    docs = spark.createDataFrame(found, "doc_id long, text string, lang string")
    samples = sample_languages(docs, "doc_id", "text", "lang", 100)
    assert samples.keys() == {lang for _, _, lang in found}
    assert all(set(text.decode("utf-8", "ignore")) <= {lang, " "} for lang, text in samples.items())
    assert {len(text) for lang, text in samples.items() if lang not in "ßö"} == {100}
    assert sample_languages(docs.repartition(7), "doc_id", "text", "lang", 100) == samples


def test_text_scores(spark):
    docs = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in corpus.rows()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(w for i, words in docs.items() if not held[i] for w in words)
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(corpus.frame(spark)).collect()}
    assert got.keys() == docs.keys()
    for i, words in docs.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert -math.inf < r.score < 0
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_texts(corpus.frame(spark, [])).collect() == []


def test_weights_follow_the_held_out_counts():
    # contexts seen often: the pair estimate is right; seen once: the word estimate is
    weights = learn_weights([(8, 1, 16, 900), (8, -1, 12, 10), (1, -1, 6, 900), (1, 0, 16, 5)], 1e-5)
    assert weights[8][0] > 0.9 and weights[1][1] > 0.9
    assert np.allclose(weights.sum(1), 1) and (weights[:, 2] > 0).all()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids(tokenizer_file):
    tokenizer, ids = Tokenizer.from_file(tokenizer_file), TokenIds(open(tokenizer_file).read())
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a", "the", " ", " ", "\n", "é", "'s", "12", "\xa0", ",", "<|endoftext|>"]) for _ in range(12)) for _ in range(800)]
    for text in texts:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing(spark, tokenizer_file):
    tokenizer, size = Tokenizer.from_file(tokenizer_file), 256
    got = pack_documents(corpus.frame(spark), tokenizer_file, capacity=size).collect()
    pieces, places = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, {})[r.piece] = r
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in corpus.rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = pieces.pop(doc_id), 0
        assert len(own) == -(-len(ids) // size)
        for k in range(len(own)):
            assert own[k].start == at and own[k].ids_crc32 == zlib.crc32(ids[at:at + own[k].length].tobytes())
            assert k == 0 or own[k].length == size
            at += own[k].length
        assert at == len(ids)
    assert not pieces
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    assert len(places) <= 1.05 * sum(r.length for r in got) / size + 1


@pytest.mark.parametrize("counts", [{}, {1: 5}, {100: 1}, {51: 7, 50: 7}, {n: 10**6 + n for n in range(1, 101)}, {7: 10**9, 93: 3}])
def test_plan_places_every_piece_once(counts):
    rows = plan(counts, 100)
    covered, load = Counter(), Counter()
    for length, rank, _, _, n in rows.tolist():
        assert rank == covered[length]
        covered[length] += n
        load["tokens"] += length * n
    assert covered == Counter(counts)
    sequences = max((s + n for _, _, s, _, n in rows.tolist()), default=0)
    assert sequences <= 1.03 * load["tokens"] / 100 + 7 or counts.get(51) == 7
