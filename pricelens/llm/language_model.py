"""Text scores from a word-pair language model with deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and a uniform share.  How much each one
counts depends on how frequent the context word is.  These weights are learned
by expectation-maximisation on a deleted part of the training documents: its
words are predicted from the counts of the other part.  The finished model uses
the counts of both.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import shards
from pricelens.llm.words import WordHashes, scramble
from pricelens.session import reliable_checkpoint

#: One shard of documents in so many is deleted for learning the weights.
DELETED_SHARE = 8
#: Estimates are told apart by half powers of two when the weights are learned.
STEPS = 2
COUNTS = np.dtype([("kept", np.uint64), ("deleted", np.uint64)])
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)

RESULT = ("held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _word_keys(tokens: np.ndarray) -> np.ndarray:
    return scramble(tokens) | np.uint64(1)


def _pair_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """48 bits are enough for counts of pairs, and take less to move."""
    return scramble(scramble(contexts) + tokens) & np.uint64(0xFFFFFFFFFFFF0000)


class _Tokens:
    """A shard's tokens with their contexts, and its distinct keys."""

    def __init__(self, shard: pa.Table, parts: int, held_part: int):
        table = WordHashes()
        self.ids, hashes, self.held = [], [], []
        deleted = shard["shard"][0].as_py() % DELETED_SHARE == 1
        for doc_id, text in shards.documents(shard):
            number = zlib.crc32(b"" if doc_id is None else str(doc_id).encode())
            self.ids.append(doc_id)
            self.held.append(number % parts == held_part)
            hashes.append(table.of(text.lower().split()))
        self.sizes = np.array([len(h) + 1 for h in hashes], np.int64)
        self.tokens = np.concatenate([x for h in hashes for x in (h, [_END])]).astype(np.uint64)
        contexts = np.concatenate([x for h in hashes for x in ([_START], h)]).astype(np.uint64)
        part = np.where(self.held, 2, int(deleted))  # 0: kept, 1: deleted, 2: held out
        self.part = np.repeat(part, self.sizes)
        n = len(self.tokens)
        self.keys, place = np.unique(np.concatenate([
            _word_keys(self.tokens), _pair_keys(contexts, self.tokens), _word_keys(contexts)]), return_inverse=True)
        self.word, self.pair, self.context = place[:n], place[n:2 * n], place[2 * n:]
        self.starts = self.context[np.cumsum(self.sizes) - self.sizes]

    def counts(self) -> np.ndarray:
        out = np.zeros(len(self.keys), COUNTS)
        doc_part = self.part[np.cumsum(self.sizes) - self.sizes]
        for part, name in enumerate(COUNTS.names):
            here = self.part == part
            seen = np.concatenate([self.word[here], self.pair[here], self.starts[doc_part == part]])
            out[name] = np.bincount(seen, minlength=len(out))
        return out


def _total(bucket: pa.Table) -> pa.Table:
    """Each shard's keys counted over all shards.  A row for shard -1 has the
    bucket's distinct words, and the tokens kept and deleted."""
    rows = list(zip(bucket["shard"].to_pylist(), bucket["keys"].to_pylist(), bucket["extra"].to_pylist(), strict=True))
    keys = [shards.unpack_sorted(k) for _, k, _ in rows]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), COUNTS)
    at = 0
    for own, (_, _, extra) in zip(keys, rows, strict=True):
        counts = shards.unpack(extra, COUNTS)
        for name in COUNTS.names:
            totals[name][place[at:at + len(own)]] += counts[name]
        at += len(own)
    number, at, out = bucket["bucket"][0].as_py(), 0, []
    for own, (shard, _, _) in zip(keys, rows, strict=True):
        out.append((shard, number, shards.pack(totals[place[at:at + len(own)]])))
        at += len(own)
    words = totals[(distinct & np.uint64(1) == 1) & (distinct != _word_keys(np.array([_START]))[0])]
    seen = int(((words["kept"] + words["deleted"]) > 0).sum())
    out.append((-1, number, shards.pack(np.array([seen, words["kept"].sum(), words["deleted"].sum()], np.uint64))))
    return shards.answers(out)


def _answered(answers: pa.Table) -> np.ndarray:
    rows = sorted(zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist(), strict=True))
    return np.concatenate([shards.unpack(x, COUNTS) for _, x in rows])


def _band(contexts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(contexts + 1)).astype(np.int64)


def _ratio(a: np.ndarray, b: np.ndarray | float) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(len(a)), where=np.asarray(b) > 0)


def learn_weights(cells: list[tuple[int, int, int, int]], uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) for each band of context frequency.

    ``cells`` has (band, pair level, word level, tokens); a level is an
    estimate's base-two logarithm times -STEPS, or -1 for zero.  A band
    without deleted tokens takes the weights of the next band below that has some.
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    if not cells:
        return weights
    band, pair, word, n = np.array(cells, np.int64).T
    level = lambda x: np.where(x < 0, 0.0, 2.0 ** (-x / STEPS))
    estimates = np.stack([level(pair), level(word), np.full(len(band), uniform)], 1)
    for b in range(65):
        if b and not (band == b).any():
            weights[b] = weights[b - 1]
            continue
        own, times, mix = estimates[band == b], n[band == b], np.full(3, 1 / 3)
        for _ in range(rounds if len(own) else 0):
            share = own * mix
            share *= (times / share.sum(1))[:, None]
            mix = (share.sum(0) + [0, 0, 1]) / (times.sum() + 1)  # never without the uniform share
        weights[b] = mix
    return weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                parts: int = 7, held_part: int = 2) -> DataFrame:
    """Score every text by a model of the documents that are not held out.

    A document is held out if the CRC-32 of its id as text, modulo ``parts``, is
    ``held_part``.  Tokens are words between ASCII white space, A-Z in lower
    case, and one end per document; a null text is empty.  Returns one row per
    document: the id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (sum of log10 of add-one word frequencies) and score
    (the model's log10 probability of the text).  Other columns are ignored.
    """
    texts, buckets, _ = shards.pack_documents(docs, id_col, text_col)
    by_shard = texts.groupBy("shard")

    def ask(shard: pa.Table) -> pa.Table:
        t = _Tokens(shard, parts, held_part)
        return shards.requests(shard["shard"][0].as_py(), t.keys, t.counts(), buckets)

    answers = reliable_checkpoint(by_shard.applyInArrow(ask, shards.REQUESTS).groupBy("bucket")
                                  .applyInArrow(_total, shards.ANSWERS))
    seen, kept, deleted = (int(sum(x)) for x in zip([0, 0, 0], *(  # a short row for each bucket
        shards.unpack(bytes(r.answer), np.uint64) for r in answers.where("shard < 0").collect()), strict=True))
    total, uniform = kept + deleted, 1 / (seen + 1)
    counted = answers.where("shard >= 0").groupBy("shard")

    def observe(shard: pa.Table, own: pa.Table) -> pa.Table:
        """How many deleted tokens have which estimates from the kept part."""
        t, counts = _Tokens(shard, parts, held_part), _answered(own)["kept"].astype(float)
        here = t.part == 1
        context = counts[t.context[here]]
        level = lambda p: np.where(p > 0, np.rint(-STEPS * np.log2(np.where(p > 0, p, 1))), -1).astype(np.int64)
        cells, n = np.unique(np.stack([_band(context), level(_ratio(counts[t.pair[here]], context)),
                                       level(_ratio(counts[t.word[here]], kept))]), axis=1, return_counts=True)
        return pa.table({"band": cells[0], "pair": cells[1], "word": cells[2], "n": n.astype(np.int64)})

    deleted_shards = f"shard % {DELETED_SHARE} = 1"
    cells = (texts.where(deleted_shards).groupBy("shard").cogroup(answers.where("shard >= 0").where(deleted_shards).groupBy("shard"))
             .applyInArrow(observe, "band long, pair long, word long, n long")
             .groupBy("band", "pair", "word").agg(F.sum("n").alias("n")))
    # at most 65 bands times two estimates in half powers of two
    weights = learn_weights([tuple(r) for r in cells.collect()], uniform)

    def score(shard: pa.Table, own: pa.Table) -> pa.Table:
        t, counts = _Tokens(shard, parts, held_part), _answered(own)
        counts = (counts["kept"] + counts["deleted"]).astype(float)
        word, context = counts[t.word], counts[t.context]
        mix = weights[_band(context)]
        unseen = context == 0  # no pair estimate: the other two share its weight
        pair_share = np.where(unseen, 0, mix[:, 0])
        rest = np.where(unseen, 1 / (mix[:, 1] + mix[:, 2]), 1)
        chance = (pair_share * _ratio(counts[t.pair], context)
                  + rest * (mix[:, 1] * _ratio(word, total) + mix[:, 2] * uniform))
        at = np.cumsum(t.sizes) - t.sizes
        return pa.table({
            "id": pa.array(t.ids, pa.int64()), "held_out": pa.array(t.held, pa.bool_()), "n_tokens": t.sizes,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), at),
            "train_tokens": np.full(len(at), total, np.int64),
            "base_score": np.add.reduceat(np.log10((word + 1) / (total + seen + 1)), at),
            "score": np.add.reduceat(np.log10(chance), at)})

    return by_shard.cogroup(counted).applyInArrow(score, f"id long, {RESULT}").withColumnRenamed("id", id_col)
