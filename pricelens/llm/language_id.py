"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every substring of
it.  A text is parsed into phrases, each the longest piece from there on that
the labelled text contains.  The closer the language, the longer the
phrases, thus the language that needs the fewest phrases wins.  Phrases are
normalised to bits per letter: naming a place in a labelled text takes the
logarithm of its length.

The automata are completed to tables that also say where the next phrase goes
on, so numpy parses many pieces of text for all languages at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTION = "struct<lang: string, score: double>"
UNDETERMINED = "und"

_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_BEFORE_LETTERS = r"\A[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Texts are parsed in pieces of so many bytes; a piece begins a new phrase.
_PIECE, _AT_ONCE = 256, 2 << 20


def letters(text: str) -> bytes:
    """Lower-case letters in UTF-8; everything else in between is one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and moves[at].get(symbol) == target:
            moves[at][symbol] = copy
            at = link[at]
    return moves


class CrossParser:
    """Phrase counts of texts against one sample of text per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        symbols = sorted(set(b"".join(samples.values())))
        self.classes = np.ones(256, np.uint8)  # 0 pads, 1 is in no sample
        self.classes[symbols] = np.arange(2, len(symbols) + 2)
        self.width = len(symbols) + 2
        tables, self.roots, base = [], [], 0
        for name in self.languages:
            moves = suffix_automaton(samples[name])
            # an entry is twice the next state's place in the table, plus 1 where a new phrase begins
            root = np.full(self.width, base * 2 + 1, np.int64)
            root[0] -= 1
            for symbol, target in moves[0].items():
                root[self.classes[symbol]] = (base + target * self.width) * 2 + 1
            table = np.tile(root, (len(moves), 1))
            for state, own in enumerate(moves):
                if own and state:  # the root always begins a phrase
                    table[state, self.classes[list(own)]] = (base + np.fromiter(own.values(), np.int64, len(own)) * self.width) * 2
            tables.append(table.ravel())
            self.roots.append(base)
            base += table.size
        self.table = np.concatenate(tables) if tables else np.empty(0, np.int64)
        if len(self.table) < 2**30:
            self.table = self.table.astype(np.int32)
        self.bits = np.array([math.log2(len(samples[name]) + 1) for name in self.languages])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """The number of phrases of each text (row) for each language (column)."""
        pieces = np.array([-(-len(t) // _PIECE) for t in texts], np.int64)
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        if not pieces.sum():
            return out
        padded = b"".join(t.ljust(n * _PIECE, b"\0") for t, n in zip(texts, pieces.tolist(), strict=True))
        classes = self.classes.copy()
        classes[0] = 0
        columns = np.ascontiguousarray(classes[np.frombuffer(padded, np.uint8)].reshape(-1, _PIECE).T)
        state = np.repeat(np.array(self.roots, np.int64)[:, None], columns.shape[1], axis=1)
        count = np.zeros(state.shape, np.int64)
        for symbols in columns:
            step = self.table[state + symbols]
            count += step & 1
            state = step >> 1
        filled = np.flatnonzero(pieces)
        out[filled] = np.add.reduceat(count, (np.cumsum(pieces) - pieces)[filled], axis=1).T
        return out

    def predict(self, texts: list[str | None]) -> list[dict]:
        """The language of each text, and as score the share of bits it saves
        against the second best; a null text or one without letters is undetermined."""
        known = [bool(t) and any(map(str.isalpha, t)) and bool(self.languages) for t in texts]
        plain = [letters(t) if k else b"" for t, k in zip(texts, known, strict=True)]
        out = []
        for k, row in zip(known, self.phrases(plain) * self.bits if self.languages else known, strict=True):
            if not k:
                out.append({"lang": UNDETERMINED, "score": 0.0})
                continue
            best = int(np.argmin(row))
            second = min((x for i, x in enumerate(row) if i != best), default=math.inf)
            out.append({"lang": self.languages[best], "score": 1 - float(row[best] / second) if second else 0.0})
        return out


def sample_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, sample_bytes: int) -> dict[str, bytes]:
    """Up to ``sample_bytes`` letters of labelled text per language.

    Texts are drawn by rising hash of id and text, so that the same table gives
    the same sample.  Rows that repeat both are drawn once.  Sizes are summed by
    the hash's bit length, and each language takes the shortest hashes that
    suffice: at least one text, and no more than a few samples' worth.
    """
    text = F.regexp_replace(F.col(text_col).cast("string"), _BEFORE_LETTERS, "")
    draw = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col).cast("string")).bitwiseAND(F.lit(2**63 - 1))
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.substring(text, 1, sample_bytes).alias("text"), draw.alias("draw"))
            .where("lang is not null and text != ''"))
    sizes = (rows.groupBy("lang", "draw").agg(F.max(F.length("text")).alias("size"))
             .groupBy("lang", F.length(F.bin("draw")).alias("bits")).agg(F.sum("size")).collect())  # 63 rows per language at most
    drawn: dict[str, int] = {}
    most: dict[str, int] = {}
    for lang, bits, size in sorted(sizes):
        if drawn.get(lang, 0) < 4 * sample_bytes:  # not all characters are letters
            drawn[lang], most[lang] = drawn.get(lang, 0) + size, 2**bits - 1
    chosen = F.lit(False)
    for lang, last in most.items():
        chosen |= (F.col("lang") == lang) & (F.col("draw") <= last)
    samples: dict[str, bytes] = {}
    for lang, _, text in sorted(rows.where(chosen).groupBy("lang", "draw").agg(F.min("text")).collect()):
        if len(samples.setdefault(lang, b"")) < sample_bytes:
            samples[lang] = (samples[lang] + b" " + letters(text))[:sample_bytes]
    return {lang: text for lang, text in samples.items() if text.strip()}


def predict_language(labelled: DataFrame, text: Column, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", sample_bytes: int = 32_768) -> Column:
    """A column with the lang and score (0 to 1) of ``text``, learned from ``labelled``.

    The languages are those of the labelled rows; rows without text or label
    teach nothing.  Only a sample of ``sample_bytes`` letters per language is
    learned, which bounds what goes to the driver and every task.  Texts
    are parsed whole.  lang is ``und`` for null texts and texts without letters, or if
    nothing was learned; equal languages are decided by name.
    """
    parser = CrossParser(sample_languages(labelled, id_col, text_col, lang_col, sample_bytes))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, part, size = [], [], 0
            for value in batch:
                part.append(value.as_py())
                size += len(part[-1] or "")
                if size > _AT_ONCE:
                    rows += parser.predict(part)
                    part, size = [], 0
            rows += parser.predict(part)
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(predict, PREDICTION)(text)
