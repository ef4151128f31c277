"""Token ids of many texts by a stored tokenizer."""

from __future__ import annotations

import json
import os
import re
import struct

import tiktoken
from tokenizers import Tokenizer

_SPACE_RUN, _ACROSS = re.compile(r" \s"), re.compile(r"\s \s")
#: How byte-level tokenizers split a text before they merge.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(model: dict, special: list[str]) -> dict[bytes, int] | None:
    """The vocabulary by its bytes, if ids rise in the order of the merges."""
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocab = {k: v for k, v in model.get("vocab", {}).items() if k not in special}
    if len(vocab) != 256 + len(merges) or any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # the others take characters from 256 on
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}


class TokenIds(dict):
    """Little-endian unsigned 32-bit ids of texts, without special tokens.

    A byte-level tokenizer never joins text across the start of a spaced word,
    so each distinct word is encoded once and remembered; where ids follow the
    merges, by a faster encoder with the same result.  Texts with longer runs of
    blanks or with special strings, and all texts for tokenizers of another
    kind, are encoded whole.
    """

    def __init__(self, stored: str, most: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(stored)
        parts = json.loads(stored)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
                        and before.get("use_regex", True) and not parts.get("normalizer") and not parts.get("truncation"))
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        self.encode_word = self.encode_whole
        if self.by_word and (ranks := _byte_ranks(parts["model"], self.special)):
            words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.encode_word = words.encode_ordinary
        self.most = most

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _whole(self, text: str) -> bool:
        return (not self.by_word or bool(_SPACE_RUN.search(text) and _ACROSS.search(text))
                or text[-1:] == " " and text[-2:-1].isspace() or any(s in text for s in self.special))

    def of(self, text: str) -> bytes:
        if self._whole(text):
            ids = self.encode_whole(text)
            return struct.pack(f"<{len(ids)}I", *ids)
        if len(self) > self.most:
            self.clear()
        first, *others = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, [" " + word for word in others]))
