"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own bytes say so, thus equal texts have equal chunks.
Each distinct chunk moves once per batch of documents, compressed, to have its
identifier verified: if different chunks share a 64-bit identifier, these chunks
are named by their SHA-256 instead.  Texts are then equal if their ordered
identifier lists are, and only these short lists move, however long the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint

#: Chunks have about 8 KB, and 2 KB at least.
BOUNDARY_BITS, LEAST = 13, 2048
#: A random number for each byte value; the seed fixes where chunks end.
_GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 2**32, 256, dtype=np.uint32)
_EDGE = re.compile(rb"\A[\x20\x09-\x0D]|[\x20\x09-\x0D]\Z")


def normalise(text: bytes) -> bytes:
    """Each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    out = b" ".join(words)
    if _EDGE.search(text):
        out = b" " * text[:1].isspace() + out + b" " * text[-1:].isspace()
    return out


def chunks(text: bytes) -> list[bytes]:
    """Cut a text after each place whose last 32 bytes have a hash that ends in
    zeros, if the chunk is long enough; the end of the text ends the last."""
    if len(text) <= LEAST:
        return [text]
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # doubles the bytes that each hash covers
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    cuts, start = [], 0
    for end in (np.flatnonzero(rolled >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1).tolist():
        if end - start >= LEAST:
            cuts.append(text[start:end])
            start = end
    return [*cuts, text[start:]] if start < len(text) else cuts


def _identifier(chunk: bytes, bits: int) -> int:
    return (xxhash.xxh3_64_intdigest(chunk) >> (64 - bits)) - (1 << (bits - 1))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                identifier_bits: int = 64) -> DataFrame:
    """Find documents with equal texts, runs of ASCII white space being equal.

    Returns one row per document: the id, keep_id (the smallest id with an equal
    text), group_size, kept (whether it is that one) and text_sha256 of the
    normalised text.  A null text counts as empty.  A row without an id is kept
    only if no row with an equal text has one; rows that repeat both id and text
    are all marked alike.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0).cast(pa.binary()):
                for chunk in chunks(normalise(text.as_py() or b"")):
                    found.setdefault(hashlib.sha256(chunk).digest(), chunk)
            own = [(_identifier(c, identifier_bits), zstandard.compress(c, 1)) for c in found.values()]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in own], pa.int64()),
                                              pa.array([x[1] for x in own], pa.binary())], ["chunk", "body"])

    bodies = rows.select("text").mapInArrow(cut, "chunk long, body binary")
    # Equal chunks are combined before they move, so one that is everywhere moves once per task.
    shared = (bodies.distinct().groupBy("chunk").count().where("count > 1").select("chunk"))
    # of n chunks about n*n/2**65 pairs share an identifier by chance: a few at most
    ambiguous = frozenset(r.chunk for r in shared.collect())

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, digests = [], []
            for text in batch.column(1).cast(pa.binary()):
                whole, recipe = normalise(text.as_py() or b""), []
                for chunk in chunks(whole):
                    recipe.append(number := _identifier(chunk, identifier_bits))
                    if number in ambiguous:
                        recipe += np.frombuffer(hashlib.sha256(chunk).digest(), np.int64).tolist()
                recipes.append(recipe)
                digests.append(hashlib.sha256(whole).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(recipes, pa.list_(pa.int64())),
                                              pa.array(digests, pa.string())], ["id", "recipe", "text_sha256"])

    listed = reliable_checkpoint(rows.mapInArrow(list_chunks, f"id {kind}, recipe array<long>, text_sha256 string"))
    groups = listed.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # A hash beside the recipe makes the join deal out the groups anew, and Spark can then split a hot one.
    mark = F.xxhash64("recipe").alias("mark")
    return listed.select("*", mark).join(groups.select("*", mark), ["mark", "recipe"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
