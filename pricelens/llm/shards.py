"""Corpus-wide questions about hashed keys, asked shard by shard.

Documents are gathered into shards: ranges of document ids of a few megabytes
of text, packed and compressed.  A shard asks about its distinct keys (word
windows, n-grams), split into buckets by key range; each bucket sees all shards'
keys of its range and answers.  A key that is in very many documents is asked
about once per shard, so no key is a hot spot, and only sorted, packed keys move.
"""

from __future__ import annotations

import bisect
import math
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUESTS = "bucket int, shard int, keys binary, extra binary"
ANSWERS = "shard int, bucket int, answer binary"

MIN_SHARD, MAX_SHARD, AIM_SHARDS, LEAST_SHARDS = 4 << 20, 64 << 20, 1000, 16


def pack(values: np.ndarray) -> bytes:
    """An integer array, compressed by byte planes."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _cuts(sizes: DataFrame, most: float) -> array:
    """The last id of each range but the final one, for ranges of ids with no
    more than ``most`` bytes of text, or a single id.  Each task cuts its own
    part of the sorted ids; only one number pair for each range is collected."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, 0
        for batch in batches:
            done = []
            for doc_id, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is not None and held + n > most:
                    done.append((last, held))
                    held = 0
                last, held = doc_id, held + n
            yield table(done)
        if last is not None:
            yield table([(last, held)])

    def table(rows: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["last", "size"])

    found = (sizes.groupBy("id").agg(F.sum("size").alias("size")).repartitionByRange("id").sortWithinPartitions("id")
             .mapInArrow(runs, "last long, size long").toArrow().sort_by("last"))
    cuts, held, before = array("q"), 0, None
    for last, size in zip(found["last"].to_pylist(), found["size"].to_pylist(), strict=True):
        if before is not None and held + size > most:  # small rests at the ends of tasks join their neighbours
            cuts.append(before)
            held = 0
        before, held = last, held + size
    return cuts


def pack_documents(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int, int]:
    """Rows (shard, ids, lengths, texts), the number of key buckets to use, and
    how many of the first shards hold the rows without an id.

    The other shards are ranges of ids in rising order, with about equally much
    text: a thousandth of the corpus, 4 MB at least and 64 MB at most, but there
    are 16 such shards at least.  Only the text of a single id is never divided.
    Rows without an id are dealt by a hash of their text.  Ids must be whole
    numbers; a null text is empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sizes = rows.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    total, size = sizes.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("size", F.when(F.col("id").isNotNull(), F.col("size"))))).first()
    aim = min(MAX_SHARD * 2 // 3, max(MIN_SHARD, total / AIM_SHARDS))  # hashing deals texts out unevenly
    nulls = math.ceil((total - size) / aim)
    cuts = _cuts(sizes.where("id is not null"), size / max(LEAST_SHARDS, math.ceil(size / aim)))
    nulls = nulls or int(sizes.where("id is null").limit(1).count() > 0)

    def shard_of(doc_id: int | None, text: bytes) -> int:
        return zlib.crc32(text) % nulls if doc_id is None else nulls + bisect.bisect_left(cuts, doc_id)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            ids = batch.column(0).to_pylist()
            texts = batch.column(1).cast(pa.binary())
            for i, doc_id in enumerate(ids):
                groups[shard_of(doc_id, (texts[i].as_py() or b"") if doc_id is None else b"")].append(i)
            for shard, rows in groups.items():
                own = [texts[i].as_py() or b"" for i in rows]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()),
                    "ids": [[ids[i] for i in rows]],
                    "lengths": pa.array([list(map(len, own))], pa.list_(pa.int64())),
                    "texts": pa.array([zstandard.compress(b"".join(own), 1)], pa.binary())},
                    schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("texts", pa.binary())])
    buckets = 1 << max(0, math.ceil(math.log2(nulls + len(cuts) + 1)) - 1)
    return rows.mapInArrow(packed, "shard int, ids array<long>, lengths array<long>, texts binary"), buckets, nulls


def documents(shard: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    """The shard's (id, text), a null id first, then by rising id."""
    found = []
    for ids, lengths, texts in zip(shard["ids"], shard["lengths"], shard["texts"], strict=True):
        text, at = zstandard.decompress(texts.as_py()), 0
        for doc_id, n in zip(ids.as_py(), lengths.as_py(), strict=True):
            found.append((doc_id, text[at:at + n]))
            at += n
    found.sort(key=lambda x: (x[0] is not None, x[0] or 0))
    yield from found


def requests(shard: int, keys: np.ndarray, extra: np.ndarray, buckets: int) -> pa.Table:
    """Rows of REQUESTS for the shard's sorted distinct ``keys``; ``extra`` has
    one number for each key."""
    firsts = [b * (2**64 // buckets) for b in range(1, buckets)]
    edges = [0, *np.searchsorted(keys, np.array(firsts, np.uint64)).tolist(), len(keys)]
    parts = [(b, i, j) for b, (i, j) in enumerate(zip(edges, edges[1:], strict=False)) if j > i]
    return pa.table({
        "bucket": pa.array([b for b, _, _ in parts], pa.int32()),
        "shard": pa.array([shard] * len(parts), pa.int32()),
        "keys": pa.array([pack_sorted(keys[i:j]) for _, i, j in parts], pa.binary()),
        "extra": pa.array([pack(extra[i:j]) for _, i, j in parts], pa.binary())})


def answers(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()),
                     "bucket": pa.array([r[1] for r in rows], pa.int32()),
                     "answer": pa.array([r[2] for r in rows], pa.binary())})
