"""Packing of tokenised documents into sequences of one length.

Lengths are whole numbers up to the sequence length, so a table of how many
pieces have which length is small for any corpus, and the packing is planned on
it alone.  Large lengths are put into groups of equal cardinality and rounded up
to the group's largest.  For these few sizes, the fullest possible
configurations are chosen, each for as many sequences as there are pieces left.
The actual pieces then take their places, and small pieces go wherever they fit
best.  The plan names pieces by length and rank, and every task finds the places
of its own pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tokens import TokenIds
from pricelens.session import reliable_checkpoint

_AT_ONCE = 2 << 20
Runs = list[tuple[int, int, int]]  # pieces as (length, first rank, count)


def equal_groups(counts: dict[int, int], groups: int) -> list[Runs]:
    """Lengths from the largest down, cut into groups of equally many pieces."""
    share = -(-sum(counts.values()) // groups) or 1
    out: list[Runs] = [[]]
    room = share
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            n = min(left, room)
            out[-1].append((length, rank, n))
            rank, left, room = rank + n, left - n, room - n
    return [g for g in out if g]


def fullest(sizes: list[int], left: list[int], room: int) -> Counter:
    """Which of the sizes, as often as there are pieces left, fill ``room`` best."""
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            more = (sums | sums << size) & within
            if more == sums:
                break
            steps.append((i, sums))
            sums = more
    at, chosen = sums.bit_length() - 1, Counter()
    for i, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] += 1
            at -= sizes[i]
    return chosen


def _take(group: Runs, n: int) -> Runs:
    """Remove the first ``n`` pieces from a group."""
    out = []
    while n:
        length, rank, count = group[0]
        got = min(n, count)
        out.append((length, rank, got))
        if got == count:
            group.pop(0)
        else:
            group[0] = (length, rank + got, count - got)
        n -= got
    return out


def plan(counts: dict[int, int], capacity: int, groups: int = 256, small_part: int = 8) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, first sequence, offset, count).

    Pieces of a length with ranks from the first on lie in consecutive sequences,
    at the same offset.  Lengths up to ``capacity / small_part`` are small.
    """
    small = capacity // small_part
    stock = equal_groups({n: c for n, c in counts.items() if n > small}, groups)
    sizes, left = [g[0][0] for g in stock], [sum(r[2] for r in g) for g in stock]
    by_room: list[list] = [[] for _ in range(capacity + 1)]  # alike sequences: (count, their pieces)
    open_rooms = 0

    def put(room: int, count: int, pieces: list[tuple[int, int]]) -> None:
        nonlocal open_rooms
        by_room[room].append((count, pieces))
        open_rooms |= 1 << room

    for i in range(len(sizes)):  # from the largest; a configuration has the largest size left
        while left[i]:
            left[i] -= 1
            chosen = fullest(sizes, left, capacity - sizes[i])
            left[i] += 1
            chosen[i] += 1
            times = min(left[j] // n for j, n in chosen.items())
            slots = []
            for j, n in chosen.items():
                left[j] -= n * times
                slots += [_take(stock[j], times) for _ in range(n)]
            done = 0
            while done < times:  # sequences whose actual pieces have the same lengths
                n = min(s[0][2] for s in slots)
                pieces = [_take(s, n)[0][:2] for s in slots]
                put(capacity - sum(p[0] for p in pieces), n, pieces)
                done += n
    for length in sorted((n for n in counts if n <= small), reverse=True):
        rank, n = 0, counts[length]
        while n:
            if fitting := open_rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                count, pieces = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
            else:
                room, count, pieces = capacity, -(-n // (capacity // length)), []
            got = min(n, count)
            if got < count:
                put(room, count - got, [(a, r + got) for a, r in pieces])
            put(room - length, got, [*pieces, (length, rank)])
            rank, n = rank + got, n - got
    rows, sequence = [], 0
    for alike in by_room:
        for count, pieces in alike:
            offset = 0
            for length, rank in pieces:
                rows.append((length, rank, sequence, offset, count))
                offset += length
            sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenised_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces, with the rank of each among the task's pieces of its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, task = TokenIds(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        ranks: Counter = Counter()

        def cut(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                own = ids.of(text) + end
                size, start, piece = len(own) // 4, 0, 0
                stop = size % capacity or min(size, capacity)
                while start < size:
                    n = stop - start
                    rows.append((doc_id, piece, start, n, zlib.crc32(own[4 * start:4 * stop]), task, ranks[n]))
                    ranks[n] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            types = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(*batch.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > _AT_ONCE:
                    yield cut(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield cut(doc_ids, texts)

    names = ["id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null text is empty.  Only
    documents longer than a sequence are cut, into full pieces after a shorter
    first one.  Returns one row per piece: the id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of its little-endian unsigned
    32-bit ids), sequence_id and offset (its place there).  Rows that repeat an id
    are packed each.  Other columns are ignored.
    """
    pieces = reliable_checkpoint(tokenised_pieces(docs, Path(tokenizer_file).read_text(), id_col, text_col, capacity, end_id))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row per length at most
    places = plan({r.length: r.n for r in counts}, capacity)
    firsts = places[:, 0] << 48 | places[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = lengths.to_numpy() << 48 | ranks.to_numpy()
        at = np.searchsorted(firsts, wanted, side="right") - 1
        return pa.StructArray.from_arrays([places[at, 2] + ranks.to_numpy() - places[at, 1], places[at, 3]], ["sequence_id", "offset"])

    found = F.arrow_udf(place, "struct<sequence_id: long, offset: long>")(F.col("length"), F.col("rank") + F.col("earlier"))
    return (pieces.join(offsets, ["length", "task"]).withColumn("place", found)
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
