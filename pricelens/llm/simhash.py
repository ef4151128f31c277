"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

Each distinct fingerprint is compared once, however many documents share it.
Fingerprints are sorted into cells by the population counts of their sections.
Two of them can only be within the radius if these counts together differ by no
more than the radius, so tiles of other cells are never paired.  Paired tiles
are compared completely with exclusive-or and bit counts.  A pair of tiles
passes on only links to the smallest member of each group found in it, at most
one per fingerprint, and connected components join these into whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components
from pricelens.session import reliable_checkpoint

#: Sections of 16 bits whose population counts make the cell.
SECTIONS = 4
#: Fingerprints in a tile: two tiles and their comparison stay within a few MB.
TILE = 2048
#: Tiles of one cell that a task holds at once, to compare all tiles of near cells with them.
SHARE = 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bit by bit the majority over the XXH64 (seed 42) of all runs of
    ``shingle`` words, A-Z in lower case; fewer words are one run, none give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    starts = [0, *ends.tolist()]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, stops, strict=False)],
                             repeat(42)), "<u8", len(stops))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every document; the 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _near_cells(radius: int) -> list[tuple[int, ...]]:
    """Differences of section counts within the radius, one of each opposite two."""
    steps = product(range(-radius, radius + 1), repeat=SECTIONS)
    return [d for d in steps if sum(map(abs, d)) <= radius and d >= (0,) * SECTIONS]


def _cell(counts) -> int:
    number = 0
    for c in counts:
        number = number * 32 + int(c)
    return number


def _tiles(batches: Iterator[pa.RecordBatch], near: list[tuple[int, ...]]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by cell into tiles; ``others`` are the cells to pair with."""
    for batch in batches:
        cells, bits, ids = (c.to_numpy() for c in batch.columns)
        edges = np.flatnonzero(np.diff(cells)) + 1
        spans = [(i, min(i + TILE, b)) for a, b in zip([0, *edges], [*edges, len(cells)], strict=True)
                 for i in range(a, b, TILE)] if len(cells) else []
        out = []
        for a, b in spans:
            counts = [int(cells[a]) >> 5 * i & 31 for i in range(SECTIONS - 1, -1, -1)]
            moved = [[c + d for c, d in zip(counts, step, strict=True)] for step in near]
            out.append({"cell": int(cells[a]), "first": int(ids[a]), "bits": bits[a:b].tobytes(), "ids": ids[a:b].tobytes(),
                        "others": [_cell(m) for m in moved if min(m) >= 0 and max(m) <= 64 // SECTIONS]})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("cell", pa.int32()), ("first", pa.int64()), ("bits", pa.binary()), ("ids", pa.binary()), ("others", pa.list_(pa.int32()))]))


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each of ``n`` members by links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the documents of two tiles, each to the first of its group."""
    for batch in batches:
        nodes, roots = [], []
        for bits_a, ids_a, bits_b, ids_b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
            left, right = [], []
            for at in range(0, len(a), 128):
                i, j = np.nonzero(np.bitwise_count(a[at:at + 128, None] ^ b) <= radius)
                left.append(i + at)
                right.append(j)
            i, j = np.concatenate(left), np.concatenate(right)
            if not len(i) or (ids_a == ids_b and len(i) == len(a)):  # each with itself alone
                continue
            ids, place = np.unique(np.concatenate([np.frombuffer(ids_a, np.int64), np.frombuffer(ids_b, np.int64)]), return_inverse=True)
            group = local_groups(len(ids), place[i], place[j + len(a)])
            linked = group != np.arange(len(ids))
            nodes.append(ids[linked])
            roots.append(ids[group[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (nodes, roots)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits,
    directly or through others.

    Returns one row per document: the id, fingerprint (64 bits as a signed
    number) and component_id, the smallest id in its group.  Null and empty
    texts have fingerprint 0 and are linked like others.  A null id is never a
    component_id, and links nothing; it is null where a fingerprint has no
    other document.  Other columns are ignored.
    """
    marks = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle))
    firsts = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    section = 64 // SECTIONS
    cell = F.lit(0)
    for i in range(SECTIONS):
        bits = F.shiftrightunsigned("fingerprint", i * section).bitwiseAND(F.lit((1 << section) - 1))
        cell = cell * 32 + F.bit_count(bits)
    near = _near_cells(radius)
    # Both sides of the pairing must see the same tiles, so these are stored first.
    tiles = reliable_checkpoint(firsts.where("first_id is not null").select(cell.cast("int").alias("cell"), "fingerprint", "first_id")
                                .repartitionByRange("cell", "fingerprint").sortWithinPartitions("cell", "fingerprint")
                                .mapInArrow(lambda b: _tiles(b, near), "cell int, first long, bits binary, ids binary, others array<int>"))
    # A full cell is dealt out in shares.  There are at most 17 ** SECTIONS cells to count.
    shares = tiles.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"))
    b = (tiles.join(F.broadcast(shares), "cell")
         .select("cell", F.pmod(F.xxhash64("first"), "shares").cast("int").alias("share"), "first", "bits", "ids"))
    a = (tiles.select(F.col("cell").alias("cell_a"), F.col("first").alias("first_a"), F.col("bits").alias("bits_a"),
                      F.col("ids").alias("ids_a"), F.explode("others").alias("cell"))
         .join(F.broadcast(shares), "cell")
         .select("*", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    pairs = (a.join(b, ["cell", "share"])
             .where((F.col("cell") != F.col("cell_a")) | (F.col("first_a") <= F.col("first"))))
    links = pairs.select("bits_a", "ids_a", "bits", "ids").mapInArrow(lambda b: _compare(b, radius), "a long, b long")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "first_id")
    groups = (firsts.join(roots, "first_id", "left")
              .select("fingerprint", F.coalesce("root", "first_id").alias("component_id")))
    return marks.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
