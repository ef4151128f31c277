"""The best documents for each of many queries, by an exact dual-tree search.

A document's value for a term depends on both alone, and a score is the sum of
a query's weights times these values.  Queries and documents form trees whose
nodes hold the largest weight or value of each term below them, so the product
of two nodes is a bound for all pairs below them.  Where it is less than the
weakest k-th best score that a query of the node has so far, the whole batch of
pairs is skipped; no better document can be among them.

Queries are taken in blocks that fit every task.  For each block the documents
are read once, reduced to counts of the block's terms, and searched in parallel.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.decontamination import split_words
from pricelens.session import reliable_checkpoint, work_dir

#: Children of a tree node, and levels above single queries and documents.
_FAN, _LEVELS = 8, 2
#: Numbers in a block's table of weights, and in a table of documents' values.
_WEIGHTS, _VALUES = 16 << 20, 4 << 20
_NO_ID = np.iinfo(np.int64).max


def term_weight(documents: int, holding: int) -> int:
    """A term's weight from the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(id, term counts) of the queries in blocks of bounded size."""
    block, terms = [], set()
    for query, text in queries.toLocalIterator():
        counts = Counter(split_words(text.encode() if text else None))
        if block and (len(block) + 1) * len(terms | counts.keys()) > _WEIGHTS:
            yield block
            block, terms = [], set()
        block.append((query, counts))
        terms |= counts.keys()
    if block:
        yield block


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Of each document with any terms: n (all terms) and how often it has the numbered ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, terms, times = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                if words := split_words(text.as_py()):
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    ids.append(doc_id.as_py())
                    n.append(len(words))
                    terms.append(list(found))
                    times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                pa.array(times, pa.list_(pa.int64()))], ["id", "n", "terms", "times"])
    return reliable_checkpoint(docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>"))


def _grow(leaves: np.ndarray) -> list[np.ndarray]:
    """The levels of a tree over the rows, the highest first; rows are filled up with zeros."""
    whole = _FAN ** _LEVELS
    levels = [np.pad(leaves, ((0, -len(leaves) % whole), (0, 0)))]
    for _ in range(_LEVELS):
        levels.append(levels[-1].reshape(-1, _FAN, leaves.shape[1]).max(axis=1))
    return levels[::-1]


def _alike(rows: np.ndarray) -> np.ndarray:
    """An order in which rows with the same strongest term are neighbours."""
    return np.argsort(rows.argmax(axis=1), kind="stable") if rows.shape[1] else np.arange(len(rows))


class DualTreeSearch:
    """The ``k`` best documents for each query, kept while documents come in batches.

    ``weights`` has a row for each query and a column for each term."""

    def __init__(self, weights: np.ndarray, k: int):
        self.order = _alike(weights)
        self.tree, self.k = _grow(weights[self.order]), k
        rows = len(self.tree[-1])
        self.scores, self.ids = np.zeros((rows, k), weights.dtype), np.full((rows, k), _NO_ID)
        self.pairs = 0  # scores computed

    def _weakest(self) -> list[np.ndarray]:
        """The least k-th best score below each node of each level."""
        worst = self.scores[:, -1].copy()
        worst[len(self.order):] = np.iinfo(np.int64).max  # rows that only fill the tree up
        levels = [worst]
        for _ in range(_LEVELS):
            levels.append(levels[-1].reshape(-1, _FAN).min(axis=1))
        return levels[::-1]

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents that have the given ``values`` of the terms."""
        order = _alike(values)
        ids, tree = ids[order], _grow(values[order])
        for top in range(len(tree[0])):
            self._descend(0, top, np.arange(len(self.tree[0])), tree, ids, self._weakest())

    def _descend(self, level: int, node: int, queries: np.ndarray, tree: list[np.ndarray], ids: np.ndarray,
                 weakest: list[np.ndarray]) -> None:
        bound = self.tree[level][queries] @ tree[level][node]
        queries = queries[(bound > 0) & (bound >= weakest[level][queries])]
        if not len(queries):
            return
        below = (queries[:, None] * _FAN + np.arange(_FAN)).ravel()
        if level + 1 < _LEVELS:
            for child in range(node * _FAN, (node + 1) * _FAN):
                self._descend(level + 1, child, below, tree, ids, weakest)
            return
        first, last = node * _FAN, min((node + 1) * _FAN, len(ids))
        if first < last:
            self._keep_best(below, self.tree[-1][below] @ tree[-1][first:last].T, ids[first:last])

    def _keep_best(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.pairs += scores.size
        better = (scores >= self.scores[queries, -1:]) & (scores > 0)
        some = better.any(axis=1)
        queries, scores = queries[some], np.where(better[some], scores[some], 0)
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.ids[queries] = np.take_along_axis(ids, best, axis=1)

    def best(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, document ids, scores) of each query that has any."""
        for row, query in enumerate(self.order.tolist()):
            n = np.count_nonzero(self.scores[row])
            if n:
                yield query, self.ids[row, :n], self.scores[row, :n]


def _search_block(docs: DataFrame, block: list[tuple], k: int, kind: str) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    counted = _count_terms(docs, numbers)
    documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term of the block
    weight = [term_weight(documents, holding.get(i, 0)) for i in range(len(numbers))]
    rows = [[(numbers[term], weight[numbers[term]] * n) for term, n in counts.items()] for _, counts in block]
    # A value is below a million.  Doubles are exact for whole numbers up to 2**53, and faster.
    exact = max((sum(w for _, w in row) for row in rows), default=0) * 10**6 < 2**53
    number = np.float64 if exact else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(rows), len(numbers)), number)
        for i, row in enumerate(rows):
            for term, w in row:
                weights[i, term] = w
        found, most = DualTreeSearch(weights, k), max(_FAN, _VALUES // max(1, len(numbers)))
        for batch in batches:
            for part in (batch.slice(i, most) for i in range(0, len(batch), most)):
                n, terms, times = part.column(1).to_numpy(), part.column(2), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                m = 100 - 25 + 25 * n * documents // length
                values = np.zeros((len(part), len(numbers)), number)
                values[row, terms.flatten().to_numpy()] = 10**9 * times // (1000 * times + 12 * m[row])
                found.add(part.column(0).fill_null(_NO_ID).to_numpy(), values)
        for query, ids, scores in found.best():
            yield pa.RecordBatch.from_arrays([
                pa.array([query] * len(ids), pa.int32()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores.astype(np.int64))],
                ["query", "doc_id", "score"])

    hits = counted.mapInArrow(search, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = docs.sparkSession.createDataFrame([(i, query) for i, (query, _) in enumerate(block)], f"query int, name {kind}")
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query").select("name", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Rank the documents for each query, and return its ``k`` best with a score
    above 0: the query's id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits, all beyond ASCII included, with A-Z in
    lower case.  Rare terms weigh more, and a term counts less in a long document
    (saturating counts with length normalisation, in whole numbers).  Repeated
    terms of a query count as often.  Equal scores are ranked by rising doc_id,
    those without an id last.  Null texts have no terms; rows that repeat an id
    are ranked on their own, queries too.  Other columns are ignored.
    """
    spark, at = docs.sparkSession, work_dir(docs.sparkSession, "lexical-search")
    kind = queries.schema[query_col].dataType.simpleString()
    docs = docs.select(F.col(doc_col).cast("long"), F.col(text_col).cast("string"))
    out = f"name {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], out).write.parquet(f"{at}/block=-1")
    for i, block in enumerate(_blocks(queries.select(query_col, F.col(query_text_col).cast("string")))):
        _search_block(docs, block, k, kind).write.parquet(f"{at}/block={i}")
    return spark.read.schema(out).parquet(at).select(F.col("name").alias(query_col), "rank", "doc_id", "score")
