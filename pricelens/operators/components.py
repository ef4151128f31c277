"""Connected components of a graph given as an edge table.

Alternates two star steps until the edges no longer change: every node's larger
neighbours are linked to its smallest neighbour, then every node's smaller
neighbours are.  Paths shrink at least by half per round, so long chains need
few rounds.  Each step is a grouped minimum (combined before the shuffle) and
an equi-join that adaptive execution can split, so a node with very many links
never becomes one task.  Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a smaller node in its component;
    root is the smallest one.  Roots themselves and nodes without links are
    not listed.  Null ends and self-links are ignored."""
    pairs = reliable_checkpoint(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(low, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        pairs = reliable_checkpoint(
            small.unionByName(low.select("node", F.col("low").alias("root"))).distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs
