"""Suggestions for misspelt platform names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_suggestions(clean: DataFrame, share: int = 5) -> DataFrame:
    """For each platform name the likely intended one: a more frequent name that
    differs in at most one of ``share`` characters of the longer name.  The
    nearest name wins, then the most frequent, then the first by text.

    Two names with at most k edits between them share one of k + 1 pieces of the
    longer name, moved by k places at most.  Only names with such a piece in
    common are compared.
    """
    names = (clean.groupBy(F.col("platform_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("size", F.length("name")))
    # Pieces of each name as the longer one of a pair.
    edits = F.expr(f"size div {share}")
    longer = names.where(edits > 0).select("name", "n", "size", F.explode(F.sequence(F.lit(0), edits)).alias("piece"), edits.alias("edits"))
    start = lambda i: F.expr(f"cast(({i}) * size div (edits + 1) as int)")
    longer = longer.select("name", "n", "size", "piece", F.substring("name", start("piece") + 1, start("piece + 1") - start("piece")).alias("text"))
    # The same places of each name as the shorter one, for every length the longer may have.
    shorter = (names.select("name", "n", F.col("size").alias("own"), F.explode(F.sequence(F.col("size"), F.expr(f"size * {share} div ({share} - 1)"))).alias("size"))
               .withColumn("edits", edits).where("edits > 0 and size - own <= edits")
               .select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("piece"))
               .select("*", F.explode(F.sequence(-F.col("edits"), F.col("edits"))).alias("move"))
               .withColumn("at", start("piece") + F.col("move")).where("at >= 0")
               .select(F.col("name").alias("other"), F.col("n").alias("other_n"), "size", "piece",
                       F.substring("name", F.col("at") + 1, start("piece + 1") - start("piece")).alias("text")).distinct())
    pairs = (longer.join(shorter, ["size", "piece", "text"]).where("n != other_n").select("name", "n", "other", "other_n", "size").distinct()
             .withColumn("distance", F.levenshtein("name", "other")).where(F.col("distance") * share <= F.col("size")))
    rare = F.col("n") < F.col("other_n")
    pick = lambda a, b: F.when(rare, F.col(a)).otherwise(F.col(b))
    best = F.min(F.struct("distance", -pick("other_n", "n"), pick("other", "name").alias("suggested"))).alias("best")
    return (pairs.groupBy(pick("name", "other").alias("platform_name"), pick("n", "other_n").alias("n_messages")).agg(best)
            .select("platform_name", F.col("best.suggested").alias("suggested_name"), "best.distance", "n_messages"))
