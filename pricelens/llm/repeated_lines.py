"""Removal of lines that many documents share, such as licenses and menus.

Lines are exploded and hashed; only hashes and positions move between tasks.
Hashes that enough documents have are joined back to find the positions to
drop, and each text is put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _stored(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read instead of computing them again."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Drop lines whose key has ``least_length`` characters or more and is in
    ``least_documents`` documents or more, except in the one with the largest id.

    Returns one row per input row: the id, n_lines (before dropping), n_dropped
    and kept_text.  A null or empty text is one empty line.  Rows with the same
    id count as one document, and so do all rows without an id; the latter keep
    a repeated line only if no row with an id has it.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("same", F.xxhash64("text"))  # tells rows with the same id apart
    lines = rows.select("id", "same", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = _stored(lines.where(F.length("line") >= least_length).select("id", "same", "place", "line"), key=line_key(F.col("line")))
    marks = keys.where(F.length("key") >= least_length).select(
        "id", "same", "place", F.substring(F.unhex(F.sha2("key", 256)), 1, 16).alias("mark"))
    # A second join key makes the join deal out the marks anew, and Spark can then split a very common one.
    part = F.hash("mark").alias("part")

    repeated = (marks.select("mark", "id").distinct().groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
                .where(F.col("n") >= least_documents).select("mark", part, "last"))
    drops = (marks.select("*", part).join(repeated, ["part", "mark"]).where(~F.col("id").eqNullSafe(F.col("last")))
             .groupBy("id", "same").agg(F.collect_set("place").alias("drop")))

    found = rows.alias("r").join(drops.alias("d"), F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.same") == F.col("d.same")), "left")
    found = _stored(found.select("r.id", "text", F.coalesce("drop", F.array().cast("array<int>")).alias("drop")),
                    lines=F.split("text", "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    kept = F.when(F.size("drop") == 0, F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda place: F.get("lines", place)), "\n"))
    return found.select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                        F.size("drop").cast("long").alias("n_dropped"), kept.alias("kept_text"))
