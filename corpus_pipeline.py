"""From raw documents to packed training sequences.

Each stage works on all documents that the stages before it have kept, and its
result is stored before the next one begins.  The first stage numbers the rows,
so that rows with equal ids or none can be told apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import find_passages
from pricelens.llm.exact_dedup import deduplicate
from pricelens.llm.language_id import predict_language
from pricelens.llm.packing import pack_documents
from pricelens.llm.simhash import near_duplicate_groups
from pricelens.session import work_dir
from pricelens.sources.tables import read_table

#: The column with the row numbers.
ROW = "_row"


#: Languages that training texts may have, as named in the documents' labels.
LANGUAGES = ("en",)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Drop documents whose text is not in one of ``languages``, whatever their
    label says, and number the rows.  Texts without a letter have no language."""
    found = docs.withColumn("_found", predict_language(docs, F.col("text")))
    return found.where(F.col("_found.lang").isin(*languages)).select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def _keep_firsts(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Of each group of rows, keep the one with the smallest id, and of equal ids
    the smallest row number; rows without an id come last."""
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    firsts = docs.select("doc_id", ROW).join(groups.select(ROW, group), ROW).groupBy(group).agg(F.min(place).alias("first"))
    return docs.join(firsts.select(f"first.{ROW}"), ROW, "left_semi").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the first."""
    return _keep_firsts(docs, deduplicate(docs, ROW), "keep_id")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-copies, keep the first."""
    return _keep_firsts(docs, near_duplicate_groups(docs, ROW, shingle=3, radius=2), "component_id")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_passages(docs, read_table(spark, folder, "benchmark"), into="_found")
    return found.where(F.col("_found.n_hit") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of a document its place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_near_copy),
    ("benchmark leaks", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, at = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
