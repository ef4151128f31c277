"""Jobs of the corpus preparation over stored tables.

Each takes a session and the folder with the tables, and applies one operator
with its production parameters to the whole of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (conversations, decontamination, exact_dedup, language_id, language_model, lexical_search, packing,
                           repeated_lines, secret_scan, simhash, substring_dedup, url_filter, warc)
from pricelens.session import work_dir
from pricelens.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used: by the rules, and where none fits,
    by a list of URLs.  The listed URLs are those seen on the spam-farm hosts."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    spam = pages.select("url").where(url_filter.host_of(F.col("url")).startswith("spam-farm."))
    return url_filter.judge_urls(pages, rules, spam)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predict_language(docs.where(~held_out), F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                    (F.col("found.n_hit") > 0).alias("contaminated")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the first one with the same text."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is for a model of the corpus."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets; the digest covers the known forms alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(_joined(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                       _joined(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, and list them as read back.  A record
    that cannot be read fails the job."""
    archives = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = warc.read_archives(spark, archives, payloads=False)
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", F.lit("damaged archive:"), "archive", "offset", "problem")).cast("boolean")).otherwise(True)
    return records.where(sound).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def repaired_transcripts(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired transcript for each of
    ``ids`` (conv_id), those without any turn in ``rows`` included."""
    report, turns = conversations.repair_conversations(rows)
    known = ids.select("conv_id").distinct()
    for table in (report, conversations.transcript_digests(turns)):
        known = known.alias("a").join(table.alias("b"), F.expr("a.conv_id <=> b.conv_id"), "left").drop(F.col("b.conv_id"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return known.select("conv_id", *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document shares with others and loses, and a digest of the rest."""
    found = repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
