"""URL filtering by rules and lists of any size.

Every listed rule or URL has a canonical key.  A URL has few keys that could be
listed: itself, and its host's suffixes with the beginnings of its path that
are as long as some rule's.  A blocked Bloom filter of the listed keys, small enough for every
task, drops nearly all keys that are not listed; a hash join with the list
itself then removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of four 64-bit words, with one bit in each word per key.
_WORDS, _BITS_PER_KEY = 4, 16


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The ``?`` after the path and what follows, up to ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


class BlockedBloomFilter:
    """A filter of all ``keys``, built by Spark; ``most_bytes`` bounds its size,
    beyond which it only lets more keys pass."""

    def __init__(self, keys: DataFrame, key_col: str, most_bytes: int = 32 << 20):
        n = keys.count()
        self.blocks = max(1, min(n * _BITS_PER_KEY // (64 * _WORDS) + 1, most_bytes // (8 * _WORDS)))
        place, bits = _hashes(F.col(key_col))
        words = [F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 as int)))") for i in range(_WORDS)]
        rows = (keys.select(F.pmod(place, F.lit(self.blocks)).alias("block"), bits.alias("bits"))
                .groupBy("block").agg(*words).collect())  # at most one row per block
        self.words = np.zeros((self.blocks, _WORDS), np.int64)
        for block, *own in rows:
            self.words[block] = own

    def may_have(self, key: Column) -> Column:
        """Whether ``key`` may be among the keys; never false for one that is."""
        words, blocks = self.words.view(np.uint64), self.blocks

        def probe(place: pa.Array, bits: pa.Array) -> pa.Array:
            block = words[np.mod(place.to_numpy(), blocks)]
            bits = bits.to_numpy().view(np.uint64)
            hit = np.ones(len(bits), bool)
            for i in range(_WORDS):
                hit &= (block[:, i] >> (bits >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
            return pa.array(hit)

        return F.arrow_udf(probe, "boolean")(*_hashes(key))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Decide for each page's URL whether it is allowed.

    ``rules`` has host, path and verdict (allow or block): a rule fits its host and all
    subdomains, if the path starts with the rule's; the longest rule wins, and
    of equal ones the smaller verdict.  ``listed`` has url: where no rule
    fits, a URL is blocked if the list has it, and else allowed.  A listed URL without
    a query stands for all queries of its page, one with a query for itself alone.

    Returns one row per page: the id, host, path, rule (host and
    path of the rule that won, or null) and verdict.  A null URL, or one without
    ``://``, has an empty host and path, and is allowed unless a rule without host and path
    is given.  Other columns are ignored.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").where("rule_host || rule_path is not null")
    entries = rules.select(F.concat(F.lit("r"), "rule_host", "rule_path").alias("key"), "verdict").unionByName(
        listed.select(F.concat(F.lit("u"), host_of(F.col("url")), path_of(F.col("url")), query_of(F.col("url"))).alias("key"), F.lit("block").alias("verdict"))
        .where("key != 'u'")).groupBy("key").agg(F.min("verdict").alias("verdict"))
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]  # no more than a URL is long
    known = BlockedBloomFilter(entries, "key")

    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    urls = pages.select(url.alias("url")).distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), query_of(F.col("url")).alias("query"))
    starts = F.array_distinct(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]))
    ends = [F.when(F.size(F.split("host", r"\.", labels + 1)) >= n, F.substring_index("host", ".", -n)) for n in range(1, labels + 1)]
    fitting = F.flatten(F.transform(F.array(*ends or [F.lit(None).cast("string")]), lambda end: F.transform(starts, lambda start: F.concat(F.lit("r"), end, start))))
    page = F.concat(F.lit("u"), "host", "path")
    keys = F.array_compact(F.array_union(fitting, F.array(page, F.concat(page, "query"))))
    by_rule = F.col("key").startswith("r")
    hits = (urls.select("url", F.explode(keys).alias("key")).where(known.may_have(F.col("key"))).join(entries, "key")
            .select("url", F.struct(F.when(by_rule, F.length("key")).otherwise(0).alias("rank"),
                                    F.when(by_rule, F.expr("substr(key, 2)")).alias("rule"), "verdict").alias("found"))
            .groupBy("url").agg(F.max("found").alias("found")))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url")).join(hits, "url", "left")
    return rows.select(F.col("id").alias(id_col), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                       "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
