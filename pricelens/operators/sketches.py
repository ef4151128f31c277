"""Approximate summaries and sampling for large feeds."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(column: str, rsd: float = 0.01) -> Column:
    """HyperLogLog estimate of the number of different values, with a relative
    standard deviation of at most ``rsd``.  The sketch of a group with few values
    holds only these, so memory follows the values and not the number of groups."""
    lg_k = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(lg_k)))


def approx_distinct_products_hourly(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct products per platform and hour."""
    w = F.window("event_timestamp", "1 hour")
    return (clean.where(F.col("event_timestamp").isNotNull())
            .groupBy("platform_name", w.alias("w"))
            .agg(distinct_estimate("product_code", rsd).alias("n_products_est"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("platform_name", F.col("w.start").alias("window_start"), "n_products_est", "n_rows"))


def heavy_hitter_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all cleaned observations.

    One aggregation pass with map-side combining gives the per-product counts;
    the total is the sum of those counts, so the data is read once.
    """
    counts = clean.groupBy("product_code").agg(F.count(F.lit(1)).alias("n_rows_est"))
    total = counts.select(F.sum("n_rows_est")).scalar()
    return counts.where(F.col("n_rows_est") >= total * F.lit(float(share)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_cols) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin is a hash of the row's identity and the seed, so the same seed
    gives the same sample whatever the partitioning or task retries.
    """
    h = F.xxhash64(*[F.col(c) for c in id_cols], F.lit(int(seed)))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))
