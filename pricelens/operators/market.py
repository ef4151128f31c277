"""Cross-platform comparisons over the hourly statistics.

Inputs are one row per (product, platform, hour); the per-(product, hour)
groups hold at most one row per platform, so the windows here are bounded by
the number of platforms, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cross_platform_spread(hourly: DataFrame) -> DataFrame:
    """Least and greatest platform average per product-hour (>= 2 platforms);
    spread_pct is null where the least is zero."""
    g = (hourly.groupBy("product_code", "window_start")
         .agg(F.min("avg_price").alias("low_avg"), F.max("avg_price").alias("high_avg"),
              F.count(F.lit(1)).alias("n_platforms"))
         .where(F.col("n_platforms") >= 2))
    spread = F.col("high_avg") - F.col("low_avg")
    return g.select("product_code", "window_start", "low_avg", "high_avg", spread.alias("spread"),
                    (F.try_divide(spread, F.col("low_avg")) * 100).alias("spread_pct"), "n_platforms")


def cheapest_platform_hourly(hourly: DataFrame) -> DataFrame:
    """Cheapest platform per product-hour with >= 2 platforms; ties go to the
    platform name first in byte order.  runner_up_price is the next lowest
    average among the other platforms (equal when tied)."""
    key = Window.partitionBy("product_code", "window_start")
    w = key.orderBy("avg_price", "platform_name")
    ranked = hourly.select(
        "product_code", "window_start", "platform_name", "avg_price",
        F.row_number().over(w).alias("_rank"),
        F.lead("avg_price").over(w).alias("runner_up_price"),
        F.count(F.lit(1)).over(key).alias("n_platforms"))
    return (ranked.where((F.col("_rank") == 1) & (F.col("n_platforms") >= 2))
            .select("product_code", "window_start",
                    F.col("platform_name").alias("cheapest_platform"),
                    F.col("avg_price").alias("best_price"), "runner_up_price", "n_platforms"))


def undercut_counts(cheapest: DataFrame) -> DataFrame:
    """How often each platform wins a product-hour, and its share of wins."""
    total = cheapest.select(F.count(F.lit(1))).scalar()
    return (cheapest.groupBy(F.col("cheapest_platform").alias("platform_name"))
            .agg(F.count(F.lit(1)).alias("n_cheapest"),
                 F.count_distinct("product_code").alias("n_products"))
            .select("platform_name", "n_cheapest", "n_products",
                    (F.col("n_cheapest") / total).cast("double").alias("share")))


def price_drop_alerts(hourly: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Windows whose average fell by at least ``threshold_pct`` percent from the
    key's previous window with data (however far back).

    The window per (product, platform) holds one row per hour with data, so
    it grows with the time span, not with observation volume.
    """
    w = Window.partitionBy("product_code", "platform_name").orderBy("window_start")
    prev = hourly.select(
        "product_code", "platform_name", "window_start", "avg_price",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.lag("avg_price").over(w).alias("prev_avg"))
    drop = F.try_divide(F.col("prev_avg") - F.col("avg_price"), F.col("prev_avg")) * 100
    return (prev.where(F.col("prev_avg").isNotNull())
            .select("product_code", "platform_name", "window_start", "prev_window_start",
                    "prev_avg", "avg_price", drop.alias("drop_pct"))
            .where(F.col("drop_pct") >= F.lit(float(threshold_pct))))
