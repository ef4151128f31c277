"""As-of lookup: the market price known at the moment of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.messages import MESSAGE_ORDER
from pricelens.session import reliable_checkpoint

PURCHASE_COLS = ("event_time", "user_id", "product_id", "event_type", "device", "location")


def purchase_price_asof(events: DataFrame, clean: DataFrame, bucket: str = "hour") -> DataFrame:
    """For each distinct purchase, per platform the latest cleaned price of the
    product at or before the purchase time (ties to the later message); the
    lowest of those, its platform (ties by name) and how many platforms had one.

    Each purchase is paired once with every platform its product was seen on
    (bounded by the platform count), unioned with the price rows and scanned
    in time order per (product, platform, ``bucket`` of time); a small table with
    a row per bucket carries the last price into buckets that start without one.
    No pairs of price rows and purchases are formed.  The few needed columns of
    the prices are stored first, so the feed is decoded once.
    """
    purchases = events.where(F.col("event_type") == "purchase").select(*PURCHASE_COLS).distinct()
    prices = reliable_checkpoint(
        clean.where(F.col("event_timestamp").isNotNull())
        .select(F.col("product_code").alias("product_id"), "platform_name",
                F.col("event_timestamp").alias("t"), "price", *MESSAGE_ORDER))
    platforms = prices.select("product_id", "platform_name").distinct()
    asks = (purchases.join(platforms, "product_id", "left")
            .select("product_id", "platform_name", F.col("event_time").alias("t"),
                    F.struct(*PURCHASE_COLS).alias("_purchase")))

    rows = (prices.select("product_id", "platform_name", "t", F.lit(0).alias("_kind"), "price",
                          F.struct(*MESSAGE_ORDER).alias("_order"),
                          F.lit(None).cast(asks.schema["_purchase"].dataType).alias("_purchase"))
            .unionByName(asks.select("product_id", "platform_name", "t", F.lit(1).alias("_kind"),
                                     F.lit(None).cast("decimal(10,2)").alias("price"),
                                     F.lit(None).cast(prices.select(F.struct(*MESSAGE_ORDER)).schema[0].dataType).alias("_order"),
                                     "_purchase"))
            .withColumn("_bucket", F.date_trunc(bucket, "t")))

    part = ["product_id", "platform_name", "_bucket"]
    w = (Window.partitionBy(*part).orderBy("t", "_kind", "_order")
         .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_local", F.last("price", ignorenulls=True).over(w))

    bucket_last = rows.groupBy(*part).agg(
        F.max_by("price", F.when(F.col("_kind") == 0, F.struct("t", "_order"))).alias("_bucket_last"))
    wd = (Window.partitionBy("product_id", "platform_name").orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = bucket_last.select(*part, F.last("_bucket_last", ignorenulls=True).over(wd).alias("_carry"))

    asked = (rows.where(F.col("_kind") == 1).join(carry, part, "left")
             .withColumn("_p", F.coalesce("_local", "_carry")))
    best = asked.groupBy("_purchase").agg(
        F.min("_p").alias("best_price"),
        F.min_by("platform_name", F.when(F.col("_p").isNotNull(), F.struct("_p", "platform_name")))
        .alias("best_platform"),
        F.count("_p").alias("n_platforms"))
    return best.select("_purchase.user_id", "_purchase.product_id", "_purchase.event_time",
                       "best_price", "best_platform", "n_platforms")
