"""Purchases joined with the market price of their product and hour, as both streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config


def join_purchases(events: DataFrame, clean: DataFrame, event_delay: str = "1 day", price_delay: str = "2 days",
                   window: str = config.HOURLY_WINDOW) -> DataFrame:
    """One row per purchase (repeats of shopper, product and second counted in
    n_purchases) with the mean and lowest price and the number of observations
    of its product in the same hour, over all platforms; without any, these are null.

    Works on streams in append mode and on stored tables.  Prices are summarised
    per product and hour before the join, so a product seen very often joins as
    one row.  On streams, each side forgets an hour once its watermark has passed:
    purchases that come more than ``event_delay`` after the newest one, and
    prices after ``price_delay``, are left out.
    """
    purchases = (events.where(F.col("event_type") == "purchase").withWatermark("event_time", event_delay)
                 .groupBy(F.window("event_time", window).alias("hour"), "product_id", "user_id", F.unix_micros("event_time").alias("at"))
                 .agg(F.count(F.lit(1)).alias("n_purchases")))
    market = (clean.withWatermark("event_timestamp", price_delay)
              .groupBy(F.window("event_timestamp", window).alias("hour"), F.col("product_code").alias("product_id"))
              .agg((F.sum("price").cast("double") / F.count("price")).alias("market_price"),
                   F.min("price").cast("double").alias("lowest_price"), F.count(F.lit(1)).alias("n_prices")))
    return purchases.join(market, ["hour", "product_id"], "left").select(
        "user_id", "product_id", F.timestamp_micros("at").alias("event_time"), "n_purchases", "market_price", "lowest_price", "n_prices")


def start_purchase_prices(events: DataFrame, clean: DataFrame, table: str, checkpoint: str, event_delay: str = "1 day",
                          price_delay: str = "2 days", interval: str | None = None, state_tasks: int | None = None):
    """Append joined purchases to ``table``, each once, also across restarts.
    Without an ``interval`` the query takes the input that is there and ends.

    ``state_tasks`` tasks keep the open hours, by default as many as the session
    has shuffle partitions.  In every trigger each of them writes six state files,
    however few rows it has, so about two for each core are best.  The first start
    settles the number for its checkpoint; later ones keep it."""
    writer = (join_purchases(events, clean, event_delay, price_delay).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    conf = events.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_tasks or usual))
    try:
        return writer.start(table)  # the query takes its own copy of the settings
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)
