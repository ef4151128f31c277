"""Latest price per product and platform (the price_updates table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.messages import MESSAGE_ORDER


def recency_key():
    """Orders observations: newer event time first, then later message."""
    return F.struct("event_timestamp", *MESSAGE_ORDER)


def latest_prices(clean: DataFrame) -> DataFrame:
    """One row per (product_code, platform_name) from rows with an event time:
    the price of the newest observation, ties to the later message.

    ``max_by`` is partially aggregated before the shuffle, so a hot product is
    reduced per map task; no window holds a whole key.
    """
    best = F.max_by(F.struct(F.col("price").cast("double").alias("price"), "event_timestamp"),
                    recency_key())
    return (clean.where(F.col("event_timestamp").isNotNull())
            .groupBy("product_code", "platform_name").agg(best.alias("_b"))
            .select(F.col("product_code").alias("product_id"), F.col("platform_name").alias("platform"),
                    "_b.price", "_b.event_timestamp"))


def stale_prices(latest: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Keys whose latest observation is older than the newest observation
    overall minus ``max_age_hours``."""
    newest = latest.select(F.max("event_timestamp")).scalar()
    age = (F.unix_micros(newest) - F.unix_micros("event_timestamp")) / F.lit(3600e6)
    return (latest.select("product_id", "platform", "event_timestamp", age.alias("age_hours"))
            .where(F.col("age_hours") > F.lit(float(max_age_hours))))
