"""Cleaning of decoded price observations into the price_raw shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import prices as P
from pricelens.functions import times as TM


def _valid(df: DataFrame) -> DataFrame:
    rounded = P.cents(F.col("competitor_price"))
    return df.where(P.is_valid_price(F.col("competitor_price"), rounded)
                    & F.col("product_id").isNotNull() & F.col("platform").isNotNull())


def valid_prices(decoded: DataFrame) -> DataFrame:
    """Usable observations: finite positive price below 1e8 once rounded to
    cents, product and platform present.  Empty strings, blank ids and null
    timestamps pass.  Idempotent."""
    return _valid(decoded)


def premium_prices(valid: DataFrame, threshold: float = config.PREMIUM_THRESHOLD) -> DataFrame:
    """Cents price and premium flag (unrounded price strictly above threshold)."""
    return valid.select(
        "topic_partition", "msg_offset", "competitor_price",
        P.cents(F.col("competitor_price")).alias("price"),
        P.is_premium(F.col("competitor_price"), threshold).alias("is_premium_price"))


def clean_prices(decoded: DataFrame, threshold: float = config.PREMIUM_THRESHOLD,
                 epoch_unit: str = "s", processed_at=None) -> DataFrame:
    """price_raw rows from decoded messages, in one narrow projection.

    Keeps message identity (topic_partition, msg_offset), publish_time for
    message ordering, and the feed's competitor_id.  ``processed_at`` defaults
    to the processing time; pass a literal for reproducible output.
    """
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return _valid(decoded).select(
        "topic_partition", "msg_offset",
        TM.epoch_to_timestamp(F.col("ts_seconds"), epoch_unit).alias("event_timestamp"),
        F.upper("product_id").alias("product_code"),
        P.cents(F.col("competitor_price")).alias("price"),
        P.platform_name(F.col("platform")).alias("platform_name"),
        P.is_premium(F.col("competitor_price"), threshold).alias("is_premium_price"),
        "competitor_id",
        stamp.alias("processed_at"),
        "publish_time",
    )


def normalized_platforms(valid: DataFrame) -> DataFrame:
    """Every raw platform text with its canonical name and message count."""
    return (valid.groupBy("platform").agg(F.count(F.lit(1)).alias("n_messages"))
            .select("platform", P.platform_name(F.col("platform")).alias("platform_name"),
                    "n_messages"))


def event_time_units(decoded: DataFrame) -> DataFrame:
    """Both readings of the integer timestamp: seconds and milliseconds."""
    ts = F.col("ts_seconds")
    return decoded.select("topic_partition", "msg_offset", "ts_seconds",
                          TM.epoch_to_timestamp(ts, "s").alias("event_time_s"),
                          TM.epoch_to_timestamp(ts, "ms").alias("event_time_ms"))
