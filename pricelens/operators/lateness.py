"""Rows that arrive after their event-time window has closed.

The watermark seen by a row is the largest event time of cleaned rows that
arrived before it, in message order, minus the delay.  That is a prefix
maximum over the whole topic; it is computed per arrival minute and carried
between minutes through a small table with one row per minute, so no task
scans the full topic in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.messages import MESSAGE_ORDER


def with_arrival_watermark(clean: DataFrame, delay: str = config.WATERMARK_DELAY,
                           bucket: str = "minute") -> DataFrame:
    """Add ``watermark``: max event time of earlier arrivals minus ``delay``."""
    rows = clean.withColumn("_b", F.date_trunc(bucket, "publish_time"))
    w = (Window.partitionBy("_b").orderBy(*MESSAGE_ORDER)
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.max("event_timestamp").over(w))
    per_bucket = rows.groupBy("_b").agg(F.max("event_timestamp").alias("_bmax"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(wb).alias("_carry"))
    j = rows.join(carry, "_b", "left")
    high = F.greatest("_local", "_carry")
    return (j.withColumn("watermark", high - F.expr(f"INTERVAL {delay}"))
            .drop("_b", "_local", "_carry"))


def late_price_rows(clean: DataFrame, window: str = config.HOURLY_WINDOW,
                    delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Cleaned rows whose window had closed when they arrived."""
    timed = clean.where(F.col("event_timestamp").isNotNull())
    marked = with_arrival_watermark(timed, delay).withColumn("_w", F.window("event_timestamp", window))
    return (marked.where(F.col("_w.end") <= F.col("watermark"))
            .select("topic_partition", "msg_offset", "product_code", "platform_name", "event_timestamp",
                    F.col("_w.start").alias("window_start"), "watermark"))
