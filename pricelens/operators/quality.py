"""Daily data-quality report of the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import prices as P
from pricelens.functions import times as TM
from pricelens.operators.messages import DECODED, classify_messages, order_struct


def feed_quality_daily(messages: DataFrame) -> DataFrame:
    """Per UTC publish date: delivered, bad, rejected by cleaning, clean,
    repeated, clean without event time, and clean rows published more than an
    hour after their event time.

    The messages are classified in one pass; repeats are decoded rows minus
    the kept row of each observation, so no row-level join is needed.
    """
    c = (classify_messages(messages)
         .withColumn("publish_date", F.to_date("publish_time")))
    rounded = P.cents(F.col("competitor_price"))
    decoded = F.col("reason").isNull()
    clean = decoded & P.is_valid_price(F.col("competitor_price"), rounded) \
        & F.col("product_id").isNotNull() & F.col("platform").isNotNull()
    ev = TM.epoch_to_timestamp(F.col("ts_seconds"))
    late = clean & (F.col("publish_time") > ev + F.expr("INTERVAL 1 HOUR"))
    counts = c.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(~decoded).alias("n_bad"),
        F.count_if(decoded & ~clean).alias("n_rejected"),
        F.count_if(clean).alias("n_clean"),
        F.count_if(decoded).alias("_n_decoded"),
        F.count_if(clean & ev.isNull()).alias("n_null_time"),
        F.count_if(late).alias("n_late_arrivals"))
    kept = (c.where(decoded)
            .groupBy(*DECODED).agg(F.min(order_struct()).alias("_first"))
            .groupBy(F.to_date("_first.publish_time").alias("publish_date"))
            .agg(F.count(F.lit(1)).alias("_n_kept")))
    j = counts.join(kept, "publish_date", "left")
    return j.select("publish_date", "n_messages", "n_bad", "n_rejected", "n_clean",
                    (F.col("_n_decoded") - F.coalesce("_n_kept", F.lit(0))).alias("n_repeats"),
                    "n_null_time", "n_late_arrivals")
