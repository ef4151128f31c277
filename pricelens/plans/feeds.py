"""Publishing jobs: keyed JSON messages for the price and behaviour topics."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import behavior as BH
from pricelens.operators import messages as MS
from pricelens.plans.behavior import raw_events
from pricelens.plans.prices import decoded
from pricelens.session import work_dir
from pricelens.sinks.topic import write_messages

BEHAVIOR_JSON = "timestamp bigint, user_id string, product_id string, event_type string, device string, location string"


def encode_behavior(parsed):
    """Keyed JSON messages of behaviour rows: 'UB-' + a fresh UUID per message,
    value fields in feed order, times as epoch seconds, nulls as JSON null."""
    value = F.to_json(F.struct(F.col("ts_seconds").alias("timestamp"), "user_id", "product_id",
                               "event_type", "device", "location"), {"ignoreNullFields": "false"})
    return parsed.select(F.concat(F.lit(config.BEHAVIOR_KEY_PREFIX), F.expr("uuid()")).alias("key"),
                         value.alias("value"))


def behavior_feed_publish(spark, folder, kafka_options: dict | None = None):
    """Publish every behaviour row once, then read the topic back decoded."""
    out = work_dir(spark, "behavior_topic")
    msgs = encode_behavior(BH.parse_behavior(raw_events(spark, folder)))
    write_messages(msgs, "user_behavior_topic", kafka_options, folder=out)
    if kafka_options:
        return msgs
    back = spark.read.parquet(f"{out}/user_behavior_topic")
    return back.select("key", F.from_json("value", BEHAVIOR_JSON).alias("v")).select("key", "v.*")


def price_feed_publish(spark, folder, kafka_options: dict | None = None):
    """Publish each decoded observation once to the price topic; returns the
    messages with the partition and offset that they came from."""
    msgs = MS.encode_price_messages(decoded(spark, folder))
    out = work_dir(spark, "price_topic")
    write_messages(msgs, "competitor_prices_topic", kafka_options, folder=out)
    return msgs
