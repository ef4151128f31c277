"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pricelens.schemas import MESSAGE

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def price_json(t, product_id, platform, price, competitor_id="C000"):
    obj = {"timestamp": t, "product_id": product_id, "competitor_id": competitor_id,
           "platform": platform, "competitor_price": price}
    return json.dumps(obj)


def messages(spark, values, partition=0, start=dt.datetime(2025, 3, 1)):
    """One message per value, offsets in list order, publish times a second apart."""
    rows = [(f"CP-{i}", partition, i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


CLEAN = ("product_code string, platform_name string, competitor_id string, price decimal(10,2), "
         "event_timestamp timestamp, publish_time timestamp, topic_partition int, msg_offset long")


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def clean(spark, rows):
    """Rows of (product, platform, competitor, price, time), delivered in this order."""
    return spark.createDataFrame([(p, f, c, D(x), t, at(1), 0, i) for i, (p, f, c, x, t) in enumerate(rows)], CLEAN)


def events(spark, rows):
    return spark.createDataFrame(rows, "user_id string, product_id string, event_type string, event_time timestamp")


def catalog(spark, rows):
    return spark.createDataFrame(rows, "product_id string, base_price double")
