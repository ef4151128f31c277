"""Schemas of the feeds, outputs and relational tables."""

from pyspark.sql import types as T

# Delivered message of a keyed topic (Kafka shape, renamed).
MESSAGE = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The five fields of a competitor-price observation.
PRICE_FIELDS = ("timestamp", "product_id", "competitor_id", "platform", "competitor_price")

# Decoding schema: every field as VARIANT so that its JSON type can be checked.
# A message is parsed as the first of two array elements; the second marks its end.
PRICE_JSON_VARIANTS = "array<struct<" + ", ".join(f"`{c}`: variant" for c in PRICE_FIELDS) + ", `end`: string>>"

# The types of the fields in a message that is known to have them.
PRICE_JSON_TYPES = "timestamp bigint, product_id string, competitor_id string, platform string, competitor_price double"

# Competitor-price CSV feed, bound by header name.
PRICE_CSV = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("competitor_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("competitor_price", T.DoubleType()),
])

# Shopper behaviour log, all text.
BEHAVIOR_FIELDS = ("timestamp", "user_id", "product_id", "event_type", "device", "location")
BEHAVIOR_CSV = T.StructType([T.StructField(c, T.StringType()) for c in BEHAVIOR_FIELDS])

CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
])

# price_aggregated: hourly statistics, keyed by (product_code, platform_name, window_start).
STATS_COLUMNS = ("product_code", "platform_name", "window_start", "window_end", "avg_price",
                 "min_price", "max_price", "update_count", "price_range", "premium_count")
STATS_KEY = ("product_code", "platform_name", "window_start")

PRICE_HISTORY_COLUMNS = ("id", "product_id", "competitor_id", "price", "currency",
                         "availability", "created_at", "url")

STATS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("platform_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("update_count", T.LongType()),
    T.StructField("price_range", T.DoubleType()),
    T.StructField("premium_count", T.LongType()),
])
