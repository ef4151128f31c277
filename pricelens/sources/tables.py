"""Stored tables of the price project, read as Parquet by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("price_messages", "shopper_events", "product_catalog", "competitors",
          "price_history", "user_signups")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Session setting: deal the messages to so many tasks before they are decoded.
DECODE_PARTITIONS = "spark.pricelens.decodePartitions"


def price_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered price-topic messages: msg_key, topic_partition, msg_offset,
    publish_time, value.

    Decoding takes most of the time, and a file with one row group is read by
    one task.  For such files, set DECODE_PARTITIONS in the session; without
    it, which is the default, tasks follow the files and nothing is shuffled.
    """
    messages = read_table(spark, folder, "price_messages")
    partitions = spark.conf.get(DECODE_PARTITIONS, None)
    return messages.repartition(int(partitions)) if partitions else messages
