"""Repair of hourly windows that a streaming run could not count fully."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators import stats as ST
from pricelens.schemas import STATS_KEY
from pricelens.sinks import files as FS


def affected_windows(target: DataFrame, late_rows: DataFrame, hourly_keys: DataFrame) -> DataFrame:
    """Keys of windows that late rows missed, plus windows never emitted."""
    key = list(STATS_KEY)
    missed = late_rows.select(*key)
    never = hourly_keys.select(*key).join(target.select(*key), key, "left_anti")
    return missed.unionByName(never).distinct()


def correct_late_windows(target_path: str, clean: DataFrame, late_rows: DataFrame, staging: str) -> None:
    """Recompute the affected windows from all cleaned rows and upsert only
    those into the table at ``target_path``.  A rerun rewrites the same rows."""
    spark = clean.sparkSession
    key = list(STATS_KEY)
    target = spark.read.parquet(target_path)
    clean = clean.withColumn("_ws", F.date_trunc("hour", "event_timestamp"))
    hourly_keys = (clean.where(F.col("event_timestamp").isNotNull())
                   .select("product_code", "platform_name", F.col("_ws").alias("window_start")).distinct())
    todo = affected_windows(target, late_rows, hourly_keys)
    rows = clean.join(todo.withColumnRenamed("window_start", "_ws"), ["product_code", "platform_name", "_ws"],
                      "left_semi")
    fixed = ST.hourly_price_stats(rows).withColumn("window_date", F.to_date("window_start"))
    FS.upsert(fixed, target_path, key, "window_date", staging)
