"""Consecutive surrogate ids in a global order, without a single-task sort.

Rows are range-partitioned on the order and sorted within partitions, then
written to the shared checkpoint folder so partition contents are fixed.
Each partition's row count (one row per partition) gives its offset; a row's
id is the offset plus its position, read from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint


def assign_ids(df: DataFrame, order: list[Column], start: Column | int = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = reliable_checkpoint(ranged)
    pos = fixed.select("*", F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mono"))
    pos = pos.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    base = start if isinstance(start, Column) else F.lit(int(start))
    out = pos.join(F.broadcast(offsets), "_pid")
    ident = base.cast("long") + F.coalesce("_off", F.lit(0)) + F.col("_pos") + 1
    return out.withColumn(id_col, ident).drop("_pid", "_mono", "_pos", "_off")
