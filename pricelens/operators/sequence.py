"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in one
task; a product holding a third of the feed would then run on one core.  Here
each key is cut into time buckets (such as hours): the scan runs per
(key, bucket) and only the last row of each bucket is carried to the next one
through a small table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, keys, bucket: str, order, carry) -> DataFrame:
    """Add ``prev_<c>`` for each column ``c`` in ``carry``: the value of the
    previous row of the same key in ``order`` (null for a key's first row).

    ``bucket`` must be a column that is non-decreasing along ``order`` within a
    key (such as the hour of the ordering time).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    part = keys + [bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    rowv = F.struct(*[F.col(c).alias(c) for c in carry])
    local = df.withColumn("_prev", F.lag(rowv).over(w))

    # Last row of each (key, bucket), then the previous non-empty bucket's last row.
    last = (df.groupBy(*part)
            .agg(F.max_by(rowv, F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    carried = last.select(*part, F.lag("_last").over(wb).alias("_carry"))

    joined = local.join(carried, part, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn("_prev", prev)
    return out.select(*df.columns, *[F.col("_prev")[c].alias(f"prev_{c}") for c in carry])
