"""Long price histories thinned to what a chart can show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chart_points(history: DataFrame, width: int = 100) -> DataFrame:
    """For each product and pixel column the first, last, lowest and highest
    price: at most four rows, whatever the length of the history.

    The time from the first to the last observation of the whole table is divided
    into ``width`` equal slots.  At equal prices the earliest row stays, at
    equal times the one with the smaller id comes first.  Rows without a time are left out.
    Each of the four is a minimum or maximum, so tasks send at most four rows per
    product and slot.
    """
    rows = history.where(F.col("created_at").isNotNull()).select("id", "product_id", "created_at", "price")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    span = rows.agg(F.min("created_at").alias("t0"), F.max("created_at").alias("t1"))
    timed = rows.join(F.broadcast(span)).withColumn("_span", micros("t1") - micros("t0"))  # one row
    place = F.expr(f"if(_span = 0, 0, least({width - 1}, (cast({width} as decimal(18,0)) * _at) div _span))").cast("int")
    timed = timed.withColumn("_at", micros("created_at") - micros("t0")).withColumn("slot", place)
    row = F.struct("id", "created_at", "price")
    when = F.struct("created_at", "id")
    kept = timed.groupBy("product_id", "slot").agg(F.array(
        F.min_by(row, when), F.max_by(row, when), F.min_by(row, F.struct("price", "created_at", "id")),
        F.min_by(row, F.struct(-F.col("price"), "created_at", "id"))).alias("rows"))
    return kept.select("product_id", "slot", F.inline(F.array_distinct("rows"))).select("id", "product_id", "slot", "created_at", "price")
