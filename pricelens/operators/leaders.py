"""Which platform had each product's lowest current price, from when until when."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.messages import MESSAGE_ORDER
from pricelens.operators.sequence import previous_row
from pricelens.session import reliable_checkpoint

SHAPE = pa.schema([("product_code", pa.string()), ("bucket", pa.int64()), ("t", pa.int64()),
                   ("offer", pa.decimal128(10, 2)), ("platform_name", pa.string())])


def _leading_offers(batches):
    """Rows of product, bucket, time, platform and price in this order, as the
    moments of each bucket at which the lowest offer changes, with that offer.
    Rows without a time are the offers that stood when the bucket began."""
    offers, at, leads = {}, None, None

    def changes():
        nonlocal leads
        if at and at[2] is not None:
            best = min((price, platform) for platform, price in offers.items())
            if best != leads:
                leads = best
                yield (*at, *best)

    def table(found):
        return pa.RecordBatch.from_arrays([pa.array(c, x.type) for c, x in zip(zip(*found), SHAPE)], schema=SHAPE)

    for batch in batches:
        found = []
        for product, bucket, t, platform, price in zip(*(c.to_pylist() for c in batch.columns)):
            if at != (product, bucket, t):
                found += changes()
                if at and at[:2] != (product, bucket):
                    offers, leads = {}, None
                at = product, bucket, t
            offers[platform] = price
        if found:
            yield table(found)
    if found := list(changes()):
        yield table(found)


def best_offer_timeline(clean: DataFrame, bucket: str = "day", busy: int = 200_000) -> DataFrame:
    """Stretches of time in which a product's best offer stays the same: from
    valid_from up to but without valid_to (null for the last), price and platform.

    A platform's offer is its newest observation, however old; ties go to the
    later message, and equal prices to the first platform by name.  A product's
    observations are read once in order of time.  One with ``busy`` observations or
    more is spread over many tasks: each ``bucket`` of it is read on its own, and
    begins with the offers that all platforms had before it.
    """
    offers = reliable_checkpoint(
        clean.where(F.col("event_timestamp").isNotNull() & F.col("price").isNotNull() & F.col("product_code").isNotNull() & F.col("platform_name").isNotNull())
        .groupBy("product_code", "platform_name", F.col("event_timestamp").alias("t"))
        .agg(F.max_by("price", F.struct(*MESSAGE_ORDER)).alias("price")))
    often = offers.groupBy("product_code").count().where(F.col("count") >= busy).select("product_code", F.lit(True).alias("often"))
    offers = offers.join(F.broadcast(often), "product_code", "left").withColumn(
        "bucket", F.when(F.col("often"), F.unix_micros(F.date_trunc(bucket, "t"))).otherwise(0))
    key = ["product_code", "platform_name"]
    # What each platform offered when a bucket of its product began.
    spread = offers.where("often")
    last = spread.groupBy(*key, "bucket").agg(F.max_by("price", "t").alias("last"))
    grid = spread.select("product_code", "bucket").distinct().join(spread.select(*key).distinct(), "product_code").join(last, [*key, "bucket"], "left")
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.select(*key, "bucket", F.lit(None).cast("long").alias("t"), F.last("last", ignorenulls=True).over(before).alias("price")).where("price is not null")

    seen = offers.select(*key, "bucket", F.unix_micros("t").alias("t"), "price").unionByName(carried)
    ordered = (seen.select("product_code", "bucket", "t", "platform_name", F.col("price").cast("decimal(10,2)").alias("price"))
               .repartition("product_code", "bucket").sortWithinPartitions("product_code", "bucket", "t"))
    best = ordered.mapInArrow(_leading_offers, "product_code string, bucket long, t long, offer decimal(10,2), platform_name string").select(
        "product_code", "bucket", F.timestamp_micros("t").alias("t"), F.struct("offer", "platform_name").alias("best"))

    best = reliable_checkpoint(best)
    changed = previous_row(best, ["product_code"], "bucket", ["t"], ["best"]).where(~F.col("best").eqNullSafe(F.col("prev_best")))
    # Backwards in time, the previous change is the next one.
    turned = changed.select("product_code", "t", "best", (-F.col("bucket")).alias("bucket"), (-F.unix_micros("t")).alias("turned"))
    found = previous_row(turned, ["product_code"], "bucket", ["turned"], ["t"])
    return found.select("product_code", F.col("t").alias("valid_from"), F.col("prev_t").alias("valid_to"),
                        F.col("best.offer").alias("best_price"), F.col("best.platform_name").alias("best_platform"))
