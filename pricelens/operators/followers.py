"""Which platforms answer whose price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.messages import MESSAGE_ORDER
from pricelens.session import reliable_checkpoint


def price_followers(changes: DataFrame, max_delay_s: int = 86_400) -> DataFrame:
    """For each two platforms, how often the second changed a product's price
    within ``max_delay_s`` after the first did, in the same direction or
    against it, and the lower median of the seconds until it followed.

    ``changes`` are the rows of ``price_changes`` with publish_time.  An answer is the
    platform's next change of the product.  Time is cut into buckets as long as the longest delay, so an answer is in
    the change's own bucket or the next one.  Each bucket of a product and
    platform is scanned on its own, and only its first change is carried to the
    bucket before.
    """
    t = F.unix_seconds("event_timestamp")
    rows = reliable_checkpoint(changes.select(
        "product_code", "platform_name", t.alias("t"), F.floor(t / max_delay_s).alias("bucket"), F.signum("change").cast("int").alias("sign"),
        F.struct(*MESSAGE_ORDER).alias("order")))
    totals = rows.groupBy("platform_name").agg(F.count(F.lit(1)).alias("n_changes"))
    answers = rows.groupBy("product_code", "platform_name", "bucket", "t").agg(F.min_by("sign", "order").alias("sign"))

    platforms = answers.select("product_code", F.col("platform_name").alias("follower")).distinct()
    asks = (rows.groupBy("product_code", "platform_name", "bucket", "t", "sign").agg(F.count(F.lit(1)).alias("n"))
            .join(platforms, "product_code").where(F.col("platform_name") != F.col("follower")))  # one row per platform of the product
    both = (asks.select("product_code", "follower", "bucket", "t", F.struct("platform_name", "sign", "n").alias("ask"), F.lit(None).cast(
                "struct<t: long, sign: int>").alias("answer"))
            .unionByName(answers.select("product_code", F.col("platform_name").alias("follower"), "bucket", "t", F.lit(None).cast(
                "struct<platform_name: string, sign: int, n: long>").alias("ask"), F.struct("t", "sign").alias("answer"))))
    part = ["product_code", "follower", "bucket"]
    later = Window.partitionBy(*part).orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    firsts = answers.groupBy("product_code", F.col("platform_name").alias("follower"), (F.col("bucket") - 1).alias("bucket")).agg(
        F.min(F.struct("t", "sign")).alias("next"))
    found = (both.withColumn("answer", F.last("answer", ignorenulls=True).over(later)).where("ask is not null")
             .join(firsts, part, "left").select("follower", "ask.*", "t", F.coalesce("answer", "next").alias("answer"))
             .where(F.col("answer.t") - F.col("t") <= max_delay_s))
    same = F.col("sign") == F.col("answer.sign")
    delays = found.groupBy(F.col("platform_name").alias("leader"), "follower", F.when(same, F.col("answer.t") - F.col("t")).alias("delay")).agg(F.sum("n").alias("n"))
    pairs = delays.groupBy("leader", "follower").agg(
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("n_followed"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("n_opposed"),
        F.sort_array(F.collect_list(F.when(F.col("delay").isNotNull(), F.struct("delay", "n")))).alias("delays"))  # a row per second at most
    reached = F.aggregate("delays", F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("delay")), lambda got, x: F.struct(
        (got["n"] + x["n"]).alias("n"), F.when(2 * got["n"] < F.col("n_followed"), x["delay"]).otherwise(got["delay"]).alias("delay")))
    return pairs.join(totals.withColumnRenamed("platform_name", "leader"), "leader").select(
        "leader", "follower", "n_changes", "n_followed", "n_opposed", reached["delay"].alias("median_delay_s"))
