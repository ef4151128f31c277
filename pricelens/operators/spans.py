"""Market summaries for any time span, answered from stored hourly ones.

Each platform and hour has one row of exact sums and two sketches: one counts
distinct products, one answers quantiles of prices.  All of them can be merged,
so neither a long span nor late rows need the observations again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sinks import files

KEY = ("platform_name", "hour")
#: Sizes of the sketches: about 1.6% error for distinct products, 0.5% of the rows for a quantile's rank.
DISTINCT_BITS, QUANTILE_K = 12, 600


def hourly_summaries(clean: DataFrame) -> DataFrame:
    """One mergeable row per platform and hour; rows without an event time are left out."""
    return (clean.where(F.col("event_timestamp").isNotNull())
            .groupBy("platform_name", F.date_trunc("hour", "event_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("price").cast("decimal(38,2)").alias("sum_price"),
                 F.hll_sketch_agg("product_code", F.lit(DISTINCT_BITS)).alias("products"),
                 F.kll_sketch_agg_bigint((F.col("price") * 100).cast("long"), F.lit(QUANTILE_K)).alias("prices")))


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One row per key from the rows of ``hourly_summaries``."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_price").cast("decimal(38,2)").alias("sum_price"),
        F.hll_union_agg("products").alias("products"), F.kll_merge_agg_bigint("prices", F.lit(QUANTILE_K)).alias("prices"))


def add_observations(clean: DataFrame, path: str, staging: str) -> None:
    """Take rows into the summaries stored at ``path``.  Only the dates that the
    rows have are rewritten.  Rows that are added twice count twice."""
    spark = clean.sparkSession
    new = hourly_summaries(clean).withColumn("day", F.to_date("hour"))
    if files.exists(spark, path):
        old = read_summaries(spark, path).join(new.select(*KEY), list(KEY), "left_semi")
        new = merge_summaries(new.unionByName(old), *KEY, "day")
    files.upsert(new, path, KEY, "day", staging)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def summarise_spans(summaries: DataFrame, spans: list[tuple[str, str]]) -> DataFrame:
    """For each span (from one whole hour to another, the last excluded) and
    platform with rows in it: their exact number and mean price, about how many
    products they had, and about the median and 90th percentile of the prices."""
    listed = summaries.sparkSession.createDataFrame(spans, "span_start string, span_end string").select(
        *[F.col(c).cast("timestamp") for c in ("span_start", "span_end")])
    inside = summaries.join(F.broadcast(listed), (F.col("hour") >= F.col("span_start")) & (F.col("hour") < F.col("span_end")))
    price = lambda q: (F.kll_sketch_get_quantile_bigint("prices", F.lit(q)).cast("decimal(20,2)") / 100).cast("decimal(10,2)")
    return merge_summaries(inside, "span_start", "span_end", "platform_name").select(
        "span_start", "span_end", "platform_name", "n_rows", (F.col("sum_price").cast("double") / F.col("n_rows")).alias("avg_price"),
        F.hll_sketch_estimate("products").alias("n_products_est"), price(0.5).alias("p50"), price(0.9).alias("p90"))
