"""Batch jobs over the competitor-price topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import catalog as CT
from pricelens.operators import cleaning as CL
from pricelens.operators import followers as FW
from pricelens.operators import latest as LT
from pricelens.operators import leaders as LD
from pricelens.operators import levels as LV
from pricelens.operators import market as MK
from pricelens.operators import messages as MS
from pricelens.operators import quality as QL
from pricelens.operators import sketches as SK
from pricelens.operators import spans as SN
from pricelens.operators import spelling as SP
from pricelens.operators import stats as ST
from pricelens.operators import trends as TR
from pricelens.session import configure, work_dir
from pricelens.sources.tables import price_messages, read_table

CLEAN_COLUMNS = ("topic_partition", "msg_offset", "event_timestamp", "product_code", "price",
                 "platform_name", "is_premium_price", "competitor_id", "processed_at")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return price_messages(spark, folder)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return MS.decode_messages(messages(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_prices rows plus publish_time (message order)."""
    return CL.clean_prices(decoded(spark, folder))


def price_message_decode(spark, folder):
    """Decoded messages; the bad ones are left in the run's work folder."""
    return MS.set_bad_messages_aside(messages(spark, folder), work_dir(spark, "price_messages"))


def bad_price_messages(spark, folder):
    return MS.bad_messages(messages(spark, folder))


def price_message_dedup(spark, folder):
    return MS.dedup_observations(decoded(spark, folder))


def valid_prices(spark, folder):
    d = CL.valid_prices(decoded(spark, folder))
    return d.select("topic_partition", "msg_offset", *MS.DECODED)


def premium_prices(spark, folder, threshold: float = config.PREMIUM_THRESHOLD):
    return CL.premium_prices(CL.valid_prices(decoded(spark, folder)), threshold)


def normalized_platforms(spark, folder):
    return CL.normalized_platforms(CL.valid_prices(decoded(spark, folder)))


def event_time_units(spark, folder):
    return CL.event_time_units(decoded(spark, folder))


def clean_prices(spark, folder):
    return cleaned(spark, folder).select(*CLEAN_COLUMNS)


def hourly_price_stats(spark, folder):
    return ST.hourly_price_stats(cleaned(spark, folder))


def daily_price_stats(spark, folder):
    return ST.daily_price_stats(cleaned(spark, folder))


def hourly_stats_by_competitor(spark, folder):
    return ST.hourly_stats_by_competitor(cleaned(spark, folder))


def latest_prices(spark, folder):
    return LT.latest_prices(cleaned(spark, folder))


def stale_prices(spark, folder, max_age_hours: float = 24.0):
    return LT.stale_prices(LT.latest_prices(cleaned(spark, folder)), max_age_hours)


def premium_share_daily(spark, folder):
    c = cleaned(spark, folder).where(F.col("event_timestamp").isNotNull())
    g = c.groupBy("platform_name", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_premium_price").alias("n_premium"))
    return g.withColumn("premium_share", (F.col("n_premium") / F.col("n_rows")).cast("double"))


def price_volatility(spark, folder):
    return TR.price_volatility(cleaned(spark, folder))


def cross_platform_spread(spark, folder):
    return MK.cross_platform_spread(ST.hourly_price_stats(cleaned(spark, folder)))


def cheapest_platform_hourly(spark, folder):
    return MK.cheapest_platform_hourly(ST.hourly_price_stats(cleaned(spark, folder)))


def undercut_counts(spark, folder):
    return MK.undercut_counts(MK.cheapest_platform_hourly(ST.hourly_price_stats(cleaned(spark, folder))))


def price_drop_alerts(spark, folder, threshold_pct: float = 10.0):
    return MK.price_drop_alerts(ST.hourly_price_stats(cleaned(spark, folder)), threshold_pct)


def price_changes(spark, folder):
    return TR.price_changes(cleaned(spark, folder))


def price_followers(spark, folder, max_delay_s: int = 86_400):
    """Which platforms answer whose price changes, and how fast."""
    return FW.price_followers(TR.price_changes(cleaned(spark, folder), extra=("publish_time",)), max_delay_s)


def best_offer_timeline(spark, folder):
    """Which platform led each product's market, at what price and how long."""
    return LD.best_offer_timeline(cleaned(spark, folder))


def price_levels(spark, folder):
    """Days on which each product's market price kept its level."""
    return LV.price_levels(cleaned(spark, folder))


def platform_name_suggestions(spark, folder):
    """The likely intended name of each misspelt platform."""
    return SP.name_suggestions(cleaned(spark, folder))


SPANS = [("2025-03-01 00:00:00", "2025-03-31 00:00:00"), ("2025-03-09 18:00:00", "2025-03-12 06:00:00")]


def market_span_summary(spark, folder, spans=SPANS):
    """Store hourly summaries of the earlier messages, take in the later ones,
    and answer the spans from what is stored."""
    clean, at = cleaned(spark, folder), work_dir(spark, "market_summaries")
    half = messages(spark, folder).select(((F.min(F.unix_seconds("publish_time")) + F.max(F.unix_seconds("publish_time"))) / 2).alias("at")).first()[0]
    early = F.unix_seconds("publish_time") < F.lit(half or 0)
    for part in (clean.where(early), clean.where(~early)):
        SN.add_observations(part, f"{at}/hourly", f"{at}/staging")
    return SN.summarise_spans(SN.read_summaries(spark, f"{at}/hourly"), spans)


def price_trend_slopes(spark, folder):
    return TR.price_trend_slopes(cleaned(spark, folder))


def exact_price_quantiles(spark, folder):
    return TR.exact_price_quantiles(cleaned(spark, folder))


def approx_price_quantiles(spark, folder):
    return TR.approx_price_quantiles(cleaned(spark, folder))


def price_outliers(spark, folder):
    return TR.price_outliers(cleaned(spark, folder))


def approx_distinct_products_hourly(spark, folder):
    return SK.approx_distinct_products_hourly(cleaned(spark, folder))


def heavy_hitter_products(spark, folder, share: float = 0.01):
    return SK.heavy_hitter_products(cleaned(spark, folder), share)


def price_sample(spark, folder, fraction: float = 0.01, seed: int = 42):
    c = cleaned(spark, folder)
    cols = [x for x in CLEAN_COLUMNS if x != "processed_at"]
    return SK.bernoulli_sample(c, fraction, seed, ["topic_partition", "msg_offset"]).select(*cols)


def price_vs_list(spark, folder):
    latest = LT.latest_prices(cleaned(spark, folder))
    return CT.price_vs_list(latest, read_table(spark, folder, "product_catalog"))


def repricing_suggestions(spark, folder):
    return CT.repricing_suggestions(cleaned(spark, folder), read_table(spark, folder, "competitors"),
                                    read_table(spark, folder, "product_catalog"))


def catalog_coverage(spark, folder):
    return CT.catalog_coverage(cleaned(spark, folder), read_table(spark, folder, "product_catalog"))


def category_price_index(spark, folder):
    return CT.category_price_index(cleaned(spark, folder), read_table(spark, folder, "product_catalog"))


def competitor_weighted_price(spark, folder):
    return CT.competitor_weighted_price(cleaned(spark, folder), read_table(spark, folder, "competitors"))


def competitor_feed_map(spark, folder):
    valid = CL.valid_prices(decoded(spark, folder))
    return CT.competitor_feed_map(valid, read_table(spark, folder, "competitors"))


def feed_quality_daily(spark, folder):
    return QL.feed_quality_daily(messages(spark, folder))


def late_price_rows(spark, folder):
    """Cleaned rows that arrived after their hourly window closed (5-second
    watermark over arrival order).  Their number is reported to the session's
    query listeners as the metric ``late_price_rows``."""
    from pricelens.operators.lateness import late_price_rows as late
    return late(cleaned(spark, folder)).observe("late_price_rows", F.count(F.lit(1)).alias("n_late"))


def price_raw_daily_files(spark, folder):
    """Write cleaned rows split by event date twice (the second run replaces
    the dates it touches) and read the folder back."""
    from pricelens.session import work_dir
    from pricelens.sinks import files as FS
    cols = [c for c in CLEAN_COLUMNS if c != "processed_at"]
    rows = cleaned(spark, folder).select(*cols).withColumn("event_date", F.to_date("event_timestamp"))
    rows = FS.stored(rows, work_dir(spark, "price_raw_rows"))
    out = work_dir(spark, "price_raw_daily")
    FS.overwrite_partitions(rows, out, "event_date", sort_by=("product_code", "platform_name"))
    FS.overwrite_partitions(rows, out, "event_date", sort_by=("product_code", "platform_name"))
    return spark.read.parquet(out).select(*cols, "event_date")


def price_forecast_next_day(spark, folder):
    from pricelens.operators.trends import forecast_next_day
    return forecast_next_day(cleaned(spark, folder))
