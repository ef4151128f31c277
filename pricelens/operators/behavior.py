"""Shopper behaviour log: parsing, cleaning and activity summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import times as TM
from pricelens.operators.sketches import distinct_estimate
from pricelens.schemas import BEHAVIOR_FIELDS

EVENT_TYPES = ("view", "add_to_cart", "purchase")


def _nullify(c: Column) -> Column:
    """Null, empty text and the literal 'nan' (a missing value written by a
    dataframe export) become null; anything else is kept as is."""
    return F.when(c.isNull() | (c == "") | (c == "nan"), F.lit(None).cast("string")).otherwise(c)


def parse_behavior(raw: DataFrame) -> DataFrame:
    """Typed behaviour rows: raw_timestamp, ts_seconds and five text fields."""
    ts = _nullify(F.col("timestamp"))
    return raw.select(
        F.col("timestamp").alias("raw_timestamp"),
        TM.parse_iso_seconds(ts).alias("ts_seconds"),
        *[_nullify(F.col(c)).alias(c) for c in BEHAVIOR_FIELDS[1:]])


def _canon(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def clean_shopper_events(parsed: DataFrame) -> DataFrame:
    """Canonical events: event_type, device and location trimmed and
    lower-cased, 'addtocart' spelled 'add_to_cart', location upper-cased;
    rows need a time, user, product and a known event type."""
    et = _canon(F.col("event_type"))
    et = F.when(et == "addtocart", F.lit("add_to_cart")).otherwise(et)
    out = parsed.select(
        TM.epoch_to_timestamp(F.col("ts_seconds")).alias("event_time"),
        "user_id", "product_id", et.alias("event_type"),
        _canon(F.col("device")).alias("device"),
        F.upper(_canon(F.col("location"))).alias("location"))
    return out.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
                     & F.col("product_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))


def shopper_event_dedup(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (all six columns, nulls equal) with their copy count."""
    return raw.groupBy(*BEHAVIOR_FIELDS).agg(F.count(F.lit(1)).alias("n_copies"))


def behavior_hourly_counts(events: DataFrame) -> DataFrame:
    w = F.window("event_time", "1 hour")
    g = events.groupBy("product_id", "event_type", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    return g.select("product_id", "event_type", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_events", "n_users")


def device_location_mix(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("event_time").alias("day"), "device", "location", "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")))


def approx_distinct_shoppers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (events.groupBy("product_id", F.to_date("event_time").alias("day"))
            .agg(distinct_estimate("user_id", rsd).alias("n_users_est")))


def top_viewed_products_daily(events: DataFrame, k: int = 10, fan_out: int = 64) -> DataFrame:
    """The ``k`` most viewed products per day (ties by product id).

    Two-phase top-k: first within (day, product hash bucket), then per day, so
    no task ever ranks all products of a day.
    """
    counts = (events.where(F.col("event_type") == "view")
              .groupBy(F.to_date("event_time").alias("day"), "product_id")
              .agg(F.count(F.lit(1)).alias("n_views")))
    order = [F.col("n_views").desc(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(fan_out))
    w1 = Window.partitionBy("day", bucket).orderBy(*order)
    pre = counts.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy("day").orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "product_id", "n_views"))


def product_funnel(events: DataFrame) -> DataFrame:
    """Distinct viewers, carters and buyers per product.  Each (product,
    shopper, step) is reduced to one row first, so a hot product or a robot
    shopper is combined map-side."""
    steps = events.select("product_id", "user_id", "event_type").distinct()
    g = steps.groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "view").alias("viewers"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carters"),
        F.count_if(F.col("event_type") == "purchase").alias("buyers"))
    def rate(c):
        return F.when(F.col("viewers") > 0, F.col(c) / F.col("viewers")).cast("double")

    return g.select("product_id", "viewers", "carters", "buyers",
                    rate("carters").alias("cart_rate"), rate("buyers").alias("buy_rate"))


def heavy_shoppers_daily(events: DataFrame, factor: float = 5.0) -> DataFrame:
    """Shopper-days with at least ``factor`` times the mean events per
    shopper-day."""
    days = (events.groupBy("user_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("event_type") == "view").alias("n_views"),
                 F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
                 F.count_distinct("product_id").alias("n_products")))
    mean = days.select(F.avg("n_events")).scalar()
    return days.where(F.col("n_events") >= mean * F.lit(float(factor)))


def user_sessions(events: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Sessions per shopper: a new session starts when the gap to the previous
    event exceeds ``gap_minutes`` (an equal gap continues it).

    Scales past a robot shopper with a large share of all rows: the ordered
    scan runs per shopper and ``bucket`` of time; only a small table with a row
    for each of these (first and last event, latest session start) carries
    state across buckets.
    """
    gap = gap_minutes * 60
    ev = events.select("user_id", "event_time", "product_id", "event_type",
                       F.date_trunc(bucket, "event_time").alias("_bucket"))
    wb = Window.partitionBy("user_id", "_bucket").orderBy("event_time")
    secs = F.unix_seconds
    ev = ev.withColumn("_local_prev", F.lag("event_time").over(wb))
    local_start = (F.col("_local_prev").isNotNull()
                   & ((secs(F.col("event_time")) - secs(F.col("_local_prev"))) > gap))

    buckets = ev.groupBy("user_id", "_bucket").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.max(F.when(local_start, F.col("event_time"))).alias("_local_max_start"))
    wk = Window.partitionBy("user_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(wk)
    buckets = buckets.withColumn(
        "_first_starts",
        prev_last.isNull() | ((secs(F.col("_first")) - secs(prev_last)) > gap))
    buckets = buckets.withColumn(
        "_bucket_max_start",
        F.greatest("_local_max_start", F.when(F.col("_first_starts"), F.col("_first"))))
    buckets = buckets.withColumn(
        "_carried_start",
        F.max("_bucket_max_start").over(wk.rowsBetween(Window.unboundedPreceding, -1)))

    j = ev.join(buckets.select("user_id", "_bucket", "_first_starts", "_carried_start"), ["user_id", "_bucket"])
    is_start = F.when(F.col("_local_prev").isNull(), F.col("_first_starts")).otherwise(local_start)
    j = j.withColumn("_start_time", F.when(is_start, F.col("event_time")))
    running = F.max("_start_time").over(wb.rangeBetween(Window.unboundedPreceding, 0))
    j = j.withColumn("session_start", F.coalesce(running, F.col("_carried_start")))
    return (j.groupBy("user_id", "session_start").agg(
                (F.max("event_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                F.count(F.lit(1)).alias("n_events"),
                F.count_distinct("product_id").alias("n_products"),
                F.max(F.col("event_type") == "purchase").alias("has_purchase")))


def demand_vs_price_hourly(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Hourly views and purchases per product beside the product's mean market
    price over all platforms in the same hour (full outer join of two hourly
    aggregates, each one row per product-hour)."""
    def hour(c):
        return F.date_trunc("hour", F.col(c))

    demand = events.groupBy("product_id", hour("event_time").alias("window_start")).agg(
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
    market = (clean.where(F.col("event_timestamp").isNotNull())
              .groupBy(F.col("product_code").alias("product_id"), hour("event_timestamp").alias("window_start"))
              .agg((F.sum("price").cast("double") / F.count("price")).alias("market_price"),
                   F.count(F.lit(1)).alias("n_price_rows")))
    j = demand.join(market, ["product_id", "window_start"], "full")
    return j.select("product_id", "window_start",
                    F.coalesce("n_views", F.lit(0)).cast("long").alias("n_views"),
                    F.coalesce("n_purchases", F.lit(0)).cast("long").alias("n_purchases"),
                    "market_price",
                    F.coalesce("n_price_rows", F.lit(0)).cast("long").alias("n_price_rows"))
