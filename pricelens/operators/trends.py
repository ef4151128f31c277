"""Price trends, changes, volatility, quantiles and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.messages import MESSAGE_ORDER
from pricelens.operators.sequence import previous_row
from pricelens.session import reliable_checkpoint

# Origin of the trend time axis, in days.
TREND_ORIGIN = "2025-03-01 00:00:00"


def _timed(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("event_timestamp").isNotNull())


def price_changes(clean: DataFrame, bucket: str = "hour", extra: tuple[str, ...] = ()) -> DataFrame:
    """Every change of price between consecutive observations of a product on
    a platform, ordered by event time then message order.

    Repeats of (product, platform, time, price) are dropped first, keeping the
    earliest message.  What remains is stored once, and scanned per ``bucket``
    of event time (see ``sequence``).  ``extra`` may name publish_time.
    """
    keys = ["product_code", "platform_name"]
    first = F.min_by(F.struct("topic_partition", "msg_offset", "publish_time"),
                     F.struct(*MESSAGE_ORDER))
    distinct = reliable_checkpoint(
        _timed(clean).groupBy(*keys, "event_timestamp", "price").agg(first.alias("_m"))
        .select(*keys, "event_timestamp", "price", "_m.*", F.date_trunc(bucket, "event_timestamp").alias("_bucket")))
    seq = previous_row(distinct, keys, "_bucket",
                       ["event_timestamp", *MESSAGE_ORDER], ["price", "event_timestamp"])
    return (seq.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("topic_partition", "msg_offset", *keys, "event_timestamp", *extra,
                    "prev_event_timestamp", "prev_price", "price",
                    (F.col("price") - F.col("prev_price")).cast("decimal(11,2)").alias("change")))


def price_trend_slopes(clean: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line price = a + b*t per (product, platform), t in days
    since ``origin``; groups need two distinct times.  Uses the stable
    co-moment aggregates, all partially aggregated."""
    t = (F.unix_micros("event_timestamp") - F.unix_micros(F.lit(origin).cast("timestamp"))) / F.lit(86400e6)
    y = F.col("price").cast("double")
    g = (_timed(clean).select("product_code", "platform_name", t.alias("t"), y.alias("y"))
         .groupBy("product_code", "platform_name")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.covar_pop("t", "y").alias("cxy"),
              F.var_pop("t").alias("vx"), F.var_pop("y").alias("vy"),
              F.avg("t").alias("mt"), F.avg("y").alias("my"),
              F.min("t").alias("t0"), F.max("t").alias("t1")))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return (g.where(F.col("t1") > F.col("t0"))
            .select("product_code", "platform_name", "n_rows", slope.alias("slope_per_day"),
                    (F.col("my") - slope * F.col("mt")).alias("intercept"), r2.alias("r2")))


def price_volatility(clean: DataFrame) -> DataFrame:
    """Daily mean, sample standard deviation and coefficient of variation per
    (product, platform), for days with at least two rows."""
    y = F.col("price").cast("double")
    g = (_timed(clean).groupBy("product_code", "platform_name", F.to_date("event_timestamp").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("mean_price"),
              F.stddev_samp(y).alias("stddev_price")))
    return (g.where(F.col("n_rows") >= 2)
            .withColumn("cv", F.try_divide("stddev_price", "mean_price")))


def exact_price_quantiles(clean: DataFrame) -> DataFrame:
    """Exact daily quartiles per product across platforms (linear
    interpolation).  ``percentile`` keeps a value -> count map per group and
    merges partial maps, so memory follows distinct prices, not rows."""
    q = F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (_timed(clean).groupBy("product_code", F.to_date("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("product_code", "day", "n_rows", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 90th percentile per (product, platform)
    from mergeable quantile sketches."""
    q = F.percentile_approx("price", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (_timed(clean)
            .groupBy("product_code", "platform_name", F.to_date("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("product_code", "platform_name", "day", "n_rows",
                    F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")))


def price_outliers(clean: DataFrame) -> DataFrame:
    """Observations below half or above twice the product's lower median
    price of the day across platforms; ratio is null where the median is zero."""
    timed = _timed(clean).withColumn("day", F.to_date("event_timestamp"))
    med = (timed.groupBy("product_code", "day")
           .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("day_median")))
    j = timed.join(med, ["product_code", "day"])
    m = F.col("day_median")
    return (j.where((F.col("price") < m / 2) | (F.col("price") > m * 2))
            .select("topic_partition", "msg_offset", "product_code", "platform_name", "price",
                    m.cast("decimal(10,2)").alias("day_median"),
                    F.try_divide(F.col("price").cast("double"), m.cast("double")).alias("ratio")))


def forecast_next_day(clean: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Next-day average price per (product, platform) from a least-squares
    line through its daily averages; with a single day of data the forecast
    is that day's average.

    Two aggregations: daily averages (partially aggregated), then one small
    row per key-day fitted per key.
    """
    day = F.to_date("event_timestamp")
    daily = (_timed(clean).groupBy("product_code", "platform_name", day.alias("day"))
             .agg((F.sum("price").cast("double") / F.count("price")).alias("avg_price")))
    x = F.datediff("day", F.to_date(F.lit(origin))).cast("double")
    g = (daily.select("product_code", "platform_name", "day", x.alias("x"), "avg_price")
         .groupBy("product_code", "platform_name")
         .agg(F.count(F.lit(1)).alias("n_days"), F.max("day").alias("last_day"),
              F.max("x").alias("x_last"), F.covar_pop("x", "avg_price").alias("cxy"),
              F.var_pop("x").alias("vx"), F.avg("x").alias("mx"), F.avg("avg_price").alias("my"),
              F.max_by("avg_price", "x").alias("last_avg")))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    fitted = F.col("my") + slope * (F.col("x_last") + 1 - F.col("mx"))
    return g.select("product_code", "platform_name", F.date_add("last_day", 1).alias("forecast_day"),
                    F.when(F.col("n_days") > 1, fitted).otherwise(F.col("last_avg")).alias("forecast_price"),
                    slope.alias("slope_per_day"), "n_days", F.col("last_avg").alias("last_day_avg"))
