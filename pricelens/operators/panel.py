"""Daily demand beside the market price, per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.latest import recency_key


def product_daily_panel(catalog: DataFrame, clean: DataFrame, events: DataFrame,
                        first_day: str = "2025-03-01", last_day: str = "2025-03-30") -> DataFrame:
    """One row per catalog product and day: its events by type, its price rows,
    and the lowest and mean closing price over the platforms seen so far.

    A platform's closing price holds until the day of its next observation.
    Prices are first reduced to one row per product, platform and day, so the
    window that finds the next day holds days, not observations.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    panel = catalog.select("product_id").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    demand = events.groupBy("product_id", F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("n_carts"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))

    seen = F.to_date("event_timestamp")
    closing = (clean.where(seen <= last)
               .groupBy(F.col("product_code").alias("product_id"), "platform_name", seen.alias("seen"))
               .agg(F.max_by("price", recency_key()).alias("price"), F.count(F.lit(1)).alias("n_rows")))
    following = F.lead("seen").over(Window.partitionBy("product_id", "platform_name").orderBy("seen"))
    holding = (closing.withColumn("until", F.coalesce(F.date_sub(following, 1), last)).where(F.col("until") >= first)
               .withColumn("day", F.explode(F.sequence(F.greatest("seen", first), F.col("until")))))
    market = holding.groupBy("product_id", "day").agg(
        F.sum(F.when(F.col("day") == F.col("seen"), F.col("n_rows"))).alias("n_price_rows"),
        F.min("price").alias("lowest_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
        F.count(F.lit(1)).alias("n_platforms"))

    def count(name):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return (panel.join(demand, ["product_id", "day"], "left").join(market, ["product_id", "day"], "left")
            .select("product_id", "day", count("n_views"), count("n_carts"), count("n_purchases"),
                    count("n_price_rows"), "lowest_price", "mean_price", count("n_platforms")))


def market_price_elasticity(clean: DataFrame, events: DataFrame) -> DataFrame:
    """How daily purchases respond to the day's mean market price: the slope of
    the least-squares line over all days with prices, and the elasticity at the means.

    Products need two such days; both values are null where the price or the
    quantity never changes.
    """
    prices = (clean.where(F.col("event_timestamp").isNotNull())
              .groupBy("product_code", F.to_date("event_timestamp").alias("day"))
              .agg(F.round(F.sum("price") / F.count("price"), 2).cast("double").alias("price")))
    bought = (events.where(F.col("event_type") == "purchase")
              .groupBy(F.col("product_id").alias("product_code"), F.to_date("event_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("bought")))
    fit = (prices.join(bought, ["product_code", "day"], "left").withColumn("bought", F.coalesce("bought", F.lit(0)))
           .groupBy("product_code").agg(
               F.count(F.lit(1)).alias("n_days"), F.sum("bought").alias("n_purchases"),
               F.covar_pop("price", F.col("bought").cast("double")).alias("covariance"), F.var_pop("price").alias("variance"),
               F.avg("price").alias("mean_price"), F.avg("bought").alias("mean_bought"),
               ((F.min("price") < F.max("price")) & (F.min("bought") < F.max("bought"))).alias("varies")))
    slope = F.when(F.col("varies"), F.try_divide("covariance", "variance"))
    return fit.where(F.col("n_days") >= 2).select(
        "product_code", "n_days", "n_purchases", slope.alias("slope"),
        F.try_divide(slope * F.col("mean_price"), F.col("mean_bought")).alias("elasticity"))
