"""What shoppers left in the cart, and what they bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint


def abandoned_carts(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Shopper and product pairs with a cart event after the last purchase (a
    purchase in the same second counts as bought), with the lowest latest price."""
    pair = ["user_id", "product_id"]
    bought = events.where(F.col("event_type") == "purchase").groupBy(*pair).agg(F.max("event_time").alias("bought_at"))
    carts = events.where(F.col("event_type") == "add_to_cart").select(*pair, "event_time").distinct()
    left = (carts.join(bought, pair, "left")
            .where(F.col("bought_at").isNull() | (F.col("event_time") > F.col("bought_at")))
            .groupBy(*pair).agg(F.max("event_time").alias("cart_time"), F.count(F.lit(1)).alias("n_carts")))
    best = latest.groupBy("product_id").agg(F.min(F.struct("price", "platform")).alias("best"))
    return left.join(best, "product_id", "left").select(
        *pair, "cart_time", "n_carts", F.col("best.price").alias("best_price"), F.col("best.platform").alias("best_platform"))


def _bought_both(baskets: DataFrame, slices: int) -> DataFrame:
    """The number of shoppers for each ordered pair of different products.

    A shopper's products are dealt out over ``slices`` tasks before they are
    paired, so one with very many purchases is not left to a single task."""
    a = baskets.select("user_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), F.lit(slices)).alias("slice"))
    b = baskets.select("user_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return (a.join(b, ["user_id", "slice"]).where(F.col("product_a") != F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both")))


def bought_together(events: DataFrame, slices: int = 16) -> DataFrame:
    """For each two products, the shoppers who bought both, and the lift over
    independent purchases.

    Repeated purchases are dropped before shoppers are matched with themselves,
    so a shopper adds one row for each pair of different products, and each of
    these pairs is part of the result.
    """
    baskets = events.where(F.col("event_type") == "purchase").select("user_id", "product_id").distinct()
    shoppers = baskets.select(F.count_distinct("user_id")).scalar()
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    both = _bought_both(baskets, slices).where(F.col("product_a") < F.col("product_b"))
    return (both.join(buyers.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(buyers.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "n_both", "n_a", "n_b",
                    (F.col("n_both").cast("double") * shoppers / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def recommend_products(events: DataFrame, k: int = 10, slices: int = 16, popular: int = 200) -> DataFrame:
    """For each buyer the ``k`` products most often bought by shoppers with the
    same purchases, without those the buyer has.

    Two products are as similar as the number of shoppers who bought both, over
    the root of the product of their numbers of buyers.  A product's score is the
    sum of its similarities to what the shopper bought; equal scores are ranked by product.

    A product with ``popular`` buyers or more is similar to very many others.
    What such purchases add to each score is summed and ranked once for all
    shoppers who have the same ones.  Of products similar to nothing else that a
    shopper bought, only the first in that ranking can be among the ``k``: as
    many as there are purchases, which may hold these places, and ``k`` more.
    """
    baskets = reliable_checkpoint(events.where(F.col("event_type") == "purchase").select("user_id", "product_id").distinct())
    both = _bought_both(baskets, slices).withColumnsRenamed({"product_a": "a", "product_b": "b"})
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    similar = reliable_checkpoint(
        both.join(buyers.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(buyers.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
        .select("a", "b", (F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity")))

    bought = baskets.join(buyers.select("product_id", (F.col("n") >= popular).alias("popular")), "product_id").withColumnRenamed("product_id", "a")
    shoppers = reliable_checkpoint(bought.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_bought"), F.sort_array(F.collect_list(F.when(F.col("popular"), F.col("a")))).alias("shared")))
    shared = (shoppers.select("shared").distinct().select("shared", F.explode("shared").alias("a")).join(similar, "a")
              .groupBy("shared", "b").agg(F.sum("similarity").alias("shared_score")))
    place = F.row_number().over(Window.partitionBy("shared").orderBy(F.desc(F.round("shared_score", 9)), "b"))
    shared = reliable_checkpoint(shared.withColumn("place", place))

    first = (shoppers.select("user_id", "shared", F.explode(F.sequence(F.lit(1), (F.col("n_bought") + k).cast("int"))).alias("place"))
             .join(shared, ["shared", "place"]).select("user_id", "b", F.lit(0.0).alias("similarity")))
    others = bought.where(~F.col("popular")).join(similar, "a").select("user_id", "b", "similarity")
    scores = (others.unionByName(first).groupBy("user_id", "b").agg(F.sum("similarity").alias("own_score"))
              .join(shoppers.select("user_id", "shared"), "user_id").join(shared.drop("place"), ["shared", "b"], "left")
              .select("user_id", F.col("b").alias("product_id"), F.round(F.col("own_score") + F.coalesce("shared_score", F.lit(0.0)), 9).alias("score"))
              .join(baskets, ["user_id", "product_id"], "left_anti").where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "product_id", "rank", "score")
