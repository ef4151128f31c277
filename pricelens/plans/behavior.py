"""Batch jobs over the shopper behaviour log (and its join with prices)."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators import asof as AS
from pricelens.operators import baskets as BK
from pricelens.operators import behavior as BH
from pricelens.operators import panel as PN
from pricelens.plans.prices import cleaned, latest_prices
from pricelens.session import configure
from pricelens.sources.tables import read_table


def raw_events(spark, folder):
    configure(spark)
    return read_table(spark, folder, "shopper_events")


def events(spark, folder):
    return BH.clean_shopper_events(BH.parse_behavior(raw_events(spark, folder)))


def behavior_csv_ingest(spark, folder):
    return BH.parse_behavior(raw_events(spark, folder))


def clean_shopper_events(spark, folder):
    return events(spark, folder)


def shopper_event_dedup(spark, folder):
    return BH.shopper_event_dedup(raw_events(spark, folder))


def behavior_hourly_counts(spark, folder):
    return BH.behavior_hourly_counts(events(spark, folder))


def device_location_mix(spark, folder):
    return BH.device_location_mix(events(spark, folder))


def approx_distinct_shoppers(spark, folder):
    return BH.approx_distinct_shoppers(events(spark, folder))


def top_viewed_products_daily(spark, folder):
    return BH.top_viewed_products_daily(events(spark, folder))


def product_funnel(spark, folder):
    return BH.product_funnel(events(spark, folder))


def heavy_shoppers_daily(spark, folder, factor: float = 5.0):
    return BH.heavy_shoppers_daily(events(spark, folder), factor)


def user_sessions(spark, folder, gap_minutes: int = 30):
    return BH.user_sessions(events(spark, folder), gap_minutes)


def demand_vs_price_hourly(spark, folder):
    return BH.demand_vs_price_hourly(events(spark, folder), cleaned(spark, folder))


def purchase_price_asof(spark, folder):
    return AS.purchase_price_asof(events(spark, folder), cleaned(spark, folder))


def product_daily_panel(spark, folder, first_day: str = "2025-03-01", last_day: str = "2025-03-30"):
    return PN.product_daily_panel(read_table(spark, folder, "product_catalog"), cleaned(spark, folder),
                                  events(spark, folder), first_day, last_day)


def market_price_elasticity(spark, folder):
    return PN.market_price_elasticity(cleaned(spark, folder), events(spark, folder))


def abandoned_carts(spark, folder):
    return BK.abandoned_carts(events(spark, folder), latest_prices(spark, folder))


def bought_together(spark, folder):
    return BK.bought_together(events(spark, folder))


def shopper_recommendations(spark, folder, k: int = 10):
    """Products for each buyer, from what shoppers with the same purchases bought."""
    return BK.recommend_products(events(spark, folder), k)
