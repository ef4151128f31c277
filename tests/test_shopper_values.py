"""Shopper-event summaries on made-up log rows with results worked out by hand."""

from pricelens.operators import behavior as BH
from pricelens.operators.sketches import distinct_estimate
from tests.helpers import at, clean, events

LOG = "timestamp string, user_id string, product_id string, event_type string, device string, location string"


def test_parse_and_clean(spark):
    raw = spark.createDataFrame([
        ("2025-03-01T10:00:00.5", "U1", "P1", " AddToCart", "Mobile ", "us"), ("2025-03-01 10:00:00", "U1", "P1", "view", "nan", ""),
        ("2025-02-30T10:00:00", "U1", "P1", "view", "pc", "us"), ("nan", "U1", "P1", "view", "pc", "us"),
        ("2025-03-01T10:00:00", "nan", "P1", "view", "pc", "us"), ("2025-03-01T10:00:00", "U1", "P1", "wave", "pc", "us")], LOG)
    parsed = BH.parse_behavior(raw)
    assert [r.ts_seconds for r in parsed.collect()] == [1740823200, 1740823200, None, None, 1740823200, 1740823200]
    assert [r.user_id for r in parsed.collect()] == ["U1"] * 4 + [None, "U1"]
    got = [tuple(r)[1:] for r in BH.clean_shopper_events(parsed).collect()]
    assert got == [("U1", "P1", "add_to_cart", "mobile", "US"), ("U1", "P1", "view", None, None)]


def test_counts_and_funnel(spark):
    log = events(spark, [("U1", "P1", "view", at(1, 1)), ("U1", "P1", "view", at(1, 1)), ("U2", "P1", "view", at(1, 1)), ("U2", "P1", "view", at(1, 2)),
                         ("U1", "P1", "purchase", at(1, 2)), ("U3", "P2", "add_to_cart", at(2))])
    hours = {(r.product_id, r.event_type, r.window_start.hour): (r.window_end.hour, r.n_events, r.n_users) for r in BH.behavior_hourly_counts(log).collect()}
    assert hours == {("P1", "view", 1): (2, 3, 2), ("P1", "view", 2): (3, 1, 1), ("P1", "purchase", 2): (3, 1, 1), ("P2", "add_to_cart", 0): (1, 1, 1)}
    assert {r.product_id: tuple(r)[1:] for r in BH.product_funnel(log).collect()} == {"P1": (2, 0, 1, 0.0, 0.5), "P2": (0, 1, 0, None, None)}
    assert {(r.product_id, r.day.day): r.n_users_est for r in BH.approx_distinct_shoppers(log).collect()} == {("P1", 1): 2, ("P2", 2): 1}
    prices = clean(spark, [("P1", "A", None, "1.00", at(1, 1)), ("P1", "B", None, "2.00", at(1, 1)), ("P9", "A", None, "3.00", at(1, 1)), ("P9", "A", None, "3.00", None)])
    both = {(r.product_id, r.window_start.day, r.window_start.hour): tuple(r)[2:] for r in BH.demand_vs_price_hourly(log, prices).collect()}
    assert both == {("P1", 1, 1): (3, 0, 1.5, 2), ("P1", 1, 2): (1, 1, None, 0), ("P2", 2, 0): (0, 0, None, 0), ("P9", 1, 1): (0, 0, 3.0, 1)}


def test_device_mix(spark):
    log = spark.createDataFrame([("U1", "view", at(1), "pc", "US"), ("U1", "view", at(1, 9), "pc", "US"), ("U2", "view", at(1), None, "US")],
                                "user_id string, event_type string, event_time timestamp, device string, location string")
    assert {r.device: tuple(r)[2:] for r in BH.device_location_mix(log).collect()} == {"pc": ("US", "view", 2, 1), None: ("US", "view", 1, 1)}


def test_top_products_and_heavy_shoppers(spark):
    log = events(spark, [("U1", p, "view", at(1)) for p in ("P3", "P3", "P2", "P1")] + [("U2", "P4", "purchase", at(1)), ("U2", "P1", "view", at(2))])
    top = {(r.day.day, r.rank): (r.product_id, r.n_views) for r in BH.top_viewed_products_daily(log, k=2).collect()}
    assert top == {(1, 1): ("P3", 2), (1, 2): ("P1", 1), (2, 1): ("P1", 1)}
    heavy = [(r.user_id, r.day.day, *tuple(r)[2:]) for r in BH.heavy_shoppers_daily(log, 2.0).collect()]
    assert heavy == [("U1", 1, 4, 4, 0, 3)]  # 6 events on 3 shopper-days


def test_distinct_estimates_of_small_and_large_groups(spark):
    rows = spark.range(60_000).selectExpr("if(id < 50000, 'large', concat('small', id % 2000)) AS g", "if(id % 5 = 0, null, cast(id AS string)) AS v")
    found = {r.g: r.n for r in rows.groupBy("g").agg(distinct_estimate("v").alias("n")).collect()}
    assert abs(found.pop("large") - 40_000) < 2_000
    assert len(found) == 2_000 and all(n == (0 if int(g[5:]) % 5 == 0 else 5) for g, n in found.items())
