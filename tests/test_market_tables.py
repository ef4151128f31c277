"""Repricing, panels, elasticity, carts and competitor loads on made-up rows with known results."""

from decimal import Decimal as D

import pytest

from pricelens.operators import baskets as BK
from pricelens.operators import contracts as CO
from pricelens.operators import panel as PN
from tests.helpers import at, catalog, clean, events


def test_panel_carries_closing_prices(spark):
    prices = clean(spark, [
        ("P1", "AMAZON", "C000", "8.00", at(1)), ("P1", "AMAZON", "C000", "9.00", at(3, 5)), ("P1", "AMAZON", "C000", "7.00", at(3, 4)),
        ("P1", "EBAY", "C001", "6.00", at(4)), ("P1", "EBAY", "C001", "1.00", at(5)), ("P9", "EBAY", "C001", "1.00", at(3))])
    log = events(spark, [("U1", "P1", "view", at(2)), ("U1", "P1", "view", at(2)), ("U1", "P1", "purchase", at(4)), ("U1", "P9", "view", at(2))])
    rows = PN.product_daily_panel(catalog(spark, [("P1", 1.0), ("P1", 2.0), ("P2", 1.0)]), prices, log, "2025-03-02", "2025-03-04").collect()
    got = {(r.product_id, r.day.day): tuple(r)[2:] for r in rows}
    assert len(rows) == 6
    assert got[("P1", 2)] == (2, 0, 0, 0, D("8.00"), 8.0, 1)
    assert got[("P1", 3)] == (0, 0, 0, 2, D("9.00"), 9.0, 1)
    assert got[("P1", 4)] == (0, 0, 1, 1, D("6.00"), 7.5, 2)
    assert got[("P2", 3)] == (0, 0, 0, 0, None, None, 0)


def test_elasticity_at_the_means(spark):
    prices = clean(spark, [("P1", "AMAZON", "C000", "10.00", at(1)), ("P1", "EBAY", "C000", "20.00", at(1)),
                           ("P1", "AMAZON", "C000", "25.00", at(2)), ("P2", "AMAZON", "C000", "5.00", at(1)),
                           ("P2", "AMAZON", "C000", "5.00", at(2)), ("P3", "AMAZON", "C000", "5.00", at(2))])
    log = events(spark, [("U1", "P1", "purchase", at(1))] * 3 + [("U1", "P1", "purchase", at(2)), ("U1", "P1", "view", at(2)),
                                                                 ("U1", "P1", "purchase", at(9)), ("U1", "P2", "purchase", at(1))])
    got = {r[0]: tuple(r)[1:] for r in PN.market_price_elasticity(prices, log).collect()}
    assert set(got) == {"P1", "P2"} and got["P2"] == (2, 1, None, None)
    assert got["P1"] == (2, 4, pytest.approx(-0.2), pytest.approx(-2.0))


def test_abandoned_carts(spark):
    log = events(spark, [
        ("U1", "P1", "add_to_cart", at(1)), ("U1", "P1", "purchase", at(2)), ("U1", "P1", "add_to_cart", at(3)),
        ("U1", "P1", "add_to_cart", at(4)), ("U1", "P1", "add_to_cart", at(4)),
        ("U2", "P1", "add_to_cart", at(2)), ("U2", "P1", "purchase", at(2)),  # the same second: bought
        ("U3", "P2", "add_to_cart", at(2)), ("U3", "P1", "view", at(2))])
    latest = spark.createDataFrame([("P1", "EBAY", 5.0), ("P1", "AMAZON", 5.0), ("P1", "OTHER", 6.0)],
                                   "product_id string, platform string, price double")
    got = {(r.user_id, r.product_id): (r.cart_time.day, r.n_carts, r.best_price, r.best_platform)
           for r in BK.abandoned_carts(log, latest).collect()}
    assert got == {("U1", "P1"): (4, 2, 5.0, "AMAZON"), ("U3", "P2"): (2, 1, None, None)}


def test_bought_together(spark):
    log = events(spark, [(u, p, "purchase", at(1)) for u, p in
                         [("U1", "A"), ("U1", "B"), ("U1", "B"), ("U2", "B"), ("U2", "A"), ("U2", "C"), ("U3", "A")]]
                 + [("U3", "C", "view", at(1))])
    got = {(r.product_a, r.product_b): (r.n_both, r.n_a, r.n_b, r.lift) for r in BK.bought_together(log).collect()}
    assert got == {("A", "B"): (2, 3, 2, 1.0), ("A", "C"): (1, 3, 1, 1.0), ("B", "C"): (1, 2, 1, 1.5)}


def test_competitor_rules(spark):
    rows = [(1, "a", "u1", 1.5), (2, "b", "u2", None), (3, "b", "u3", 1.0), (4, "B", "u4", 12.0), (5, None, "u5", 1.0),
            (6, "ä" * 255, "u6", 1.0), (7, "x" * 256, "u7", 1.0), (8, "h", "u8", 1.0), (8, "i", "u9", 1.0)]
    given = spark.createDataFrame(rows, "competitor_id int, competitor_name string, competitor_url string, importance_weight double")
    accepted, rejected = CO.competitors_load(given)
    assert {r.competitor_id: r.importance_weight for r in accepted.collect()} == {1: D("1.50"), 6: D("1.00")}
    broken = sorted((r.competitor_id, v.rule, v.column) for r in rejected.collect() for v in r.violations)
    assert broken == [(2, "unique", "competitor_name"), (3, "unique", "competitor_name"), (4, "size", "importance_weight"),
                      (5, "not_null", "competitor_name"), (7, "length", "competitor_name"),
                      (8, "duplicate_key", "competitor_id"), (8, "duplicate_key", "competitor_id")]
    accepted, _ = CO.competitors_load(given.drop("importance_weight").where("competitor_id = 1"))
    row = accepted.first()
    assert row.importance_weight == D("1.00") and row.created_at is not None
