"""Price history rules, series and loads on made-up rows with known results."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pricelens.operators import contracts as CO
from pricelens.plans import history, prices
from pricelens.session import work_dir
from tests.helpers import T0, messages, price_json

HISTORY = ("id long, product_id string, competitor_id int, price decimal(10,2), currency string, availability boolean, "
           "created_at timestamp_ntz, url string")


def stored(spark, rows):
    """History rows of (id, product, competitor, price, currency, url)."""
    return spark.createDataFrame([(i, p, c, None if x is None else D(x), m, True, dt.datetime(2025, 3, 1), u) for i, p, c, x, m, u in rows], HISTORY)


def test_products_that_keep_the_rules(spark):
    given = spark.createDataFrame([("P1", "a", "c", 1.0, 1), ("P1", "a", "c", 1.0, 1), ("P2", "a", "c", 1.0, 1), ("P2", "b", "c", 1.0, 1),
                                   ("P3", None, "c", 1.0, 1), ("P4", "x" * 256, "c", 1.0, 1)],
                                  "product_id string, product_name string, category string, base_price double, stock int")
    accepted, rejected = CO.products_load(given)
    assert [tuple(r)[:3] for r in accepted.collect()] == [("P1", "a", "c")]
    assert sorted((r.product_id, v.rule) for r in rejected.collect() for v in r.violations) == [
        ("P2", "duplicate_key"), ("P2", "duplicate_key"), ("P3", "not_null"), ("P4", "length")]


@pytest.fixture
def tables(spark):
    """A folder with a small feed, catalog, competitors and history."""
    folder = work_dir(spark, "test_tables")
    feed = [price_json(T0 + 90, "p1", "Amazon", 5.0), price_json(T0 + 30, "P1", "eBay", 6.0), price_json(None, "P1", "eBay", 7.0),
            price_json(T0, "P9", "eBay", 1.0), price_json(T0, "P1", "eBay", 1.0, "X1")]
    written = {"price_messages": messages(spark, feed), "product_catalog": spark.createDataFrame([("P1",)], "product_id string"),
               "competitors": spark.createDataFrame([(1,)], "competitor_id int"), "price_history": stored(spark, [(40, "P1", 1, "1.00", "USD", None)])}
    for name, table in written.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_loads_never_reuse_ids(spark, tables):
    target = work_dir(spark, "test_load")
    first = history.price_history_load(spark, tables, target).orderBy("id").collect()
    assert [(r.id, r.product_id, r.competitor_id, r.price, r.currency, r.availability, r.url) for r in first] == [
        (41, "P1", 1, D("7.00"), "USD", True, None), (42, "P1", 1, D("6.00"), "USD", True, None), (43, "P1", 1, D("5.00"), "USD", True, None)]
    assert [r.created_at for r in first] == [None, dt.datetime(2024, 1, 1, 0, 0, 30), dt.datetime(2024, 1, 1, 0, 1, 30)]
    second = history.price_history_load(spark, tables, target)
    assert sorted(r.id for r in second.collect()) == list(range(41, 47))
    rejected = spark.read.parquet(f"{target}/rejected").select("product_id", F.explode("violations").alias("v")).distinct()
    assert sorted((r.product_id, r.v.rule) for r in rejected.collect()) == [("P1", "not_null"), ("P9", "product_fk")]


def test_stored_layouts_keep_all_rows(spark, tables):
    daily = prices.price_raw_daily_files(spark, tables)
    assert sorted(r.msg_offset for r in daily.collect()) == [0, 1, 2, 3, 4]
    assert {r.event_date for r in daily.collect()} == {None, dt.date(2024, 1, 1)}
    assert [tuple(r)[:3] for r in history.history_partitioned_layout(spark, tables).collect()] == [(40, "P1", 1)]
