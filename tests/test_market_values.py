"""Price comparisons, trends and catalog joins on made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pricelens.operators import cleaning as CL
from pricelens.operators import latest as LT
from pricelens.operators import market as MK
from pricelens.operators import sketches as SK
from pricelens.operators import trends as TR
from tests.helpers import at, catalog, clean


def rows(df, keys=1):
    """Collected rows by their first columns."""
    found = df.collect()
    out = {(r[0] if keys == 1 else tuple(r)[:keys]): tuple(r)[keys:] for r in found}
    assert len(out) == len(found)
    return out


@pytest.fixture
def hourly(spark):
    return spark.createDataFrame([
        ("P1", "AMAZON", at(1, 1), 10.0), ("P1", "EBAY", at(1, 1), 15.0), ("P1", "AMAZON", at(1, 2), 9.0), ("P1", "EBAY", at(1, 2), 9.0),
        ("P1", "AMAZON", at(1, 5), 0.0), ("P1", "EBAY", at(1, 5), 1.0), ("P2", "EBAY", at(1, 1), 5.0),
        ("P3", "AMAZON", at(1, 1), 4.0), ("P3", "EBAY", at(1, 1), 2.0)],
        "product_code string, platform_name string, window_start timestamp, avg_price double")


def test_platforms_side_by_side(hourly):
    spread = {(r.product_code, r.window_start.hour): tuple(r)[2:] for r in MK.cross_platform_spread(hourly).collect()}
    assert spread == {("P1", 1): (10.0, 15.0, 5.0, 50.0, 2), ("P1", 2): (9.0, 9.0, 0.0, 0.0, 2),
                      ("P1", 5): (0.0, 1.0, 1.0, None, 2), ("P3", 1): (2.0, 4.0, 2.0, 100.0, 2)}
    best = MK.cheapest_platform_hourly(hourly)
    assert {(r.product_code, r.window_start.hour): tuple(r)[2:] for r in best.collect()} == {
        ("P1", 1): ("AMAZON", 10.0, 15.0, 2), ("P1", 2): ("AMAZON", 9.0, 9.0, 2), ("P1", 5): ("AMAZON", 0.0, 1.0, 2), ("P3", 1): ("EBAY", 2.0, 4.0, 2)}
    assert rows(MK.undercut_counts(best)) == {"AMAZON": (3, 1, 0.75), "EBAY": (1, 1, 0.25)}


def test_price_drops(hourly):
    drops = {(r.platform_name, r.window_start.hour): (r.prev_window_start.hour, r.prev_avg, r.avg_price, r.drop_pct)
             for r in MK.price_drop_alerts(hourly, 10.0).collect()}
    assert drops == {("AMAZON", 2): (1, 10.0, 9.0, 10.0), ("AMAZON", 5): (2, 9.0, 0.0, 100.0),
                     ("EBAY", 2): (1, 15.0, 9.0, 40.0), ("EBAY", 5): (2, 9.0, 1.0, pytest.approx(800 / 9))}


def test_stale_prices(spark):
    latest = spark.createDataFrame([("P1", "A", at(3)), ("P2", "A", at(2)), ("P3", "A", at(1, 12))],
                                   "product_id string, platform string, event_timestamp timestamp")
    assert {r.product_id: r.age_hours for r in LT.stale_prices(latest, 24.0).collect()} == {"P3": 36.0}


def test_epoch_units(spark):
    decoded = spark.createDataFrame([(0, 0, 1704067200), (0, 1, 1704067200000), (0, 2, None)], "topic_partition int, msg_offset long, ts_seconds long")
    got = [(r.event_time_s, r.event_time_ms) for r in CL.event_time_units(decoded).orderBy("msg_offset").collect()]
    assert got == [(dt.datetime(2024, 1, 1), dt.datetime(1970, 1, 20, 17, 21, 7, 200000)), (None, dt.datetime(2024, 1, 1)), (None, None)]


def test_trend_lines(spark):
    prices = clean(spark, [("P1", "A", None, "10.00", at(1)), ("P1", "A", None, "12.00", at(2)), ("P1", "A", None, "14.00", at(3)),
                           ("P2", "A", None, "5.00", at(1)), ("P2", "A", None, "5.00", at(2)),
                           ("P3", "A", None, "5.00", at(2)), ("P3", "A", None, "7.00", at(2)), ("P3", "A", None, "9.00", None)])
    near = lambda x: None if x is None else pytest.approx(x, abs=1e-9)
    assert rows(TR.price_trend_slopes(prices), 2) == {
        ("P1", "A"): (3, near(2), near(10), near(1)), ("P2", "A"): (2, near(0), near(5), None)}
    forecast = {r.product_code: (r.forecast_day.day, r.forecast_price, r.slope_per_day, r.n_days, r.last_day_avg)
                for r in TR.forecast_next_day(prices).collect()}
    assert forecast == {"P1": (4, near(16), near(2), 3, 14.0), "P2": (3, near(5), near(0), 2, 5.0), "P3": (3, near(6), 0.0, 1, 6.0)}


def test_sketches(spark):
    prices = clean(spark, [("P1", "A", None, f"{i}.00", at(1)) for i in range(1, 6)]
                   + [("P2", "A", None, "1.00", at(1)), ("P2", "A", None, "1.00", None), ("P3", "A", None, "1.00", at(1, 1))])
    quantiles = {r.product_code: (r.n_rows, r.p50, r.p90) for r in TR.approx_price_quantiles(prices).collect()}
    assert quantiles == {"P1": (5, 3.0, 5.0), "P2": (1, 1.0, 1.0), "P3": (1, 1.0, 1.0)}
    counted = {r.window_start.hour: (r.n_products_est, r.n_rows) for r in SK.approx_distinct_products_hourly(prices).collect()}
    assert counted == {0: (2, 6), 1: (1, 1)}
    assert rows(SK.heavy_hitter_products(prices, 0.25)) == {"P1": (5,), "P2": (2,)}


def test_sample_repeats_and_has_its_share(spark):
    table = spark.range(20_000)
    chosen = lambda df, share, seed: {r.id for r in SK.bernoulli_sample(df, share, seed, ["id"]).collect()}
    some = chosen(table, 0.1, 1)
    assert 1_800 < len(some) < 2_200 and some == chosen(table.repartition(7), 0.1, 1) != chosen(table, 0.1, 2)
    assert not chosen(table, 0.0, 1) and len(chosen(table, 1.0, 1)) == 20_000
