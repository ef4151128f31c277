"""Bucketed ordered scans against brute-force pandas versions at scale 0.01."""

import pandas as pd
import pytest

from pricelens.operators import asof as AS
from pricelens.operators import behavior as BH
from pricelens.operators import lateness as LA
from pricelens.operators import latest as LT
from pricelens.operators import trends as TR
from pricelens.plans import behavior as PB
from pricelens.plans import prices as PP

ORDER = ["publish_time", "topic_partition", "msg_offset"]


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return PP.cleaned(spark, sf001).drop("processed_at").cache()


@pytest.fixture(scope="module")
def clean_pd(clean):
    df = clean.toPandas()
    df["price"] = df["price"].astype(float)
    return df


@pytest.fixture(scope="module")
def events(spark, sf001):
    return PB.events(spark, sf001).cache()


def test_price_changes(clean, clean_pd):
    d = clean_pd[clean_pd.event_timestamp.notna()].sort_values(["event_timestamp"] + ORDER)
    d = d.drop_duplicates(["product_code", "platform_name", "event_timestamp", "price"], keep="first")
    g = d.groupby(["product_code", "platform_name"], sort=False)
    d = d.assign(prev_price=g.price.shift(1), prev_ts=g.event_timestamp.shift(1))
    want = d[d.prev_price.notna() & (d.price != d.prev_price)]
    want = {(r.topic_partition, r.msg_offset): (r.prev_price, r.price, r.prev_ts) for r in want.itertuples()}
    got = {(r.topic_partition, r.msg_offset): (float(r.prev_price), float(r.price), r.prev_event_timestamp)
           for r in TR.price_changes(clean).collect()}
    assert got.keys() == want.keys()
    for k, (pp, p, pt) in want.items():
        assert got[k][0] == pp and got[k][1] == p and pd.Timestamp(got[k][2]) == pt


def test_latest_prices(clean, clean_pd):
    d = clean_pd[clean_pd.event_timestamp.notna()].sort_values(["event_timestamp"] + ORDER)
    last = d.groupby(["product_code", "platform_name"]).tail(1)
    want = {(r.product_code, r.platform_name): r.price for r in last.itertuples()}
    got = {(r.product_id, r.platform): r.price for r in LT.latest_prices(clean).collect()}
    assert got == want


def test_late_rows(clean, clean_pd):
    d = clean_pd[clean_pd.event_timestamp.notna()].sort_values(ORDER).reset_index(drop=True)
    high = d.event_timestamp.cummax().shift(1)
    wm = high - pd.Timedelta(seconds=5)
    wend = d.event_timestamp.dt.floor("h") + pd.Timedelta(hours=1)
    late = d[wend <= wm]
    want = set(zip(late.topic_partition, late.msg_offset))
    got = {(r.topic_partition, r.msg_offset) for r in LA.late_price_rows(clean).collect()}
    assert got == want and len(want) > 0


def test_user_sessions(events):
    e = events.toPandas().sort_values(["user_id", "event_time"])
    gap = e.groupby("user_id").event_time.diff() > pd.Timedelta(minutes=30)
    first = e.user_id != e.user_id.shift(1)
    e["sid"] = (gap | first).cumsum()
    agg = e.groupby("sid").agg(user_id=("user_id", "first"), start=("event_time", "min"),
                               end=("event_time", "max"), n=("event_time", "size"),
                               n_products=("product_id", "nunique"),
                               buy=("event_type", lambda s: (s == "purchase").any()))
    want = {(r.user_id, r.start): (r.end + pd.Timedelta(minutes=30), r.n, r.n_products, r.buy)
            for r in agg.itertuples()}
    got = {(r.user_id, pd.Timestamp(r.session_start)): (pd.Timestamp(r.session_end), r.n_events,
                                                        r.n_products, r.has_purchase)
           for r in BH.user_sessions(events).collect()}
    assert got == want


def test_purchase_price_asof(events, clean, clean_pd):
    p = events.where("event_type = 'purchase'").distinct().toPandas()
    prices = clean_pd[clean_pd.event_timestamp.notna()].sort_values(["event_timestamp"] + ORDER)
    by_product = {k: g for k, g in prices.groupby("product_code")}
    want = []
    for r in p.itertuples():
        g = by_product.get(r.product_id)
        best = (None, None, 0)
        if g is not None:
            known = g[g.event_timestamp <= r.event_time].groupby("platform_name").tail(1)
            if len(known):
                k = known.sort_values(["price", "platform_name"]).iloc[0]
                best = (k.price, k.platform_name, len(known))
        want.append((r.user_id, r.product_id, r.event_time, r.device, r.location) + best)
    got = AS.purchase_price_asof(events, clean).collect()
    assert len(got) == len(want)
    gm = sorted(((r.user_id, r.product_id, pd.Timestamp(r.event_time),
                  None if r.best_price is None else float(r.best_price), r.best_platform, r.n_platforms)
                 for r in got), key=str)
    wm = sorted(((w[0], w[1], pd.Timestamp(w[2]), w[5], w[6], w[7]) for w in want), key=str)
    assert gm == wm
