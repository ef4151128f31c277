"""Cleaning rules on hand-written rows: rounding, premium flag, platform
names, invalid prices, and the hourly statistics built on them."""

import datetime as dt
import json

import pytest

from pricelens.operators import cleaning as CL
from pricelens.operators import messages as MS
from tests.helpers import T0, messages

# (t offset or None, product_id, platform, price literal as JSON text)
ROWS = [
    (0, "p00001", "Amazon.com", "100.0"),
    (10, "P00001", " amazon ", "100.004"),
    (3599, "P00001", "ebay via AMAZON", "1.005"),
    (3600, "P00001", "Amazon", "250.5"),
    (20, "P00002", "eBay UK", "0.004"),
    (30, " p3", " Best Buy ", "19.99"),
    (40, "P00004", "", "5.0"),
    (None, "P00005", "Target", "7.0"),
    (50, "P00001", "Amazon", "0.0"),
    (50, "P00001", "Amazon", "-1.0"),
    (50, "P00001", "Amazon", "null"),
    (50, None, "Amazon", "5.0"),
    (50, "P00001", None, "5.0"),
    (50, "P00001", "Amazon", "NaN"),
    (50, "P00001", "Amazon", "1e8"),
    (60, "P00009", "Straßenmarkt\t", "3.0"),
    (70, "P00009", "Tidebay Deals ", "3.0"),
]


def _value(t, pid, platform, price):
    head = json.dumps({"timestamp": None if t is None else T0 + t, "product_id": pid,
                       "competitor_id": "C000", "platform": platform})
    return head[:-1] + f', "competitor_price": {price}}}'


@pytest.fixture(scope="module")
def clean(spark):
    msgs = messages(spark, [_value(*r) for r in ROWS])
    return CL.clean_prices(MS.decode_messages(msgs)).cache()


def test_cleaned_rows(clean):
    got = {r.msg_offset: (r.product_code, r.platform_name, str(r.price), r.is_premium_price)
           for r in clean.collect()}
    assert got == {
        0: ("P00001", "AMAZON", "100.00", False),
        1: ("P00001", "AMAZON", "100.00", True),
        2: ("P00001", "AMAZON", "1.01", False),
        3: ("P00001", "AMAZON", "250.50", True),
        4: ("P00002", "EBAY", "0.00", False),
        5: (" P3", "BEST BUY", "19.99", False),
        6: ("P00004", "", "5.00", False),
        7: ("P00005", "TARGET", "7.00", False),
        15: ("P00009", "STRASSENMARKT\t", "3.00", False),
        16: ("P00009", "EBAY", "3.00", False),
    }


def test_valid_is_idempotent(spark, clean):
    msgs = messages(spark, [_value(*r) for r in ROWS])
    once = CL.valid_prices(MS.decode_messages(msgs))
    assert CL.valid_prices(once).count() == once.count() == clean.count()
