"""Values that arithmetic and JSON parsing must survive."""

import pytest
from pyspark.sql import functions as F

from pricelens.functions.prices import cents
from pricelens.operators import messages as MS
from tests.helpers import messages

GOOD = '{"timestamp": 1740787200, "product_id": "P1", "competitor_id": "C000", "platform": "Amazon", "competitor_price": 32.56}'


# Made-up message values, each broken in one way.
@pytest.mark.parametrize("value, reason", [
    (GOOD.replace("32.56", '"N/A"'), "type"), (GOOD.replace("1740787200", '"yesterday"'), "type"),
    (GOOD.replace("32.56", '{"amount": 3}'), "type"), (GOOD.replace("1740787200", "123456789012345678901234567890"), "type"),
    (GOOD + " trailing", "malformed"), (GOOD + GOOD, "malformed"), (GOOD + "]", "malformed"), (GOOD + "}", "malformed"),
    (GOOD.replace('"', "'"), "malformed"), (GOOD[:-1], "malformed"),
])
def test_one_bad_message_spoils_no_other(spark, value, reason):
    feed = messages(spark, [GOOD, value, GOOD.replace("32.56", "NaN")])
    assert [(r.msg_offset, r.reason) for r in MS.bad_messages(feed).collect()] == [(1, reason)]
    assert sorted(r.msg_offset for r in MS.decode_messages(feed).collect()) == [0, 2]


def test_cents_round_once(spark):
    values = [19.994999999999997, 1.005, 0.004, 2.675, float("nan"), 1e8]
    got = spark.createDataFrame([(v,) for v in values], "p double").select(cents(F.col("p")).alias("c")).collect()
    assert [None if r.c is None else str(r.c) for r in got] == ["19.99", "1.01", "0.00", "2.68", None, None]
