"""Decoding rules of price messages: reasons, strict types, round trip."""

import math
import tempfile

from pyspark.sql import functions as F

from pricelens.functions import decode as D
from pricelens.operators import messages as MS
from tests.helpers import T0, messages, price_json

# Made-up message values covering each decoding rule.
VALUES = [
    '{"timestamp": 1740787200, "product_id": "P1", "competitor_id": "C000", "platform": "Amazon", "competitor_price": 32.56}',
    '{"timestamp": 1740787200, "product_id": "P1", "platform": "eBay", "competitor_price": NaN, "extra": [1]}',
    '{"timestamp": 1740787200, "product_id": "P1", "platform": "eBay", "competitor_price": "37.95"}',
    '{"timestamp": "1740787200", "product_id": "P1", "platform": "eBay", "competitor_price": 1.0}',
    '{"timestamp": 1740787200, "product_id": 12, "platform": "eBay", "competitor_price": 1.0}',
    '{"timestamp": 1740787200, "product_id": "P1", "',
    '[1, 2]',
    '',
    '   ',
    None,
    '{"timestamp": null, "product_id": null, "platform": null, "competitor_price": null}',
    '{}',
    '{"product_id": "P1"},"x":{"y":1}',
    '{"product_id": "P1"},"end":1} tail',
    '{"product_id": "P1"},{"end":"x"}',
    '{"product_id": "P1"}] tail',
    '{"product_id": "P1"} tail',
    '{"product_id": "P1", "product_id": "P2", "end": "x"}',
]


def test_reasons_partition_input(spark):
    msgs = messages(spark, VALUES)
    good = {r.msg_offset: r for r in MS.decode_messages(msgs).collect()}
    bad = {r.msg_offset: r.reason for r in MS.bad_messages(msgs).collect()}
    assert set(good) | set(bad) == set(range(len(VALUES)))
    assert not set(good) & set(bad)
    assert bad == {2: "type", 3: "type", 4: "type", 5: "malformed", 6: "malformed",
                   7: "empty", 8: "empty", 9: "null", **dict.fromkeys(range(12, 17), "malformed")}
    assert good[0].competitor_price == 32.56 and good[0].ts_seconds == 1740787200
    assert math.isnan(good[1].competitor_price) and good[1].competitor_id is None
    assert good[17].product_id == "P2"
    assert good[10].product_id is None and good[11].ts_seconds is None


def test_usual_messages_decode_as_by_the_full_check(spark):
    # Made-up messages at the edges of the usual form.
    usual = ['{"platform": "Stra\\u00dfe", "competitor_price": 50, "timestamp": -5}', '{"product_id":"P1","product_id":null}', '{"competitor_price": 0.1234567890123}',
             '{"competitor_price": 123456789012345.678901234567891, "product_id": "Größe ✓"}', VALUES[0], VALUES[10]]
    other = ['{"competitor_price": -0.0}', '{"timestamp": 01}', '{"platform": "\\ud83d\\ude00"}', '{"platform": "a\\"b"}', '{"product_id": "a\nb"}', '{"x": 1}', '{}',
             '{"timestamp": 1.0}', '{"platform": "a",}', '{"platform": "a"} {}', '{"timestamp": 12345678901234567890}', VALUES[1], None]
    rows = messages(spark, usual + other + VALUES).select("value", D.parse_usual_json(F.col("value")).alias("u"), D.parse_price_json(F.col("value")).alias("j"))
    found = rows.select("value", "u", D.bad_reason(F.col("value"), F.col("j")).alias("reason"), F.struct(*D.decoded_fields(F.col("j"))).alias("full")).collect()
    assert {r.value for r in found if r.u} == set(usual)
    assert all(r.reason is None and str(tuple(r.u)) == str(tuple(r.full)) for r in found if r.u)


def test_bad_messages_are_set_aside(spark):
    msgs, folder = messages(spark, VALUES), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    good = MS.set_bad_messages_aside(msgs, folder)
    assert sorted(map(str, good.collect())) == sorted(map(str, MS.decode_messages(msgs).collect()))
    bad = spark.read.parquet(folder).where("bad = 'true'").select("topic_partition", "msg_offset", "msg_key", "value", "reason")
    assert sorted(map(str, bad.collect())) == sorted(map(str, MS.bad_messages(msgs).collect()))


def test_encode_decode_round_trip(spark):
    msgs = messages(spark, VALUES)
    dec = MS.decode_messages(msgs)
    enc = MS.encode_price_messages(dec)
    keys = [r.key for r in enc.collect()]
    assert len(keys) == len(set(keys)) and all(k.startswith("CP-") for k in keys)
    again = MS.decode_messages(enc.selectExpr(
        "key AS msg_key", "topic_partition", "msg_offset",
        "CAST('2025-03-01' AS TIMESTAMP) AS publish_time", "value"))

    def norm(rows):
        out = []
        for r in rows:
            p = r.competitor_price
            out.append((r.msg_offset, r.ts_seconds, r.product_id, r.competitor_id, r.platform,
                        "nan" if p is not None and math.isnan(p) else p))
        return sorted(out)
    assert norm(again.collect()) == norm(dec.collect())


def test_dedup_keeps_earliest_and_is_idempotent(spark):
    v = VALUES[0]
    msgs = messages(spark, [v, v, VALUES[1], v])
    once = MS.dedup_observations(MS.decode_messages(msgs))
    assert sorted(r.msg_offset for r in once.collect()) == [0, 2]
    twice = MS.dedup_observations(once)
    assert sorted(r.msg_offset for r in twice.collect()) == [0, 2]


def test_only_doubtful_messages_are_parsed_in_search_of_bad_ones(spark, monkeypatch):
    # Made up for the test, broken ones too.
    values = [price_json(T0, "P1", "Amazon", 5.0)] * 20 + [None, " ", "{", '{"timestamp": "1"}', '{"other": 1}']
    parsed, classify = [], MS.classify_messages
    monkeypatch.setattr(MS, "classify_messages", lambda m: parsed.append(m.count()) or classify(m))
    found = sorted(r.reason for r in MS.bad_messages(messages(spark, values)).collect())
    assert found == ["empty", "malformed", "null", "type"] and parsed == [5]
