"""The dashboard job, the shopper feed and its continuous counts, and large CSV files."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pricelens.plans import feeds
from pricelens.session import work_dir

OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
LOG = "timestamp string, user_id string, product_id string, event_type string, device string, location string"


def test_shopper_feed_keeps_every_row(spark):
    folder = work_dir(spark, "test_shopper_feed")
    seconds = int(dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    event = ("2025-03-01T10:00:00", "U1", "P1", "view", "mobile", "US")
    # "nan" and empty text stand for missing values in the log.
    odd = (None, None, "nan", 'a "quoted"\nname', "", "é")
    spark.createDataFrame([event, event, odd], LOG).write.parquet(f"{folder}/shopper_events.parquet")
    got = feeds.behavior_feed_publish(spark, folder).collect()
    assert Counter(tuple(r)[1:] for r in got) == {(seconds, *event[1:]): 2, (None, None, None, odd[3], None, "é"): 1}
    assert len({r.key for r in got}) == 3 and all(r.key.startswith("UB-") for r in got)
    empty = work_dir(spark, "test_shopper_feed")
    spark.createDataFrame([], LOG).write.parquet(f"{empty}/shopper_events.parquet")
    assert feeds.behavior_feed_publish(spark, empty).collect() == []
