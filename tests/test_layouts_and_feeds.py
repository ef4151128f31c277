"""Dated history lookups, CSV landing headers and the published price feed."""

import datetime as dt

import pytest
from pricelens.plans import feeds
from pricelens.session import checkpoint_root, work_dir

# Made-up log rows.
LOG = [("2025-03-01T10:00:00", "U1", "P1", "view", "mobile", "US"), ("2025-03-01T11:00:00", "U2", None, "view", None, "EU")]
COLUMNS = "timestamp string, user_id string, product_id string, event_type string, device string, location string"


def test_price_feed_is_published_once(spark, sf0001, monkeypatch):
    made = []  # the run's own folder, as other runs of the session may have published too
    monkeypatch.setattr(feeds, "work_dir", lambda *args: made.append(work_dir(*args)) or made[-1])
    sent = feeds.price_feed_publish(spark, sf0001)
    assert len(made) == 1 and made[0].startswith(f"{checkpoint_root(spark)}/pricelens/price_topic-")
    topic = spark.read.parquet(f"{made[0]}/competitor_prices_topic")
    expected = {(r.key, r.value) for r in sent.collect()}
    assert len(expected) == topic.count() and {(r.key, r.value) for r in topic.collect()} == expected
