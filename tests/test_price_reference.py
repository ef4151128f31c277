"""Batch jobs against their reference SQL at scale 0.01."""

import pytest

from pricelens.plans import behavior, history, prices
from pricelens.plans.reference_sql import BY_QUERY
from tests.compare import assert_same, duck

MODULES = (prices, history, behavior)
BATCH = [n for n in BY_QUERY if any(hasattr(m, n) for m in MODULES)]


def _job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference(spark, sf001, con, name):
    df = _job(name)(spark, sf001)
    cols = [c for c in df.columns if c != "processed_at"]
    assert_same(df, con, BY_QUERY[name], cols)
