"""Followers, levels, chart points, span summaries and name suggestions against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F

from pricelens.operators import spans
from pricelens.operators.charts import chart_points
from pricelens.operators.followers import price_followers
from pricelens.operators.levels import price_levels, split_levels
from pricelens.operators.spelling import name_suggestions
from pricelens.operators.trends import price_changes
from pricelens.plans import history, prices
from pricelens.session import work_dir
from tests.helpers import at, clean

ORDER = ("publish_time", "topic_partition", "msg_offset")


@pytest.fixture(scope="module")
def observed(spark, sf0001):
    rows = prices.cleaned(spark, sf0001).drop("processed_at").cache()
    return rows, rows.collect()


def _plain_followers(changes, max_delay):
    own, out = defaultdict(list), defaultdict(lambda: [0, 0, []])
    for r in sorted(changes, key=lambda r: (r.event_timestamp, *(r[c] for c in ORDER))):
        own[r.product_code, r.platform_name].append((r.event_timestamp, r.change > 0))
    names = {f for _, f in own}
    for (product, leader), moves in own.items():
        for t, up in moves:
            for follower in names - {leader}:
                answer = next((m for m in own.get((product, follower), []) if m[0] > t), None)
                if answer and answer[0] - t <= timedelta(seconds=max_delay):
                    pair = out[leader, follower]
                    pair[answer[1] != up] += 1
                    if answer[1] == up:
                        pair[2].append(int((answer[0] - t).total_seconds()))
    n = Counter(r.platform_name for r in changes)
    return {k: (n[k[0]], a, b, sorted(d)[ceil(len(d) / 2) - 1] if d else None) for k, (a, b, d) in out.items()}


@pytest.mark.parametrize("max_delay", [86_400, 5_000])
def test_followers_equal_a_plain_version(observed, max_delay):
    changes = price_changes(observed[0], extra=("publish_time",))
    want = _plain_followers(changes.collect(), max_delay)
    assert want and {tuple(r[:2]): tuple(r[2:]) for r in price_followers(changes, max_delay).collect()} == want


def test_planted_follower_is_found_with_its_delay(spark):
    rows = []
    for day in range(1, 9):
        rows += [("P1", "LEAD", "c", 10 + day, at(day, 6)), ("P1", "TAIL", "c", 9 + day, at(day, 8)), ("P1", "STEADY", "c", 5, at(day, 9))]
    found = price_followers(price_changes(clean(spark, rows), extra=("publish_time",)), 6 * 3600).collect()
    assert [tuple(r) for r in found] == [("LEAD", "TAIL", 7, 7, 0, 7200)]


def _plain_levels(series):
    def distance(x):
        return sum((Fraction(v) - Fraction(sum(x), len(x))) ** 2 for v in x)

    def cut(a, b):
        n, best = b - a, None
        for i in range(a + 5, b - 4):
            s = distance(series[a:i]) + distance(series[i:b])
            if best is None or s < best[0]:
                best = (s, i)
        d = distance(series[a:b]) if best else 0
        if best and d > best[0] and (d - best[0]) * (n - 2) >= 12 * best[0]:
            return cut(a, best[1]) + cut(best[1], b)
        return [(a, b - 1)]
    return cut(0, len(series))


def test_levels_equal_a_plain_version():
    rng = random.Random(1)
    for _ in range(300):
        level, series = 1000, []
        for _ in range(rng.randrange(1, 40)):
            level += rng.choice([0] * 12 + [200, -150])
            series.append(level + rng.choice([0, 0, rng.randrange(-40, 40)]))
        assert split_levels(series) == _plain_levels(series)
    assert split_levels([5] * 30) == [(0, 29)]


def test_levels_of_products(spark):
    """A lasting rise on the 11th; the day's price is the mean of all platforms, half up."""
    rows = [("P1", f, "c", x + (20 if day > 10 else 0), at(day, h)) for day in range(1, 21) for f, x, h in [("A", "10.00", 1), ("B", "10.01", 5)]
            for x in [float(x)]]
    found = price_levels(clean(spark, [*rows, ("P2", "A", "c", 3, at(4)), ("P3", "A", "c", 3, None)])).orderBy("product_code", "first_day").collect()
    assert [(r.product_code, r.first_day.day, r.last_day.day, r.n_days, r.level_price) for r in found] == [
        ("P1", 1, 10, 10, 10.01), ("P1", 11, 20, 10, 30.01), ("P2", 4, 4, 1, 3.0)]


@pytest.mark.parametrize("width", [1, 7, 100])
def test_chart_points_equal_a_plain_version(spark, sf0001, width):
    table = spark.read.parquet(f"{sf0001}/price_history.parquet")
    rows = [r for r in table.collect() if r.created_at is not None]
    t0, t1 = min(r.created_at for r in rows), max(r.created_at for r in rows)
    groups, want = defaultdict(list), set()
    for r in rows:
        groups[r.product_id, min(width - 1, width * (r.created_at - t0) // (t1 - t0))].append(r)
    for (product, slot), own in groups.items():
        own.sort(key=lambda r: (r.created_at, r.id))
        for r in (own[0], own[-1], min(own, key=lambda r: r.price), max(own, key=lambda r: r.price)):
            want.add((r.id, product, slot, r.created_at, r.price))
    found = [tuple(r) for r in history.price_chart_points(spark, sf0001, width).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_chart_of_a_single_moment(spark):
    rows = spark.createDataFrame([(1, "P", 2, at(1)), (2, "P", 1, at(1)), (3, "P", 5, None)], "id long, product_id string, price int, created_at timestamp")
    assert sorted((r.id, r.slot) for r in chart_points(rows).collect()) == [(1, 0), (2, 0)]
    assert chart_points(rows.where("false")).collect() == []


def test_spans_are_answered_from_stored_hours(spark, observed):
    frame, rows = observed
    root = work_dir(spark, "test_spans")
    for third in range(3):  # later rows fall into stored hours, too
        spans.add_observations(frame.where(F.col("msg_offset") % 3 == third), f"{root}/hours", f"{root}/staging")
    stored = spans.read_summaries(spark, f"{root}/hours")
    assert stored.count() == stored.select(*spans.KEY).distinct().count()
    asked = [("2025-03-01 00:00:00", "2025-03-31 00:00:00"), ("2025-03-09 18:00:00", "2025-03-12 06:00:00"), ("2025-03-12 06:00:00", "2025-03-12 07:00:00")]
    want = defaultdict(list)
    for r in rows:
        for start, end in asked:
            if r.event_timestamp and start <= str(r.event_timestamp) < end:
                want[start, end, r.platform_name].append(r)
    found = {(str(r.span_start), str(r.span_end), r.platform_name): r for r in spans.summarise_spans(stored, asked).collect()}
    assert found.keys() == want.keys()
    for key, own in want.items():
        r, values = found[key], sorted(x.price for x in own)
        products = len({x.product_code for x in own})
        assert r.n_rows == len(own) and r.avg_price == pytest.approx(float(sum(values)) / len(own))
        assert abs(r.n_products_est - products) <= max(2, products / 10)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            places = [i for i, x in enumerate(values, 1) if x == value]
            assert places and min(abs(i - ceil(q * len(own))) for i in places) <= max(1, 0.02 * len(own))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _plain_suggestions(counts):
    out = {}
    for a, n in counts.items():
        near = [(d, -m, b.encode(), b) for b, m in counts.items() if m > n and (d := _distance(a, b)) * 5 <= max(len(a), len(b))]
        if near:
            d, _, _, b = min(near)
            out[a] = (b, d, n)
    return out


def test_suggestions_equal_comparing_all_names(spark, observed):
    rng = random.Random(7)
    counts = Counter(r.platform_name for r in observed[1])
    for name in ["QUAYSIDE", "MARLOWE MARKET", "STRASSENMARKT", "ÜBERSHOP", "ABCDE", "AB", ""]:
        for _ in range(25):
            typo = list(name)
            for _ in range(rng.randrange(4)):
                at_ = rng.randrange(len(typo) + 1)
                typo[at_:at_ + rng.randrange(2)] = rng.choice(["", "X", "É", " "])
            counts["".join(typo)] += rng.randrange(1, 6)
    rows = spark.createDataFrame(list(counts.items()), "platform_name string, n int").select("platform_name", F.explode(F.sequence(F.lit(1), "n")))
    found = {r.platform_name: (r.suggested_name, r.distance, r.n_messages) for r in name_suggestions(rows).collect()}
    assert found == _plain_suggestions(counts) and len(found) > 40
