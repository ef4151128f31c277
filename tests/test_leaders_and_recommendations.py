"""Best offers over time and recommended products against plain versions."""

import random
from collections import Counter, defaultdict
from math import sqrt

from pricelens.operators.baskets import bought_together, recommend_products
from pricelens.operators.leaders import best_offer_timeline
from pricelens.plans import prices
from tests.helpers import at, clean, events

ORDER = ("event_timestamp", "publish_time", "topic_partition", "msg_offset")


def _plain_timeline(rows):
    own, out = defaultdict(list), []
    for r in rows:
        if r.event_timestamp:
            own[r.product_code].append(r)
    for product, seen in own.items():
        seen.sort(key=lambda r: tuple(r[c] for c in ORDER))
        offers, line = {}, []
        for i, r in enumerate(seen):
            offers[r.platform_name] = r.price
            if i + 1 < len(seen) and seen[i + 1].event_timestamp == r.event_timestamp:
                continue
            best = min((x, f.encode(), f) for f, x in offers.items())
            if not line or line[-1][2:] != [best[0], best[2]]:
                if line:
                    line[-1][1] = r.event_timestamp
                line.append([r.event_timestamp, None, best[0], best[2]])
        out += [(product, *x) for x in line]
    return sorted(out, key=str)


def test_timeline_equals_a_plain_version(spark, sf0001):
    rows = prices.cleaned(spark, sf0001).drop("processed_at").cache()
    want = _plain_timeline(rows.collect())
    assert len(want) > 300 and sorted(map(tuple, best_offer_timeline(rows).collect()), key=str) == want


def test_timeline_of_products_spread_over_tasks(spark):
    rng = random.Random(5)
    rows = clean(spark, [(rng.choice("PPPQR"), rng.choice("ABCD"), "c", rng.randint(1, 9), at(rng.randint(1, 9), rng.randint(0, 23))) for _ in range(300)]).cache()
    want = _plain_timeline(rows.collect())
    for busy in (1, 60, 1000):
        assert sorted(map(tuple, best_offer_timeline(rows, busy=busy).collect()), key=str) == want


def test_lead_passes_on_when_the_leader_raises_its_price(spark):
    rows = clean(spark, [("P", "B", "c", 5, at(1)), ("P", "A", "c", 7, at(2)), ("P", "B", "c", 9, at(4)), ("P", "C", "c", 7, at(5)), ("P", "C", "c", 3, None)])
    found = [(r.valid_from.day, r.valid_to and r.valid_to.day, float(r.best_price), r.best_platform) for r in best_offer_timeline(rows).orderBy("valid_from").collect()]
    assert found == [(1, 4, 5.0, "B"), (4, None, 7.0, "A")]


def _purchases(seed):
    rng = random.Random(seed)
    rows = [(f"U{int(rng.paretovariate(0.8)) % 40}", f"P{int(rng.paretovariate(0.6)) % 30}", rng.choice(["purchase", "purchase", "view"]), at(1)) for _ in range(500)]
    return rows + [("ROBOT", f"P{i}", "purchase", at(2)) for i in range(28)] + [("ONE", "P99", "purchase", at(1))]


def test_recommendations_equal_a_plain_version(spark):
    rows = _purchases(3)
    baskets = defaultdict(set)
    for user, product, kind, _ in rows:
        if kind == "purchase":
            baskets[user].add(product)
    n = Counter(p for b in baskets.values() for p in b)
    both = Counter((a, b) for own in baskets.values() for a in own for b in own if a != b)
    want = set()
    for user, own in baskets.items():
        scores = [(-round(sum(both[a, p] / sqrt(n[a] * n[p]) for a in own), 9), p) for p in n.keys() - own]
        want |= {(user, p, i, -s) for i, (s, p) in enumerate(sorted(x for x in scores if x[0])[:4], 1)}
    assert {tuple(r) for r in recommend_products(events(spark, rows), 4).collect()} == want
    # With few, some or no products handled as popular ones.
    for popular in (1, 6, 15):
        assert {tuple(r) for r in recommend_products(events(spark, rows), 4, popular=popular).collect()} == want
    pairs = {(r.product_a, r.product_b): r.n_both for r in bought_together(events(spark, rows)).collect()}
    assert pairs == {p: x for p, x in both.items() if p[0] < p[1]}
