"""Lasting levels in each product's daily market price."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUNS = "array<struct<first: int, last: int, total: long>>"


def split_levels(prices: list[int], least_days: int = 5, strength: int = 12) -> list[tuple[int, int]]:
    """Cut a series where its level shifts: (first, last) position of each run.

    A run is cut where both parts' squared distances from their own means add up
    to the least, if that explains enough: with D before and S after the cut,
    (D - S) * (n - 2) must be at least ``strength`` * S, and D above S.  Prefix sums give each
    cut's distances at once; whole numbers keep ties and limits exact.
    """
    sums, squares = [0, *accumulate(prices)], [0, *accumulate(x * x for x in prices)]
    done, left = [], [(0, len(prices))]
    while left:
        a, b = left.pop()
        n, total, square = b - a, sums[b] - sums[a], squares[b] - squares[a]
        best, cut = (-1, 1), None
        for i in range(a + least_days, b - least_days + 1):
            k, part = i - a, sums[i] - sums[a]
            gain = (part * part * (n - k) + (total - part) ** 2 * k, k * (n - k))  # the squares that the means explain
            if gain[0] * best[1] > best[0] * gain[1]:
                best, cut = gain, i
        if cut is not None:
            up, down = best
            before, after = (n * square - total * total) * down, (square * down - up) * n  # D and S, times n * down
            if before > after and (before - after) * (n - 2) >= strength * after:
                left += [(cut, b), (a, cut)]
                continue
        done.append((a, b - 1))
    return done


def price_levels(clean: DataFrame, least_days: int = 5, strength: int = 12) -> DataFrame:
    """The runs of days on which each product's market price kept its level:
    first and last day, number of days with prices, and their mean price.

    A day's price is the mean over all platforms, rounded half up to cents.  Rows
    are summed per day before the series are put together, so a product that is
    seen very often has one number per day like any other.
    """
    cents = (F.col("price") * 100).cast("long")
    days = (clean.where(F.col("event_timestamp").isNotNull())
            .groupBy("product_code", F.to_date("event_timestamp").alias("day"))
            .agg(F.sum(cents).alias("total"), F.count(F.lit(1)).alias("n"))
            .select("product_code", F.struct("day", F.expr("(2 * total + n) div (2 * n)").alias("price")).alias("at")))
    series = days.groupBy("product_code").agg(F.sort_array(F.collect_list("at")).alias("days"))

    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for prices in batch.to_pylist():
                out.append([{"first": a, "last": b, "total": sum(prices[a:b + 1])} for a, b in split_levels(prices, least_days, strength)])
            yield pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("total", pa.int64())])))

    found = series.select("product_code", "days", F.explode(F.arrow_udf(runs, _RUNS)(F.col("days.price"))).alias("run"))
    n = F.col("run.last") - F.col("run.first") + 1
    return found.select("product_code", F.get("days", "run.first")["day"].alias("first_day"), F.get("days", "run.last")["day"].alias("last_day"),
                        n.alias("n_days"), (F.col("run.total") / (100 * n)).cast("double").alias("level_price"))
