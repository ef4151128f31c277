"""Ids, identity groups, upserts, CSV round trips and table loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import contracts as CO
from pricelens.operators.identity import identity_groups
from pricelens.operators.ids import assign_ids


def test_assign_ids_follow_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"),
                                     F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 50).alias("t"))
    out = assign_ids(df, [F.col("t").asc_nulls_first(), F.col("k").asc()], start=100, partitions=7)
    rows = sorted(out.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(101, 5101))
    keys = [(-1 if r.t is None else r.t, r.k) for r in rows]
    assert keys == sorted(keys)


def test_identity_groups_follow_chains(spark):
    # Made-up sign-ups: 1-2 share an email, 2-3 a username (case and blanks
    # differ), 4 is alone, 5 has only nulls, 6-7 share an email.
    rows = [(1, "ann", "a@x"), (2, "bob", " A@X"), (3, "BOB ", "c@x"), (4, "dan", "d@x"),
            (5, None, None), (6, "eve", "e@x"), (7, "fay", "e@x")]
    df = spark.createDataFrame(rows, "user_id long, username string, email string")
    got = {r.user_id: (r.group_id, r.group_size) for r in identity_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_user_rules(spark):
    # Made-up sign-ups breaking each users-table rule.
    rows = [(1, "a", "pw", "a@x", None), (2, "b", "pw", "a@x", None), (3, None, "pw", "c@x", None),
            (4, "d" * 51, "pw", "d@x", None), (5, "e", "pw", "e@x", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "user_id long, username string, password string, email string, "
                                     "created_at timestamp_ntz")
    v = {(r.user_id, r.rule, r.column) for r in CO.user_contract_violations(df).collect()}
    assert v == {(1, "unique", "email"), (2, "unique", "email"), (3, "not_null", "username"),
                 (4, "length", "username")}
    accepted, rejected = CO.users_load(df)
    assert [r.user_id for r in accepted.collect()] == [5]
    assert rejected.count() == 4
