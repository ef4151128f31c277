"""Connected components of sign-up rows linked by shared emails or usernames.

Every row is linked to the smallest user_id that shares one of its keys, which
gives one link per row and key instead of all pairs, and the components of
those links are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components


def _norm(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def link_keys(signups: DataFrame) -> DataFrame:
    """(user_id, key) pairs: normalised email and username, nulls never link."""
    email = signups.select("user_id", F.concat(F.lit("e:"), _norm("email")).alias("key"))
    name = signups.select("user_id", F.concat(F.lit("u:"), _norm("username")).alias("key"))
    return email.unionByName(name).where(F.col("key").isNotNull()).distinct()


def identity_groups(signups: DataFrame) -> DataFrame:
    """user_id, group_id (smallest user_id of its component), group_size."""
    links = link_keys(signups)
    firsts = links.groupBy("key").agg(F.min("user_id").alias("first_id"))
    roots = connected_components(links.join(firsts, "key"), "user_id", "first_id")
    users = signups.select("user_id").distinct()
    groups = (users.join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
              .select("user_id", F.coalesce("root", "user_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")
