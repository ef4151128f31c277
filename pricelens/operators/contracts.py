"""Loading rows into the relational tables under their rules (not null,
unique, key, lengths, foreign keys, defaults, serial ids), as set-based steps
that return accepted rows and the violations of the rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.catalog import competitor_ref
from pricelens.operators.dims import checked_broadcast
from pricelens.operators.ids import assign_ids
from pricelens.session import reliable_checkpoint
from pricelens.operators.messages import MESSAGE_ORDER


def _violations(checks) -> F.Column:
    """Array of (rule, column) structs for the checks that fail."""
    arr = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column")))
                    for rule, col, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def _shared(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` (non-null) that occur on more than one row."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(col, F.lit(True).alias(f"_shared_{col}")))


def user_violations(signups: DataFrame) -> DataFrame:
    """Rows with an array ``violations`` of (rule, column) under the users
    table's rules: not_null, length, unique (username, email) and
    duplicate_key (user_id)."""
    rows = signups
    for c in ("username", "email", "user_id"):
        rows = rows.join(_shared(signups, c), c, "left")
    checks = [("not_null", c, F.col(c).isNull()) for c in ("username", "password", "email")]
    checks += [("length", c, F.length(c) > n) for c, n in config.USERS_LIMITS.items()]
    checks += [("unique", "username", F.coalesce("_shared_username", F.lit(False))),
               ("unique", "email", F.coalesce("_shared_email", F.lit(False))),
               ("duplicate_key", "user_id", F.coalesce("_shared_user_id", F.lit(False)))]
    return rows.select(*signups.columns, _violations(checks).alias("violations"))


def user_contract_violations(signups: DataFrame) -> DataFrame:
    v = user_violations(signups)
    return (v.select("user_id", F.explode("violations").alias("v"))
            .select("user_id", "v.rule", "v.column").distinct())


def users_load(signups: DataFrame):
    """(accepted, rejected): accepted rows unchanged; rejected rows with every
    broken rule.  An explicit null created_at stays null."""
    v = user_violations(signups)
    accepted = v.where(F.size("violations") == 0).select(*signups.columns)
    rejected = v.where(F.size("violations") > 0)
    return accepted, rejected


def competitors_load(competitors: DataFrame, load_time=None):
    """(accepted, rejected) for the competitors table: a key, unique names and
    urls, and a weight that fits decimal(3,2).

    All rows that share a unique value are rejected.  Only a missing column is
    filled with its default (weight 1, load time); an explicit null stays null.
    """
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time)
    rows = competitors
    for name, default in (("importance_weight", F.lit(1)), ("created_at", stamp.cast("timestamp_ntz"))):
        if name not in rows.columns:
            rows = rows.withColumn(name, default)
    columns = ["competitor_id", "competitor_name", "competitor_url", "importance_weight", "created_at"]
    for c in columns[:3]:
        rows = rows.join(_shared(competitors, c), c, "left")
    weight = F.col("importance_weight").try_cast("decimal(3,2)")
    checks = [("not_null", c, F.col(c).isNull()) for c in columns[:3]]
    checks += [("length", c, F.length(c) > n) for c, n in config.COMPETITORS_LIMITS.items()]
    checks += [("duplicate_key", "competitor_id", F.coalesce("_shared_competitor_id", F.lit(False)))]
    checks += [("unique", c, F.coalesce(f"_shared_{c}", F.lit(False))) for c in columns[1:3]]
    checks += [("size", "importance_weight", F.col("importance_weight").isNotNull() & weight.isNull())]
    v = rows.select(*columns, _violations(checks).alias("violations"))
    accepted = v.where(F.size("violations") == 0).select(*columns[:3], weight.alias("importance_weight"), "created_at")
    return accepted, v.where(F.size("violations") > 0)


def products_load(catalog: DataFrame, load_time=None):
    """(accepted, rejected) for the products table.

    Candidates are the distinct catalog rows.  A product_id with several
    distinct candidates, a null name, or an over-long id, name or category is
    rejected with all its candidates.
    """
    cand = catalog.select("product_id", "product_name", "category", "base_price", "stock").distinct()
    per_row = [("not_null", "product_name", F.col("product_name").isNull())]
    per_row += [("length", c, F.length(c) > n) for c, n in config.PRODUCTS_LIMITS.items()]
    keyed = cand.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.size(_violations(per_row)) > 0).alias("_bad"))
    rows = cand.join(keyed, "product_id")
    checks = per_row + [("duplicate_key", "product_id", F.col("_versions") > 1)]
    v = rows.withColumn("violations", _violations(checks))
    ok = (F.col("_versions") == 1) & ~F.col("_bad")
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    accepted = v.where(ok).select("product_id", "product_name", "category", stamp.alias("created_at"))
    rejected = v.where(~ok).select("product_id", "product_name", "category", "base_price", "stock",
                                   "violations")
    return accepted, rejected


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Products exported more than once with differing content."""
    versions = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("product_id").agg(F.sum("_n").cast("long").alias("n_rows"),
                                               F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def history_candidates(clean: DataFrame) -> DataFrame:
    """price_history rows from cleaned observations, with the column defaults
    (currency USD, availability true, no url) and the competitor code mapped
    to its id; created_at is the event time as UTC wall time."""
    return clean.select(
        F.col("product_code").alias("product_id"),
        competitor_ref(F.col("competitor_id")).alias("competitor_id"),
        "price", F.lit("USD").alias("currency"), F.lit(True).alias("availability"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("string").alias("url"),
        "event_timestamp", *MESSAGE_ORDER)


def price_history_load(clean: DataFrame, history: DataFrame, catalog: DataFrame, competitors: DataFrame):
    """(accepted, rejected).  Accepted candidates get ids after the current
    maximum, in order of event time (nulls first) then message order.  The
    checked candidates are stored once, so the feed is decoded once for both."""
    cand = history_candidates(clean)
    products = catalog.select("product_id").distinct().withColumn("_hp", F.lit(True))
    comp = competitors.select("competitor_id").distinct().withColumn("_hc", F.lit(True))
    rows = cand.join(products, "product_id", "left").join(checked_broadcast(comp), "competitor_id", "left")
    checks = [("not_null", c, F.col(c).isNull()) for c in ("product_id", "competitor_id", "price", "currency")]
    checks += [("length", c, F.length(c) > n) for c, n in config.HISTORY_LIMITS.items()]
    checks += [("product_fk", "product_id", F.col("product_id").isNotNull() & F.col("_hp").isNull()),
               ("competitor_fk", "competitor_id", F.col("competitor_id").isNotNull() & F.col("_hc").isNull())]
    v = reliable_checkpoint(rows.withColumn("violations", _violations(checks)).drop("_hp", "_hc"))
    good = v.where(F.size("violations") == 0).drop("violations")
    top = F.coalesce(history.select(F.max("id")).scalar(), F.lit(0))
    order = [F.col("event_timestamp").asc_nulls_first(), *[F.col(c).asc() for c in MESSAGE_ORDER]]
    accepted = assign_ids(good, order, start=top).select(
        "id", "product_id", "competitor_id", "price", "currency", "availability", "created_at", "url",
        "topic_partition", "msg_offset")
    rejected = v.where(F.size("violations") > 0)
    return accepted, rejected
