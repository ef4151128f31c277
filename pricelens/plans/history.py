"""Jobs over the stored price history and the relational tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators import charts as CH
from pricelens.operators import contracts as CO
from pricelens.operators import history as HI
from pricelens.operators.identity import identity_groups
from pricelens.plans.prices import cleaned
from pricelens.session import configure, work_dir
from pricelens.sinks import csv as CSV
from pricelens.sinks import files as FS
from pricelens.sources import csv_feeds
from pricelens.sources.tables import read_table


def _t(spark, folder, name):
    configure(spark)
    return read_table(spark, folder, name)


def recent_prices(spark, folder):
    return HI.recent_prices(_t(spark, folder, "price_history"), _t(spark, folder, "competitors"))


def competitor_comparison(spark, folder):
    return HI.competitor_comparison(recent_prices(spark, folder))


def price_trends(spark, folder):
    return HI.price_trends(recent_prices(spark, folder))


def orphan_prices(spark, folder):
    return HI.orphan_prices(_t(spark, folder, "price_history"), _t(spark, folder, "product_catalog"),
                            _t(spark, folder, "competitors"))


def history_contract_violations(spark, folder):
    return HI.history_contract_violations(_t(spark, folder, "price_history"),
                                          _t(spark, folder, "product_catalog"),
                                          _t(spark, folder, "competitors"))


def history_by_date(spark, folder):
    """Write the history split by observation date, with rows of one product or one
    competitor close together inside each date, and read the layout back."""
    hist = _t(spark, folder, "price_history").withColumn("obs_date", F.to_date("created_at"))
    out = work_dir(spark, "price_history_by_date")
    FS.overwrite_partitions(hist, out, "obs_date", look_up=("product_id", "competitor_id"))
    return spark.read.schema(hist.schema).parquet(out)


def history_lookup(spark, folder, product_id="P00042", competitor_id=None,
                   start="2025-03-10 00:00:00", end="2025-03-11 00:00:00"):
    """Rows of a product, a competitor or a time, of which only the fitting parts of the layout are read."""
    return HI.history_lookup(history_by_date(spark, folder), product_id, competitor_id, start, end).drop("obs_date")


def price_chart_points(spark, folder, width: int = 100):
    """The whole history thinned to the points that a chart of ``width`` columns can show."""
    return CH.chart_points(_t(spark, folder, "price_history"), width)


def history_partitioned_layout(spark, folder):
    return history_by_date(spark, folder).drop("obs_date")


def catalog_conflicts(spark, folder):
    return CO.catalog_conflicts(_t(spark, folder, "product_catalog"))


def catalog_csv_roundtrip(spark, folder):
    """Export the catalog as CSV with a header and read it back by name."""
    cat = _t(spark, folder, "product_catalog").select("product_id", "product_name", "category",
                                                      "base_price", "stock")
    out = work_dir(spark, "product_catalog_csv")
    CSV.write_csv(cat, out)
    return csv_feeds.read_catalog_csv(spark, out)


def products_load(spark, folder):
    accepted, rejected = CO.products_load(_t(spark, folder, "product_catalog"))
    out = work_dir(spark, "products_load")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    FS.append(accepted, f"{out}/products")
    return spark.read.parquet(f"{out}/products")


def competitors_load(spark, folder):
    """Append the competitor rows that keep the table's rules; store the others with every broken rule."""
    accepted, rejected = CO.competitors_load(_t(spark, folder, "competitors"))
    out = work_dir(spark, "competitors_load")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    FS.append(accepted, f"{out}/competitors")
    return spark.read.parquet(f"{out}/competitors")


def users_load(spark, folder):
    accepted, rejected = CO.users_load(_t(spark, folder, "user_signups"))
    out = work_dir(spark, "users_load")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    FS.append(accepted, f"{out}/users")
    return spark.read.parquet(f"{out}/users")


def user_contract_violations(spark, folder):
    return CO.user_contract_violations(_t(spark, folder, "user_signups"))


def user_identity_groups(spark, folder):
    return identity_groups(_t(spark, folder, "user_signups"))


def price_history_load(spark, folder, target=None):
    """Append the accepted observations to the table in ``target`` (a new
    folder unless given) and store the rejected ones with every broken rule.
    Ids go on from the highest of the stored history and the target."""
    out = target or work_dir(spark, "price_history_load")
    ids = _t(spark, folder, "price_history").select("id")
    if FS.exists(spark, f"{out}/price_history"):
        ids = ids.unionByName(spark.read.parquet(f"{out}/price_history").select("id"))
    accepted, rejected = CO.price_history_load(
        cleaned(spark, folder), ids, _t(spark, folder, "product_catalog"), _t(spark, folder, "competitors"))
    FS.append(rejected, f"{out}/rejected")
    FS.append(accepted, f"{out}/price_history")
    return spark.read.parquet(f"{out}/price_history")
