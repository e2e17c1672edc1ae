"""The product dimension: listing, candidate order and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import page_url, short_label, version_name
from reviewlens.operators.running import running_sums

PRODUCT_COLUMNS = ["product_key", "product", "version", "url", "refreshed_at", "added_at"]
_DAY_MICROS = 86_400_000_000


def list_products(products: DataFrame) -> DataFrame:
    """The listing shown to users, with a short label for charts."""
    return products.select("product_key", "product", "url", "refreshed_at",
                           short_label("product").alias("label"))


def products_newest_first(products: DataFrame) -> DataFrame:
    """Products numbered from most recently added (``position`` 1) to oldest, ties by key.

    A global numbering is a running count over one order; it is split by day of
    ``added_at`` so the single ordered pass only sees one row per day."""
    micros = F.unix_micros("added_at")
    keyed = products.select("product_key", "product", "added_at",
                            (-F.floor(micros / _DAY_MICROS)).alias("_day"), (-micros).alias("_t"))
    ranked = running_sums(keyed, [], ["_day", "_t", "product_key", "product"],
                          {"position": F.lit(1).cast("long")}, split_levels=1)
    return ranked.select(F.col("position").cast("int").alias("position"), "product_key",
                         "product", "added_at")


def products_of_reviews(reviews: DataFrame) -> DataFrame:
    """Product rows for the products that typed reviews belong to, as of their latest fetch."""
    url = F.when(F.col("url").contains("="), page_url("url", F.lit(1))).otherwise(F.col("url"))
    rows = reviews.select("product_key", "product", version_name("product", F.col("fetched_at")).alias("version"),
                          url.alias("url"), F.col("fetched_at").alias("refreshed_at"))
    return latest_change_per_key(rows).withColumn("added_at", F.col("refreshed_at"))


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """Per product_key the incoming row with the latest refreshed_at, ties by the greatest
    version (an aggregate, so repeated keys pre-reduce on the map side)."""
    cols = ["product", "version", "url", "refreshed_at"]
    return (changes.groupBy("product_key")
            .agg(F.max_by(F.struct(*cols), F.struct("refreshed_at", "version")).alias("r"))
            .select("product_key", *[F.col(f"r.{c}").alias(c) for c in cols]))


def upsert_products(stored: DataFrame, incoming: DataFrame,
                    seen_versions: DataFrame | None = None) -> DataFrame:
    """Apply incoming product rows: rows with an already stored version (or one in
    ``seen_versions``, the versions earlier upserts already took in) are ignored; of
    the rest the latest per key wins. Known keys take its title, version, URL and
    refresh time and keep ``added_at``; new keys enter with ``added_at`` = refresh time.
    Nothing is deleted."""
    known = stored.select("version")
    if seen_versions is not None:
        known = known.unionByName(seen_versions.select("version"))
    changes = incoming.join(known, on="version", how="left_anti")
    latest = latest_change_per_key(changes).select(
        "product_key", *[F.col(c).alias(f"n_{c}") for c in ["product", "version", "url",
                                                             "refreshed_at"]])
    merged = stored.join(latest, on="product_key", how="full_outer")
    changed = F.col("n_version").isNotNull()
    return merged.select(
        "product_key",
        *[F.when(changed, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
          for c in ["product", "version", "url", "refreshed_at"]],
        F.coalesce(F.col("added_at"), F.col("n_refreshed_at")).alias("added_at"),
    )
