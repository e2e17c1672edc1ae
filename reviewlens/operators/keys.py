"""Key-based joins: tracking, new-row detection, integrity checks and cascading deletes.

Membership tests against the large stored tables are written so the large side is
only scanned, never shuffled whole, when the incoming side is small: the stored
keys are first semi-joined with the incoming keys (the planner broadcasts the
incoming keys when their estimated size is under the broadcast threshold and falls
back to a sort-merge join above it), and the anti join then runs on the matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_matches(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct stored key tuples that also occur among the incoming keys."""
    keys = list(keys)
    wanted = incoming.select(*keys).distinct()
    return stored.select(*keys).join(wanted, on=keys, how="left_semi").distinct()


def new_rows(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key tuple is not stored (anti join; repeats within the
    batch all stay)."""
    return incoming.join(stored_matches(incoming, stored, keys), on=list(keys), how="left_anti")


def changed_products(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming product rows whose version is not stored for any product."""
    return incoming.join(stored.select("version"), on="version", how="left_anti").select(
        *incoming.columns)


def reject_known(candidates: DataFrame, products: DataFrame, column: str = "url") -> DataFrame:
    """Candidates whose ``column`` value belongs to no tracked product."""
    return candidates.join(products.select(column), on=column, how="left_anti")


def integrity_violations(products: DataFrame, children: dict[str, DataFrame],
                         parent_name: str = "product_history",
                         key: str = "product_key") -> DataFrame:
    """Counts of null and duplicate parent keys, and of orphan rows per child table
    (a null child key is no violation). Always one row per check, zeros included."""
    parent = products.select(key)
    per_key = parent.where(F.col(key).isNotNull()).groupBy(key).count()
    checks = [
        parent.agg(F.count_if(F.col(key).isNull()).alias("rows"))
        .select(F.lit(parent_name).alias("table_name"), F.lit("null_key").alias("violation"),
                "rows"),
        per_key.agg(F.count_if(F.col("count") > 1).alias("rows"))
        .select(F.lit(parent_name).alias("table_name"), F.lit("duplicate_key").alias("violation"),
                "rows"),
    ]
    for name, child in children.items():
        orphans = (child.select(key).where(F.col(key).isNotNull())
                   .join(parent.where(F.col(key).isNotNull()), on=key, how="left_anti"))
        checks.append(orphans.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.lit("orphan").alias("violation"),
                              "rows"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "violation", F.col("rows").cast("long").alias("rows"))


def cascade_delete(products: DataFrame, children: dict[str, DataFrame], doomed: DataFrame,
                   key: str = "product_key") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the products whose key is in ``doomed`` and every child row of those keys,
    as ``ON DELETE CASCADE`` would; other rows, orphans included, stay."""
    gone = doomed.select(key).distinct()
    kept_products = products.join(gone, on=key, how="left_anti").select(*products.columns)
    kept_children = {name: child.join(gone, on=key, how="left_anti").select(*child.columns)
                     for name, child in children.items()}
    return kept_products, kept_children
