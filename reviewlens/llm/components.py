"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node it knows of. Rounds are joins and
minimum aggregates over links, so neither a node with very many links nor a large
component is ever gathered in one task or on Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest neighbour of ``node`` (itself included) as ``root``."""
    roots = links.groupBy("node").agg(F.min("other").alias("root"))
    return links.join(roots, "node").withColumn("root", F.least("node", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked ``node`` to the smallest node of its component (``component``).
    ``links`` has long columns ``node`` and ``other``, in either direction."""
    links = cut_lineage(links.select(F.greatest("node", "other").alias("node"),
                                     F.least("node", "other").alias("other"))
                        .where("node > other").distinct())
    state = None
    while True:
        seen = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if seen == state or not seen[0]:
            return links.select("node", F.col("other").alias("component"))
        state = seen
        both = links.union(links.select("other", "node"))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        small = _to_smallest(large)
        links = cut_lineage(small.select("node", F.col("root").alias("other"))
                            .union(small.select(F.col("other").alias("node"), F.col("root").alias("other")))
                            .where("node > other").distinct())
