"""Exact top-k search by MaxScore.

Vectors are weighted terms: position t holds the weight of term t, and the score is the
inner product. Vectors are dealt into shards that keep a posting list per term. For a
query, each term's largest possible contribution bounds what it can add to any score.
The terms with large bounds are essential: their postings are traversed in full. The
others are probed, in falling order of bounds, only for vectors that could still reach the
k best. The shards' k best are then merged.

Vectors that are null or hold null or non-finite weights take no part, nor do rows without
an id. Shorter vectors count as ending in zeros. Of rows that repeat an id, the smallest
vector counts. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 1 << 14
QUERIES_AT_ONCE = 1 << 12
ESSENTIAL = 0.8
PROBED_TERMS = 8


def search_shard(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the k best vectors and their scores, best first. ``postings`` has a row per
    term, ``ids`` rise."""
    low, high = postings.min(axis=1), postings.max(axis=1)
    bounds = np.maximum(query * low, query * high)
    spread = bounds - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    essential = int(np.searchsorted(np.cumsum(spread[order]), ESSENTIAL * spread.sum())) + 1
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    scores = query[order[:essential]] @ postings[order[:essential]]
    rows = np.flatnonzero(ids != own)
    scores = scores[rows]
    threshold = None
    while True:
        if essential < len(order) and len(rows) > k:
            if threshold is None:
                best = rows[np.argpartition(-scores, k - 1)[:k]]
                threshold = (query @ postings[:, best]).min()
            stay = scores + rest[essential] >= threshold
            rows, scores = rows[stay], scores[stay]
        if essential >= len(order):
            break
        terms = order[essential:essential + PROBED_TERMS]
        scores = scores + query[terms] @ postings[np.ix_(terms, rows)]
        essential += len(terms)
    best = np.lexsort((ids[rows], -scores))[:k]
    return rows[best], scores[best]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector, padded with zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy()
    padded = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = flat.flatten().to_numpy()
    return padded


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of ``vectors`` for every row that
    ``is_query`` marks. ``vectors`` has ``vec_id`` and ``weights``, an array of longs."""
    rows = (vectors.where("vec_id is not null and weights is not null and not exists(weights, w -> w is null)")
            .groupBy("vec_id").agg(F.min("weights").alias("weights"))
            .withColumn("is_query", F.coalesce(is_query, F.lit(False))))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // QUERIES_AT_ONCE))
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(part)), F.lit(n)) for part, n in ((0, shards), (1, blocks)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    stored = rows.select("vec_id", "weights", F.lit(False).alias("asks"), shard.alias("shard"), every(blocks).alias("block"))
    asking = rows.where("is_query").select("vec_id", "weights", F.lit(True).alias("asks"), every(shards).alias("shard"), block.alias("block"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        matrix = _matrix(table["weights"])
        postings, found = np.ascontiguousarray(matrix[~asks].T), []
        if (~asks).any():
            for query_id, query in zip(ids[asks], matrix[asks]):
                best, scores = search_shard(postings, ids[~asks], query, query_id, k)
                found.append((np.full(len(best), query_id), ids[~asks][best], scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored.union(asking).groupBy("shard", "block")
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
