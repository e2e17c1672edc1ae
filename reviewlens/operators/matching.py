"""Linking free-text queries to products by embedding similarity.

Exact top-1 cosine search is blocked like a distributed matrix product: queries and
titles are hashed into blocks of bounded size, every (query block, title block) pair
is one group of a ``cogroup``, and each group returns only its best title per query.
No pair of vectors becomes a row, no group is larger than two blocks, and the
per-query winners are reduced with a partially aggregated ``max_by``.

The approximate variant probes only the few nearest clusters of a spherical k-means
partition of the titles, so its work per query stays bounded as titles grow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import product_key
from reviewlens.functions.vectors import cosine, norm, usable
from reviewlens.workspace import cut_lineage

MATCH_COLUMNS = ["query_vec_id", "query", "title_vec_id", "product", "product_key", "score"]
MATCH_TABLE_COLUMNS = ["query", "query_vec_id", "title_vec_id", "product", "product_key", "score"]
_BEST_SCHEMA = "query_vec_id bigint, cand_vec_id bigint, cand_position bigint, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]),
                      dtype=np.float64)


# Scores this close to a query's best one are computed again, pair by pair.
NEAR = 1e-9
# How many scores, and how many such pairs, a task holds at a time.
SCORES_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 1 << 16


def _best_in_block(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
    """Best candidate per query within one block: greatest cosine, then smallest
    position, then smallest id. A matrix product finds the candidates that may be best. It can
    give equal vectors unequal last bits, so these few are scored pair by pair. Queries are taken
    some at a time, so that memory stays small even if all candidates are equally good."""
    if queries.empty or cands.empty:
        return pd.DataFrame({"query_vec_id": pd.Series([], dtype="int64"),
                             "cand_vec_id": pd.Series([], dtype="int64"),
                             "cand_position": pd.Series([], dtype="int64"),
                             "score": pd.Series([], dtype="float64")})
    q, q_norm = _matrix(queries["embedding"]), queries["norm"].to_numpy(dtype=np.float64)
    t, t_norm = _matrix(cands["embedding"]), cands["norm"].to_numpy(dtype=np.float64)
    pos, ids = cands["position"].to_numpy(dtype=np.int64), cands["vec_id"].to_numpy(dtype=np.int64)
    t_units = (t / t_norm[:, None]).T
    best, scores = [], []
    step = max(1, SCORES_AT_ONCE // len(t))
    for start in range(0, len(q), step):
        some, some_norm = q[start:start + step], q_norm[start:start + step]
        rough = np.nan_to_num((some / some_norm[:, None]) @ t_units, copy=False, nan=-2.0)
        row, col = np.nonzero(rough >= rough.max(axis=1)[:, None] - NEAR)
        score = np.concatenate([
            np.einsum("pd,pd->p", some[row[at:at + PAIRS_AT_ONCE]], t[col[at:at + PAIRS_AT_ONCE]])
            for at in range(0, len(row), PAIRS_AT_ONCE)]) / (some_norm[row] * t_norm[col])
        order = np.lexsort((ids[col], pos[col], -score, row))
        first = order[np.append(True, np.diff(row[order]) > 0)]
        best.append(col[first])
        scores.append(score[first])
    chosen = np.concatenate(best)
    return pd.DataFrame({"query_vec_id": queries["vec_id"].to_numpy(dtype=np.int64),
                         "cand_vec_id": ids[chosen], "cand_position": pos[chosen],
                         "score": np.concatenate(scores)})


def _prepared(vectors: DataFrame, extra: list[str]) -> DataFrame:
    """Usable vectors (present, non-zero) with their norm."""
    return (vectors.where(usable("embedding"))
            .select(*[F.col(c).alias(c) for c in extra],
                    F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("position").cast("long").alias("position"),
                    F.col("embedding").alias("embedding"), norm("embedding").alias("norm")))


def _with_block_counts(q: DataFrame, t: DataFrame, group_keys: list[str],
                       block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the numbers of blocks, ``qbs`` and ``tbs``, of their group."""
    if not group_keys:
        counts = {name: F.lit(max(1, math.ceil(df.count() / block_rows)))
                  for name, df in (("qbs", q), ("tbs", t))}
        return q.withColumns(counts), t.withColumns(counts)
    blocks = F.ceil(F.count(F.lit(1)) / block_rows).cast("int")
    counts = q.groupBy(*group_keys).agg(blocks.alias("qbs")).join(
        t.groupBy(*group_keys).agg(blocks.alias("tbs")), on=group_keys)
    return q.join(counts, on=group_keys), t.join(counts, on=group_keys)


def blocked_top1(queries: DataFrame, cands: DataFrame, group_keys: list[str] | None = None,
                 block_rows: int = 4096) -> DataFrame:
    """Per query vector, the candidate with the greatest cosine (ties: smaller position,
    then smaller id), comparing queries only with candidates of the same ``group_keys``
    values. Inputs: ``vec_id, position, embedding`` (+ group keys). Output:
    ``query_vec_id, cand_vec_id, cand_position, score``; queries without a usable
    candidate give no row."""
    group_keys = list(group_keys or [])
    queries, cands = _with_block_counts(queries, cands, group_keys, block_rows)
    q = _prepared(queries, [*group_keys, "qbs", "tbs"])
    t = _prepared(cands, [*group_keys, "qbs", "tbs"])
    q_blocks = q.withColumns({"qb": F.pmod(F.xxhash64("vec_id"), F.col("qbs")),
                              "tb": F.explode(F.sequence(F.lit(0), F.col("tbs") - 1))})
    t_blocks = t.withColumns({"tb": F.pmod(F.xxhash64("vec_id"), F.col("tbs")),
                              "qb": F.explode(F.sequence(F.lit(0), F.col("qbs") - 1))})
    keys = [*group_keys, "qb", "tb"]
    per_block = (q_blocks.groupBy(*keys).cogroup(t_blocks.groupBy(*keys))
                 .applyInPandas(_best_in_block, _BEST_SCHEMA))
    rank = F.struct(F.col("score"), -F.col("cand_position"), -F.col("cand_vec_id"))
    return (per_block.groupBy("query_vec_id")
            .agg(F.max_by(F.struct("cand_vec_id", "cand_position", "score"), rank).alias("b"))
            .select("query_vec_id", "b.cand_vec_id", "b.cand_position", "b.score"))


def _with_titles(queries: DataFrame, best: DataFrame, titles: DataFrame) -> DataFrame:
    named = titles.select(F.col("vec_id").alias("title_vec_id"), F.col("text").alias("product"))
    linked = (best.select("query_vec_id", F.col("cand_vec_id").alias("title_vec_id"), "score")
              .join(named, on="title_vec_id"))
    return (queries.select(F.col("vec_id").alias("query_vec_id"), F.col("text").alias("query"))
            .join(linked, on="query_vec_id", how="left")
            .select("query_vec_id", "query", "title_vec_id", "product",
                    product_key("product").alias("product_key"), "score"))


def split_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(queries, titles, suggestions) from a vector table with a ``kind`` column."""
    kind = F.col("kind")
    return (vectors.where(kind == "query"), vectors.where(kind == "title"),
            vectors.where(kind == "suggestion"))


def nearest_product(queries: DataFrame, titles: DataFrame, block_rows: int = 4096,
                    min_score: float | None = None) -> DataFrame:
    """Every query vector with its most similar title (exact). With no ``min_score``
    any defined score matches; with one, weaker best matches count as no match. Queries
    without a match keep nulls in the match columns."""
    best = blocked_top1(queries, titles, block_rows=block_rows)
    if min_score is not None:
        best = best.where(F.col("score") >= min_score)
    return _with_titles(queries, best, titles)


def best_suggestion(queries: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Per query with suggestions, the closest of its own suggested terms. Each pair is a
    real (query, suggestion) row, so the cosine runs as a JVM expression."""
    pairs = suggestions.select(F.col("anchor").alias("query_vec_id"),
                               F.col("vec_id").alias("suggestion_vec_id"),
                               F.col("text").alias("suggestion"), "position",
                               F.col("embedding").alias("s_emb")).join(
        queries.select(F.col("vec_id").alias("query_vec_id"), F.col("embedding").alias("q_emb")),
        on="query_vec_id")
    scored = pairs.withColumn("score", cosine("q_emb", "s_emb"))
    rank = F.struct(F.col("score").isNotNull(), F.col("score"), -F.col("position"),
                    -F.col("suggestion_vec_id"))
    best = (scored.groupBy("query_vec_id")
            .agg(F.max_by(F.struct("suggestion_vec_id", "suggestion", "score"), rank).alias("b")))
    defined = F.col("b.score").isNotNull()
    return best.select("query_vec_id",
                       F.when(defined, F.col("b.suggestion_vec_id")).alias("suggestion_vec_id"),
                       F.when(defined, F.col("b.suggestion")).alias("suggestion"),
                       F.col("b.score").alias("score"))


def match_table(vectors: DataFrame, texts: DataFrame | None = None,
                block_rows: int = 4096) -> DataFrame:
    """Every distinct query text with the product matched to it: the text's smallest-id
    usable vector, linked to its nearest title. A text without a usable vector keeps nulls.
    If ``texts`` is given, only the texts in its ``query`` column are matched."""
    queries, titles, _ = split_vectors(vectors)
    if texts is not None:
        wanted = texts.select(F.col("query").alias("text")).distinct()
        queries = queries.join(wanted, on="text", how="left_semi")
    first = queries.groupBy("text").agg(
        F.min(F.when(usable("embedding"), F.col("vec_id"))).alias("vec_id"))
    chosen = queries.join(first.select("vec_id"), on="vec_id", how="left_semi")
    matched = nearest_product(chosen, titles, block_rows).drop("query")
    return (first.select(F.col("text").alias("query"), F.col("vec_id").alias("query_vec_id"))
            .join(matched, on="query_vec_id", how="left").select(*MATCH_TABLE_COLUMNS))


def update_matches(stored: DataFrame, seen_titles: DataFrame, vectors: DataFrame,
                   block_rows: int = 4096) -> DataFrame:
    """``match_table`` of ``vectors``, from an earlier one that had seen only some titles. New texts
    are compared with all titles, and the others with new titles alone. A vector never changes
    under its id."""
    queries, titles, _ = split_vectors(vectors)
    chosen = queries.groupBy("text").agg(F.min(F.when(usable("embedding"), F.col("vec_id"))).alias("vec_id"))
    titled = titles.select(F.col("vec_id").alias("title_vec_id"), F.col("text").alias("title"), "position")
    # A match stays if its text still goes by the same vector and its title still exists.
    held = (stored.alias("s").join(chosen.alias("c"), (F.col("s.query") == F.col("c.text"))
                                   & F.col("s.query_vec_id").eqNullSafe(F.col("c.vec_id")), "left_semi")
            .join(titled, "title_vec_id", "left").where("title_vec_id is null or title is not null"))
    held = cut_lineage(held.select("query", "query_vec_id", "title_vec_id", "title", "position", "score"))
    fresh = chosen.select(F.col("text").alias("query")).join(held, "query", "left_anti")
    challengers = blocked_top1(
        queries.join(held.select(F.col("query_vec_id").alias("vec_id")), "vec_id", "left_semi"),
        titles.join(seen_titles, "vec_id", "left_anti"), block_rows=block_rows)
    offers = (challengers.select("query_vec_id", F.col("cand_vec_id").alias("title_vec_id"), "score")
              .join(titled, "title_vec_id").join(held.select("query", "query_vec_id"), "query_vec_id"))
    rank = F.struct(F.col("score").isNotNull(), "score", -F.col("position"), -F.col("title_vec_id"))
    best = (held.unionByName(offers).groupBy("query", "query_vec_id")
            .agg(F.max_by(F.struct("title_vec_id", "title", "score"), rank).alias("b"))
            .select("query", "query_vec_id", "b.title_vec_id", F.col("b.title").alias("product"),
                    product_key("b.title").alias("product_key"), "b.score"))
    return best.unionByName(match_table(vectors, fresh, block_rows))


def matched_products(table: DataFrame) -> DataFrame:
    """The matched texts of a match table: ``query, product_key, product``."""
    return table.where(F.col("title_vec_id").isNotNull()).select("query", "product_key", "product")


def query_matches(vectors: DataFrame, texts: DataFrame | None = None,
                  block_rows: int = 4096) -> DataFrame:
    """The product matched to each distinct query text (of ``texts``, if given), one row per
    matched text: ``query, product_key, product``."""
    return matched_products(match_table(vectors, texts, block_rows))


def attach_product_key(df: DataFrame, matches: DataFrame, column: str = "query") -> DataFrame:
    """Rows of ``df`` with the product matched to their ``column`` text; unmatched
    texts are dropped."""
    return df.join(matches.withColumnRenamed("query", column), on=column)


def _kmeans_centroids(units: DataFrame, k: int, iterations: int, seed: int) -> np.ndarray:
    """Spherical k-means centroids (k x d) of unit vectors.

    Start: the k vectors with the smallest seeded hash of their id; each iteration
    assigns by greatest cosine and averages on the executors."""
    init = (units.orderBy(F.xxhash64(F.col("vec_id"), F.lit(seed))).limit(k)
            .select("unit").collect())
    cents = np.array([r[0] for r in init], dtype=np.float64)
    for _ in range(iterations if len(cents) else 0):
        assigned = _assign(units, cents, 1)
        dims = len(cents[0])
        sums = (assigned.groupBy("cell").agg(*[F.sum(F.col("unit")[i]).alias(f"d{i}")
                                                for i in range(dims)]).collect())
        new = cents.copy()
        for row in sums:
            v = np.array([row[f"d{i}"] for i in range(dims)], dtype=np.float64)
            n = np.linalg.norm(v)
            if n > 0:
                new[row["cell"]] = v / n
        cents = new
    return cents


def _assign(units: DataFrame, cents: np.ndarray, probes: int) -> DataFrame:
    """Each unit vector with its ``probes`` nearest centroids, one row per cell."""
    bc = units.sparkSession.sparkContext.broadcast(cents)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = bc.value
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(cell=pd.Series([], dtype="int32"))
                continue
            sims = _matrix(pdf["unit"]) @ c.T
            top = np.argsort(-sims, axis=1, kind="stable")[:, :probes]
            rep = pdf.loc[pdf.index.repeat(top.shape[1])].reset_index(drop=True)
            rep["cell"] = top.reshape(-1).astype("int32")
            yield rep

    schema = T.StructType([*units.schema.fields, T.StructField("cell", T.IntegerType())])
    return units.mapInPandas(cells, schema)


def _units(vectors: DataFrame) -> DataFrame:
    """Usable vectors with their unit-length copy (double precision)."""
    return (vectors.where(usable("embedding"))
            .select("vec_id", "position", "embedding", norm("embedding").alias("_n"))
            .select("vec_id", "position", "embedding",
                    F.transform("embedding", lambda x: x.cast("double") / F.col("_n"))
                    .alias("unit")))


def _sampled(vectors: DataFrame, share: float, seed: int) -> DataFrame:
    """About ``share`` of the vectors, chosen by a hash of their id."""
    scale = 1 << 30
    return vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(scale)) < int(share * scale))


def fitted_centres(titles: DataFrame, count: int, iterations: int = 5, seed: int = 7,
                   fit_per_cell: int = 64, max_cells: int = 16384) -> np.ndarray:
    """Centres of about sqrt(``count``) cells of titles, one a row. They are fitted on a sample of
    ``fit_per_cell`` titles a cell; ``max_cells`` bounds what each task holds of them."""
    k = max(1, min(int(math.sqrt(count)), max_cells))
    sample = cut_lineage(_units(_sampled(titles, min(1.0, fit_per_cell * k / max(count, 1)), seed))
                         .select("vec_id", "unit"))
    return _kmeans_centroids(sample, k, iterations, seed)


def in_cells(vectors: DataFrame, centres: np.ndarray, cells: int) -> DataFrame:
    """Usable vectors in each of their ``cells`` nearest cells: ``vec_id, position, embedding, cell``."""
    return _assign(_units(vectors), centres, min(cells, len(centres))).drop("unit")


def nearest_in_cells(queries: DataFrame, titles: DataFrame, centres: np.ndarray, dealt: DataFrame,
                     probes: int = 5, block_rows: int = 4096) -> DataFrame:
    """Every query with the best title of its ``probes`` nearest cells. ``dealt`` holds the titles
    by cell, as ``in_cells`` gives them."""
    if not len(centres):
        return _with_titles(queries, queries.sparkSession.createDataFrame(
            [], "query_vec_id bigint, cand_vec_id bigint, score double"), titles)
    best = blocked_top1(cut_lineage(in_cells(queries, centres, probes)), dealt, ["cell"], block_rows)
    return _with_titles(queries, best, titles)


def approx_nearest_product(queries: DataFrame, titles: DataFrame, probes: int = 5,
                           iterations: int = 5, seed: int = 7, title_cells: int = 3,
                           block_rows: int = 4096, fit_per_cell: int = 64,
                           max_cells: int = 16384) -> DataFrame:
    """Approximate nearest title per query: titles are placed in their ``title_cells``
    nearest of about sqrt(n) spherical k-means cells, and each query is compared exactly
    with the titles of its ``probes`` nearest cells only, so the work per query grows
    like sqrt(n). Returned scores are true cosines of the pair.

    Every title is placed in cells. ``title_index`` keeps them between runs."""
    centres = fitted_centres(titles, titles.count(), iterations, seed, fit_per_cell, max_cells)
    dealt = cut_lineage(in_cells(titles, centres, title_cells)) if len(centres) else titles
    return nearest_in_cells(queries, titles, centres, dealt, probes, block_rows)
