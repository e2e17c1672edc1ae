"""Query-to-product matching jobs and the jobs that use the matches.

A query text's match is its smallest-id usable query vector's nearest title. The
SQL below states the same rules by brute force (all query-title pairs),
which is only practical on small tables; the jobs use blocked top-1 search.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import forum as fo
from reviewlens.operators import matching as mt
from reviewlens.operators import title_index
from reviewlens.operators import trends as tr
from reviewlens.operators import watchlist as wl
from reviewlens.operators.metrics import tracked_reviews
from reviewlens.sources.tables import Tables
from reviewlens.workspace import cut_lineage, workspace

# Parameters of the trends table: end of the trailing window and its length.
TRENDS_AS_OF = "2024-06-30"
TRENDS_MONTHS = 12
# Number of forum results per query that count.
TOP_POSTS = 10

_COS = """(list_dot_product(q.embedding::DOUBLE[], t.embedding::DOUBLE[])
           / (sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]))
              * sqrt(list_dot_product(t.embedding::DOUBLE[], t.embedding::DOUBLE[]))))"""
_USABLE = "{v}.embedding IS NOT NULL AND list_dot_product({v}.embedding::DOUBLE[], {v}.embedding::DOUBLE[]) > 0"

NEAREST_PRODUCT_SQL = f"""
WITH q AS (SELECT * FROM text_vectors WHERE kind = 'query'),
     t AS (SELECT * FROM text_vectors WHERE kind = 'title'),
     scored AS (SELECT q.vec_id AS query_vec_id, t.vec_id AS title_vec_id, t.text AS product,
                       t.position, {_COS} AS score
                FROM q JOIN t ON {_USABLE.format(v='q')} AND {_USABLE.format(v='t')}),
     best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_vec_id
                                 ORDER BY score DESC, position, title_vec_id) AS rn FROM scored) x
              WHERE rn = 1)
SELECT q.vec_id AS query_vec_id, q.text AS query, b.title_vec_id, b.product,
       md5(b.product) AS product_key, b.score
FROM q LEFT JOIN best b ON b.query_vec_id = q.vec_id
"""

MATCHES_SQL = f"""
SELECT n.query, n.product_key, n.product
FROM ({NEAREST_PRODUCT_SQL}) n
WHERE n.title_vec_id IS NOT NULL
  AND n.query_vec_id IN (SELECT min(vec_id) FROM text_vectors v
                         WHERE kind = 'query' AND {_USABLE.format(v='v')} GROUP BY text)
"""

MATCHES_TABLE_SQL = f"""
SELECT f.query, f.query_vec_id, n.title_vec_id, n.product, n.product_key, n.score
FROM (SELECT text AS query, min(vec_id) FILTER (WHERE {_USABLE.format(v='v')}) AS query_vec_id
      FROM text_vectors v WHERE kind = 'query' GROUP BY text) f
LEFT JOIN ({NEAREST_PRODUCT_SQL}) n ON n.query_vec_id = f.query_vec_id
"""

BEST_SUGGESTION_SQL = f"""
WITH q AS (SELECT * FROM text_vectors WHERE kind = 'query'),
     t AS (SELECT * FROM text_vectors WHERE kind = 'suggestion'),
     scored AS (SELECT q.vec_id AS query_vec_id, t.vec_id AS suggestion_vec_id,
                       t.text AS suggestion, t.position,
                       CASE WHEN {_USABLE.format(v='q')} AND {_USABLE.format(v='t')}
                            THEN {_COS} END AS score
                FROM t JOIN q ON t.anchor = q.vec_id)
SELECT query_vec_id, CASE WHEN score IS NOT NULL THEN suggestion_vec_id END AS suggestion_vec_id,
       CASE WHEN score IS NOT NULL THEN suggestion END AS suggestion, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_vec_id
                                   ORDER BY score DESC NULLS LAST, position, suggestion_vec_id) rn
      FROM scored) x WHERE rn = 1
"""

ATTACH_PRODUCT_KEY_SQL = f"""
SELECT s.fetch_id, s.query, s.trend_date, s.relevancy, m.product_key, m.product
FROM search_interest s JOIN ({MATCHES_SQL}) m ON m.query = s.query
"""

BUILD_TRENDS_TABLE_SQL = f"""
WITH recent AS (SELECT * FROM search_interest
                WHERE trend_date BETWEEN DATE '{TRENDS_AS_OF}' - INTERVAL {TRENDS_MONTHS} MONTH
                                     AND DATE '{TRENDS_AS_OF}'),
     long AS (SELECT query FROM recent GROUP BY query HAVING count(*) > 10)
SELECT DISTINCT r.trend_date, r.query, m.product_key, r.relevancy
FROM recent r JOIN long USING (query) JOIN ({MATCHES_SQL}) m ON m.query = r.query
"""

_FLAT_SQL = """
SELECT f.query, f.search_rank, f.post_id, f.community, f.post_title, c.pos AS comment_pos,
       c.e.comment_id AS comment_id, c.e.body AS comment, c.e.score AS score,
       c.e.author AS author
FROM {src} f, LATERAL (SELECT unnest(f.comments) AS e,
                              generate_subscripts(f.comments, 1) AS pos) c
WHERE c.e.kind = 'comment' AND c.e.depth = 0
"""

BUILD_COMMENTS_TABLE_SQL = f"""
WITH top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query
                                 ORDER BY search_rank, post_id) AS rank FROM forum_threads) x
             WHERE rank <= {TOP_POSTS}
               AND (contains(lower(post_title), 'review') OR contains(lower(post_title), 'opinion'))),
     flat AS ({_FLAT_SQL.format(src='top')}),
     linked AS (SELECT flat.*, m.product_key, m.product FROM flat
                JOIN ({MATCHES_SQL}) m ON m.query = flat.query)
SELECT product_key, comment_id AS review_id, product, query, community, post_title, post_id,
       comment, score, author
FROM (SELECT *, row_number() OVER (PARTITION BY query, comment_id
                                   ORDER BY search_rank, post_id, comment_pos) AS rn
      FROM linked) x
WHERE rn = 1
"""

_LABELLED_SQL = f"""
SELECT DISTINCT f.query, f.comment_id, lower(replace(l.label, chr(10) || chr(10), '')) AS label
FROM ({_FLAT_SQL.format(src='forum_threads')}) f JOIN comment_labels l USING (comment_id)
"""

_COUNTS_SQL = """
count(*)::BIGINT AS total_reviews,
count_if(coalesce(label = 'very positive', false))::BIGINT AS very_positive,
count_if(coalesce(label = 'positive', false))::BIGINT AS positive,
count_if(coalesce(label = 'neutral', false))::BIGINT AS neutral,
count_if(coalesce(label = 'negative', false))::BIGINT AS negative,
count_if(coalesce(label = 'very negative', false))::BIGINT AS very_negative,
count_if(NOT coalesce(label IN ('very positive', 'positive', 'neutral', 'negative',
                                'very negative'), false))::BIGINT AS none
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
SELECT m.product_key, m.product, {_COUNTS_SQL}
FROM (SELECT DISTINCT query, comment_id, label FROM ({_LABELLED_SQL}) x) l
JOIN ({MATCHES_SQL}) m ON m.query = l.query
GROUP BY m.product_key, m.product
"""

PRODUCT_SCORECARD_SQL = f"""
WITH r AS (SELECT product_key, count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating,
                  ((count_if(coalesce(rating > 3, false)) - count_if(coalesce(rating < 3, false)))
                   / count(*) * 100)::DOUBLE AS nps
           FROM store_reviews GROUP BY product_key),
     c AS (SELECT product_key, count(*)::BIGINT AS comments FROM ({BUILD_COMMENTS_TABLE_SQL}) x
           GROUP BY product_key),
     t AS (SELECT * FROM ({BUILD_TRENDS_TABLE_SQL}) x),
     lt AS (SELECT product_key, max(trend_date) AS latest_trend_date FROM t GROUP BY product_key),
     lr AS (SELECT t.product_key, lt.latest_trend_date, max(t.relevancy) AS latest_relevancy
            FROM t JOIN lt ON lt.product_key = t.product_key
                          AND t.trend_date = lt.latest_trend_date
            GROUP BY t.product_key, lt.latest_trend_date)
SELECT p.product_key, p.product, coalesce(r.reviews, 0)::BIGINT AS reviews, r.avg_rating, r.nps,
       coalesce(c.comments, 0)::BIGINT AS comments, lr.latest_trend_date, lr.latest_relevancy
FROM product_history p LEFT JOIN r USING (product_key) LEFT JOIN c USING (product_key)
     LEFT JOIN lr USING (product_key)
"""

INTEREST_VS_REVIEW_VOLUME_SQL = f"""
WITH w AS (SELECT product_key, query, trend_date, max(relevancy) AS relevancy
           FROM ({BUILD_TRENDS_TABLE_SQL}) x GROUP BY 1, 2, 3),
     rv AS (SELECT * FROM store_reviews
            WHERE product_key IN (SELECT product_key FROM product_history))
SELECT w.product_key, w.query, w.trend_date, w.relevancy,
       (SELECT count(*) FROM rv WHERE rv.product_key = w.product_key
          AND rv.review_date BETWEEN w.trend_date AND w.trend_date + 6)::BIGINT AS reviews
FROM w
"""


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).text_vectors


def nearest_product(spark: SparkSession, root: str) -> DataFrame:
    queries, titles, _ = mt.split_vectors(_vectors(spark, root))
    return mt.nearest_product(queries, titles)


def approx_nearest_product(spark: SparkSession, root: str) -> DataFrame:
    """The approximate matches of all queries. The titles' cells are kept in the workspace, so only
    the first run over a folder of tables fits them."""
    queries, titles, _ = mt.split_vectors(_vectors(spark, root))
    name = hashlib.sha256(root.encode()).hexdigest()[:16]
    return title_index.nearest_product(queries, titles, f"{workspace(spark)}/reviewlens/title_index/{name}")


def best_suggestion(spark: SparkSession, root: str) -> DataFrame:
    queries, _, suggestions = mt.split_vectors(_vectors(spark, root))
    return mt.best_suggestion(queries, suggestions)


def attach_product_key(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    linked = mt.attach_product_key(t.search_interest, mt.query_matches(t.text_vectors, t.search_interest))
    return linked.select("fetch_id", "query", "trend_date", "relevancy", "product_key", "product")


def trends_table(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    matches = matches if matches is not None else mt.query_matches(t.text_vectors, t.search_interest)
    return tr.build_trends(t.search_interest, matches, TRENDS_AS_OF, TRENDS_MONTHS)


def comments_table(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    matches = matches if matches is not None else mt.query_matches(t.text_vectors, t.forum_threads)
    return fo.build_comments(t.forum_threads, matches, TOP_POSTS)


def sentiment_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Label counts per matched product over all queries that match it."""
    t = Tables(spark, root)
    labelled = fo.labelled_comments(t.forum_threads, t.comment_labels)
    linked = mt.attach_product_key(labelled, mt.query_matches(t.text_vectors, t.forum_threads))
    return linked.groupBy("product_key", "product").agg(*fo.sentiment_counts()).select(
        "product_key", "product", "total_reviews", "very_positive", "positive", "neutral",
        "negative", "very_negative", "none")


def product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per tracked product: lifetime review metrics, comment count and the
    latest search interest."""
    t = Tables(spark, root)
    # used by both the comments and the trends branch: computed once
    texts = t.forum_threads.select("query").unionByName(t.search_interest.select("query"))
    matches = cut_lineage(mt.query_matches(t.text_vectors, texts))
    rv = t.store_reviews.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.count_if(F.coalesce(F.col("rating") > 3, F.lit(False))).alias("_hi"),
        F.count_if(F.coalesce(F.col("rating") < 3, F.lit(False))).alias("_lo"))
    rv = rv.select("product_key", "reviews", "avg_rating",
                   ((F.col("_hi") - F.col("_lo")) / F.col("reviews") * 100.0).alias("nps"))
    comments = comments_table(t, matches).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("comments"))
    latest = trends_table(t, matches).groupBy("product_key").agg(
        F.max_by(F.struct("trend_date", "relevancy"), F.struct("trend_date", "relevancy"))
        .alias("l"))
    return (t.product_history.select("product_key", "product")
            .join(rv, on="product_key", how="left")
            .join(comments, on="product_key", how="left")
            .join(latest, on="product_key", how="left")
            .select("product_key", "product",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                    F.col("avg_rating").cast("double").alias("avg_rating"), "nps",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.col("l.trend_date").alias("latest_trend_date"),
                    F.col("l.relevancy").alias("latest_relevancy")))


def interest_vs_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per matched product and week: search interest beside the tracked reviews written
    in that week. Reviews are bucketed to their week start by date arithmetic and
    joined on (product_key, week), an equi-join rather than a range join."""
    t = Tables(spark, root)
    weeks = (trends_table(t).groupBy("product_key", "query", "trend_date")
             .agg(F.max("relevancy").alias("relevancy")))
    anchors = weeks.select("product_key", "trend_date").distinct()
    per_day = (tracked_reviews(t.store_reviews, t.product_history)
               .groupBy("product_key", "review_date").agg(F.count(F.lit(1)).alias("n")))
    # a review day falls in the 7-day window of each start day from day - 6 to day
    starts = per_day.select("product_key", "n", F.explode(F.sequence(
        F.date_sub("review_date", 6), F.col("review_date"))).alias("trend_date"))
    counts = (starts.join(anchors, on=["product_key", "trend_date"], how="left_semi")
              .groupBy("product_key", "trend_date").agg(F.sum("n").alias("reviews")))
    return (weeks.join(counts, on=["product_key", "trend_date"], how="left")
            .select("product_key", "query", "trend_date", "relevancy",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews")))


def watchlist_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every final watchlist entry resolved to a product: URLs by exact lookup, search
    terms (cut to 45 characters) by their embedding match."""
    t = Tables(spark, root)
    entries = wl.update_watchlist(t.watch_entries)
    kind, value = wl.route()
    routed = cut_lineage(entries.select("position", "query", kind.alias("kind"), value.alias("value")))
    by_url = (t.product_history.groupBy(F.col("url").alias("value"))
              .agg(F.min(F.struct(F.col("product_key").alias("u_key"),
                                  F.col("product").alias("u_product"))).alias("u"))
              .select("value", "u.u_key", "u.u_product"))
    by_text = mt.query_matches(t.text_vectors, routed.select(F.col("value").alias("query"))).select(
        F.col("query").alias("value"), F.col("product_key").alias("s_key"),
        F.col("product").alias("s_product"))
    is_url = F.col("kind") == "url"
    return (routed.join(by_url, on="value", how="left").join(by_text, on="value", how="left")
            .select("position", "query", "kind",
                    F.when(is_url, F.col("u_key")).otherwise(F.col("s_key")).alias("product_key"),
                    F.when(is_url, F.col("u_product")).otherwise(F.col("s_product"))
                    .alias("product")))
