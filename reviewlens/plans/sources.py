"""Jobs over raw inputs: pages, forum threads, interest series, watchlist and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import forum as fo
from reviewlens.operators import products as pr
from reviewlens.operators import trends as tr
from reviewlens.operators import watchlist as wl
from reviewlens.operators.keys import reject_known
from reviewlens.operators.pages import filter_usable_pages as _usable_pages
from reviewlens.functions.text import review_url_from_link
from reviewlens.sources import html
from reviewlens.sources.tables import Tables

# Parameters of the trailing-interest job.
INTEREST_AS_OF = "2024-06-30"
INTEREST_MONTHS = 12
# Pages per review URL in the fetch list.
FETCH_PAGES = 3

_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]"

PARSE_WATCHLIST_SQL = f"""
SELECT entry_id, (row_number() OVER (PARTITION BY entry_id ORDER BY pos))::INT AS item, query
FROM (SELECT entry_id, pos,
             regexp_replace(piece, '^{_WS}+|{_WS}+$', '', 'g') AS query
      FROM (SELECT entry_id, unnest(string_split(line, ',')) AS piece,
                   generate_subscripts(string_split(line, ','), 1) AS pos
            FROM watch_entries) p) s
WHERE query <> ''
"""

ROUTE_ENTRIES_SQL = f"""
SELECT entry_id, item, CASE WHEN starts_with(query, 'https:') THEN 'url' ELSE 'search' END AS kind,
       CASE WHEN starts_with(query, 'https:') THEN query ELSE substring(query, 1, 45) END AS value
FROM ({PARSE_WATCHLIST_SQL}) w
"""

FLATTEN_COMMENTS_SQL = """
SELECT f.query, f.search_rank, f.post_id, f.community, f.post_title,
       c.e.comment_id AS comment_id, c.e.body AS comment, c.e.score AS score,
       c.e.author AS author
FROM forum_threads f, LATERAL (SELECT unnest(f.comments) AS e) c
WHERE c.e.kind = 'comment' AND c.e.depth = 0
"""

FILTER_REVIEW_POSTS_SQL = """
SELECT query, search_rank, post_id, post_title FROM forum_threads
WHERE contains(lower(post_title), 'review') OR contains(lower(post_title), 'opinion')
"""

TOP_POSTS_PER_QUERY_SQL = """
SELECT query, rank::INT AS rank, search_rank, post_id, post_title
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY search_rank, post_id) AS rank
      FROM forum_threads) x
WHERE rank <= 10
"""

DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'product_key' AS kind, product_key AS value FROM store_reviews
UNION SELECT DISTINCT 'query', query FROM forum_threads
"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT query, 'forum' AS origin, count(*)::BIGINT AS total_reviews,
       count_if(coalesce(label = 'very positive', false))::BIGINT AS very_positive,
       count_if(coalesce(label = 'positive', false))::BIGINT AS positive,
       count_if(coalesce(label = 'neutral', false))::BIGINT AS neutral,
       count_if(coalesce(label = 'negative', false))::BIGINT AS negative,
       count_if(coalesce(label = 'very negative', false))::BIGINT AS very_negative,
       count_if(NOT coalesce(label IN ('very positive', 'positive', 'neutral', 'negative',
                                       'very negative'), false))::BIGINT AS none
FROM (SELECT DISTINCT f.query, f.comment_id,
             lower(replace(l.label, chr(10) || chr(10), '')) AS label
      FROM (SELECT f.query, c.e.comment_id AS comment_id
            FROM forum_threads f, LATERAL (SELECT unnest(f.comments) AS e) c
            WHERE c.e.kind = 'comment' AND c.e.depth = 0) f
      JOIN comment_labels l USING (comment_id)) x
GROUP BY query
"""

TRAILING_INTEREST_SQL = f"""
SELECT * FROM search_interest
WHERE trend_date BETWEEN DATE '{INTEREST_AS_OF}' - INTERVAL {INTEREST_MONTHS} MONTH
                     AND DATE '{INTEREST_AS_OF}'
"""

DROP_SHORT_SERIES_SQL = """
SELECT * FROM search_interest
WHERE query IN (SELECT query FROM search_interest GROUP BY query HAVING count(*) > 10)
"""

UNPIVOT_INTEREST_SQL = "SELECT fetch_id, trend_date, query, relevancy FROM search_interest"

LIST_PRODUCTS_SQL = """
SELECT product_key, product, url, refreshed_at,
       array_to_string(list_slice(string_split(product, ' '), 1,
                                  floor(len(string_split(product, ' ')) * 9 / 10)::INT), ' ')
           AS label
FROM product_history
"""

PRODUCTS_NEWEST_FIRST_SQL = """
SELECT (row_number() OVER (ORDER BY added_at DESC, product_key, product))::INT AS position,
       product_key, product, added_at
FROM product_history
"""

UPSERT_PRODUCTS_SQL = """
WITH ch AS (SELECT * FROM product_refreshes
            WHERE version NOT IN (SELECT version FROM product_history)),
     latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_key
                                    ORDER BY refreshed_at DESC, version DESC) AS rn FROM ch) x
                WHERE rn = 1)
SELECT coalesce(h.product_key, l.product_key) AS product_key,
       CASE WHEN l.version IS NOT NULL THEN l.product ELSE h.product END AS product,
       CASE WHEN l.version IS NOT NULL THEN l.version ELSE h.version END AS version,
       CASE WHEN l.version IS NOT NULL THEN l.url ELSE h.url END AS url,
       CASE WHEN l.version IS NOT NULL THEN l.refreshed_at ELSE h.refreshed_at END AS refreshed_at,
       coalesce(h.added_at, l.refreshed_at) AS added_at
FROM product_history h FULL OUTER JOIN latest l ON l.product_key = h.product_key
"""

UPDATE_WATCHLIST_SQL = f"""
WITH start AS (SELECT max((submitted_at, entry_id)) AS s FROM watch_entries WHERE action = 'custom'),
     live AS (SELECT w.* FROM watch_entries w, start
              WHERE (w.action = 'custom' AND (w.submitted_at, w.entry_id) = start.s)
                 OR (w.action = 'append' AND (start.s IS NULL OR (w.submitted_at, w.entry_id) > start.s))),
     pieces AS (SELECT p.entry_id, p.item, p.query, l.submitted_at
                FROM ({PARSE_WATCHLIST_SQL}) p JOIN live l USING (entry_id)),
     firsts AS (SELECT query, min((submitted_at, entry_id, item)) AS f FROM pieces GROUP BY query)
SELECT (row_number() OVER (ORDER BY f))::INT AS position, query FROM firsts
"""



def filter_review_posts(spark: SparkSession, root: str) -> DataFrame:
    posts = fo.filter_review_posts(Tables(spark, root).forum_threads)
    return posts.select("query", "search_rank", "post_id", "post_title")


def top_posts_per_query(spark: SparkSession, root: str) -> DataFrame:
    top = fo.top_posts_per_query(Tables(spark, root).forum_threads, 10)
    return top.select("query", F.col("rank").cast("int").alias("rank"), "search_rank", "post_id",
                      "post_title")


def flatten_comments(spark: SparkSession, root: str) -> DataFrame:
    return fo.flatten_comments(Tables(spark, root).forum_threads).drop("comment_pos")


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewed product keys and distinct forum queries, tagged by kind."""
    t = Tables(spark, root)
    keys = t.store_reviews.select(F.lit("product_key").alias("kind"),
                                  F.col("product_key").alias("value"))
    queries = t.forum_threads.select(F.lit("query").alias("kind"), F.col("query").alias("value"))
    return keys.distinct().unionByName(queries.distinct())


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fo.sentiment_distribution(fo.labelled_comments(t.forum_threads, t.comment_labels))


def trailing_interest(spark: SparkSession, root: str) -> DataFrame:
    return tr.trailing_interest(Tables(spark, root).search_interest, INTEREST_AS_OF,
                                INTEREST_MONTHS)


def drop_short_series(spark: SparkSession, root: str) -> DataFrame:
    kept = tr.drop_short_series(Tables(spark, root).search_interest, 11)
    return kept.select(*tr.INTEREST_COLUMNS)


def unpivot_interest(spark: SparkSession, root: str) -> DataFrame:
    """Per-fetch wide frames (one query-named value column each) back to long rows."""
    frames = tr.interest_frames(Tables(spark, root).search_interest)
    return tr.unpivot_interest_frames(frames).select("fetch_id", "trend_date", "query",
                                                     "relevancy")


def parse_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return wl.parse_watchlist(Tables(spark, root).watch_entries)


def route_entries(spark: SparkSession, root: str) -> DataFrame:
    return wl.route_entries(wl.parse_watchlist(Tables(spark, root).watch_entries))


def update_watchlist_result(spark: SparkSession, root: str) -> DataFrame:
    return wl.update_watchlist(Tables(spark, root).watch_entries)


def build_fetch_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    routed = wl.route_entries(wl.parse_watchlist(t.watch_entries))
    return wl.build_fetch_list(routed, html.extract_product_links(t.review_pages), FETCH_PAGES)


def list_products(spark: SparkSession, root: str) -> DataFrame:
    return pr.list_products(Tables(spark, root).product_history)


def products_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return pr.products_newest_first(Tables(spark, root).product_history)


def upsert_products_result(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pr.upsert_products(t.product_history, t.product_refreshes)


def extract_reviews(spark: SparkSession, root: str) -> DataFrame:
    return html.extract_reviews(Tables(spark, root).review_pages)


def extract_product_links(spark: SparkSession, root: str) -> DataFrame:
    return html.extract_product_links(Tables(spark, root).review_pages)


def extract_links_by_text(spark: SparkSession, root: str) -> DataFrame:
    return html.extract_links_by_text(Tables(spark, root).review_pages, "united states")


def filter_usable_pages(spark: SparkSession, root: str) -> DataFrame:
    return _usable_pages(Tables(spark, root).review_pages)


def reject_known_products(spark: SparkSession, root: str) -> DataFrame:
    """Search hits whose review URL (page 1) is not already a tracked product's URL."""
    t = Tables(spark, root)
    links = html.extract_product_links(t.review_pages).where(F.col("href").startswith("/"))
    candidates = links.select("page_id", F.concat(review_url_from_link("href"),
                                                  F.lit("&sort=MOST_RECENT&page=1")).alias("url"))
    return reject_known(candidates, t.product_history).select("page_id", "url")
