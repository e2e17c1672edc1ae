"""Jobs that type, clean, merge and load fetched reviews.

The ``*_SQL`` constants state the expected results in plain SQL over the stored
tables (registered under their own names) and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import keys as k
from reviewlens.operators import reviews as rv
from reviewlens.sources import store
from reviewlens.sources.tables import SCHEMAS, Tables
from reviewlens.workspace import fresh_folder

# Moment stamped into version names built by the product job.
BUILD_AS_OF = "2024-07-01 12:00:00"

_CLEAN_BODY_SQL = ("replace(replace(replace(replace(replace(replace({c}, '\"', ''), '''', ''), "
                   "'\\n', chr(10)), '’', ''), ',', ''), chr(10), '')")
_RATING_WORD = "split_part(rating_text, ' ', 2)"
_RATING_SQL = (f"CASE WHEN regexp_full_match({_RATING_WORD}, '[+-]?[0-9]+') "
               f"THEN TRY_CAST({_RATING_WORD} AS INTEGER) END")
_TITLE_SQL = ("replace(replace(replace(replace(page_title, 'Customer Reviews: ', ''), "
              "' - Acme Store', ''), '/', ''), '\\', '')")

TYPED_FETCHED_SQL = f"""
SELECT fetch_id, page, position, url, fetched_at, reviewer_name, md5(product) AS product_key,
       product, review_id, review_date, rating, review, recommendation,
       CASE WHEN review_id = '' THEN 'bad_id' WHEN review_date IS NULL THEN 'bad_date'
            WHEN rating IS NULL THEN 'bad_rating' WHEN body IS NULL THEN 'missing_body'
       END AS reject_reason
FROM (SELECT *, {_TITLE_SQL} AS product,
             array_to_string(list_slice(string_split(review_ref, '-'), 4,
                                        len(string_split(review_ref, '-'))), '') AS review_id,
             try_strptime(array_to_string(list_slice(string_split(date_text, ' '), 1, 3), ' '),
                          '%b %d, %Y')::DATE AS review_date,
             {_RATING_SQL} AS rating,
             reviewer_text AS reviewer_name,
             {_CLEAN_BODY_SQL.format(c='body')} AS review,
             CASE WHEN recommendation_text IS NOT NULL
                  THEN NOT contains(lower(recommendation_text), 'no')
                  ELSE {_RATING_SQL} > 3 END AS recommendation
      FROM fetched_reviews) f
"""

NORMALIZE_REVIEWS_SQL = f"""
SELECT fetch_id, product_key, review_id, product, review_date, rating, review, recommendation,
       reject_reason
FROM ({TYPED_FETCHED_SQL}) t
"""

CLEAN_REVIEW_TEXT_SQL = f"""
SELECT product_key, review_id, {_CLEAN_BODY_SQL.format(c='review')} AS review FROM store_reviews
"""

DERIVE_RECOMMENDATION_SQL = f"""
SELECT fetch_id, CASE WHEN recommendation_text IS NOT NULL
                      THEN NOT contains(lower(recommendation_text), 'no')
                      ELSE {_RATING_SQL} > 3 END AS recommendation
FROM fetched_reviews
"""

_ACCEPTED = f"(SELECT * FROM ({TYPED_FETCHED_SQL}) t WHERE reject_reason IS NULL)"

LOAD_FETCHED_REVIEWS_SQL = f"""
SELECT product_key, review_id, product, review_date, reviewer_name, review, rating,
       recommendation, url, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_key, review_id ORDER BY fetch_id) AS rn
      FROM {_ACCEPTED} a) f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM store_reviews s
                             WHERE s.product_key = f.product_key AND s.review_id = f.review_id)
"""

NEW_ROWS_SQL = f"""
SELECT fetch_id, product_key, review_id FROM {_ACCEPTED} a
WHERE review_id NOT IN (SELECT review_id FROM store_reviews)
"""

_UNION_COLS = "product_key, review_id, product, review_date, rating, recommendation"

UNION_BATCHES_SQL = f"""
SELECT {_UNION_COLS}, 'stored' AS source FROM store_reviews
UNION ALL SELECT {_UNION_COLS}, 'fetched' AS source FROM {_ACCEPTED} a
"""

UNION_DISTINCT_SQL = f"""
SELECT {_UNION_COLS} FROM store_reviews UNION SELECT {_UNION_COLS} FROM {_ACCEPTED} a
"""

MERGE_KEEP_FIRST_SQL = f"""
SELECT product_key, review_id, review_date, rating, recommendation,
       CASE WHEN src = 0 THEN 'old' ELSE 'new' END AS source
FROM (SELECT *, row_number() OVER (PARTITION BY product_key, review_id
                                   ORDER BY src, t NULLS FIRST, f NULLS FIRST,
                                            rating NULLS FIRST, recommendation NULLS FIRST,
                                            review_date NULLS FIRST) AS rn
      FROM (SELECT product_key, review_id, review_date, rating, recommendation, 0 AS src,
                   fetched_at AS t, NULL::BIGINT AS f FROM store_reviews
            UNION ALL
            SELECT product_key, review_id, review_date, rating, recommendation, 1, NULL, fetch_id
            FROM {_ACCEPTED} a) u) r
WHERE rn = 1
"""

INCREMENTAL_PRODUCT_SUMMARY_SQL = f"""
SELECT md5(product) AS product_key, product,
       max(review_date) AS end_date, min(review_date) AS start_date,
       count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating,
       (count_if(coalesce(recommendation, false)) / count(*))::DOUBLE AS recommendation_rate,
       ((count_if(coalesce(rating > 3, false)) - count_if(coalesce(rating < 3, false)))
        / count(*) * 100)::DOUBLE AS nps
FROM (SELECT product, review_date, rating, recommendation FROM store_reviews
      UNION ALL
      SELECT product, review_date, rating, recommendation FROM ({LOAD_FETCHED_REVIEWS_SQL}) n) u
GROUP BY product
"""

FETCH_RUN_AUDIT_SQL = f"""
WITH t AS ({TYPED_FETCHED_SQL}),
     s AS (SELECT DISTINCT product_key, review_id FROM store_reviews),
     sr AS (SELECT DISTINCT product_key, review_id, rating FROM store_reviews
            WHERE rating IS NOT NULL),
     f AS (SELECT t.*, s.review_id IS NOT NULL AND t.reject_reason IS NULL AS is_stored,
                  sr.rating IS NOT NULL AS same
           FROM t LEFT JOIN s ON s.product_key = t.product_key AND s.review_id = t.review_id
                  LEFT JOIN sr ON sr.product_key = t.product_key AND sr.review_id = t.review_id
                              AND sr.rating = t.rating)
SELECT product_key, count(*)::BIGINT AS fetched,
       count_if(reject_reason IS NOT NULL)::BIGINT AS rejected,
       count_if(reject_reason IS NULL)::BIGINT AS accepted,
       count_if(is_stored)::BIGINT AS stored,
       count(DISTINCT CASE WHEN reject_reason IS NULL AND NOT is_stored
                           THEN product_key || '|' || review_id END)::BIGINT AS new_reviews,
       count_if(is_stored AND NOT same)::BIGINT AS changed
FROM f GROUP BY product_key
"""

BUILD_PRODUCTS_SQL = f"""
SELECT md5(product) AS product_key, product,
       regexp_extract(url, '^(.*=)', 1) || '1' AS url,
       'StoreAll-' || replace(translate(product, '\\/:*?"<>|', ''), '  ', ' ')
                   || '-Mon-Jul-1-12-00-00-2024.csv' AS version,
       replace(translate(product, ',."', ''), ' ', '-') AS slug,
       array_to_string(list_slice(string_split(product, ' '), 1,
                                  floor(len(string_split(product, ' ')) * 9 / 10)::INT), ' ')
           AS label
FROM (SELECT *, row_number() OVER (PARTITION BY md5(product) ORDER BY fetch_id) AS rn
      FROM (SELECT fetch_id, url, {_TITLE_SQL} AS product FROM fetched_reviews) x) y
WHERE rn = 1
"""

CHANGED_PRODUCTS_SQL = """
SELECT * FROM product_refreshes WHERE version NOT IN (SELECT version FROM product_history)
"""

INTEGRITY_VIOLATIONS_SQL = """
SELECT 'product_history' AS table_name, 'null_key' AS violation,
       count_if(product_key IS NULL)::BIGINT AS rows FROM product_history
UNION ALL
SELECT 'product_history', 'duplicate_key', count(*)::BIGINT
FROM (SELECT product_key FROM product_history WHERE product_key IS NOT NULL
      GROUP BY product_key HAVING count(*) > 1) d
UNION ALL
SELECT 'store_reviews', 'orphan', count(*)::BIGINT FROM store_reviews
WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT product_key FROM product_history WHERE product_key IS NOT NULL)
"""

CASCADE_DELETE_SQL = """
WITH doomed AS (SELECT product_key FROM product_history
                WHERE refreshed_at < TIMESTAMPTZ '2024-01-15 00:00:00+00')
SELECT 'product_history' AS table_name, (SELECT count(*) FROM product_history)::BIGINT AS rows_before,
       (SELECT count(*) FROM product_history
        WHERE product_key NOT IN (SELECT product_key FROM doomed)
           OR product_key IS NULL)::BIGINT AS rows_after
UNION ALL
SELECT 'store_reviews', (SELECT count(*) FROM store_reviews)::BIGINT,
       (SELECT count(*) FROM store_reviews
        WHERE product_key NOT IN (SELECT product_key FROM doomed)
           OR product_key IS NULL)::BIGINT
"""

_FEED_RUNS_SQL = f"""
WITH feed AS (SELECT fetch_id, product_key, review_id, page, position FROM {_ACCEPTED} a),
     s AS (SELECT DISTINCT product_key, review_id FROM store_reviews),
     w AS (SELECT feed.*, row_number() OVER (PARTITION BY feed.product_key
                                              ORDER BY page, position, fetch_id) AS n,
                  (s.review_id IS NOT NULL
                   OR row_number() OVER (PARTITION BY feed.product_key, feed.review_id
                                         ORDER BY page, position, fetch_id) > 1) AS seen
           FROM feed LEFT JOIN s ON s.product_key = feed.product_key
                                AND s.review_id = feed.review_id),
     r AS (SELECT *, n - coalesce(max(CASE WHEN NOT seen THEN n END) OVER (
                         PARTITION BY product_key ORDER BY n
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run FROM w)
"""

CUT_AT_KNOWN_RUN_SQL = f"""
{_FEED_RUNS_SQL},
     c AS (SELECT *, min(CASE WHEN run >= 3 THEN n END) OVER (PARTITION BY product_key) AS cut
           FROM r)
SELECT fetch_id, product_key, review_id FROM c WHERE NOT seen AND (cut IS NULL OR n < cut)
"""

REFRESH_FETCH_LIST_SQL = f"""
{_FEED_RUNS_SQL},
     pages AS (SELECT product_key, max(page) AS page FROM ({TYPED_FETCHED_SQL}) t GROUP BY product_key),
     plan AS (SELECT p.product_key, p.url, coalesce(pages.page, 0) + 1 AS page,
                     regexp_replace(p.url, '[^=]*$', '') || (coalesce(pages.page, 0) + 1) AS next
              FROM product_history p LEFT JOIN pages USING (product_key)),
     judged AS (SELECT *, CASE WHEN product_key IN (SELECT product_key FROM r WHERE run >= 3)
                               THEN 'caught_up'
                               WHEN NOT contains(url, '=') OR next IN (SELECT url FROM review_pages)
                               THEN 'no_page' ELSE 'due' END AS status FROM plan)
SELECT product_key, status, CASE WHEN status = 'due' THEN page END AS page,
       CASE WHEN status = 'due' THEN next END AS url FROM judged
"""


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return rv.typed_reviews(Tables(spark, root).fetched_reviews)


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed fetched reviews with a reject reason per malformed row. The rejected rows are
    also written to a quarantine table in the workspace."""
    fetched = Tables(spark, root).fetched_reviews
    store.append(rv.rejected(rv.typed_reviews(fetched)),
                 f"{fresh_folder(spark, 'normalize_reviews')}/rejected_reviews")
    return rv.normalize_reviews(fetched)


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    return rv.clean_review_text(Tables(spark, root).store_reviews)


def derive_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return rv.derive_recommendation(Tables(spark, root).fetched_reviews)


def build_products(spark: SparkSession, root: str) -> DataFrame:
    return rv.build_products(Tables(spark, root).fetched_reviews, BUILD_AS_OF)


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted fetched reviews whose id is stored under no product."""
    return rv.new_by_id(_typed(spark, root), Tables(spark, root).store_reviews)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return rv.union_batches(Tables(spark, root).store_reviews, _typed(spark, root))


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    return rv.union_distinct(Tables(spark, root).store_reviews, _typed(spark, root))


def merge_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return rv.merge_keep_first(Tables(spark, root).store_reviews, _typed(spark, root))


def incremental_product_summary(spark: SparkSession, root: str) -> DataFrame:
    return rv.incremental_product_summary(Tables(spark, root).store_reviews, _typed(spark, root))


def fetch_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return rv.fetch_run_audit(_typed(spark, root), Tables(spark, root).store_reviews)


def cut_at_known_run(spark: SparkSession, root: str) -> DataFrame:
    return rv.cut_at_known_run(_typed(spark, root), Tables(spark, root).store_reviews)


def refresh_fetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Plan a plain refresh: the next review page to fetch for each tracked product."""
    t = Tables(spark, root)
    return rv.refresh_fetch_list(t.product_history, _typed(spark, root), t.store_reviews, t.review_pages)


def changed_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return k.changed_products(t.product_refreshes, t.product_history)


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return k.integrity_violations(t.product_history, {"store_reviews": t.store_reviews})


def load_reviews(spark: SparkSession, fetched: DataFrame, stored: DataFrame, target: str,
                 quarantine: str) -> DataFrame:
    """Type ``fetched``, append its rejected rows (with reasons) to ``quarantine``, and
    append the reviews not yet stored in ``stored`` or earlier loads of ``target`` to
    ``target``. Returns the rows this run appended, read back from storage; a rerun
    appends nothing."""
    typed = rv.typed_reviews(fetched)
    review_schema = SCHEMAS["store_reviews"]
    earlier = store.read_appended(spark, target, review_schema)
    known = stored.select(*rv.KEY)
    if earlier is not None:
        known = known.unionByName(earlier.select(*rv.KEY))
    rejects = rv.rejected(typed)
    if store.exists(spark, quarantine):
        seen = spark.read.parquet(quarantine).select("fetch_id")
        rejects = rejects.join(seen, "fetch_id", "left_anti").select(*rejects.columns)
    store.append(rejects, quarantine)
    run = store.append(rv.reviews_to_load(typed, known), target)
    return store.read_appended(spark, target, review_schema, run)


def load_fetched_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Load the fetched batch into a fresh review table in the workspace."""
    t = Tables(spark, root)
    folder = fresh_folder(spark, "load_fetched_reviews")
    return load_reviews(spark, t.fetched_reviews, t.store_reviews, f"{folder}/reviews",
                        f"{folder}/rejected_reviews")


def cascade_delete(spark: SparkSession, root: str,
                   before: str = "2024-01-15T00:00:00+00:00") -> DataFrame:
    """Delete products refreshed before the instant ``before`` (ISO 8601 with an offset,
    so the session time zone does not matter) with all their reviews; write both tables
    without them and report row counts before and after."""
    t = Tables(spark, root)
    products, reviews = t.product_history, t.store_reviews
    doomed = products.where(F.col("refreshed_at") < F.lit(before).cast("timestamp"))
    kept_products, kept = k.cascade_delete(products, {"store_reviews": reviews}, doomed)
    folder = fresh_folder(spark, "cascade_delete")
    after_p, after_r = (
        store.written(df, f"{folder}/{name}", SCHEMAS[name])
        for name, df in (("product_history", kept_products), ("store_reviews", kept["store_reviews"])))
    counts = [("product_history", products, after_p), ("store_reviews", reviews, after_r)]
    out = None
    for name, before_df, after_df in counts:
        tagged = (before_df.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
                  .unionByName(after_df.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
        row = tagged.agg(F.sum("b").cast("long").alias("rows_before"),
                         F.sum("a").cast("long").alias("rows_after"))
        row = row.select(F.lit(name).alias("table_name"),
                         F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                         F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
        out = row if out is None else out.unionByName(row)
    return out


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored reviews as headered CSV to a fresh folder and read them back
    with the declared schema."""
    from reviewlens.sources.files import read_csv_table, write_csv_table

    path = f"{fresh_folder(spark, 'csv_round_trip')}/store_reviews_csv"
    write_csv_table(Tables(spark, root).store_reviews, path)
    return read_csv_table(spark, path, SCHEMAS["store_reviews"])


CSV_ROUND_TRIP_SQL = "SELECT * FROM store_reviews"
