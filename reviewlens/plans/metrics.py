"""Metric jobs over the stored tables, each with plain SQL that states its result.

Each job takes ``(spark, root)``, reads ``store_reviews`` (and ``product_history``
where the metric is limited to tracked products) and returns a lazy DataFrame.
The ``*_SQL`` constants say the same thing in plain SQL over tables registered
under their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import metrics as m
from reviewlens.sources.tables import Tables

_TRACKED = "product_key IN (SELECT product_key FROM product_history)"

PRODUCT_SUMMARY_SQL = """
SELECT md5(product) AS product_key, product,
       max(review_date) AS end_date, min(review_date) AS start_date,
       count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating,
       (count_if(coalesce(recommendation, false)) / count(*))::DOUBLE AS recommendation_rate,
       ((count_if(coalesce(rating > 3, false)) - count_if(coalesce(rating < 3, false))) / count(*) * 100)::DOUBLE AS nps
FROM store_reviews GROUP BY product
"""

DAILY_AVG_RATING_SQL = f"""
SELECT product_key, product, review_date, avg(rating)::DOUBLE AS avg_rating
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2, 3
"""

DAILY_REVIEW_COUNT_SQL = f"""
SELECT product_key, product, review_date, count(*)::BIGINT AS entry_count
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2, 3
"""

DAILY_RECOMMENDATIONS_SQL = f"""
SELECT product_key, product, review_date, count_if(coalesce(recommendation, false))::BIGINT AS recommendations
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2, 3
"""

DAILY_NPS_SQL = f"""
SELECT product_key, product, review_date,
       ((count_if(coalesce(rating IN (4, 5), false)) - count_if(coalesce(rating IN (1, 2), false))) * 100.0 / count(*))::DOUBLE AS daily_nps
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2, 3
"""

DAILY_METRICS_SQL = f"""
SELECT product_key, product, review_date, avg(rating)::DOUBLE AS avg_rating,
       count(*)::BIGINT AS entry_count,
       count_if(coalesce(recommendation, false))::BIGINT AS recommendations,
       ((count_if(coalesce(rating IN (4, 5), false)) - count_if(coalesce(rating IN (1, 2), false)))
        * 100.0 / count(*))::DOUBLE AS daily_nps
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2, 3
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT product_key, product, count(*)::BIGINT AS reviews,
       count_if(coalesce(rating = 1, false))::BIGINT AS stars_1,
       count_if(coalesce(rating = 2, false))::BIGINT AS stars_2,
       count_if(coalesce(rating = 3, false))::BIGINT AS stars_3,
       count_if(coalesce(rating = 4, false))::BIGINT AS stars_4,
       count_if(coalesce(rating = 5, false))::BIGINT AS stars_5,
       count_if(rating IS NULL)::BIGINT AS unrated
FROM store_reviews WHERE {_TRACKED} GROUP BY 1, 2
"""

LATE_REVIEWS_SQL = """
SELECT product_key, count(*)::BIGINT AS reviews,
       count_if(coalesce(floor(epoch(fetched_at) / 86400) - (review_date - DATE '1970-01-01')
                         > 30, false))::BIGINT AS late,
       max(floor(epoch(fetched_at) / 86400) - (review_date - DATE '1970-01-01'))::BIGINT
           AS max_lag_days
FROM store_reviews GROUP BY product_key
"""

ORDER_SERIES_SQL = DAILY_NPS_SQL + "ORDER BY product_key, review_date, product\n"

CUMULATIVE_AVG_NPS_SQL = f"""
SELECT product_key, product, review_date,
       avg(daily_nps) OVER (PARTITION BY product_key ORDER BY review_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_avg_nps
FROM ({DAILY_NPS_SQL}) d
"""

CUMULATIVE_AVG_RATING_SQL = f"""
SELECT product_key, product, review_date, review_id,
       (sum(rating) OVER w / count(*) OVER w)::DOUBLE AS cumulative_avg_rating
FROM store_reviews WHERE {_TRACKED}
WINDOW w AS (PARTITION BY product_key ORDER BY review_date, review_id, fetched_at,
                     rating NULLS FIRST, recommendation NULLS FIRST, product
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_RECOMMENDATIONS_SQL = """
SELECT product_key, product, review_date, review_id,
       sum(CASE WHEN recommendation THEN 1 ELSE 0 END) OVER (
           PARTITION BY product_key ORDER BY review_date, review_id, fetched_at,
                     rating NULLS FIRST, recommendation NULLS FIRST, product
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_recommendations
FROM store_reviews
"""

CUMULATIVE_RECOMMENDATIONS_GLOBAL_SQL = f"""
SELECT product_key, product, review_date, review_id,
       sum(CASE WHEN recommendation THEN 1 ELSE 0 END) OVER (
           ORDER BY review_date, product_key, review_id, fetched_at,
                     rating NULLS FIRST, recommendation NULLS FIRST, product
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_recommendations
FROM store_reviews WHERE {_TRACKED}
"""

TRACKED_REVIEWS_SQL = f"SELECT * FROM store_reviews WHERE {_TRACKED}"

_BUSIEST = """(SELECT product_key FROM store_reviews GROUP BY product_key
               ORDER BY count(*) DESC, product_key LIMIT 1)"""

ROWS_FOR_KEY_SQL = f"SELECT * FROM store_reviews WHERE product_key = {_BUSIEST}"

PRODUCT_DAILY_METRICS_SQL = f"""
SELECT product, review_date, avg(rating)::DOUBLE AS avg_rating, count(*)::BIGINT AS entry_count,
       count(rating)::BIGINT AS ratings, count_if(coalesce(recommendation, false))::BIGINT AS recommendations,
       ((count_if(coalesce(rating IN (4, 5), false)) - count_if(coalesce(rating IN (1, 2), false))) * 100.0 / count(*))::DOUBLE AS daily_nps
FROM store_reviews WHERE product_key = {_BUSIEST} GROUP BY 1, 2
"""

PRODUCT_CUMULATIVE_AVG_RATING_SQL = f"""
SELECT product, review_date, review_id,
       (sum(rating) OVER w / count(*) OVER w)::DOUBLE AS cumulative_avg_rating
FROM store_reviews WHERE product_key = {_BUSIEST}
WINDOW w AS (ORDER BY review_date, review_id, fetched_at,
                     rating NULLS FIRST, recommendation NULLS FIRST, product
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRODUCT_CUMULATIVE_AVG_NPS_SQL = f"""
SELECT product, review_date,
       avg(daily_nps) OVER (ORDER BY review_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_avg_nps
FROM (SELECT product, review_date,
             (count_if(coalesce(rating IN (4, 5), false)) - count_if(coalesce(rating IN (1, 2), false))) * 100.0 / count(*) AS daily_nps
      FROM store_reviews WHERE product_key = {_BUSIEST} GROUP BY 1, 2) d
"""


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime summary per reviewed product title."""
    return m.product_summary(_t(spark, root).store_reviews)


def tracked_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.tracked_reviews(t.store_reviews, t.product_history)


def daily_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.daily_avg_rating(t.store_reviews, t.product_history)


def daily_review_count(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.daily_review_count(t.store_reviews, t.product_history)


def daily_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.daily_recommendations(t.store_reviews, t.product_history)


def daily_nps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.daily_nps(t.store_reviews, t.product_history)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four daily measures of tracked products in one table."""
    t = _t(spark, root)
    return m.daily_metrics(t.store_reviews, t.product_history)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Star-rating counts per tracked product."""
    t = _t(spark, root)
    return m.rating_distribution(t.store_reviews, t.product_history)


def late_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per product: stored reviews loaded more than 30 days after they were written."""
    return m.late_reviews(_t(spark, root).store_reviews, 30)


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily NPS of tracked products sorted by key and date for export."""
    return m.order_series(daily_nps(spark, root))


def cumulative_avg_nps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.cumulative_avg_nps(t.store_reviews, t.product_history)


def cumulative_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.cumulative_avg_rating(t.store_reviews, t.product_history)


def cumulative_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return m.cumulative_recommendations(_t(spark, root).store_reviews)


def cumulative_recommendations_global(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return m.cumulative_recommendations_global(t.store_reviews, t.product_history)


def rows_for_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored reviews of the product with the most stored rows."""
    reviews = _t(spark, root).store_reviews
    return m.rows_for_key(reviews, "product_key", m.busiest_key(reviews))


def product_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root).store_reviews
    return m.product_daily_metrics(reviews, m.busiest_key(reviews))


def product_cumulative_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root).store_reviews
    return m.product_cumulative_avg_rating(reviews, m.busiest_key(reviews))


def product_cumulative_avg_nps(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root).store_reviews
    return m.product_cumulative_avg_nps(reviews, m.busiest_key(reviews))
