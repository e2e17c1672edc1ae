"""Review metrics: lifetime summary, daily metrics and cumulative series.

All metrics are declared as DataFrame expressions: grouped aggregates use map-side
partial aggregation, so a hot product costs no more than its share of the scan,
and the cumulative series use :mod:`reviewlens.operators.running` so no product or
day is funnelled through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import product_key
from reviewlens.operators.running import running_sums
from reviewlens.operators.totals import ID_START, LARGE_DAY

DAY_KEYS = ["product_key", "product", "review_date"]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def promoters(rating: str = "rating") -> Column:
    return _count_if(F.col(rating).isin(4, 5))


def detractors(rating: str = "rating") -> Column:
    return _count_if(F.col(rating).isin(1, 2))


def recommended(col: str = "recommendation") -> Column:
    return _count_if(F.col(col))


def tracked_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose product_key is tracked in the product dimension (semi join;
    repeats stay, duplicate dimension keys do not multiply rows)."""
    return reviews.join(products.select("product_key"), on="product_key", how="left_semi")


def product_summary(reviews: DataFrame) -> DataFrame:
    """Per product title: key, newest and oldest review date, row count, mean of non-null
    ratings, share of recommending rows, and NPS = (ratings > 3 minus ratings < 3) /
    rows x 100. No tracking filter; every row counts."""
    agg = reviews.groupBy("product").agg(
        F.max("review_date").alias("end_date"),
        F.min("review_date").alias("start_date"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        recommended().alias("_rec"),
        _count_if(F.col("rating") > 3).alias("_hi"),
        _count_if(F.col("rating") < 3).alias("_lo"),
    )
    return agg.select(
        product_key("product").alias("product_key"), "product", "end_date", "start_date",
        "reviews", "avg_rating",
        (F.col("_rec") / F.col("reviews")).alias("recommendation_rate"),
        ((F.col("_hi") - F.col("_lo")) / F.col("reviews") * 100.0).alias("nps"),
    )


def rating_distribution(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per tracked product: how many rows carry each star rating 1 to 5 and how many are
    unrated (repeats count), with the total."""
    tracked = tracked_reviews(reviews, products)
    stars = [_count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return tracked.groupBy("product_key", "product").agg(
        F.count(F.lit(1)).alias("reviews"), *stars,
        F.count_if(F.col("rating").isNull()).alias("unrated"))


def late_reviews(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per product_key: stored rows, rows loaded more than ``late_days`` days after their
    review date (UTC days, independent of the session time zone) and the largest lag."""
    lag = F.floor(F.unix_seconds("fetched_at") / 86400) - F.unix_date("review_date")
    return reviews.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("reviews"),
        _count_if(lag > late_days).alias("late"),
        F.max(lag).cast("long").alias("max_lag_days"))


# Mergeable partial aggregates: sums and counts (plus min/max dates) that combine by
# adding, so stored state plus the state of new rows equals the state of all rows.
SUMMARY_STATE_COLUMNS = ["product", "end_date", "start_date", "rows", "rated", "rating_sum",
                         "recommended", "above_3", "below_3"]
DAILY_STATE_COLUMNS = [*DAY_KEYS, "rows", "rated", "rating_sum", "recommended", "promoters",
                       "detractors"]


def summary_state(reviews: DataFrame) -> DataFrame:
    """Per product title, the mergeable parts of the lifetime summary."""
    return reviews.groupBy("product").agg(
        F.max("review_date").alias("end_date"), F.min("review_date").alias("start_date"),
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
        F.sum("rating").cast("long").alias("rating_sum"), recommended().alias("recommended"),
        _count_if(F.col("rating") > 3).alias("above_3"),
        _count_if(F.col("rating") < 3).alias("below_3"))


def merge_summary_state(*states: DataFrame) -> DataFrame:
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    return union.groupBy("product").agg(
        F.max("end_date").alias("end_date"), F.min("start_date").alias("start_date"),
        *[F.sum(c).cast("long").alias(c) for c in SUMMARY_STATE_COLUMNS[3:]])


def summary_from_state(state: DataFrame) -> DataFrame:
    """The product summary from its mergeable state (same values as ``product_summary``)."""
    return state.select(
        product_key("product").alias("product_key"), "product", "end_date", "start_date",
        F.col("rows").alias("reviews"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        (F.col("recommended") / F.col("rows")).alias("recommendation_rate"),
        ((F.col("above_3") - F.col("below_3")) / F.col("rows") * 100.0).alias("nps"))


def daily_state(reviews: DataFrame) -> DataFrame:
    """Per (product_key, product, review_date), the mergeable parts of the daily metrics,
    for every product (tracking is applied when the tables are derived)."""
    return reviews.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
        F.sum("rating").cast("long").alias("rating_sum"), recommended().alias("recommended"),
        promoters().alias("promoters"), detractors().alias("detractors"))


def merge_daily_state(*states: DataFrame) -> DataFrame:
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    return union.groupBy(*DAY_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in DAILY_STATE_COLUMNS[3:]])


def daily_from_state(state: DataFrame, products: DataFrame) -> DataFrame:
    """Daily measures of tracked products from the mergeable daily state (same values and
    columns as ``daily_aggregates`` over tracked reviews)."""
    tracked = tracked_reviews(state, products)
    return tracked.select(
        *DAY_KEYS,
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        F.col("rows").alias("entry_count"), F.col("rated").alias("ratings"),
        F.col("recommended").alias("recommendations"),
        ((F.col("promoters") - F.col("detractors")) * 100.0 / F.col("rows")).alias("daily_nps"))


def daily_aggregates(reviews: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (product_key, product, review_date) with every daily measure.

    Shared by the four daily tables so one aggregation feeds them all."""
    keys = keys or DAY_KEYS
    agg = reviews.groupBy(*keys).agg(
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count(F.lit(1)).alias("entry_count"),
        F.count("rating").alias("ratings"),
        recommended().alias("recommendations"),
        promoters().alias("_pro"),
        detractors().alias("_det"),
    )
    return agg.select(*keys, "avg_rating", "entry_count", "ratings", "recommendations",
                      ((F.col("_pro") - F.col("_det")) * 100.0 / F.col("entry_count"))
                      .alias("daily_nps"))


def daily_avg_rating(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return daily_aggregates(tracked_reviews(reviews, products)).select(*DAY_KEYS, "avg_rating")


def daily_review_count(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return daily_aggregates(tracked_reviews(reviews, products)).select(*DAY_KEYS, "entry_count")


def daily_recommendations(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return daily_aggregates(tracked_reviews(reviews, products)).select(*DAY_KEYS,
                                                                        "recommendations")


def daily_nps(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return daily_aggregates(tracked_reviews(reviews, products)).select(*DAY_KEYS, "daily_nps")


def daily_metrics(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The four daily measures of tracked products in one table."""
    return daily_aggregates(tracked_reviews(reviews, products)).select(
        *DAY_KEYS, "avg_rating", "entry_count", "recommendations", "daily_nps")


def rows_for_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (pushed down to the scan)."""
    return df.where(F.col(column) == F.lit(value))


def busiest_key(reviews: DataFrame, column: str = "product_key") -> str | None:
    """The key with the most rows, ties by the smallest key (one scalar to the driver)."""
    top = (reviews.groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return top[0][0] if top else None


def product_daily_metrics(reviews: DataFrame, key: str) -> DataFrame:
    """All daily measures for one product (no tracking filter), for its charts."""
    rows = rows_for_key(reviews, "product_key", key)
    return daily_aggregates(rows, ["product", "review_date"]).select(
        "product", "review_date", "avg_rating", "entry_count", "ratings", "recommendations",
        "daily_nps")


def cumulative_avg_nps_from_daily(daily: DataFrame) -> DataFrame:
    """Running unweighted mean of daily NPS over a product's days up to and including
    each day (one row per day; days per product are bounded by the calendar, not by
    review volume). A range frame keeps same-day rows of one key together."""
    w = (Window.partitionBy("product_key").orderBy("review_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_avg_nps", F.avg("daily_nps").over(w))


def cumulative_avg_nps(reviews: DataFrame, products: DataFrame) -> DataFrame:
    daily = daily_aggregates(tracked_reviews(reviews, products)).select(*DAY_KEYS, "daily_nps")
    return cumulative_avg_nps_from_daily(daily).select(*DAY_KEYS, "cumulative_avg_nps")


def product_cumulative_avg_nps(reviews: DataFrame, key: str) -> DataFrame:
    rows = rows_for_key(reviews, "product_key", key)
    daily = daily_aggregates(rows, ["product", "review_date"])
    return cumulative_avg_nps_from_daily(daily.withColumn("product_key", F.lit(key))).select(
        "product", "review_date", "cumulative_avg_nps")


# Order of reviews within a product. Rows equal in date, id and fetch time are re-fetches
# of one review; rating, recommendation and title then fix a single order so every
# result is reproducible.
_REVIEW_ORDER = ["review_date", "review_id", "fetched_at"]
_TIE_BREAK = ["rating", "recommendation", "product"]


def _in_review_order(rows: DataFrame, partition_by: list[str], order_by: list[str],
                     measures: dict[str, Column], large_day: int) -> DataFrame:
    """Running sums of reviews, by ``order_by`` and then by id, fetch time and the other columns.
    Product-days of more than ``large_day`` reviews are split by the beginning of the review id,
    which keeps that order, so no task holds a whole one."""
    large = (rows.groupBy("product_key", "review_date").count().where(F.col("count") > large_day)
             .select(F.col("product_key").alias("_key"), F.col("review_date").alias("_day"),
                     F.lit(True).alias("_large")))
    levels = list(order_by)
    if not large.isEmpty():
        same_day = (F.col("product_key").eqNullSafe(F.col("_key"))
                    & F.col("review_date").eqNullSafe(F.col("_day")))
        start = F.when(F.col("_large"), F.substring("review_id", 1, ID_START)).otherwise("")
        rows = rows.join(large, same_day, "left").withColumn("_id_start", start)
        levels.append("_id_start")
    return running_sums(rows, partition_by, [*levels, "review_id", "fetched_at", *_TIE_BREAK],
                        measures, split_levels=len(levels))


def _with_running_rating(rows: DataFrame, large_day: int = LARGE_DAY) -> DataFrame:
    run = _in_review_order(
        rows, ["product_key"], ["review_date"],
        {"_sum": F.coalesce(F.col("rating"), F.lit(0)).cast("long"),
         "_rated": F.col("rating").isNotNull().cast("long"),
         "_n": F.lit(1).cast("long")}, large_day)
    return run.withColumn(
        "cumulative_avg_rating",
        F.when(F.col("_rated") > 0, F.col("_sum") / F.col("_n")))


def cumulative_avg_rating(reviews: DataFrame, products: DataFrame,
                          large_day: int = LARGE_DAY) -> DataFrame:
    """Per tracked review: running sum of non-null ratings over running row count (null
    ratings count in the divisor), ordered by date, id and fetch time within a product."""
    rows = tracked_reviews(reviews, products).select("product_key", "product", *_REVIEW_ORDER,
                                                     "rating", "recommendation")
    return _with_running_rating(rows, large_day).select(
        "product_key", "product", "review_date", "review_id", "cumulative_avg_rating")


def product_cumulative_avg_rating(reviews: DataFrame, key: str) -> DataFrame:
    rows = rows_for_key(reviews, "product_key", key).select(
        "product_key", "product", *_REVIEW_ORDER, "rating", "recommendation")
    return _with_running_rating(rows).select("product", "review_date", "review_id",
                                             "cumulative_avg_rating")


def cumulative_recommendations(reviews: DataFrame, large_day: int = LARGE_DAY) -> DataFrame:
    """Per review (tracked or not): running count of recommending rows within its product."""
    rows = reviews.select("product_key", "product", *_REVIEW_ORDER, "rating", "recommendation")
    run = _in_review_order(rows, ["product_key"], ["review_date"],
                           {"cumulative_recommendations":
                            F.coalesce(F.col("recommendation"), F.lit(False)).cast("long")}, large_day)
    return run.select("product_key", "product", "review_date", "review_id",
                      "cumulative_recommendations")


def cumulative_recommendations_global(reviews: DataFrame, products: DataFrame,
                                      large_day: int = LARGE_DAY) -> DataFrame:
    """Per tracked review: running count of recommendations across all tracked products
    in one order (date, key, id, fetch time). Day totals and product-day totals carry
    the offsets, so no single task ever holds more than one product-day of rows."""
    rows = tracked_reviews(reviews, products).select(
        "product_key", "product", "review_date", "review_id", "fetched_at", "rating",
        "recommendation")
    run = _in_review_order(rows, [], ["review_date", "product_key"],
                           {"cumulative_recommendations":
                            F.coalesce(F.col("recommendation"), F.lit(False)).cast("long")}, large_day)
    return run.select("product_key", "product", "review_date", "review_id",
                      "cumulative_recommendations")


def order_series(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Metric rows in ascending key and date order, for export (a global range sort)."""
    return df.orderBy(*(keys or ["product_key", "review_date", "product"]))
