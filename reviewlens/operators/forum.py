"""Forum threads: ranking, review-post filter, comment flattening and sentiment counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import normalize_label

# Sub-strings of a lower-cased post title that mark a post as a review or opinion.
REVIEW_WORDS = ("review", "opinion")
# The five sentiment classes a label may name exactly; anything else counts as none.
SENTIMENT_CLASSES = ("very positive", "positive", "neutral", "negative", "very negative")


def top_posts_per_query(threads: DataFrame, k: int = 10) -> DataFrame:
    """Number each query's results 1, 2, ... by (search_rank, post_id) and keep <= k.

    The ``<= k`` filter on ``row_number`` lets Spark cut each query to k rows per
    partition before the shuffle, so a hot query ships only k rows per map task."""
    w = Window.partitionBy("query").orderBy("search_rank", "post_id")
    return threads.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def is_review_post(title: str | Column = "post_title", words=REVIEW_WORDS) -> Column:
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    cond = F.lit(False)
    for w in words:
        cond = cond | t.contains(w)
    return cond


def filter_review_posts(threads: DataFrame, words=REVIEW_WORDS) -> DataFrame:
    """Posts whose lower-cased title contains any of ``words`` as a substring."""
    return threads.where(is_review_post("post_title", words))


def flatten_comments(threads: DataFrame) -> DataFrame:
    """One row per top-level comment (kind 'comment', depth 0) with its post's fields;
    replies and load-more stubs are skipped. ``comment_pos`` is the element's place
    in the thread's comment list."""
    exploded = threads.select("query", "search_rank", "post_id", "community", "post_title",
                              F.posexplode("comments").alias("comment_pos", "c"))
    return (exploded.where((F.col("c.kind") == "comment") & (F.col("c.depth") == 0))
            .select("query", "search_rank", "post_id", "community", "post_title",
                    F.col("c.comment_id").alias("comment_id"), F.col("c.body").alias("comment"),
                    F.col("c.score").alias("score"), F.col("c.author").alias("author"),
                    "comment_pos"))


def labelled_comments(threads: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (query, comment_id) of top-level comments that have a label row, with
    the label normalised (line-feed pairs deleted, lower-cased)."""
    pairs = flatten_comments(threads).select("query", "comment_id").distinct()
    return pairs.join(labels.select("comment_id", normalize_label("label").alias("label")),
                      on="comment_id")


def sentiment_counts() -> list[Column]:
    """Six per-class counts (exact matches; anything else is ``none``) and their total."""
    counts = [F.count_if(F.coalesce(F.col("label") == c, F.lit(False))).alias(c.replace(" ", "_"))
              for c in SENTIMENT_CLASSES]
    none = F.count_if(~F.coalesce(F.col("label").isin(*SENTIMENT_CLASSES), F.lit(False)))
    return [F.count(F.lit(1)).alias("total_reviews"), *counts, none.alias("none")]


def sentiment_distribution(labelled: DataFrame, origin: str = "forum") -> DataFrame:
    """Per query: the six label counts and their total, tagged with ``origin``."""
    return labelled.groupBy("query").agg(*sentiment_counts()).select(
        "query", F.lit(origin).alias("origin"), "total_reviews", "very_positive", "positive",
        "neutral", "negative", "very_negative", "none")


def build_comments(threads: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """The comments table: top-k results per query, review-like posts, top-level
    comments, linked to the query's matched product; one row per (query, comment),
    the first by (search_rank, post_id, position in the thread)."""
    posts = filter_review_posts(top_posts_per_query(threads, k))
    comments = flatten_comments(posts).join(matches.select("query", "product_key", "product"),
                                            on="query")
    order = F.struct("search_rank", "post_id", "comment_pos", "community", "post_title",
                     "comment", "score", "author")
    keep = F.struct("product_key", "product", "community", "post_title", "post_id", "comment",
                    "score", "author")
    first = (comments.groupBy("query", "comment_id")
             .agg(F.min_by(keep, order).alias("r")))
    return first.select("r.product_key", F.col("comment_id").alias("review_id"), "r.product",
                        "query", "r.community", "r.post_title", "r.post_id", "r.comment",
                        "r.score", "r.author")
