"""Declared schemas of the stored tables and a reader that applies them.

Every table is read with its schema stated up front (no inference), so a
changed file fails loudly and Parquet column pruning and filter pushdown work
from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # tracked products: one row per product, the current-state dimension
    "product_history": (
        "product_key string, product string, version string, url string, "
        "refreshed_at timestamp, added_at timestamp"
    ),
    # incoming product rows of a refresh run
    "product_refreshes": (
        "product_key string, product string, version string, url string, refreshed_at timestamp"
    ),
    # reviews already loaded
    "store_reviews": (
        "product_key string, review_id string, product string, review_date date, "
        "reviewer_name string, review string, rating int, recommendation boolean, "
        "url string, fetched_at timestamp"
    ),
    # review fields as extracted from fetched pages, all text
    "fetched_reviews": (
        "fetch_id bigint, page_title string, url string, page int, position int, "
        "review_ref string, reviewer_text string, date_text string, rating_text string, "
        "body string, recommendation_text string, fetched_at timestamp"
    ),
    # fetched HTML
    "review_pages": (
        "page_id bigint, query string, url string, page int, html string, fetched_at timestamp"
    ),
    # forum search results with nested comments
    "forum_threads": (
        "query string, search_rank bigint, post_id string, community string, "
        "post_title string, created_at timestamp, comments array<struct<comment_id:string, "
        "kind:string, depth:int, body:string, score:bigint, author:string>>"
    ),
    "comment_labels": "comment_id string, label string",
    "search_interest": (
        "fetch_id bigint, query string, trend_date date, relevancy int, is_partial boolean"
    ),
    "watch_entries": "entry_id bigint, submitted_at timestamp, action string, line string",
    "text_vectors": (
        "vec_id bigint, kind string, text string, anchor bigint, position bigint, "
        "embedding array<float>"
    ),
}


def schema_of(name: str) -> str:
    """The declared schema of a stored table, as a DDL string."""
    return SCHEMAS[name]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables below one root folder: ``Tables(spark, root).store_reviews``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
