"""Page-level checks on fetched HTML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.html import extract_page_facts

# Title fragments that mark pages without reviews.
SIGN_IN_MARK = "sign in"          # compared against the lower-cased title
NOT_FOUND_MARK = "Page Not Found"  # compared with exact case


def unusable_reason() -> Column:
    """Why a page with these ``query`` and ``title`` is of no use (null when usable): empty
    query, no title, a sign-in page, or a not-found page, first that applies."""
    title = F.col("title")
    return (F.when(F.coalesce(F.col("query"), F.lit("")) == "", F.lit("empty_query"))
            .when(title.isNull(), F.lit("no_title"))
            .when(F.lower(title).contains(SIGN_IN_MARK), F.lit("sign_in"))
            .when(title.contains(NOT_FOUND_MARK), F.lit("not_found")))


def filter_usable_pages(pages: DataFrame) -> DataFrame:
    """Each page with its title and a reject reason (null when usable)."""
    return extract_page_facts(pages).select("page_id", "title",
                                            unusable_reason().alias("reject_reason"))
