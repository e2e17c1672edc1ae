import pytest

from reviewlens.plans import matching as mjobs
from reviewlens.plans import sources as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.parse_watchlist, jobs.PARSE_WATCHLIST_SQL),
    (jobs.route_entries, jobs.ROUTE_ENTRIES_SQL),
    (jobs.flatten_comments, jobs.FLATTEN_COMMENTS_SQL),
    (jobs.filter_review_posts, jobs.FILTER_REVIEW_POSTS_SQL),
    (jobs.top_posts_per_query, jobs.TOP_POSTS_PER_QUERY_SQL),
    (jobs.distinct_keys, jobs.DISTINCT_KEYS_SQL),
    (jobs.sentiment_distribution, jobs.SENTIMENT_DISTRIBUTION_SQL),
    (jobs.trailing_interest, jobs.TRAILING_INTEREST_SQL),
    (jobs.drop_short_series, jobs.DROP_SHORT_SERIES_SQL),
    (jobs.unpivot_interest, jobs.UNPIVOT_INTEREST_SQL),
    (jobs.list_products, jobs.LIST_PRODUCTS_SQL),
    (jobs.products_newest_first, jobs.PRODUCTS_NEWEST_FIRST_SQL),
    (jobs.upsert_products_result, jobs.UPSERT_PRODUCTS_SQL),
    (jobs.update_watchlist_result, jobs.UPDATE_WATCHLIST_SQL),
    (mjobs.nearest_product, mjobs.NEAREST_PRODUCT_SQL),
    (mjobs.best_suggestion, mjobs.BEST_SUGGESTION_SQL),
    (mjobs.attach_product_key, mjobs.ATTACH_PRODUCT_KEY_SQL),
    (mjobs.sentiment_by_product, mjobs.SENTIMENT_BY_PRODUCT_SQL),
    (mjobs.product_scorecard, mjobs.PRODUCT_SCORECARD_SQL),
    (mjobs.interest_vs_review_volume, mjobs.INTEREST_VS_REVIEW_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)
