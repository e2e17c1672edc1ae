import pytest

from reviewlens.plans import reviews as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.normalize_reviews, jobs.NORMALIZE_REVIEWS_SQL),
    (jobs.clean_review_text, jobs.CLEAN_REVIEW_TEXT_SQL),
    (jobs.derive_recommendation, jobs.DERIVE_RECOMMENDATION_SQL),
    (jobs.build_products, jobs.BUILD_PRODUCTS_SQL),
    (jobs.new_rows, jobs.NEW_ROWS_SQL),
    (jobs.union_batches, jobs.UNION_BATCHES_SQL),
    (jobs.union_distinct, jobs.UNION_DISTINCT_SQL),
    (jobs.merge_keep_first, jobs.MERGE_KEEP_FIRST_SQL),
    (jobs.incremental_product_summary, jobs.INCREMENTAL_PRODUCT_SUMMARY_SQL),
    (jobs.fetch_run_audit, jobs.FETCH_RUN_AUDIT_SQL),
    (jobs.cut_at_known_run, jobs.CUT_AT_KNOWN_RUN_SQL),
    (jobs.refresh_fetch_list, jobs.REFRESH_FETCH_LIST_SQL),
    (jobs.changed_products, jobs.CHANGED_PRODUCTS_SQL),
    (jobs.integrity_violations, jobs.INTEGRITY_VIOLATIONS_SQL),
    (jobs.load_fetched_reviews, jobs.LOAD_FETCHED_REVIEWS_SQL),
    (jobs.cascade_delete, jobs.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)
