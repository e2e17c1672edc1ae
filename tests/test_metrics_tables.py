import pytest

from reviewlens.plans import metrics as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.product_summary, jobs.PRODUCT_SUMMARY_SQL, False),
    (jobs.tracked_reviews, jobs.TRACKED_REVIEWS_SQL, False),
    (jobs.daily_avg_rating, jobs.DAILY_AVG_RATING_SQL, False),
    (jobs.daily_review_count, jobs.DAILY_REVIEW_COUNT_SQL, False),
    (jobs.daily_recommendations, jobs.DAILY_RECOMMENDATIONS_SQL, False),
    (jobs.daily_nps, jobs.DAILY_NPS_SQL, False),
    (jobs.daily_metrics, jobs.DAILY_METRICS_SQL, False),
    (jobs.rating_distribution, jobs.RATING_DISTRIBUTION_SQL, False),
    (jobs.late_reviews, jobs.LATE_REVIEWS_SQL, False),
    (jobs.order_series, jobs.ORDER_SERIES_SQL, True),
    (jobs.cumulative_avg_nps, jobs.CUMULATIVE_AVG_NPS_SQL, False),
    (jobs.cumulative_avg_rating, jobs.CUMULATIVE_AVG_RATING_SQL, False),
    (jobs.cumulative_recommendations, jobs.CUMULATIVE_RECOMMENDATIONS_SQL, False),
    (jobs.cumulative_recommendations_global, jobs.CUMULATIVE_RECOMMENDATIONS_GLOBAL_SQL, False),
    (jobs.rows_for_key, jobs.ROWS_FOR_KEY_SQL, False),
    (jobs.product_daily_metrics, jobs.PRODUCT_DAILY_METRICS_SQL, False),
    (jobs.product_cumulative_avg_rating, jobs.PRODUCT_CUMULATIVE_AVG_RATING_SQL, False),
    (jobs.product_cumulative_avg_nps, jobs.PRODUCT_CUMULATIVE_AVG_NPS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_matches_sql(spark, data_dir, folder, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql, ordered)
