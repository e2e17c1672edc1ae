import pytest

from reviewlens.plans import matching as mjobs
from reviewlens.plans import refresh as jobs
from reviewlens.plans import sources as sjobs
from tests.oracle import assert_same, spark_rows

CASES = [
    (jobs.build_comments_table, mjobs.BUILD_COMMENTS_TABLE_SQL),
    (jobs.build_trends_table, mjobs.BUILD_TRENDS_TABLE_SQL),
    (jobs.matches_table, mjobs.MATCHES_TABLE_SQL),
    (jobs.upsert_products, sjobs.UPSERT_PRODUCTS_SQL),
    (jobs.update_watchlist, sjobs.UPDATE_WATCHLIST_SQL),
    (jobs.write_review_version, jobs.WRITE_REVIEW_VERSION_SQL),
    (jobs.current_version_reviews_job, jobs.CURRENT_VERSION_REVIEWS_SQL),
    (jobs.snapshot_tables, jobs.SNAPSHOT_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job", [jobs.full_refresh_job, jobs.incremental_refresh_job,
                                 jobs.materialize_metrics_job, jobs.restore_tables])
def test_refresh_runs_report_every_table(spark, sf001, job):
    rows = spark_rows(job(spark, sf001))
    assert rows and all(r[-1] is not None and r[-1] >= 0 for r in rows)
