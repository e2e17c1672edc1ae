"""Physical plans: metric jobs stay in the JVM and never funnel review rows into one task."""

import contextlib
import io

import pytest

from reviewlens.plans import metrics, reviews


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


@pytest.mark.parametrize("job", [metrics.product_summary, metrics.daily_nps,
                                 metrics.daily_metrics, metrics.cumulative_avg_nps,
                                 metrics.cumulative_avg_rating, metrics.cumulative_recommendations,
                                 metrics.cumulative_recommendations_global,
                                 reviews.normalize_reviews, reviews.load_fetched_reviews])
def test_no_python_stage(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [metrics.product_summary, metrics.daily_nps,
                                 metrics.cumulative_avg_rating, metrics.cumulative_recommendations])
def test_no_single_partition_exchange(spark, sf001, job):
    assert "SinglePartition" not in _plan(job(spark, sf001))


def test_global_running_count_sends_only_day_totals_to_one_partition(spark, sf001):
    plan = _plan(metrics.cumulative_recommendations_global(spark, sf001))
    # the single ordered pass reads the per-day aggregate, never the review rows
    assert plan.count("SinglePartition") == 1


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(metrics.rows_for_key(spark, sf001))
    assert "PushedFilters: [IsNotNull(product_key), EqualTo(product_key," in plan
    plan = _plan(metrics.daily_nps(spark, sf001))
    assert "ReadSchema: struct<product_key:string,product:string,review_date:date,rating:int>" \
        in plan
