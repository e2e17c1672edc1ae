"""Running totals per review, and their upkeep from the first changed day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import metrics as m
from reviewlens.operators import totals
from reviewlens.plans import metrics as metric_jobs
from reviewlens.plans import refresh
from reviewlens.sources import store
from reviewlens.sources.tables import Tables
from tests.oracle import assert_same, spark_rows


def _separate(reviews, products):
    """Both running totals as the jobs for a single measure give them."""
    return (spark_rows(m.cumulative_avg_rating(reviews, products)),
            spark_rows(m.cumulative_recommendations_global(reviews, products)))


def _both(rows):
    return (spark_rows(rows.drop("cumulative_recommendations")), spark_rows(rows.drop("cumulative_avg_rating")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("large_day", [totals.LARGE_DAY, 3, 0])
def test_one_pass_equals_separate_windows(spark, data_dir, folder, large_day):
    t = Tables(spark, f"{data_dir}/{folder}")
    tracked = m.tracked_reviews(t.store_reviews, t.product_history)
    got = totals.running_totals(tracked, m.daily_state(tracked), large_day=large_day)
    assert _both(got) == _separate(t.store_reviews, t.product_history)


def test_reviews_without_date_or_id_come_first(spark):
    # Made-up reviews: one product-day that has to be split, with missing dates and ids.
    day = dt.date(2024, 1, 2)
    rows = [("k", "p", date, name, dt.datetime(2024, 2, 1), rating, rating == 5)
            for date in (None, day) for name, rating in ((None, 5), ("", None), ("b1", 1), ("a1", 5), ("a2", 4))]
    reviews = spark.createDataFrame(rows, "product_key string, product string, review_date date, review_id string, "
                                          "fetched_at timestamp, rating int, recommendation boolean")
    got = totals.running_totals(reviews, m.daily_state(reviews), large_day=2)
    assert _both(got) == _separate(reviews, reviews.select("product_key").distinct())
    later = totals.running_totals(reviews, m.daily_state(reviews), "2024-01-02", large_day=2)
    assert spark_rows(later) == spark_rows(got.where("review_date is not null"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_separate_totals_split_large_days(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    reviews, products = t.store_reviews, t.product_history
    assert_same(m.cumulative_avg_rating(reviews, products, large_day=2), f"{data_dir}/{folder}",
                metric_jobs.CUMULATIVE_AVG_RATING_SQL)
    assert_same(m.cumulative_recommendations(reviews, large_day=2), f"{data_dir}/{folder}",
                metric_jobs.CUMULATIVE_RECOMMENDATIONS_SQL)
    assert_same(m.cumulative_recommendations_global(reviews, products, large_day=2), f"{data_dir}/{folder}",
                metric_jobs.CUMULATIVE_RECOMMENDATIONS_GLOBAL_SQL)


def _metrics(wh):
    return {name: spark_rows(wh.read(name)) for name in ("daily_metrics", *refresh.METRIC_TABLES)}


def _refresh(wh, reviews, products):
    """Append reviews and replace the products, with all that is derived from them."""
    held = wh.held()
    refresh.finish_refresh(held, refresh.stage(held, {"products": products}, appends={"reviews": reviews}))


def test_only_days_from_the_first_change_are_written(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    last = t.store_reviews.agg(F.max("review_date")).first()[0]
    late = last - dt.timedelta(days=20)
    few = t.product_history.orderBy("product_key").limit(t.product_history.count() - 1)
    reviews, products = t.store_reviews, t.product_history.join(few, "product_key", "left_semi").select(
        *t.product_history.columns)
    refresh.publish(wh, refresh.stage(wh, {"products": products, "reviews": reviews.where(F.col("review_date") < late)}))
    _refresh(wh, reviews.where(F.col("review_date") == late), products)
    steps = [  # the added reviews, the products, and the first day that is written anew
        (reviews.where(F.col("review_date") == last), products, last),
        (reviews.where((F.col("review_date") > late) & (F.col("review_date") < last)), products,
         late + dt.timedelta(days=1)),
        (reviews.limit(0), products, None),
        (reviews.limit(0), t.product_history, reviews.join(products, "product_key", "left_anti").join(
            t.product_history, "product_key", "left_semi").agg(F.min("review_date")).first()[0])]
    for added, tracked, first in steps:
        before = wh.tables()["cumulative_avg_rating"]
        _refresh(wh, added, tracked)
        after = wh.tables()["cumulative_avg_rating"]
        if first is None:
            assert after == before
        else:
            folder, start, _ = store.days_of(after[-1])
            assert start == str(first)
            assert spark.read.parquet(folder).where(F.col("review_date") < F.lit(first)).isEmpty()
        continued = _metrics(wh)
        refresh.materialize_metrics(wh)
        assert len(wh.tables()["cumulative_avg_rating"]) == 1
        assert _metrics(wh) == continued
        # go on from the continued tables, not from the rebuilt ones
        refresh.publish(wh, refresh.Staged(wh, {name: after for name in refresh.REVIEW_TOTALS}))


def test_replaced_days():
    paths = store.replaced_from(["a"], "b", "2024-03-01")
    assert paths == ["a?..2024-03-01", "b?2024-03-01.."]
    assert store.replaced_from(paths, "c", "2024-04-01") == ["a?..2024-03-01", "b?2024-03-01..2024-04-01", "c?2024-04-01.."]
    assert store.replaced_from(paths, "c", "2024-02-01") == ["a?..2024-02-01", "c?2024-02-01.."]
