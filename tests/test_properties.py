"""Properties that must hold for any input, checked on small generated tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators import metrics as m
from reviewlens.operators import reviews as rv
from tests.oracle import spark_rows

SCHEMA = ("product_key string, review_id string, product string, review_date date, "
          "rating int, recommendation boolean, fetched_at timestamp")
T0 = dt.datetime(2024, 7, 1)

review_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "hot"]), st.integers(0, 30),
              st.integers(0, 6), st.one_of(st.none(), st.integers(1, 5)),
              st.one_of(st.none(), st.booleans())),
    min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _reviews(spark, rows):
    data = [(k, f"r{i:03d}", k, dt.date(2024, 1, 1) + dt.timedelta(days=d), rating, rec, T0)
            for k, i, d, rating, rec in rows]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(rows=review_rows)
def test_daily_counts_sum_to_summary(spark, rows):
    reviews = _reviews(spark, rows)
    products = spark.createDataFrame([("A",), ("hot",)], "product_key string")
    daily = m.daily_metrics(reviews, products).groupBy("product").agg(
        F.sum("entry_count").alias("n"))
    summary = m.product_summary(m.tracked_reviews(reviews, products)).select(
        "product", F.col("reviews").alias("n"))
    assert spark_rows(daily) == spark_rows(summary)


@SETTINGS
@given(rows=review_rows)
def test_running_values_match_a_plain_loop(spark, rows):
    reviews = _reviews(spark, rows)
    got = {(r.product_key, r.review_id): r.cumulative_recommendations
           for r in m.cumulative_recommendations(reviews).collect()}
    expect = {}
    data = sorted(((k, dt.date(2024, 1, 1) + dt.timedelta(days=d), f"r{i:03d}", rating, rec)
                   for k, i, d, rating, rec in rows),
                  key=lambda x: (x[0], x[1], x[2], x[3] is not None, x[3] or 0,
                                 x[4] is not None, x[4] or False))
    totals = {}
    for k, _, rid, _, rec in data:
        totals[k] = totals.get(k, 0) + (1 if rec else 0)
        expect.setdefault((k, rid), []).append(totals[k])
    for key, values in expect.items():
        if len(values) == 1:
            assert got[key] == values[0]


@SETTINGS
@given(rows=review_rows)
def test_last_running_mean_equals_mean_without_nulls(spark, rows):
    rows = [(k, i, d, r if r is not None else 3, rec) for k, i, d, r, rec in rows]
    reviews = _reviews(spark, rows)
    products = spark.createDataFrame([("A",), ("B",), ("C",), ("hot",)], "product_key string")
    run = m.cumulative_avg_rating(reviews, products)
    last = {}
    for r in run.collect():
        key = (r.review_date, r.review_id)
        if r.product_key not in last or key >= last[r.product_key][0]:
            last[r.product_key] = (key, r.cumulative_avg_rating)
    means = {r.product: r.avg_rating for r in m.product_summary(reviews).collect()}
    for k, (_, v) in last.items():
        assert abs(v - means[k]) < 1e-9


@SETTINGS
@given(rows=review_rows, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    reviews = _reviews(spark, rows)
    products = spark.createDataFrame([("A",), ("hot",)], "product_key string")
    shuffled = reviews.repartition(parts)
    for job in (m.cumulative_avg_rating, m.cumulative_recommendations_global, m.daily_metrics):
        assert spark_rows(job(reviews, products)) == spark_rows(job(shuffled, products))


FETCH_SCHEMA = ("fetch_id bigint, page_title string, url string, page int, position int, "
                "review_ref string, reviewer_text string, date_text string, rating_text string, "
                "body string, recommendation_text string, fetched_at timestamp")


def _walk(feed, stored, strikes=3):
    seen_ids, kept, run = set(), [], 0
    for fid, rid in feed:
        if rid in stored or rid in seen_ids:
            run += 1
            if run >= strikes:
                break
        else:
            run = 0
            kept.append(fid)
        seen_ids.add(rid)
    return kept


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f", "s1", "s2", "s3"]),
                    min_size=1, max_size=25),
       page_size=st.integers(1, 6))
def test_feed_cut_equals_a_plain_loop(spark, ids, page_size):
    rows = [(i, "Customer Reviews: P - Acme Store", "u?page=1", 1 + i // page_size,
             i % page_size, f"rev-item-id-{rid}-0-0", "x", "Aug 5, 2023 1:00 PM",
             "Rated 4 out of 5 stars", "b", None, T0) for i, rid in enumerate(ids)]
    fetched = spark.createDataFrame(rows, FETCH_SCHEMA)
    pk = spark.createDataFrame([("P",)], "p string").select(F.md5("p")).collect()[0][0]
    stored_ids = {"s100", "s200", "s300"}
    stored = spark.createDataFrame([(pk, s) for s in stored_ids],
                                   "product_key string, review_id string")
    got = sorted(r.fetch_id for r in rv.cut_at_known_run(rv.typed_reviews(fetched),
                                                         stored).collect())
    assert got == _walk([(i, f"{rid}00") for i, rid in enumerate(ids)], stored_ids)
