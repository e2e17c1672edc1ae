"""Small hand-built tables with known answers, including awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import matching as mt
from reviewlens.operators import metrics as m
from reviewlens.operators import reviews as rv
from reviewlens.sources import html

REVIEW_SCHEMA = ("product_key string, review_id string, product string, review_date date, "
                 "rating int, recommendation boolean, fetched_at timestamp")
D = dt.date
T0 = dt.datetime(2024, 7, 1)


@pytest.fixture
def worked(spark):
    rows = [("A", "a1", "A", D(2023, 8, 1), 5, True), ("A", "a2", "A", D(2023, 8, 1), 4, True),
            ("A", "a3", "A", D(2023, 8, 1), 1, False), ("A", "a4", "A", D(2023, 8, 2), 3, False),
            ("A", "a5", "A", D(2023, 8, 4), 5, True), ("B", "b1", "B", D(2023, 8, 1), 2, True),
            ("B", "b2", "B", D(2023, 8, 3), 4, False), ("Z", "z1", "Z", D(2023, 8, 1), 5, True)]
    reviews = spark.createDataFrame([(*r, T0) for r in rows], REVIEW_SCHEMA)
    products = spark.createDataFrame([("A",), ("B",)], "product_key string")
    return reviews, products


def _by(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_running_metrics_worked_case(worked):
    reviews, products = worked
    w1 = _by(m.cumulative_avg_rating(reviews, products), "review_id", "cumulative_avg_rating")
    assert w1[("a3",)] == pytest.approx(10 / 3) and w1[("a5",)] == pytest.approx(3.6)
    assert ("z1",) not in w1
    w3 = _by(m.cumulative_recommendations(reviews), "review_id", "cumulative_recommendations")
    assert [w3[(k,)] for k in ("a1", "a2", "a3", "a4", "a5", "b1", "b2", "z1")] == \
        [1, 2, 2, 2, 3, 1, 1, 1]
    w4 = _by(m.cumulative_recommendations_global(reviews, products), "review_id",
             "cumulative_recommendations")
    assert [w4[(k,)] for k in ("a1", "a2", "a3", "b1", "a4", "b2", "a5")] == \
        [1, 2, 2, 3, 3, 3, 4]


def test_daily_metrics_worked_case(worked):
    reviews, products = worked
    daily = {(r.product_key, r.review_date): r for r in
             m.daily_metrics(reviews, products).collect()}
    a1 = daily[("A", D(2023, 8, 1))]
    assert (a1.entry_count, a1.recommendations) == (3, 2)
    assert a1.avg_rating == pytest.approx(10 / 3) and a1.daily_nps == pytest.approx(100 / 3)
    assert daily[("B", D(2023, 8, 1))].daily_nps == -100
    w2 = _by(m.cumulative_avg_nps(reviews, products), "product_key", "review_date",
             "cumulative_avg_nps")
    assert w2[("A", D(2023, 8, 4))] == pytest.approx(44.444444, abs=1e-6)
    assert w2[("B", D(2023, 8, 3))] == 0
    summary = {r.product: r for r in m.product_summary(reviews).collect()}
    a = summary["A"]
    assert (a.reviews, a.avg_rating, a.recommendation_rate, a.nps) == (5, 3.6, 0.6, 40.0)
    assert a.end_date == D(2023, 8, 4) and a.start_date == D(2023, 8, 1)


def test_null_ratings_count_in_divisor(spark):
    rows = [("K", "r1", "K", D(2024, 1, 1), None, None, T0),
            ("K", "r2", "K", D(2024, 1, 1), 4, True, T0),
            ("K", "r3", "K", D(2024, 1, 2), None, False, T0)]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    products = spark.createDataFrame([("K",)], "product_key string")
    w1 = _by(m.cumulative_avg_rating(reviews, products), "review_id", "cumulative_avg_rating")
    assert w1 == {("r1",): None, ("r2",): 2.0, ("r3",): pytest.approx(4 / 3)}
    s = m.product_summary(reviews).collect()[0]
    assert s.avg_rating == 4.0 and s.nps == pytest.approx(100 / 3)


def test_field_parsers(spark):
    df = spark.createDataFrame(
        [("review-id-aa-bb-cc", "Aug 5, 2023 9:14 PM", "Rated 4 out of 5 stars"),
         ("a-b", "Feb 30, 2023 1", "Rated 4.5 x")], "ref string, d string, r string")
    out = df.select(tx.review_id_from_ref("ref").alias("id"),
                    tx.review_date_from_text("d").alias("date"),
                    tx.rating_from_text("r").alias("rating")).collect()
    assert tuple(out[0]) == ("bbcc", D(2023, 8, 5), 4)
    assert tuple(out[1]) == ("", None, None)


def test_text_rules(spark):
    df = spark.createDataFrame([("It's \"ok\", isn’t\nit", "TV 6.1\", A/B", "one")],
                               "body string, title string, label string")
    r = df.select(tx.clean_review_body("body").alias("c"), tx.slug("title").alias("s"),
                  tx.short_label("label").alias("l"),
                  tx.short_label(F.lit("a  b c d e f g h i j")).alias("l2")).collect()[0]
    assert (r.c, r.s, r.l) == ("Its ok isntit", "TV-61-A/B", "")
    assert r.l2 == "a  b c d e f g h"
    # made-up body with a literal backslash-n
    assert spark.createDataFrame([("a\\nb",)], "b string").select(
        tx.clean_review_body("b")).collect()[0][0] == "ab"


def test_recommendation_rule(spark):
    df = spark.createDataFrame([("No, I would not", 5), ("Yes, I know", 5), (None, 4), (None, 3),
                                (None, None)], "t string, r int")
    got = [r[0] for r in df.select(tx.recommendation_from("t", "r")).collect()]
    assert got == [False, False, True, False, None]


def test_version_and_urls(spark):
    df = spark.createDataFrame([("A  B: c/d?",)], "p string")
    r = df.select(tx.version_name("p", "2023-08-05 16:05:07").alias("v"),
                  tx.review_url_from_link(F.lit("/site/phone/6417788.p?skuId=6417788")).alias("u"),
                  tx.page_url(F.lit("https://x/y?a=1&page=1"), F.lit(7)).alias("pg")).collect()[0]
    assert r.v == "StoreAll-A B cd-Sat-Aug-5-16-05-07-2023.csv"
    assert r.u == "https://shop.example/site/reviews/phone/6417788?variant=A&skuId=6417788"
    assert r.pg == "https://x/y?a=1&page=7"


FETCH_SCHEMA = ("fetch_id bigint, page_title string, url string, page int, position int, "
                "review_ref string, reviewer_text string, date_text string, rating_text string, "
                "body string, recommendation_text string, fetched_at timestamp")


def _feed(spark, ids):
    rows = [(i, "Customer Reviews: P - Acme Store", "u?page=1", 1, i, f"rev-item-id-{rid}-0-0",
             "x", "Aug 5, 2023 1:00 PM", "Rated 4 out of 5 stars", "b", None, T0)
            for i, rid in enumerate(ids)]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_cut_at_known_run(spark):
    key = spark.createDataFrame([("P",)], "p string").select(F.md5("p")).collect()[0][0]
    stored = spark.createDataFrame([(key, f"s{i}00") for i in range(1, 6)],
                                   "product_key string, review_id string")
    feed = rv.typed_reviews(_feed(spark, ["n1", "s1", "s2", "n2", "s3", "s4", "s5", "n3"]))
    got = [r.review_id for r in rv.cut_at_known_run(feed, stored).orderBy("fetch_id").collect()]
    assert got == ["n100", "n200"]
    feed2 = rv.typed_reviews(_feed(spark, ["n1", "n2", "n1", "n2", "n1", "n3"]))
    empty = spark.createDataFrame([], "product_key string, review_id string")
    got2 = [r.review_id for r in rv.cut_at_known_run(feed2, empty).orderBy("fetch_id").collect()]
    assert got2 == ["n100", "n200"]


def test_smallest_page_gives_one_review(spark):
    page = """<title>Customer Reviews: Acme Phone A/1 - Acme Store</title>
<li class="review-item">
  <strong>sam</strong><p>Rated 4 out of 5 stars</p>
  <h4 id="review-id-aa-bb-cc">Solid</h4><time title="Aug 5, 2023 9:14 PM"></time>
  <p>Works, mostly.</p><div class="ugc-recommendation">I would recommend this</div>
</li>
<LI class="review-item sponsored"><p>Rated 5 out of 5 stars</p></LI>"""
    pages = spark.createDataFrame([(1, "q", "u", 1, page)],
                                  "page_id bigint, query string, url string, page int, html string")
    rows = html.extract_reviews(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.review_ref, r.reviewer_text, r.date_text, r.rating_text, r.body,
            r.recommendation_text) == ("review-id-aa-bb-cc", "sam", "Aug 5, 2023 9:14 PM",
                                       "Rated 4 out of 5 stars", "Works, mostly.",
                                       "I would recommend this")


def test_nearest_product_ties_and_missing(spark):
    vectors = spark.createDataFrame([
        (1, "query", "q", None, 0, [1.0, 0.0]), (2, "query", "none", None, 0, None),
        (3, "query", "zero", None, 0, [0.0, 0.0]),
        (10, "title", "T1", None, 1, [2.0, 0.0]), (11, "title", "T0", None, 0, [3.0, 0.0]),
        (12, "title", "T2", None, 2, [0.0, 1.0])],
        "vec_id bigint, kind string, text string, anchor bigint, position bigint, "
        "embedding array<float>")
    q, t, _ = mt.split_vectors(vectors)
    got = {r.query_vec_id: (r.title_vec_id, r.product, r.score)
           for r in mt.nearest_product(q, t, block_rows=2).collect()}
    assert got[1] == (11, "T0", 1.0)
    assert got[2] == (None, None, None) and got[3] == (None, None, None)


def test_min_score_turns_weak_matches_into_none(spark):
    vectors = spark.createDataFrame([
        (1, "query", "q", None, 0, [1.0, 0.0]), (2, "query", "r", None, 0, [0.0, 1.0]),
        (10, "title", "T", None, 0, [1.0, 0.1])],
        "vec_id bigint, kind string, text string, anchor bigint, position bigint, "
        "embedding array<float>")
    q, t, _ = mt.split_vectors(vectors)
    got = {r.query_vec_id: r.title_vec_id for r in
           mt.nearest_product(q, t, min_score=0.5).collect()}
    assert got == {1: 10, 2: None}
