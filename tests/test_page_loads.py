"""Fetched pages to stored reviews, guarded refreshes, and sentiment summaries."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import normalize_label
from reviewlens.operators import forum as fo
from reviewlens.operators import matching as mt
from reviewlens.operators import metrics as m
from reviewlens.operators import reviews as rv
from reviewlens.plans import refresh
from reviewlens.sources.tables import SCHEMAS, Tables
from tests.oracle import spark_rows

ITEM = ('<li class="review-item"><strong>sam</strong><p>{rating}</p><h4 id="rev-item-id-{ref}">t</h4>'
        '<time title="Aug 5, 2023 9:14 PM">x</time><p>{body}</p></li>')


def _page(title, *items):
    """A made-up review page for the test."""
    return f"<title>Customer Reviews: {title} - Acme Store</title>" + "".join(
        ITEM.format(ref=ref, rating=rating, body=body) for ref, rating, body in items)


def test_pages_become_reviews_once(spark, tmp_path):
    rows = [(2, "q", "u=2", 2, _page("New", ("aa", "Rated 2 out of 5 stars", "later copy"))),
            (1, "q", "u=1", 1, _page("New", ("aa", "Rated 5 out of 5 stars", "first, copy"),
                                     ("bb", "Rated 4.5 out of 5 stars", "bad rating"))),
            (3, "q", "v=1", 1, _page("Old", ("cc", "Rated 3 out of 5 stars", "stored"),
                                     ("aa", "Rated 3 out of 5 stars", "same id, other product"))),
            (4, None, "w=1", 1, _page("Old", ("dd", "Rated 3 out of 5 stars", "no query")))]
    pages = spark.createDataFrame(rows, "page_id bigint, query string, url string, page int, html string") \
        .withColumn("fetched_at", F.lit("2024-07-01 10:00:00").cast("timestamp"))
    old = spark.range(1).select(F.md5(F.lit("Old")).alias("product_key"))

    def table(schema, **values):
        columns = [f.name for f in spark.createDataFrame([], schema).schema]
        empty = spark.createDataFrame([], schema)
        return empty.unionByName(old.select("*", *[F.lit(v).alias(c) for c, v in values.items()])
                                 .select("product_key", *values), allowMissingColumns=True).select(*columns)

    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    refresh.write_all(wh, {"products": table(SCHEMAS["product_history"], product="Old"),
                           "reviews": table(SCHEMAS["store_reviews"], product="Old", review_id="cc")})
    added = refresh.load_pages(spark, pages, wh)
    assert sorted((r.product, r.review_id, r.rating, r.review, r.url) for r in added.collect()) == [
        ("New", "aa", 5, "first copy", "u=1"), ("Old", "aa", 3, "same id other product", "v=1")]
    rejects = sorted((r.page_id, r.position, r.reject_reason) for r in wh.read("rejected_rows").collect())
    assert rejects == [(1, 1, "bad_rating"), (4, None, "empty_query")]
    assert sorted(r["product"] for r in wh.read("products").collect()) == ["New", "Old"]
    assert refresh.load_pages(spark, pages, wh).count() == 0
    assert (wh.read("reviews").count(), wh.read("products").count(), wh.read("rejected_rows").count()) == (3, 2, 2)


def test_guarded_refresh_repeats_and_recovers(spark, sf001, tmp_path, monkeypatch):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    snapshots = str(tmp_path / "snapshots")
    first = spark_rows(refresh.guarded_refresh(spark, t, wh, snapshots))
    assert len(first) == 12
    assert dict(first)["product_summary"] == \
        rv.incremental_product_summary(t.store_reviews, rv.typed_reviews(t.fetched_reviews)).count()
    assert spark_rows(refresh.guarded_refresh(spark, t, wh, snapshots)) == first
    orphans = {r.table_name: r.rows for r in wh.read("key_violations").where("violation = 'orphan'").collect()}
    assert orphans["reviews"] == wh.read("reviews").join(wh.read("products"), "product_key", "left_anti").count()

    def fail(_spark, _tables, held):
        # a made-up failure that leaves a wrong table current
        refresh.publish(held, refresh.stage(held, {"products": held.read("products").limit(0)}))
        raise OSError("lost")

    monkeypatch.setattr(refresh, "incremental_refresh", fail)
    with pytest.raises(OSError, match="lost"):
        refresh.guarded_refresh(spark, t, wh, snapshots)
    assert all(wh.read(name).count() == rows for name, rows in first)
    assert spark_rows(wh.read("daily_nps")) == spark_rows(m.daily_nps(wh.read("reviews"), wh.read("products")))


def test_failed_refresh_keeps_every_table(spark, sf001, tmp_path, monkeypatch):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    refresh.guarded_refresh(spark, t, wh, str(tmp_path / "snapshots"))
    refresh.write_all(wh, {"watchlist": spark.createDataFrame([(1, "new since the snapshot")], "position int, query string")})
    before = {name: spark_rows(wh.read(name)) for name in wh.tables() if name != refresh.SUMMED}

    def fail(*_):
        raise OSError("lost")

    monkeypatch.setattr(refresh, "incremental_refresh", fail)
    with pytest.raises(OSError, match="lost"):
        refresh.guarded_refresh(spark, t, wh, str(tmp_path / "snapshots"))
    assert {name: spark_rows(wh.read(name)) for name in before} == before
    # no table was copied for a snapshot
    assert not list((tmp_path / "snapshots").rglob("*.parquet"))


def test_overlapping_jobs_lose_no_rows(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    first, second = wh.held(), wh.held()
    rows = wh.read("reviews").limit(5)
    refresh.write_all(first, {}, appends={"reviews": rows})
    with pytest.raises(refresh.store.Overtaken):
        refresh.write_all(second, {}, appends={"reviews": rows})
    assert wh.read("reviews").count() == t.store_reviews.count() + 5
    assert second.read("reviews").count() == t.store_reviews.count()


def test_pages_load_into_an_empty_warehouse(spark, sf001, tmp_path):
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    added = refresh.load_pages(spark, Tables(spark, sf001).review_pages, wh).count()
    assert added == wh.read("reviews").count() > 0


def test_sentiment_summary_keeps_stored_labels(spark, sf001):
    t = Tables(spark, sf001)
    comments = fo.build_comments(t.forum_threads, mt.query_matches(t.text_vectors), 10)
    rows = refresh.build_sentiment_table(spark, sf001).collect()
    totals = {r["query"]: r["count"] for r in comments.groupBy("query").count().collect()}
    assert {r["query"]: r.total_reviews for r in rows} == totals
    classes = [c.replace(" ", "_") for c in fo.SENTIMENT_CLASSES]
    assert all(sum(r[c] for c in [*classes, "none"]) == r.total_reviews for r in rows)
    stored = comments.join(t.comment_labels.withColumnRenamed("comment_id", "review_id"), "review_id") \
        .groupBy("query", normalize_label("label").alias("label")).count().collect()
    by_query = {r["query"]: r for r in rows}
    assert stored and all(by_query[r["query"]][r.label.replace(" ", "_")] >= r["count"]
                          for r in stored if r.label in fo.SENTIMENT_CLASSES)
