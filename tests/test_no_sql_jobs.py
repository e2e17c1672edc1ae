"""Jobs whose results SQL cannot state: round trips, brute force and accuracy checks."""

import html as htmlmod
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import keys as k
from reviewlens.operators import matching as mt
from reviewlens.operators import metrics as m
from reviewlens.operators.pages import filter_usable_pages
from reviewlens.plans import refresh
from reviewlens.sources import html
from reviewlens.sources.tables import Tables
from tests.oracle import spark_rows

PAGE_SCHEMA = "page_id bigint, query string, url string, page int, html string"


def _render(items, upper=False):
    """A review page holding the given items (made-up reviews for the test)."""
    li = "LI" if upper else "li"
    parts = ["<html><head><title>Customer Reviews: X - Acme Store</title></head><body><ul>"]
    for it in items:
        cls = "review-item sponsored" if it["sponsored"] else "review-item"
        rec = ("" if it["rec"] is None else
               f'<div class="ugc-recommendation"><span>{htmlmod.escape(it["rec"])}</span></div>')
        parts.append(
            f'<{li} class="{cls}"><div class="ugc-author"><strong>{htmlmod.escape(it["who"])}'
            f'</strong></div><p class="visuallyhidden">{htmlmod.escape(it["rating"])}</p>'
            f'<h4 id="{it["ref"]}" class="t">{htmlmod.escape(it["body"][:10])}</h4>'
            f'<time title="{htmlmod.escape(it["date"])}">x</time>'
            f'<p class="pre-white-space">{htmlmod.escape(it["body"])}</p>{rec}</{li}>')
    parts.append("</ul></body></html>")
    return "".join(parts)


def test_rendered_pages_parse_back_to_their_items(spark):
    rnd = random.Random(5)
    pages, expected = [], []
    for pid in range(12):
        items = []
        for _ in range(rnd.randint(0, 6)):
            items.append({"sponsored": rnd.random() < 0.2,
                          "who": rnd.choice(["sam", "Łukasz ", "ann & bo", "<x>"]),
                          "rating": f"Rated {rnd.randint(1, 5)} out of 5 stars",
                          "ref": f"rev-item-id-{rnd.getrandbits(32):08x}-aaaa-bbbb",
                          "date": "Aug 5, 2023 9:14 PM",
                          "body": rnd.choice(["fine, \"ok\"\n really", "画面 😀", "a < b & c"]),
                          "rec": rnd.choice([None, "Yes, I would recommend this"])})
        pages.append((pid, "q", f"u{pid}", 1, _render(items, upper=pid % 3 == 0)))
        pos = 0
        for it in items:
            if it["sponsored"]:
                continue
            expected.append((pid, pos, it["ref"], it["who"], it["date"], it["rating"],
                             it["body"], it["rec"], f"u{pid}"))
            pos += 1
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    got = sorted(tuple(r) for r in html.extract_reviews(df).collect())
    assert got == sorted(expected)


def test_links_titles_and_reasons(spark):
    pages = [
        (1, "q", "u", 1, '<html><title>a - Search</title><h4>No link</h4>'
                         '<h4 class="sku"><a href="/site/p/1.p?skuId=1">Phone &amp; case</a></h4>'
                         '<a href="/intl">UNITED STATES - English</a></html>'),
        (2, "", "u", 1, "<title>x</title>"),
        (3, "q", "u", 1, "<p>no title</p>"),
        (4, "q", "u", 1, "<TITLE>SIGN IN to Acme</TITLE>"),
        (5, "q", "u", 1, "<title>Page Not Found - Acme</title><a>United States</a>"),
        (6, None, "u", 1, "<title>ok</title>")]
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    links = {r.page_id: (r.href, r.text) for r in html.extract_product_links(df).collect()}
    assert links == {1: ("/site/p/1.p?skuId=1", "Phone & case")}
    us = {r.page_id: (r.href, r.text) for r in html.extract_links_by_text(df).collect()}
    assert us == {1: ("/intl", "UNITED STATES - English"), 5: (None, "United States")}
    reasons = {r.page_id: r.reject_reason for r in filter_usable_pages(df).collect()}
    assert reasons == {1: None, 2: "empty_query", 3: "no_title", 4: "sign_in", 5: "not_found",
                       6: "empty_query"}


def test_reject_known(spark):
    cands = spark.createDataFrame([(1, "u1"), (2, "u2")], "page_id bigint, url string")
    products = spark.createDataFrame([("u2",)], "url string")
    assert [r.page_id for r in k.reject_known(cands, products).collect()] == [1]


def test_approx_matches_exact_for_most_queries(spark, data_dir):
    v = Tables(spark, f"{data_dir}/sf0.1").text_vectors
    q, t, _ = mt.split_vectors(v)
    exact = {r.query_vec_id: r.score for r in mt.nearest_product(q, t).collect()}
    approx = {r.query_vec_id: (r.title_vec_id, r.score)
              for r in mt.approx_nearest_product(q, t).collect()}
    defined = [qid for qid, s in exact.items() if s is not None]
    good = sum(1 for qid in defined if approx[qid][1] is not None
               and abs(approx[qid][1] - exact[qid]) <= 1e-6 * abs(exact[qid]))
    assert good >= 0.9 * len(defined)
    assert all(approx[qid][0] is None for qid, s in exact.items() if s is None)


def test_materialized_metrics_equal_direct_jobs(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    written = refresh.materialize_metrics(wh)
    reviews, products = t.store_reviews, t.product_history
    assert spark_rows(written["daily_nps"]) == spark_rows(m.daily_nps(reviews, products))
    assert spark_rows(written["cumulative_avg_rating"]) == \
        spark_rows(m.cumulative_avg_rating(reviews, products))
    # a second run replaces the tables with the same content
    again = refresh.materialize_metrics(wh)
    assert spark_rows(again["daily_nps"]) == spark_rows(written["daily_nps"])


def test_incremental_refresh_extends_and_full_refresh_rebuilds(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "inc"))
    refresh.incremental_refresh(spark, t, wh)
    reviews = wh.read("reviews")
    stored = t.store_reviews.count()
    from reviewlens.operators import reviews as rv
    loaded = rv.reviews_to_load(rv.typed_reviews(t.fetched_reviews), t.store_reviews).count()
    assert reviews.count() == stored + loaded
    # running the same refresh again adds nothing
    refresh.incremental_refresh(spark, t, wh)
    assert wh.read("reviews").count() == stored + loaded
    # stored reviews are never copied: the table lists the original folder plus new ones
    runs = wh.tables()["reviews"]
    assert runs[0] == f"{sf001}/store_reviews.parquet" and len(runs) == 3
    full = refresh.Warehouse(spark, str(tmp_path / "full"))
    refresh.full_refresh(spark, t, full.folder)
    assert full.read("products").select("product_key").distinct().count() == \
        full.read("products").count()
    assert full.read("product_summary").agg(F.sum("reviews")).collect()[0][0] == \
        full.read("reviews").count()


def test_missing_tables_are_loaded_in_full(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    assert not wh.has("comments")
    refresh.incremental_refresh(spark, t, wh)
    assert wh.read("comments").count() == refresh.fo.build_comments(
        t.forum_threads, mt.query_matches(t.text_vectors), 10).count()
    assert wh.read("reviews").count() >= t.store_reviews.count()


def test_snapshot_restore_round_trip(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    tables = {"products": t.product_history, "reviews": t.store_reviews, "forum_threads": t.forum_threads}
    root = str(tmp_path / "snaps")
    refresh.snapshot(spark, tables, root, "20240101T000000Z-a")
    refresh.snapshot(spark, tables, root, "20240102T000000Z-b")
    assert refresh.latest_snapshot(spark, root) == "20240102T000000Z-b"
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    report = {(r.table_name, r.measure): r.rows for r in refresh.restore(
        spark, root, wh).collect()}
    assert report[("reviews", "rows")] == t.store_reviews.count()
    back = spark.read.parquet(f"{root}/20240101T000000Z-a/reviews")
    assert back.exceptAll(t.store_reviews).count() == 0
    with pytest.raises(Exception):
        refresh.snapshot(spark, {"reviews": t.store_reviews}, root, "20240101T000000Z-a")


def test_review_versions_are_never_rewritten(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    target = str(tmp_path / "versions")
    first = spark_rows(refresh.write_review_versions(spark, t.product_refreshes, t.store_reviews,
                                                     target))
    files = sorted(str(f) for f in (tmp_path / "versions").rglob("*.parquet"))
    second = spark_rows(refresh.write_review_versions(spark, t.product_refreshes,
                                                      t.store_reviews, target))
    assert first == second
    assert sorted(str(f) for f in (tmp_path / "versions").rglob("*.parquet")) == files


def test_interrupted_review_versions_are_completed(spark, sf001, tmp_path, monkeypatch):
    t, target = Tables(spark, sf001), str(tmp_path / "versions")
    append = refresh.store.append

    def stop_before_listing(df, table, run=None):
        if table.endswith("/saved"):
            raise OSError("interrupted")
        return append(df, table, run)

    monkeypatch.setattr(refresh.store, "append", stop_before_listing)
    with pytest.raises(OSError):
        refresh.write_review_versions(spark, t.product_refreshes, t.store_reviews, target)
    monkeypatch.undo()
    saved = refresh.write_review_versions(spark, t.product_refreshes, t.store_reviews, target)
    largest = saved.orderBy(F.desc("reviews")).first()
    expected = t.store_reviews.where(F.col("product_key") == largest.product_key)
    found = refresh.saved_version(spark, target, largest.product_key, largest.version)
    assert largest.reviews == found.count() > 0
    assert found.select(*expected.columns).exceptAll(expected).count() == 0


def test_blocked_search_equals_a_plain_loop(spark):
    pick = random.Random(5)
    vectors = [[pick.choice([-1.0, 0.0, 0.5, 3.0]) for _ in range(3)] for _ in range(60)]
    vectors = [v for v in vectors if any(v)]
    rows = [(i, i % 3, pick.randint(0, 3), v) for i, v in enumerate(vectors)]
    schema = "vec_id long, cell int, position long, embedding array<float>"
    queries, titles = rows[:20], rows[20:]

    def rank(query, title):
        (_, _, _, a), (vec_id, _, position, b) = query, title
        cosine = sum(x * y for x, y in zip(a, b)) / math.dist(a, [0] * 3) / math.dist(b, [0] * 3)
        return -round(cosine, 9), position, vec_id

    for keys in ([], ["cell"]):
        found = mt.blocked_top1(spark.createDataFrame(queries, schema), spark.createDataFrame(titles, schema),
                                keys, block_rows=4).collect()
        expected = {q[0]: min(rank(q, t) for t in titles if not keys or t[1] == q[1]) for q in queries}
        assert {r.query_vec_id: round(-r.score, 9) for r in found} == {q: best[0] for q, best in expected.items()}
        assert len(found) == len(queries)


def test_a_block_of_equal_titles_takes_little_memory():
    rows = 3000
    block = pd.DataFrame({"vec_id": np.arange(rows), "position": np.arange(rows)[::-1] // 2, "norm": 5.0,
                          "embedding": [np.array([3, 4], np.float32)] * rows})
    tracemalloc.start()
    best = mt._best_in_block(block, block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best["query_vec_id"].tolist() == list(range(rows))
    assert set(zip(best["cand_vec_id"], best["cand_position"], best["score"])) == {(rows - 2, 0, 1.0)}
    assert peak < 150 << 20


def test_reruns_change_nothing(spark, sf001, tmp_path):
    from reviewlens.operators import products as pr
    from reviewlens.plans import reviews as review_jobs
    t = Tables(spark, sf001)
    target, quarantine = str(tmp_path / "reviews"), str(tmp_path / "rejects")
    first = review_jobs.load_reviews(spark, t.fetched_reviews, t.store_reviews, target,
                                     quarantine)
    assert first.count() > 0
    rejects = spark.read.parquet(quarantine).count()
    second = review_jobs.load_reviews(spark, t.fetched_reviews, t.store_reviews, target,
                                      quarantine)
    assert rejects > 0 and spark.read.parquet(quarantine).count() == rejects
    assert second.count() == 0
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    once = refresh.write_all(wh, refresh.upserted_products(wh, t.product_refreshes))
    rows_once = spark_rows(once["products"])
    assert rows_once == spark_rows(pr.upsert_products(t.product_history, t.product_refreshes))
    twice = refresh.write_all(wh, refresh.upserted_products(wh, t.product_refreshes))
    assert spark_rows(twice["products"]) == rows_once
    comments = refresh.fo.build_comments(t.forum_threads, mt.query_matches(t.text_vectors), 10)
    c1 = spark_rows(refresh.append_comments(wh, comments))
    c2 = spark_rows(refresh.append_comments(wh, comments))
    assert c1 == c2


def test_failed_refresh_leaves_old_tables_readable(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    before_products = spark_rows(wh.read("products"))
    before_tables = wh.tables()
    # made-up broken batch: every product key twice
    broken = t.product_history.unionByName(t.product_history)
    base = refresh.stage(wh, {"products": broken}, appends={"reviews": t.store_reviews})
    with pytest.raises(RuntimeError, match="integrity"):
        refresh.finish_refresh(wh, base)
    assert spark_rows(wh.read("products")) == before_products
    assert wh.tables() == before_tables
    assert not wh.has("product_summary")


def test_incremental_state_equals_full_recompute(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    # two refreshes: the first builds the states from all reviews, the second merges
    # the states with only its appended rows (a made-up second fetch run: the same
    # pages with every review id changed)
    refresh.incremental_refresh(spark, t, wh)

    class Shifted:
        def __init__(self, base):
            self._base = base

        def __getattr__(self, name):
            df = getattr(self._base, name)
            if name == "fetched_reviews":
                return df.withColumn("review_ref", F.concat("review_ref", F.lit("ff")))
            return df

    refresh.incremental_refresh(spark, Shifted(t), wh)
    reviews, products = wh.read("reviews"), wh.read("products")
    assert spark_rows(wh.read("product_summary")) == spark_rows(m.product_summary(reviews))
    assert spark_rows(wh.read("daily_metrics")) == \
        spark_rows(m.daily_aggregates(m.tracked_reviews(reviews, products)))
    assert spark_rows(wh.read("cumulative_avg_nps")) == \
        spark_rows(m.cumulative_avg_nps(reviews, products))


def _all_rows(wh):
    return {name: spark_rows(wh.read(name)) for name in wh.tables() if name != refresh.SUMMED}


def test_second_full_refresh_equals_the_first(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    refresh.full_refresh(spark, t, wh.folder)
    first = _all_rows(wh)
    refresh.full_refresh(spark, t, wh.folder)
    assert _all_rows(wh) == first


def test_refresh_after_restore_equals_the_first_refresh(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    names = ("product_history", "store_reviews", "forum_threads")
    refresh.snapshot(spark, dict(zip(("products", "reviews", "forum_threads"), (getattr(t, n) for n in names))),
                     str(tmp_path / "snaps"))
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    refresh.incremental_refresh(spark, t, wh)
    first = _all_rows(wh)
    refresh.restore(spark, str(tmp_path / "snaps"), wh)
    assert wh.read("product_summary").agg(F.sum("reviews")).first()[0] == t.store_reviews.count()
    refresh.incremental_refresh(spark, t, wh)
    again = _all_rows(wh)
    assert {name: again[name] for name in first} == first


def test_only_ratings_from_one_to_five_count_for_nps(spark):
    rows = spark.createDataFrame([(r,) for r in (0, 1, 2, 3, 4, 5, 7, None)], "rating int")
    assert tuple(rows.agg(m.promoters(), m.detractors()).first()) == (2, 2)


def test_running_nps_of_a_key_with_two_titles(spark):
    rows = spark.createDataFrame([("k", "One", "2024-01-01", 5), ("k", "Two", "2024-01-02", 1)],
                                 "product_key string, product string, day string, rating int")
    reviews = rows.select("*", F.col("day").cast("date").alias("review_date"), F.lit(True).alias("recommendation"))
    found = m.product_cumulative_avg_nps(reviews, "k").orderBy("review_date").collect()
    assert [r.cumulative_avg_nps for r in found] == [100.0, 0.0]


def test_page_url_with_a_line_break(spark):
    from reviewlens.functions.text import page_url
    row = spark.createDataFrame([("a=b\nc=1", 7)], "url string, page int").select(page_url("url", "page")).first()
    assert row[0] == "a=b\nc=7"
