"""Matches kept up to date equal matches made anew."""

import random

from reviewlens.operators import matching as mt
from reviewlens.plans import matching, refresh
from reviewlens.sources.tables import Tables
from tests.oracle import duck_rows, spark_rows


def made_up_vectors(spark, titles, queries):
    """Random small vectors, many of them equal or opposite."""
    pick = random.Random(9)
    every = [(i, "title" if i < 40 else "query", f"t{i}" if i < 40 else f"q{i % 37}", None, pick.randint(0, 5),
              None if i % 13 == 5 else [float(pick.choice([-1, 0, 1, 2])) for _ in range(3)]) for i in range(120)]
    columns = "vec_id bigint, kind string, text string, anchor bigint, position bigint, embedding array<float>"
    return spark.createDataFrame([row for row in every if row[0] in titles or row[0] in queries], columns)


def test_updated_matches_equal_new_ones(spark):
    old = made_up_vectors(spark, range(0, 25), range(50, 100))
    table, seen = mt.match_table(old), old.where("kind = 'title'").select("vec_id")
    for titles, queries in ((range(0, 25), range(50, 100)), (range(0, 40), range(50, 100)), (range(0, 25), range(40, 120)),
                            (range(5, 40), range(45, 120)), (range(0), range(50, 100)), (range(0, 40), range(0))):
        now = made_up_vectors(spark, titles, queries)
        assert spark_rows(mt.update_matches(table, seen, now)) == spark_rows(mt.match_table(now))


def test_nothing_new_compares_no_vectors(spark, monkeypatch):
    vectors = made_up_vectors(spark, range(0, 25), range(50, 100))
    table, seen = mt.match_table(vectors).checkpoint(), vectors.where("kind = 'title'").select("vec_id")
    compared = spark.sparkContext.accumulator(0)
    best_in_block = mt._best_in_block

    def counting(queries, titles):
        compared.add(len(queries) * len(titles))
        return best_in_block(queries, titles)

    monkeypatch.setattr(mt, "_best_in_block", counting)
    assert mt.update_matches(table, seen, vectors).count() == table.count()
    assert compared.value == 0


def test_moved_queries_take_their_rows_along(spark, sf001):
    t = Tables(spark, sf001)
    moved = refresh.rematch_queries(spark, sf001).collect()
    assert moved and all(r.old_score is None or r.new_score >= r.old_score for r in moved)
    comments, trends = ({r["query"]: r["count"] for r in rows.groupBy("query").count().collect()} for rows in (
        refresh.build_comments_table(spark, sf001), refresh.build_trends_table(spark, sf001)))
    assert all((r.comments, r.trend_rows) == (comments.get(r["query"], 0), trends.get(r["query"], 0)) for r in moved)
    assert any(r.comments for r in moved) or any(r.trend_rows for r in moved)


def test_rematching_updates_the_stored_tables_once(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    before = t.text_vectors.where("kind != 'title' or vec_id % 3 = 0")
    matches = mt.match_table(before)
    named = mt.matched_products(matches)
    refresh.write_all(wh, {**refresh.match_tables(before),
                           "comments": refresh.fo.build_comments(t.forum_threads, named, refresh.TOP_POSTS),
                           "trends": refresh.tr.build_trends(t.search_interest, named, refresh.TRENDS_AS_OF, refresh.TRENDS_MONTHS)})
    assert refresh.rematch(wh, t.text_vectors, t.forum_threads, t.search_interest).count() > 0
    for name, sql in (("matches", matching.MATCHES_TABLE_SQL), ("comments", matching.BUILD_COMMENTS_TABLE_SQL),
                      ("trends", matching.BUILD_TRENDS_TABLE_SQL)):
        rows = wh.read(name)
        assert spark_rows(rows) == duck_rows(sf001, sql, rows.columns)
    tables = wh.tables()
    assert refresh.rematch(wh, t.text_vectors, t.forum_threads, t.search_interest).count() == 0
    assert (wh.tables()["comments"], wh.tables()["trends"]) == (tables["comments"], tables["trends"])
