"""Text rules against plain-Python statements of the same rules, on generated input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.functions import text as tx
from tests.oracle import spark_rows

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SPACES = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", " ",
          " ", " ", " ", " ", "　"]
pieces = st.text(alphabet=st.sampled_from(["a", "B", "é", "😀", "日", ",", "\\", "n", "'",
                                           '"', "’", *SPACES]), max_size=60)


def _clean(body):
    if body is None:
        return None
    b = body.replace('"', "").replace("'", "")
    b = b.replace("\\n", "\n").replace("’", "").replace(",", "")
    return b.replace("\n", "")


@SETTINGS
@given(bodies=st.lists(st.one_of(st.none(), pieces), min_size=1, max_size=10))
def test_body_cleaning_like_python(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(tx.clean_review_body("b")).collect()]
    assert got == [_clean(b) for b in bodies]


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from reviewlens.plans import metrics, reviews, sources
    jobs = [metrics.late_reviews, reviews.build_products, reviews.cascade_delete,
            sources.products_newest_first, reviews.csv_round_trip]
    utc = [spark_rows(j(spark, sf001)) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [spark_rows(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for a, b in zip(utc, other):
        assert a == b
