"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["product_history", "product_refreshes", "store_reviews", "fetched_reviews",
          "review_pages", "forum_threads", "comment_labels", "search_interest",
          "watch_entries", "text_vectors"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def spark_rows(df, ordered=False):
    cols = df.columns
    recs = [r.asDict() for r in df.collect()]
    rows = rows_of(recs, cols)
    return rows if ordered else sorted(rows, key=_key)


def duck_rows(root, sql, columns, ordered=False):
    pdf = duck(root).execute(sql).df()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = rows_of(pdf.to_dict("records"), columns)
    return rows if ordered else sorted(rows, key=_key)


def assert_same(df, root, sql, ordered=False):
    got = spark_rows(df, ordered)
    want = duck_rows(root, sql, df.columns, ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
