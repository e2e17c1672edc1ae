"""Table refresh jobs: the stored tables of the review warehouse and how they change.

A warehouse is a folder with one sub-folder per table and one manifest of all current
tables. A refresh writes everything new first and switches readers last, for all tables
at once: a run that fails midway leaves the old tables readable. Jobs never delete what they did not write.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import forum as fo
from reviewlens.operators import keys as k
from reviewlens.operators import matching as mt
from reviewlens.operators import metrics as m
from reviewlens.operators import products as pr
from reviewlens.operators import reviews as rv
from reviewlens.operators import totals as tt
from reviewlens.operators import trends as tr
from reviewlens.operators import watchlist as wl
from reviewlens.operators.pages import unusable_reason
from reviewlens.plans import sentiment
from reviewlens.plans.matching import TOP_POSTS, TRENDS_AS_OF, TRENDS_MONTHS
from reviewlens.sources import html, store
from reviewlens.sources.tables import SCHEMAS, Tables, table_path
from reviewlens.workspace import cut_lineage, fresh_folder, run_id

# Schemas of the warehouse's derived tables.
WAREHOUSE_SCHEMAS = {
    "products": SCHEMAS["product_history"],
    "reviews": SCHEMAS["store_reviews"],
    **{name: SCHEMAS[name] for name in ("forum_threads", "search_interest", "watch_entries")},
    "comments": ("product_key string, review_id string, product string, query string, "
                 "community string, post_title string, post_id string, comment string, "
                 "score bigint, author string"),
    "trends": "trend_date date, query string, product_key string, relevancy int",
    "watchlist": "position int, query string",
    "matches": ("query string, query_vec_id bigint, title_vec_id bigint, product string, "
                "product_key string, score double"),
    "matched_titles": "vec_id bigint",
    "monthly_report": ("product_key string, product string, month date, reviews bigint, avg_rating double, "
                       "nps double, rating_to_date double, comments bigint, top_interest int"),
    "sentiment_summary": ("query string, origin string, total_reviews bigint, "
                          "very_positive bigint, positive bigint, neutral bigint, "
                          "negative bigint, very_negative bigint, none bigint"),
    "key_violations": "table_name string, violation string, rows bigint",
    "rejected_rows": "page_id bigint, position int, url string, reject_reason string",
    "product_versions": "version string",
    "measured_products": "product_key string",
    "summary_state": ("product string, end_date date, start_date date, rows bigint, "
                      "rated bigint, rating_sum bigint, recommended bigint, above_3 bigint, "
                      "below_3 bigint"),
    "daily_state": ("product_key string, product string, review_date date, rows bigint, "
                    "rated bigint, rating_sum bigint, recommended bigint, promoters bigint, "
                    "detractors bigint"),
    "product_summary": ("product_key string, product string, end_date date, start_date date, "
                        "reviews bigint, avg_rating double, recommendation_rate double, "
                        "nps double"),
    "daily_avg_rating": "product_key string, product string, review_date date, avg_rating double",
    "daily_review_count": ("product_key string, product string, review_date date, "
                           "entry_count bigint"),
    "daily_recommendations": ("product_key string, product string, review_date date, "
                              "recommendations bigint"),
    "daily_nps": "product_key string, product string, review_date date, daily_nps double",
    "cumulative_avg_nps": ("product_key string, product string, review_date date, "
                           "cumulative_avg_nps double"),
    "cumulative_avg_rating": ("product_key string, product string, review_date date, "
                              "review_id string, cumulative_avg_rating double"),
    "cumulative_recommendations": ("product_key string, product string, review_date date, "
                                   "review_id string, cumulative_recommendations bigint"),
    "daily_metrics": ("product_key string, product string, review_date date, avg_rating double, "
                      "entry_count bigint, ratings bigint, recommendations bigint, "
                      "daily_nps double"),
}
BASE_TABLES = ("products", "reviews", "comments", "product_summary")
METRIC_TABLES = ("daily_avg_rating", "daily_review_count", "daily_recommendations", "daily_nps",
                 "cumulative_avg_nps", "cumulative_avg_rating", "cumulative_recommendations")


# After all days.
NEVER = "never"

# What a data file should hold, in bytes.
FILE_BYTES = 256 << 20

# Not a table: the review folders that the stored totals (the two state tables) cover.
SUMMED = "summed_reviews"
# Tables that read their columns from the same folders, with one row per product-day or per review.
DAY_TABLES = ("daily_metrics", "daily_avg_rating", "daily_review_count", "daily_recommendations", "daily_nps",
              "cumulative_avg_nps")
REVIEW_TOTALS = ("cumulative_avg_rating", "cumulative_recommendations")
# What is derived from reviews and products alone.
REBUILT_TABLES = (*METRIC_TABLES, "daily_metrics", "product_summary", "summary_state", "daily_state",
                  "measured_products", SUMMED)


class Warehouse:
    """The current tables below one folder.

    Every write goes to a folder of its own, and one manifest lists the folders of all
    current tables. Replacing a table lists its new folder alone; appending lists the new
    one after the others, so stored rows are never copied.

    A job that writes what it derives from stored tables works on a ``held`` warehouse. This
    keeps showing the tables as they were when the job started, apart from the job's own
    changes, and refuses to switch them once another job has."""

    def __init__(self, spark: SparkSession, folder: str, switch: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.switch = switch

    def held(self) -> Warehouse:
        if self.switch is not None:
            return self
        return Warehouse(self.spark, self.folder, store.last_switch(self.spark, self.folder))

    def is_current(self) -> bool:
        return self.switch in (None, store.last_switch(self.spark, self.folder))

    def tables(self) -> dict[str, list[str]]:
        return store.tables_at(self.spark, self.folder, self.held().switch)

    def switch_to(self, tables: dict[str, list[str]]) -> None:
        start = self.held().switch
        store.switch_tables(self.spark, self.folder, tables, start)
        if self.switch is not None:
            self.switch = start + 1

    def has(self, name: str) -> bool:
        return name in self.tables()

    def load(self, name: str, paths: list[str]) -> DataFrame:
        """The rows of some listed folders, without the days that later folders replace."""
        ends: dict[str, list[str]] = {}
        for folder, _, end in map(store.days_of, paths):
            ends.setdefault(end, []).append(folder)
        rows = None
        for end, folders in ends.items():
            part = self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*folders)
            if end:
                part = part.where(F.col("review_date").isNull() | (F.col("review_date") < F.lit(end).cast("date")))
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def read(self, name: str) -> DataFrame | None:
        paths = self.tables().get(name)
        return self.load(name, paths) if paths else None


def _counts(named: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, rows) row per frame; each count is a partial aggregate."""
    out = None
    for name, df in named.items():
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


class Staged:
    """Tables that are written but not yet visible: the folders of each table, and which of
    them hold appended rows."""

    def __init__(self, wh: Warehouse, paths: dict[str, list[str]], added: dict[str, str] | None = None):
        self.paths = paths
        self.added = added or {}
        self.written = {name: wh.load(name, folders) for name, folders in paths.items()}


def stage(wh: Warehouse, tables: dict[str, DataFrame],
          appends: dict[str, DataFrame] | None = None) -> Staged:
    """Write every replaced table and every appended batch to a new folder, without
    switching readers. ``written`` holds the tables as readers will see them."""
    new = {name: f"{wh.folder}/{name}/{run_id()}" for name in [*tables, *(appends or {})]}
    for name, df in {**tables, **(appends or {})}.items():
        df.write.mode("errorifexists").parquet(new[name])
    earlier = wh.tables() if appends else {}
    paths = {name: [*(earlier.get(name, []) if name in (appends or {}) else []), path]
             for name, path in new.items()}
    return Staged(wh, paths, {name: new[name] for name in appends or {}})


def publish(wh: Warehouse, *staged: Staged, discard: bool = False) -> None:
    """Switch readers to all staged tables at once. Other tables stay as they are, or go if
    ``discard`` is set."""
    tables = {} if discard else wh.tables()
    for st in staged:
        tables |= st.paths
        if "summary_state" in st.paths:
            tables[SUMMED] = []
    if tables.get(SUMMED) == []:
        tables[SUMMED] = tables.get("reviews", [])
    wh.switch_to(tables)


def write_all(wh: Warehouse, tables: dict[str, DataFrame],
              check: Callable[[dict[str, DataFrame]], None] | None = None,
              appends: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Stage every table, optionally check the staged data, then publish them all."""
    wh = wh.held()
    st = stage(wh, tables, appends)
    if check is not None:
        check(st.written)
    publish(wh, st)
    return st.written


def compact(wh: Warehouse, name: str, file_bytes: int = FILE_BYTES) -> bool:
    """Merge the small files that appends leave in a table, once they are over twice as many as
    their data needs. Readers switch when the merged files are complete. Rows that other jobs
    append meanwhile stay; if one replaces the table, the merged files are not used. Returns
    whether anything was merged."""
    sizes = {path: store.file_sizes(wh.spark, store.days_of(path)[0]) for path in wh.tables().get(name, [])}
    small = [path for path, files in sizes.items() if sum(files) < len(files) * file_bytes / 2]
    needed = max(1, -(-sum(sum(sizes[path]) for path in small) // file_bytes))
    if sum(len(sizes[path]) for path in small) <= 2 * needed:
        return False
    merged = f"{wh.folder}/{name}/{run_id()}"
    wh.load(name, small).repartition(needed).write.mode("errorifexists").parquet(merged)
    while True:
        now = Warehouse(wh.spark, wh.folder).held()
        tables = now.tables()
        if not set(small) <= set(tables.get(name, [])):
            return False
        for listed in (name, SUMMED) if name == "reviews" else (name,):
            # The stored totals cover all merged folders, or are computed anew.
            paths = tables.get(listed, [])
            tables[listed] = [merged if path == small[0] else path for path in paths if path not in small[1:]]
            if listed == SUMMED and not set(small) <= set(paths):
                del tables[SUMMED]
        try:
            now.switch_to(tables)
            return True
        except store.Overtaken:
            continue


def first_changed_day(wh: Warehouse, base: Staged, daily_state: DataFrame) -> str | None:
    """The first day whose metrics differ from the stored ones after reviews were added: the first
    day of the added reviews, or of any product that is tracked now and was not, or the reverse.
    ``NEVER`` if none do; None if reviews without a date do, which precede all days."""
    keys = [rows.select("product_key").distinct() for rows in (wh.read("measured_products"), base.written["products"])]
    switched = keys[0].join(keys[1], "product_key", "left_anti").unionByName(
        keys[1].join(keys[0], "product_key", "left_anti"))
    changed = wh.load("reviews", [base.added["reviews"]]).select("review_date").unionByName(
        daily_state.join(switched, "product_key", "left_semi").select("review_date"))
    rows, dated, first = changed.agg(F.count(F.lit(1)), F.count("review_date"),
                                     F.min("review_date").cast("string")).first()
    return None if dated < rows else first or NEVER


def stage_metrics(wh: Warehouse, reviews: DataFrame, products: DataFrame, daily_state: DataFrame,
                  first_day: str | None = None) -> Staged:
    """Stage the seven metric tables for ``reviews`` of ``products``, from the stored totals of all
    days. Tables with the same rows share their folders: one pass over the days gives the daily
    tables and the running NPS, one over the reviews the other two. With ``first_day``, the stored
    tables keep their rows of earlier days and only later ones are written."""
    stored = wh.tables()
    keys = products.select("product_key").distinct()
    if first_day == NEVER:
        paths = {name: stored[name] for name in (*DAY_TABLES, *REVIEW_TOTALS)}
    else:
        days = m.cumulative_avg_nps_from_daily(m.daily_from_state(daily_state, products))
        if first_day is not None:
            days = days.where(F.col("review_date") >= F.lit(first_day).cast("date"))
        # the stored running count of recommendations is one across all tracked products
        totals = tt.running_totals(m.tracked_reviews(reviews, keys), m.tracked_reviews(daily_state, keys), first_day)
        paths = {}
        for names, rows in ((DAY_TABLES, days), (REVIEW_TOTALS, totals)):
            folder = f"{wh.folder}/{names[0]}/{run_id()}"
            rows.write.mode("errorifexists").parquet(folder)
            for name in names:
                paths[name] = [folder] if first_day is None else store.replaced_from(stored[name], folder, first_day)
    return Staged(wh, {**paths, **stage(wh, {"measured_products": keys}).paths})


def materialize_metrics(wh: Warehouse) -> dict[str, DataFrame]:
    """Rewrite the seven metric tables from the current reviews and products, provided
    the base tables exist."""
    wh = wh.held()
    missing = [t for t in ("products", "reviews") if not wh.has(t)]
    if missing:
        raise RuntimeError(f"cannot build metrics, missing base tables: {missing}")
    reviews = wh.read("reviews")
    days = stage(wh, {"daily_state": m.daily_state(reviews)}).written["daily_state"]
    staged = stage_metrics(wh, reviews, wh.read("products"), days)
    publish(wh, staged)
    return {name: staged.written[name] for name in METRIC_TABLES}


def integrity_check(wh: Warehouse, written: dict[str, DataFrame]) -> Staged:
    """Stage a report of the key violations of a set of tables. Orphan rows are only
    reported; null or duplicate product keys refuse the whole set."""
    children = {n: written[n] for n in ("reviews", "comments", "product_summary") if n in written}
    report = stage(wh, {"key_violations": k.integrity_violations(written["products"], children,
                                                                 "products")})
    bad = (report.written["key_violations"]
           .where((F.col("violation") != "orphan") & (F.col("rows") > 0)).collect())
    if bad:
        raise RuntimeError(f"integrity violations: {[tuple(r) for r in bad]}")
    return report


def products_from_refreshes(incoming: DataFrame) -> DataFrame:
    """A fresh product dimension: the latest incoming row per key, added when refreshed."""
    latest = pr.latest_change_per_key(incoming)
    return latest.select("product_key", "product", "version", "url", "refreshed_at",
                         F.col("refreshed_at").alias("added_at"))


def full_refresh(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Discard earlier data: rebuild products, reviews, comments, trends, watchlist, the
    summary and all metrics from one run's raw inputs into ``target``. Every table is
    staged first; readers switch only after all writes succeeded and the key check
    passed."""
    wh = Warehouse(spark, target).held()
    matching = stage(wh, match_tables(t.text_vectors))
    matches = mt.matched_products(matching.written["matches"])
    typed = rv.typed_reviews(t.fetched_reviews)
    reviews = rv.first_per_key(rv.accepted(typed).select("fetch_id", *rv.REVIEW_COLUMNS), rv.KEY) \
        .select(*rv.REVIEW_COLUMNS)
    base = stage(wh, {
        "products": products_from_refreshes(t.product_refreshes),
        "product_versions": t.product_refreshes.select("version").distinct(),
        "reviews": reviews,
        "comments": fo.build_comments(t.forum_threads, matches, TOP_POSTS),
        "trends": tr.build_trends(t.search_interest, matches, TRENDS_AS_OF, TRENDS_MONTHS),
        "watchlist": wl.update_watchlist(t.watch_entries),
    })
    return finish_refresh(wh, base, also=[matching], discard=True)


def stage_totals(wh: Warehouse, base: Staged) -> list[Staged]:
    """Stage the summary and metric tables of staged reviews and products. If the stored
    totals cover exactly the reviews before this run's appended ones, only those are added."""
    reviews, products, tables = base.written["reviews"], base.written["products"], wh.tables()
    added = base.added.get("reviews")
    continued = bool(added and tables.get(SUMMED) and base.paths["reviews"] == [*tables[SUMMED], added])
    if continued:
        new = wh.load("reviews", [added])
        states = {"summary_state": m.merge_summary_state(wh.read("summary_state"), m.summary_state(new)),
                  "daily_state": m.merge_daily_state(wh.read("daily_state"), m.daily_state(new))}
    else:
        states = {"summary_state": m.summary_state(reviews), "daily_state": m.daily_state(reviews)}
    state = stage(wh, states)
    summary = stage(wh, {"product_summary": m.summary_from_state(state.written["summary_state"])})
    days = state.written["daily_state"]
    first_day = first_changed_day(wh, base, days) if continued and "measured_products" in tables else None
    return [state, summary, stage_metrics(wh, reviews, products, days, first_day)]


def finish_refresh(wh: Warehouse, base: Staged, extra: dict[str, DataFrame] | None = None,
                   also: list[Staged] | None = None, discard: bool = False) -> DataFrame:
    """Stage the summary and metrics of staged base tables, check keys, publish all at once."""
    totals = stage_totals(wh, base)
    written = {name: df for st in totals for name, df in st.written.items()}
    shown = {**base.written, **(extra or {}), **{name: df for name, df in written.items()
                                                 if name in ("product_summary", *METRIC_TABLES)}}
    report = integrity_check(wh, shown)
    publish(wh, base, *totals, report, *(also or []), discard=discard)
    return _counts(shown)


def seed_warehouse(spark: SparkSession, t: Tables, target: str) -> Warehouse:
    """A warehouse whose current tables are the stored base tables below ``t``, as they lie."""
    wh = Warehouse(spark, target)
    publish(wh, Staged(wh, {"products": [table_path(t.root, "product_history")],
                            "reviews": [table_path(t.root, "store_reviews")]}))
    return wh


def match_tables(vectors: DataFrame, wh: Warehouse | None = None) -> dict[str, DataFrame]:
    """The table of matches, and the titles that it has seen. If the warehouse holds both, only
    new texts are compared with all titles, and new titles with all texts."""
    stored, seen = (wh.read("matches"), wh.read("matched_titles")) if wh else (None, None)
    matches = mt.match_table(vectors) if stored is None or seen is None else mt.update_matches(stored, seen, vectors)
    return {"matches": matches, "matched_titles": vectors.where("kind = 'title'").select("vec_id")}


def moved_queries(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """The query texts that had a match and now have another one, with both matches."""
    if before is None:
        return after.limit(0).withColumns({"old_product": F.col("product"), "old_score": F.col("score")})
    old = before.select("query", F.col("title_vec_id").alias("old_title"), F.col("product").alias("old_product"),
                        F.col("score").alias("old_score"))
    return cut_lineage(after.join(old, "query").where(~F.col("title_vec_id").eqNullSafe(F.col("old_title"))))


def with_new_product(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """``rows`` of query texts with the product that moved texts match now."""
    named = [name for name in ("product_key", "product") if name in rows.columns]
    now = moved.select("query", F.lit(True).alias("moved"), *(F.col(name).alias(f"new_{name}") for name in named))
    return rows.join(now, "query", "left").select(*(
        F.when(F.col("moved"), F.col(f"new_{name}")).otherwise(F.col(name)).alias(name) if name in named else name
        for name in rows.columns))


def rematch(wh: Warehouse, vectors: DataFrame, threads: DataFrame, interest: DataFrame) -> DataFrame:
    """Match query texts to titles that are new since the last match. Texts that one of these fits
    better move to it, with their comments and interest rows, which are built again for the moved
    texts alone. All tables switch at once, and a rerun moves nothing. Returns the moved texts."""
    wh = wh.held()
    matching = stage(wh, match_tables(vectors, wh))
    matches = matching.written["matches"]
    moved = moved_queries(wh.read("matches"), matches)
    now = mt.matched_products(moved)
    texts = moved.select("query")
    rebuilt = {"comments": fo.build_comments(threads.join(texts, "query", "left_semi"), now, TOP_POSTS),
               "trends": tr.build_trends(interest.join(texts, "query", "left_semi"), now, TRENDS_AS_OF, TRENDS_MONTHS)}
    rebuilt = {name: cut_lineage(rows) for name, rows in rebuilt.items()}
    kept = {name: wh.read(name).join(texts, "query", "left_anti").select(*rows.columns)
            for name, rows in rebuilt.items()}
    publish(wh, matching, *([] if moved.isEmpty() else [stage(wh, {
        name: kept[name].unionByName(rows) for name, rows in rebuilt.items()})]))
    counts = [rows.groupBy("query").agg(F.count(F.lit(1)).alias(name)) for name, rows in
              (("comments", rebuilt["comments"]), ("trend_rows", rebuilt["trends"]))]
    return moved.join(counts[0], "query", "left").join(counts[1], "query", "left").select(
        "query", "old_product", F.col("product").alias("new_product"), "old_score", F.col("score").alias("new_score"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("comments", "trend_rows")))


def incremental_refresh(spark: SparkSession, t: Tables, wh: Warehouse) -> DataFrame:
    """Refresh tracked products or add new ones: upsert products, append unseen reviews
    and comments, and rebuild the summary, trends and metrics. A missing base table is
    loaded in full; tables that exist are only extended."""
    wh = wh.held()
    matching = stage(wh, match_tables(t.text_vectors, wh))
    matches = mt.matched_products(matching.written["matches"])
    typed = rv.typed_reviews(t.fetched_reviews)
    new_comments = fo.build_comments(t.forum_threads, matches, TOP_POSTS)
    tables: dict[str, DataFrame] = {}

    tables.update(upserted_products(wh, t.product_refreshes))

    appends: dict[str, DataFrame] = {}
    stored_reviews = wh.read("reviews")
    if stored_reviews is None:
        stored_reviews = spark.createDataFrame([], SCHEMAS["store_reviews"])
    appends["reviews"] = rv.reviews_to_load(typed, stored_reviews)

    stored_comments, moved = wh.read("comments"), moved_queries(wh.read("matches"), matching.written["matches"])
    if stored_comments is None:
        appends["comments"] = new_comments
    else:
        unseen = k.new_rows(new_comments, stored_comments, ["query", "review_id"]).select(*stored_comments.columns)
        if moved.isEmpty():
            appends["comments"] = unseen
        else:
            tables["comments"] = with_new_product(stored_comments, moved).unionByName(unseen)

    trends, trends_table = stage_trends(
        wh, tr.build_trends(t.search_interest, matches, TRENDS_AS_OF, TRENDS_MONTHS))
    base = stage(wh, tables, appends=appends)
    return finish_refresh(wh, base, {"trends": trends_table},
                          [matching, trends] if trends else [matching])


def upserted_products(wh: Warehouse, incoming: DataFrame) -> dict[str, DataFrame]:
    """The new product table and the versions taken in so far (stored ones included),
    so rerunning the same incoming rows changes nothing."""
    stored, seen = wh.read("products"), wh.read("product_versions")
    if stored is None:
        products = products_from_refreshes(incoming)
        known = incoming.select("version")
    else:
        products = pr.upsert_products(stored, incoming, seen)
        known = stored.select("version").unionByName(incoming.select("version"))
    if seen is not None:
        known = known.unionByName(seen)
    return {"products": products, "product_versions": known.distinct()}


def stage_trends(wh: Warehouse, trends: DataFrame) -> tuple[Staged | None, DataFrame]:
    """Stage a replacement trends table, unless no row qualifies and a table exists: then
    nothing is staged and the old table stays. Returns the staging and the table readers
    will see."""
    st = stage(wh, {"trends": trends})
    written = st.written["trends"]
    if written.isEmpty() and wh.has("trends"):
        return None, wh.read("trends")
    return st, written


def write_trends(wh: Warehouse, trends: DataFrame) -> dict[str, DataFrame]:
    """Replace the trends table, unless no row qualifies: then the old table stays."""
    st, table = stage_trends(wh, trends)
    if st is not None:
        publish(wh, st)
    return {"trends": table}


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
             snapshot_id: str | None = None) -> DataFrame:
    """Copy every table whole under ``root/<snapshot_id>/`` and list the snapshot once all
    copies exist. Snapshot ids sort by time; old ones are never touched."""
    snapshot_id = snapshot_id or run_id()
    copies = {}
    for name, df in tables.items():
        path = f"{root}/{snapshot_id}/{name}"
        df.write.mode("errorifexists").parquet(path)
        copies[name] = spark.read.schema(df.schema).parquet(path)
    list_snapshot(spark, {name: [f"{root}/{snapshot_id}/{name}"] for name in tables}, root, snapshot_id)
    return _counts(copies)


def list_snapshot(spark: SparkSession, folders: dict[str, list[str]], root: str, snapshot_id: str | None = None) -> None:
    """Keep the folders of some tables as a snapshot. Written folders never change, so a snapshot
    of a warehouse's tables needs no copy of them."""
    path = f"{root}/{snapshot_id or run_id()}.json"
    if not store.write_once(spark, path, json.dumps(folders)):
        raise RuntimeError(f"the snapshot {path} exists already")


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot."""
    return max(store.listed(spark, root), default=None)


def restore(spark: SparkSession, root: str, wh: Warehouse, snapshot_id: str | None = None) -> DataFrame:
    """Make the latest (or a named) snapshot the current tables, report key violations, and
    rebuild the summary and metrics. Comments are rebuilt from threads if the snapshot holds only
    these. No other table stays. Reports row counts and violations of the restored tables."""
    snapshot_id = snapshot_id or latest_snapshot(spark, root)
    if snapshot_id is None:
        raise RuntimeError(f"no snapshot under {root}")
    wh = wh.held()
    folders = store.read_listing(spark, f"{root}/{snapshot_id}")
    # the restored tables are the snapshot's own files, listed rather than copied
    base = Staged(wh, {name: paths for name, paths in folders.items() if name not in REBUILT_TABLES})
    totals = stage_totals(wh, base)
    matches = wh.read("matches") if "matches" not in folders else None
    if matches is not None and "forum_threads" in folders and "comments" not in folders:
        totals.append(stage(wh, {"comments": fo.build_comments(
            base.written["forum_threads"], mt.matched_products(matches), TOP_POSTS)}))
        totals.append(Staged(wh, {name: paths for name, paths in wh.tables().items()
                                  if name in ("matches", "matched_titles")}))
    violations = k.integrity_violations(base.written["products"], {"reviews": base.written["reviews"]},
                                        "products")
    publish(wh, base, *totals, discard=True)
    shown = {**base.written, **{name: df for st in totals for name, df in st.written.items()
                                if name in ("comments", "product_summary", *METRIC_TABLES)}}
    counts = _counts(shown).select("table_name", F.lit("rows").alias("measure"), "rows")
    return counts.unionByName(violations.select(
        "table_name", F.col("violation").alias("measure"), "rows"))


def guarded_refresh(spark: SparkSession, t: Tables, wh: Warehouse, snapshots: str) -> DataFrame:
    """One refresh with its safety net: a snapshot of all tables before it and one after. If the
    refresh or its snapshot fails, the latest snapshot becomes the current tables again, its
    metrics are rebuilt, and the error is raised. Tables that another job has switched meanwhile
    are left alone. Returns the row count of each stored table."""
    wh = wh.held()
    if wh.tables():
        list_snapshot(spark, wh.tables(), snapshots)
    try:
        counts = incremental_refresh(spark, t, wh)
        list_snapshot(spark, wh.tables(), snapshots)
    except Exception:
        if wh.is_current() and latest_snapshot(spark, snapshots) is not None:
            restore(spark, snapshots, wh)
        raise
    return counts.where(F.col("table_name").isin(*BASE_TABLES, "trends", *METRIC_TABLES))


def load_pages(spark: SparkSession, pages: DataFrame, wh: Warehouse) -> DataFrame:
    """Append the reviews of fetched pages that the warehouse does not hold yet, together
    with their products if these are new. Unusable pages (with a null position) and malformed
    items go to the quarantine table ``rejected_rows``. All three tables switch at once; a rerun
    appends nothing. Returns the appended reviews."""
    wh = wh.held()
    products, reviews = (rows if rows is not None else spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
                         for name, rows in ((name, wh.read(name)) for name in ("products", "reviews")))
    facts = cut_lineage(html.extract_page_facts(pages).select(
        "page_id", "url", "title", "items", unusable_reason().alias("reject_reason")))
    fetched = html.review_fields(facts.where("reject_reason is null"), pages)
    typed = rv.typed_reviews(fetched)
    items = rv.rejected(typed).select("fetch_id.page_id", "position", "url", "reject_reason")
    rejects = facts.where("reject_reason is not null").select(
        "page_id", F.lit(None).cast("int").alias("position"), "url", "reject_reason").unionByName(items)
    held = wh.read("rejected_rows")
    if held is not None:
        rejects, held = rejects.alias("r"), held.alias("h")
        rejects = rejects.join(held, (F.col("r.page_id") == F.col("h.page_id"))
                               & F.col("r.position").eqNullSafe(F.col("h.position")), "left_anti")
    st = stage(wh, {}, appends={
        "reviews": rv.reviews_to_load(typed, reviews),
        "products": k.new_rows(pr.products_of_reviews(rv.accepted(typed)), products,
                               ["product_key"]).select(*products.columns),
        "rejected_rows": rejects})
    publish(wh, st)
    return wh.load("reviews", [st.added["reviews"]])


SAVED_VERSIONS = "product_key string, version string, reviews bigint"


def write_review_versions(spark: SparkSession, refreshes: DataFrame, reviews: DataFrame,
                          target: str) -> DataFrame:
    """Save each refreshed product's whole stored review set under its new version name.

    A run writes all its rows to one new folder below ``target/reviews``, sorted by product,
    and then lists what it saved in ``target/saved``. Only listed versions count, so the next
    run completes one that was interrupted, and a rerun writes nothing. Returns one row per
    refreshed product with its saved row count."""
    chosen = (refreshes.groupBy("product_key")
              .agg(F.max_by("version", F.struct("refreshed_at", "version")).alias("version")))
    todo = chosen.where("product_key is not null")
    saved = store.read_appended(spark, f"{target}/saved", SAVED_VERSIONS)
    if saved is not None:
        todo = todo.alias("c").join(saved.alias("s"), (F.col("c.product_key") == F.col("s.product_key"))
                                    & F.col("c.version").eqNullSafe(F.col("s.version")), "left_anti")
    todo = cut_lineage(todo)
    if not todo.isEmpty():
        order = ["product_key", "review_date", "review_id"]
        run = store.append(reviews.join(todo, on="product_key").repartitionByRange(*order)
                           .sortWithinPartitions(*order), f"{target}/reviews")
        written = store.read_appended(spark, f"{target}/reviews", SCHEMAS["store_reviews"], run)
        counts = written.groupBy("product_key").agg(F.count(F.lit(1)).alias("reviews"))
        store.append(todo.join(counts, on="product_key", how="left")
                     .select("product_key", "version", F.coalesce("reviews", F.lit(0)).alias("reviews")),
                     f"{target}/saved", run)
    saved = store.read_appended(spark, f"{target}/saved", SAVED_VERSIONS)
    if saved is None:
        saved = spark.createDataFrame([], SAVED_VERSIONS)
    return (chosen.alias("c").join(saved.alias("s"), (F.col("c.product_key") == F.col("s.product_key"))
                                   & F.col("c.version").eqNullSafe(F.col("s.version")), "left")
            .select("c.product_key", "c.version", F.coalesce("s.reviews", F.lit(0)).cast("long").alias("reviews")))


def saved_version(spark: SparkSession, target: str, product_key: str, version: str) -> DataFrame:
    """The reviews saved under one version of a product, as they were then."""
    runs = (spark.read.schema(f"{SAVED_VERSIONS}, {store.RUN_COLUMN} string").parquet(f"{target}/saved")
            .where((F.col("product_key") == product_key) & (F.col("version") == version)))
    rows = (spark.read.schema(f"{SCHEMAS['store_reviews']}, {store.RUN_COLUMN} string")
            .parquet(f"{target}/reviews").where(F.col("product_key") == product_key))
    return rows.join(runs.select(store.RUN_COLUMN), on=store.RUN_COLUMN, how="left_semi").drop(store.RUN_COLUMN)


def current_version_reviews(urls: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each URL to refresh: its tracked product, current version and stored reviews
    (status 'ok'; one row with null review fields when it has none), or one row with
    status 'unknown_url'."""
    distinct_urls = urls.select("url").where(F.col("url").isNotNull()).distinct()
    known = distinct_urls.join(products.select("url", "product_key", "version"), on="url",
                               how="left")
    columns = ["url", "product_key", "version", "review_id", "review_date", "rating"]
    found = (reviews.select("product_key", *columns[3:])
             .join(known.where("product_key is not null"), "product_key").select(*columns))
    reviewed = reviews.select("product_key").distinct()
    none = known.join(reviewed, "product_key", "left_anti")
    linked = found.unionByName(none, allowMissingColumns=True)
    ok = F.col("version").isNotNull()
    return linked.select("url", F.when(ok, "ok").otherwise("unknown_url").alias("status"),
                         "product_key", "version", "review_id", "review_date", "rating")


# ---- jobs over a folder of stored tables -------------------------------------------------

SNAPSHOT_TABLES = ("product_history", "store_reviews", "forum_threads", "search_interest",
                   "watch_entries")

CURRENT_VERSION_REVIEWS_SQL = """
SELECT u.url, CASE WHEN p.version IS NOT NULL THEN 'ok' ELSE 'unknown_url' END AS status,
       p.product_key, p.version, r.review_id, r.review_date, r.rating
FROM (SELECT DISTINCT url FROM product_refreshes WHERE url IS NOT NULL) u
LEFT JOIN product_history p ON p.url = u.url
LEFT JOIN store_reviews r ON r.product_key = p.product_key
"""

WRITE_REVIEW_VERSION_SQL = """
WITH c AS (SELECT product_key, version FROM (
             SELECT *, row_number() OVER (PARTITION BY product_key
                                          ORDER BY refreshed_at DESC, version DESC) rn
             FROM product_refreshes) x WHERE rn = 1)
SELECT c.product_key, c.version,
       (SELECT count(*) FROM store_reviews s WHERE s.product_key = c.product_key)::BIGINT AS reviews
FROM c
"""

SNAPSHOT_TABLES_SQL = """
SELECT 'product_history' AS table_name, count(*)::BIGINT AS rows FROM product_history
UNION ALL SELECT 'store_reviews', count(*)::BIGINT FROM store_reviews
UNION ALL SELECT 'forum_threads', count(*)::BIGINT FROM forum_threads
UNION ALL SELECT 'search_interest', count(*)::BIGINT FROM search_interest
UNION ALL SELECT 'watch_entries', count(*)::BIGINT FROM watch_entries
"""


def build_comments_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the comments table into a fresh warehouse and return it as stored."""
    t = Tables(spark, root)
    wh = Warehouse(spark, fresh_folder(spark, "build_comments_table"))
    comments = fo.build_comments(t.forum_threads, mt.query_matches(t.text_vectors, t.forum_threads), TOP_POSTS)
    return append_comments(wh, comments)


def append_comments(wh: Warehouse, comments: DataFrame) -> DataFrame:
    """Append the comments whose (query, review_id) the table does not hold yet; the first
    stored copy of a comment is kept, so a rerun leaves the table unchanged."""
    wh = wh.held()
    stored = wh.read("comments")
    if stored is None:
        fresh = comments
    else:
        fresh = k.new_rows(comments, stored, ["query", "review_id"]).select(*stored.columns)
    return write_all(wh, {}, appends={"comments": fresh})["comments"]


def build_trends_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the trends table of a fresh warehouse and return it as stored."""
    t = Tables(spark, root)
    wh = Warehouse(spark, fresh_folder(spark, "build_trends_table"))
    trends = tr.build_trends(t.search_interest, mt.query_matches(t.text_vectors, t.search_interest),
                             TRENDS_AS_OF, TRENDS_MONTHS)
    return write_trends(wh, trends)["trends"]


def matches_table(spark: SparkSession, root: str) -> DataFrame:
    """Match every query text to a product once and store the matches, for all jobs that
    link query texts to products."""
    wh = Warehouse(spark, fresh_folder(spark, "matches_table"))
    return write_all(wh, {"matches": mt.match_table(Tables(spark, root).text_vectors)})["matches"]


def build_sentiment_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored summary of sentiment classes per forum query. Comments keep the
    class they were labelled with; a trained labeller classes the others."""
    t = Tables(spark, root)
    wh = Warehouse(spark, fresh_folder(spark, "build_sentiment_table"))
    comments = fo.build_comments(t.forum_threads, mt.query_matches(t.text_vectors, t.forum_threads), TOP_POSTS)
    classed = sentiment.classed_comments(cut_lineage(comments.select("query", "review_id")),
                                         t.forum_threads, t.comment_labels)
    return write_all(wh, {"sentiment_summary": fo.sentiment_distribution(classed)})["sentiment_summary"]


def compact_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored reviews month by month to a fresh warehouse, as loads did over the years,
    merge what these leave, and return the whole table."""
    reviews = Tables(spark, root).store_reviews
    wh = Warehouse(spark, fresh_folder(spark, "compact_reviews"))
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    # The calendar bounds this list. A null month comes first.
    for first_day, in sorted(reviews.select(month).distinct().collect(), key=lambda row: str(row[0] or "")):
        write_all(wh, {}, appends={"reviews": reviews.where(month.eqNullSafe(F.lit(first_day)))})
    compact(wh, "reviews")
    rows = wh.read("reviews")
    return reviews if rows is None else rows


def rematch_queries(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Move each query text that fits a recently tracked product better than its old match, with its
    comments and interest rows. Products are recent if tracked at most ``days`` before the last one.
    The warehouse first holds what was matched without them."""
    t = Tables(spark, root)
    wh = Warehouse(spark, fresh_folder(spark, "rematch_queries"))
    last = t.product_history.agg(F.max("added_at").alias("last_added"))
    recent = (t.product_history.join(last, F.col("added_at") >= F.col("last_added") - F.expr(f"interval {days} days"))
              .select(F.col("product").alias("text"), F.lit("title").alias("kind")).distinct())
    before = t.text_vectors.join(recent, ["text", "kind"], "left_anti").select(*t.text_vectors.columns)
    matching = stage(wh, match_tables(before))
    matches = mt.matched_products(matching.written["matches"])
    publish(wh, matching, stage(wh, {
        "comments": fo.build_comments(t.forum_threads, matches, TOP_POSTS),
        "trends": tr.build_trends(t.search_interest, matches, TRENDS_AS_OF, TRENDS_MONTHS)}))
    return rematch(wh, t.text_vectors, t.forum_threads, t.search_interest)


def load_review_pages(spark: SparkSession, root: str) -> DataFrame:
    """Take the fetched pages to stored reviews, in a fresh warehouse of the stored tables."""
    t = Tables(spark, root)
    return load_pages(spark, t.review_pages, seed_warehouse(spark, t, fresh_folder(spark, "load_review_pages")))


def guarded_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored tables in a fresh warehouse, guarded by snapshots."""
    t, folder = Tables(spark, root), fresh_folder(spark, "guarded_refresh")
    return guarded_refresh(spark, t, seed_warehouse(spark, t, f"{folder}/warehouse"), f"{folder}/snapshots")


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the incoming product rows; the new product table is written, then readers
    are switched to it."""
    t = Tables(spark, root)
    wh = seed_warehouse(spark, t, fresh_folder(spark, "upsert_products"))
    return write_all(wh, upserted_products(wh, t.product_refreshes))["products"]


def update_watchlist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    wh = Warehouse(spark, fresh_folder(spark, "update_watchlist"))
    return write_all(wh, {"watchlist": wl.update_watchlist(t.watch_entries)})["watchlist"]


def write_review_version(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = f"{fresh_folder(spark, 'write_review_version')}/review_versions"
    return write_review_versions(spark, t.product_refreshes, t.store_reviews, target)


def current_version_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return current_version_reviews(t.product_refreshes, t.product_history, t.store_reviews)


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    folder = f"{fresh_folder(spark, 'snapshot_tables')}/snapshots"
    return snapshot(spark, {n: getattr(t, n) for n in SNAPSHOT_TABLES}, folder)


def restore_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the stored tables, then restore the latest snapshot into a fresh
    warehouse, check keys and rebuild the metrics."""
    t = Tables(spark, root)
    folder = fresh_folder(spark, "restore_tables")
    snapshot(spark, {"products": t.product_history, "reviews": t.store_reviews, "forum_threads": t.forum_threads},
             f"{folder}/snapshots")
    return restore(spark, f"{folder}/snapshots", Warehouse(spark, f"{folder}/warehouse"))


def materialize_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    wh = seed_warehouse(spark, t, fresh_folder(spark, "materialize_metrics"))
    return _counts(materialize_metrics(wh))


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return full_refresh(spark, t, fresh_folder(spark, "full_refresh"))


def incremental_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    wh = seed_warehouse(spark, t, fresh_folder(spark, "incremental_refresh"))
    return incremental_refresh(spark, t, wh)
