"""Typing, cleaning and loading of fetched reviews.

Fetched review fields arrive as text. They are typed with JVM-side expressions
(``try_`` functions, so a malformed field becomes null instead of failing the
batch), each malformed row gets a reject reason, and loads append only reviews
whose (product_key, review_id) is not stored yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.keys import new_rows, stored_matches
from reviewlens.operators.metrics import product_summary
from reviewlens.operators.running import running_sums
from reviewlens.workspace import cut_lineage

REVIEW_COLUMNS = ["product_key", "review_id", "product", "review_date", "reviewer_name",
                  "review", "rating", "recommendation", "url", "fetched_at"]
KEY = ["product_key", "review_id"]


def reject_reason(review_id: Column, review_date: Column, rating: Column,
                  body: Column) -> Column:
    """First failing check: empty id, bad date, bad rating, missing body; else null."""
    return (F.when(F.coalesce(review_id, F.lit("")) == "", F.lit("bad_id"))
            .when(review_date.isNull(), F.lit("bad_date"))
            .when(rating.isNull(), F.lit("bad_rating"))
            .when(body.isNull(), F.lit("missing_body")))


def typed_reviews(fetched: DataFrame) -> DataFrame:
    """Every fetched row with typed review columns and a reject reason (null if usable)."""
    product = tx.clean_title("page_title")
    rid = tx.review_id_from_ref("review_ref")
    rdate = tx.review_date_from_text("date_text")
    rating = tx.rating_from_text("rating_text")
    typed = fetched.select(
        "fetch_id", "page", "position",
        tx.product_key(product).alias("product_key"),
        rid.alias("review_id"),
        product.alias("product"),
        rdate.alias("review_date"),
        F.col("reviewer_text").alias("reviewer_name"),
        tx.clean_review_body("body").alias("review"),
        rating.alias("rating"),
        tx.recommendation_from("recommendation_text", rating).alias("recommendation"),
        "url", "fetched_at",
        reject_reason(rid, rdate, rating, F.col("body")).alias("reject_reason"),
    )
    return typed


def normalize_reviews(fetched: DataFrame) -> DataFrame:
    """One typed row per fetched row, malformed rows flagged rather than dropped."""
    return typed_reviews(fetched).select("fetch_id", "product_key", "review_id", "product",
                                         "review_date", "rating", "review", "recommendation",
                                         "reject_reason")


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull())


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNotNull())


def clean_review_text(reviews: DataFrame) -> DataFrame:
    return reviews.select("product_key", "review_id",
                          tx.clean_review_body("review").alias("review"))


def derive_recommendation(fetched: DataFrame) -> DataFrame:
    rating = tx.rating_from_text("rating_text")
    return fetched.select("fetch_id",
                          tx.recommendation_from("recommendation_text", rating)
                          .alias("recommendation"))


def first_per_key(rows: DataFrame, keys: list[str], order: str = "fetch_id") -> DataFrame:
    """One row per key tuple: the one with the smallest ``order`` value. An aggregate
    (``min_by`` over a struct) rather than a window, so a hot key is pre-reduced on the
    map side instead of landing whole in one task."""
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (rows.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def reviews_to_load(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted fetched reviews to append: one per (product_key, review_id), the first
    fetched, and only keys not stored yet. Loading the result twice adds nothing."""
    first = first_per_key(accepted(typed).select("fetch_id", *REVIEW_COLUMNS), KEY)
    return new_rows(first, stored, KEY).select(*REVIEW_COLUMNS)


def new_by_id(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted fetched rows whose review_id is stored under no product (id alone)."""
    return new_rows(accepted(typed), stored, ["review_id"]).select("fetch_id", "product_key",
                                                                   "review_id")


def incremental_product_summary(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """Product summary over the stored reviews plus the reviews a load would append."""
    cols = ["product", "review_date", "rating", "recommendation"]
    return product_summary(stored.select(*cols).unionByName(
        reviews_to_load(typed, stored).select(*cols)))


_UNION_COLUMNS = ["product_key", "review_id", "product", "review_date", "rating",
                  "recommendation"]


def union_batches(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """Union-all of stored rows and accepted fetched rows, tagged by source."""
    return (stored.select(*_UNION_COLUMNS, F.lit("stored").alias("source"))
            .unionByName(accepted(typed).select(*_UNION_COLUMNS, F.lit("fetched").alias("source"))))


def union_distinct(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """Union of stored and accepted fetched rows with whole-row de-duplication."""
    return (stored.select(*_UNION_COLUMNS)
            .unionByName(accepted(typed).select(*_UNION_COLUMNS)).distinct())


def merge_keep_first(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per (product_key, review_id): the stored row with the earliest fetch time
    if any, else the fetched row with the smallest fetch_id; values never update."""
    cols = ["product_key", "review_id", "review_date", "rating", "recommendation"]
    old = stored.select(*cols, F.lit(0).alias("_src"), F.col("fetched_at").alias("_t"),
                        F.lit(None).cast("long").alias("_f"))
    new = accepted(typed).select(*cols, F.lit(1).alias("_src"), F.lit(None).cast("timestamp")
                                 .alias("_t"), F.col("fetch_id").alias("_f"))
    rank = F.struct(F.col("_src"), F.col("_t"), F.col("_f"), F.col("rating"),
                    F.col("recommendation"), F.col("review_date"))
    merged = (old.unionByName(new).groupBy("product_key", "review_id")
              .agg(F.min_by(F.struct("review_date", "rating", "recommendation", "_src"), rank)
                   .alias("_r")))
    return merged.select("product_key", "review_id", "_r.review_date", "_r.rating",
                         "_r.recommendation",
                         F.when(F.col("_r._src") == 0, "old").otherwise("new").alias("source"))


def fetch_run_audit(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per product of a fetch run: rows fetched, rejected, accepted, already stored,
    distinct new reviews, and stored rows whose rating matches no stored rating."""
    ok = accepted(typed)
    hits = stored_matches(ok, stored, KEY).withColumn("_stored", F.lit(True))
    stored_ratings = (stored.select(*KEY, "rating").where(F.col("rating").isNotNull())
                      .join(hits.select(*KEY), on=KEY, how="left_semi")
                      .distinct().withColumn("_same", F.lit(True)))
    flagged = (typed.join(hits, on=KEY, how="left")
               .join(stored_ratings, on=[*KEY, "rating"], how="left"))
    is_ok = F.col("reject_reason").isNull()
    is_stored = is_ok & F.coalesce(F.col("_stored"), F.lit(False))
    new_key = F.when(is_ok & ~F.coalesce(F.col("_stored"), F.lit(False)),
                     F.struct(*[F.col(k) for k in KEY]))
    return flagged.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(~is_ok).alias("rejected"),
        F.count_if(is_ok).alias("accepted"),
        F.count_if(is_stored).alias("stored"),
        F.count_distinct(new_key).alias("new_reviews"),
        F.count_if(is_stored & ~F.coalesce(F.col("_same"), F.lit(False))).alias("changed"),
    )


def feed_runs(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Walk each product's newest-first feed (page, position, fetch_id) and count, for each
    row, the consecutive seen rows that end with it.

    Seen: stored under the same product, or met earlier in the feed. The walk is a
    set of running aggregates: ``n`` (running count) and the running maximum of ``n``
    over new rows give ``_run = n - last_new``. The running aggregates are split by page, so a hot
    product's feed is never gathered into one task."""
    feed = accepted(typed).select("fetch_id", "product_key", "review_id", "page", "position")
    hits = stored_matches(feed, stored, KEY).withColumn("_stored", F.lit(True))
    order = ["page", "position", "fetch_id"]
    # a (product, review id) pair repeats only when a review is seen again, so this
    # window's partitions stay tiny even for a hot product
    first_seen = F.min(F.struct(*order)).over(Window.partitionBy(*KEY))
    flagged = (feed.join(hits, on=KEY, how="left")
               .withColumn("_seen", F.coalesce(F.col("_stored"), F.lit(False))
                           | (F.struct(*order) != first_seen))
               .select("fetch_id", "product_key", "review_id", *[c for c in order
                                                                 if c != "fetch_id"], "_seen"))
    # the walked feed feeds three branches below; materialise it once in the shared
    # checkpoint folder instead of recomputing it in each
    walked = cut_lineage(running_sums(flagged, ["product_key"], order,
                                      {"_n": F.lit(1).cast("long")}, split_levels=1,
                                      maxima={"_row_key": F.when(~F.col("_seen"),
                                                                 F.struct(*order))}))
    # the number of rows up to the last new row = that row's running count, found via
    # the running count of the row whose order key is the running maximum
    new_rows_n = walked.where(~F.col("_seen")).select(
        "product_key", F.struct(*order).alias("_row_key"), F.col("_n").alias("_last_new"))
    return (walked.join(new_rows_n, on=["product_key", "_row_key"], how="left")
            .withColumn("_run", F.col("_n") - F.coalesce(F.col("_last_new"), F.lit(0))))


def cut_at_known_run(typed: DataFrame, stored: DataFrame, strikes: int = 3) -> DataFrame:
    """The unseen reviews of each product's newest-first feed, up to the row where ``strikes``
    consecutive seen rows are reached."""
    runs = feed_runs(typed, stored)
    cut = (runs.where(F.col("_run") >= strikes).groupBy("product_key")
           .agg(F.min("_n").alias("_cut")))
    return (runs.join(cut, on="product_key", how="left")
            .where(~F.col("_seen") & (F.col("_cut").isNull() | (F.col("_n") < F.col("_cut"))))
            .select("fetch_id", "product_key", "review_id"))


def refresh_fetch_list(products: DataFrame, typed: DataFrame, stored: DataFrame, pages: DataFrame,
                       strikes: int = 3) -> DataFrame:
    """The next review page to fetch for each tracked product. A product has caught up once
    its fetched feed reaches ``strikes`` consecutive reviews seen before. It has no page to
    fetch if its URL names none or if the next one was fetched already and brought no reviews."""
    fetched = typed.groupBy("product_key").agg(F.max("page").alias("_page"))
    caught = (feed_runs(typed, stored).where(F.col("_run") >= strikes)
              .select("product_key").distinct().withColumn("_caught", F.lit(True)))
    tried = pages.select(F.col("url").alias("_next")).distinct().withColumn("_tried", F.lit(True))
    page = (F.coalesce("_page", F.lit(0)) + 1).cast("int")
    planned = (products.select("product_key", "url").join(fetched, "product_key", "left")
               .join(caught, "product_key", "left")
               .select("product_key", "url", "_caught", page.alias("_page"), tx.page_url("url", page).alias("_next"))
               .join(tried, "_next", "left"))
    status = (F.when(F.col("_caught"), "caught_up")
              .when(~F.col("url").contains("=") | F.col("_tried"), "no_page").otherwise("due"))
    due = F.col("status") == "due"
    return planned.withColumn("status", status).select(
        "product_key", "status", F.when(due, F.col("_page")).alias("page"),
        F.when(due, F.col("_next")).alias("url"))


def build_products(fetched: DataFrame, as_of: str) -> DataFrame:
    """Product rows from fetched page titles: clean title, key, first-seen page-1 URL,
    version name stamped ``as_of``, slug and short label; one row per key."""
    product = tx.clean_title("page_title")
    rows = fetched.select(tx.product_key(product).alias("product_key"),
                          product.alias("product"), "url", "fetch_id")
    first = first_per_key(rows, ["product_key"])
    return first.select(
        "product_key", "product",
        tx.page_url(F.col("url"), F.lit(1)).alias("url"),
        tx.version_name("product", as_of).alias("version"),
        tx.slug("product").alias("slug"),
        tx.short_label("product").alias("label"),
    )
