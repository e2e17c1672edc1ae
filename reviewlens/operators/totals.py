"""Running totals of every review, within its product and across all products, in one pass.

Totals of whole days tell what precedes each product-day, so only the reviews of one
product-day have to be put in order. Product-days of more than ``LARGE_DAY`` reviews are
split by the beginning of the review id, which comes first in that order: no task sorts a
whole one, as long as ids begin differently. Totals may start at any day; earlier reviews
are left out then, and their totals still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGE_DAY = 1_000_000
ID_START = 3
# Daily totals that add up, as the daily state holds them.
SUMS = ("rows", "rated", "rating_sum", "recommended")
GROUP = ["product_key", "day", "part"]


def _day() -> Column:
    """The review date as a number. Reviews without a date come first."""
    return F.coalesce(F.unix_date("review_date"), F.lit(-2**31)).alias("day")


def _earlier(column: str, *group: str, order: str) -> Column:
    window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def totals_before_days(daily_state: DataFrame) -> DataFrame:
    """One row per product and day: its number of reviews (``size``), the totals of the product's
    earlier days, and in ``all_recommended`` the recommendations that precede it across products,
    by day and then by product key."""
    days = daily_state.groupBy("product_key", _day()).agg(*(F.sum(name).alias(name) for name in SUMS))
    # One row for each day of the calendar.
    calendar = days.groupBy("day").agg(F.sum("recommended").alias("recommended")).select(
        "day", _earlier("recommended", order="day").alias("earlier_days"))
    return days.select(
        "product_key", "day", F.col("rows").alias("size"),
        *(_earlier(name, "product_key", order="day").alias(f"before_{name}") for name in SUMS),
        _earlier("recommended", "day", order="product_key").alias("same_day"),
    ).join(calendar, "day").withColumn("all_recommended", F.col("same_day") + F.col("earlier_days")).drop(
        "same_day", "earlier_days")


def running_totals(reviews: DataFrame, daily_state: DataFrame, first_day: str | None = None,
                   large_day: int = LARGE_DAY) -> DataFrame:
    """Per review from ``first_day`` on: the product's mean rating so far (unrated reviews count as
    rows), and the recommendations so far across all products of ``daily_state``. Reviews of other
    products are left out. ``daily_state`` holds the totals of all days."""
    before = totals_before_days(daily_state)
    rows = reviews
    if first_day is not None:
        rows = rows.where(F.col("review_date") >= F.lit(first_day).cast("date"))
        before = before.where(F.col("day") >= F.unix_date(F.lit(first_day).cast("date")))
    rows = rows.select(
        "product_key", "product", "review_date", "review_id", "fetched_at", "rating", "recommendation", _day(),
        F.lit(1).alias("rows"), F.col("rating").isNotNull().cast("long").alias("rated"),
        F.coalesce("rating", F.lit(0)).cast("long").alias("rating_sum"),
        F.coalesce(F.col("recommendation"), F.lit(False)).cast("long").alias("recommended"))
    large = before.where(F.col("size") > large_day).select("product_key", "day")
    if large.isEmpty():
        rows, before = (side.withColumn("part", F.lit("")) for side in (rows, before))
    else:
        rows = rows.join(large.withColumn("large", F.lit(True)), ["product_key", "day"], "left").withColumn(
            "part", F.when(F.col("large"), F.coalesce(F.substring("review_id", 1, ID_START), F.lit("")))
            .otherwise(""))
        parts = rows.where("large").groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in SUMS)).select(
            *GROUP, *(_earlier(name, "product_key", "day", order="part").alias(name) for name in SUMS))
        before = before.join(parts, ["product_key", "day"], "left").select(
            "product_key", "day", F.coalesce("part", F.lit("")).alias("part"),
            *((F.col(f"before_{name}") + F.coalesce(name, F.lit(0))).alias(f"before_{name}") for name in SUMS),
            (F.col("all_recommended") + F.coalesce("recommended", F.lit(0))).alias("all_recommended"))
    # Rows equal in id and fetch time are re-fetches of one review; the other columns fix their order.
    so_far = Window.partitionBy(*GROUP).orderBy(
        "review_id", "fetched_at", "rating", "recommendation", "product").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    kept = ["product_key", "product", "review_date", "review_id"]
    summed = rows.select(*kept, "day", "part", *(F.sum(name).over(so_far).alias(name) for name in SUMS)).join(
        before, GROUP)
    total = {name: F.col(name) + F.col(f"before_{name}") for name in SUMS}
    return summed.select(
        *kept, F.when(total["rated"] > 0, total["rating_sum"] / total["rows"]).alias("cumulative_avg_rating"),
        (F.col("recommended") + F.col("all_recommended")).alias("cumulative_recommendations"))
