"""Publishing each product-day once, when it closes to late reviews.

A review is late if it was fetched more than ``days`` days after its date, and a day is closed
once a review has arrived that was fetched more than ``days`` after it. The state is a small table
of mergeable totals of open product-days: each micro-batch adds its rows, publishes the days that
closed, and keeps the others. So an endless stream holds recent days only. Late reviews, and those
whose day was published before they came, go to a table of their own.

Every micro-batch writes to folders of its own, named by its id, and reads the state that the one
before it left. A batch that runs again writes the same rows again, so stops lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import metrics as m
from reviewlens.sources import store
from reviewlens.sources.tables import SCHEMAS
from reviewlens.streaming.common import file_stream, run_available
from reviewlens.streaming.metrics import DAILY_COLUMNS

CLOSED_SCHEMA = ("product_key string, product string, review_date date, avg_rating double, "
                 "entry_count bigint, recommendations bigint, daily_nps double")
OPEN_SCHEMA = ("product_key string, product string, review_date date, rows bigint, rated bigint, rating_sum bigint, "
               "recommended bigint, promoters bigint, detractors bigint")
CLOCK_SCHEMA = "last_fetched date"


def stream_closed_days(spark: SparkSession, source: str, products: DataFrame, target: str, checkpoint: str,
                       days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the daily metrics of tracked products for all days that close while the review files
    under ``source`` arrive, in the order in which they were fetched. Returns all published days."""
    reviews = file_stream(spark, source, SCHEMAS["store_reviews"], max_files_per_trigger)

    def read(part: str, batch: int, schema: str) -> DataFrame:
        path = f"{target}/{part}/batch={batch:012d}"
        return (spark.read.schema(schema).parquet(path) if batch >= 0 and store.exists(spark, path)
                else spark.createDataFrame([], schema))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{target}/{part}/batch={batch_id:012d}")

        # The one date that tells which days are closed: at most one row.
        before = read("clock", batch_id - 1, CLOCK_SCHEMA)
        fetched = F.col("fetched_at").cast("date")
        write(batch.select(fetched.alias("last_fetched")).unionByName(before).agg(
            F.max("last_fetched").alias("last_fetched")), "clock")
        was, now = (read("clock", number, CLOCK_SCHEMA).agg(F.max("last_fetched")).first()[0]
                    for number in (batch_id - 1, batch_id))
        closed_by = lambda date: F.coalesce(F.date_add("review_date", days) < F.lit(date).cast("date"), F.lit(False))
        late = (fetched > F.date_add("review_date", days)) | closed_by(was)
        rows = m.tracked_reviews(batch, products).withColumn("late", F.coalesce(late, F.lit(False)))
        write(rows.where("late").drop("late"), "late")
        totals = m.merge_daily_state(read("open", batch_id - 1, OPEN_SCHEMA), m.daily_state(rows.where("not late")))
        write(m.daily_from_state(totals.where(closed_by(now)), products).select(*DAILY_COLUMNS), "closed")
        write(totals.where(~closed_by(now)), "open")

    run_available(reviews, write_batch, checkpoint, "stream_closed_days")
    if not store.exists(spark, f"{target}/closed"):
        return spark.createDataFrame([], CLOSED_SCHEMA)
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{target}/closed").drop("batch")
