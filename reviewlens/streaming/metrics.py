"""Streaming daily metrics of tracked products.

Stored reviews arrive as a stream and are semi-joined with the (static) product
dimension; a stateful aggregation keeps per (product, day) totals in the checkpoint
and emits, after each micro-batch, the days that changed ("update" mode). By default
no watermark is set, so a review arriving long after its day still updates it: state
is bounded by products x days, not by review volume. With ``late_days``, days that lie
further back than that leave the state, and later reviews of them are dropped.

Emitted rows are appended to an update log; the current table is the latest emitted row
per day. Every ``FOLD_EVERY`` batches the table is written whole, and only the updates since
then are read with it. A target folder belongs to one checkpoint, whose aggregation state
it mirrors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import metrics as m
from reviewlens.sources import store
from reviewlens.sources.tables import SCHEMAS
from reviewlens.streaming.common import file_stream

DAILY_COLUMNS = [*m.DAY_KEYS, "avg_rating", "entry_count", "recommendations", "daily_nps"]
LOG_SCHEMA = ("product_key string, product string, review_date date, avg_rating double, "
              "entry_count bigint, recommendations bigint, daily_nps double, batch_id bigint")


FOLD_EVERY = 100


def _log(spark: SparkSession, target: str, before: str = "batch=~") -> DataFrame | None:
    """The newest whole table, of those named below ``before``, and the updates since it was written."""
    whole = [name for name in store.folders(spark, f"{target}/whole")
             if name < before and store.exists(spark, f"{target}/whole/{name}/_SUCCESS")][-1:]
    updates = [name for name in store.folders(spark, f"{target}/updates") if not whole or name > whole[0]]
    paths = [*(f"{target}/whole/{name}" for name in whole), *(f"{target}/updates/{name}" for name in updates)]
    return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else None


def _latest(log: DataFrame) -> DataFrame:
    values = [*DAILY_COLUMNS[3:], "batch_id"]
    return (log.groupBy(*m.DAY_KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
            .select(*m.DAY_KEYS, *[F.col(f"r.{c}").alias(c) for c in values]))


def current_daily_metrics(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest emitted row of every (product_key, product, review_date)."""
    log = _log(spark, target)
    return None if log is None else _latest(log).select(*DAILY_COLUMNS)


def stream_daily_metrics(spark: SparkSession, source: str, products: DataFrame, target: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         late_days: int | None = None, fold_every: int = FOLD_EVERY
                         ) -> DataFrame | None:
    """Keep the four daily metrics current from stored-review files under ``source``. With
    ``late_days``, a review is dropped if, by the end of an earlier batch, reviews more than that many
    days newer had arrived. A checkpoint keeps the choice that it was started with."""
    reviews = m.tracked_reviews(
        file_stream(spark, source, SCHEMAS["store_reviews"], max_files_per_trigger), products)
    keys = list(m.DAY_KEYS)
    if late_days is not None:
        reviews = reviews.withColumn("day_start", F.col("review_date").cast("timestamp")).withWatermark(
            "day_start", f"{late_days} days")
        keys.append("day_start")
    daily = m.daily_aggregates(reviews, keys).select(*DAILY_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{target}/updates/{name}"))
        if (batch_id + 1) % fold_every == 0:
            # A batch that runs again must not read the whole table that it replaces.
            _latest(_log(spark, target, name)).write.mode("overwrite").parquet(f"{target}/whole/{name}")

    query = (daily.writeStream.queryName("stream_daily_metrics").outputMode("update")
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_daily_metrics(spark, target)
