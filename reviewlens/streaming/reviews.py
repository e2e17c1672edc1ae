"""Streaming load of fetched reviews.

Fetched review files are read as a stream. Each micro-batch is typed; rejected rows
go to a quarantine table; accepted rows are reduced to one row per
(product_key, review_id) with the smallest fetch_id, and a row is appended only if
its key is not in the stored reviews and no smaller fetch_id of it was appended
before. The loaded table is read as "per key, the smallest fetch_id", so batch
boundaries, file order and replays never change the result. Every batch writes into
its own ``load_run=<stream>-batch-<id>`` folder with overwrite, so a re-executed batch
replaces its earlier attempt instead of adding to it, and several streams (each with
its own checkpoint) may load into one table.

Stored keys and loaded rows lie in buckets by product, so a batch reads only the buckets of
its own products. The stored reviews are dealt out once for each start of the stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reviews as rv
from reviewlens.operators.keys import stored_matches
from reviewlens.sources import store
from reviewlens.sources.tables import SCHEMAS
from reviewlens.streaming.common import file_stream, run_available
from reviewlens.workspace import fresh_folder

LOG_SCHEMA = f"fetch_id bigint, {SCHEMAS['store_reviews']}"
KEY_SCHEMA = "product_key string, review_id string"
BUCKETS = 16


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with the bucket of their product."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("product_key"), F.lit(buckets)).cast("int"))


def write_buckets(rows: DataFrame, path: str) -> None:
    """Write rows to one folder for each bucket. Adaptive execution splits the bucket of a large
    product between tasks."""
    (rows.hint("rebalance", F.col("bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path))


def read_buckets(spark: SparkSession, path: str, schema: str, touched: list[int]) -> DataFrame:
    """The rows of some buckets; the files of others are not opened."""
    return spark.read.schema(f"{schema}, bucket int").parquet(path).where(F.col("bucket").isin(touched))


def loaded_reviews(spark: SparkSession, target: str) -> DataFrame | None:
    """The reviews the stream loaded: per key the row with the smallest fetch_id."""
    log = store.read_appended(spark, target, LOG_SCHEMA)
    if log is None:
        return None
    return rv.first_per_key(log, rv.KEY).select(*rv.REVIEW_COLUMNS)


def _batch_writer(spark: SparkSession, stored: DataFrame, target: str, quarantine: str,
                  stream_tag: str, buckets: int):
    keys: list[str] = []

    def stored_keys() -> str:
        if not keys:
            folder = fresh_folder(spark, "stored_keys")
            write_buckets(in_buckets(stored.select(*rv.KEY), buckets), folder)
            keys.append(folder)
        return keys[0]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run = f"{stream_tag}-batch-{batch_id:012d}"
        typed = rv.typed_reviews(batch)
        rv.rejected(typed).write.mode("overwrite").parquet(
            f"{quarantine}/{store.RUN_COLUMN}={run}")
        first = in_buckets(rv.first_per_key(rv.accepted(typed).select("fetch_id", *rv.REVIEW_COLUMNS),
                                            rv.KEY), buckets).persist()
        # at most one number for each bucket
        touched = [bucket for bucket, in first.select("bucket").distinct().collect()]
        known = read_buckets(spark, stored_keys(), KEY_SCHEMA, touched)
        fresh = first.join(stored_matches(first, known, rv.KEY), on=rv.KEY, how="left_anti")
        if store.exists(spark, target):
            # the best fetch_id already loaded per incoming key, ignoring this batch's
            # own earlier attempt
            earlier_best = (read_buckets(spark, target, f"{LOG_SCHEMA}, {store.RUN_COLUMN} string", touched)
                            .where(F.col(store.RUN_COLUMN) != run)
                            .join(fresh.select(*rv.KEY), on=rv.KEY, how="left_semi")
                            .groupBy(*rv.KEY).agg(F.min("fetch_id").alias("_best")))
            fresh = (fresh.join(earlier_best, on=rv.KEY, how="left")
                     .where(F.col("_best").isNull() | (F.col("fetch_id") < F.col("_best")))
                     .drop("_best"))
        write_buckets(fresh.select("fetch_id", *rv.REVIEW_COLUMNS, "bucket"), f"{target}/{store.RUN_COLUMN}={run}")
        first.unpersist()

    return write_batch


def stream_new_reviews(spark: SparkSession, source: str, stored: DataFrame, target: str,
                       quarantine: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame | None:
    """Load every fetched-review file available under ``source`` and return the loaded
    reviews. Rerunning with the same checkpoint resumes; nothing is added twice. All streams into
    one target need the same number of ``buckets``."""
    stream = file_stream(spark, source, SCHEMAS["fetched_reviews"], max_files_per_trigger)
    # batch ids restart with a new checkpoint, so runs are named per checkpoint
    tag = hashlib.md5(checkpoint.encode("utf-8")).hexdigest()[:10]
    run_available(stream, _batch_writer(spark, stored, target, quarantine, tag, buckets), checkpoint,
                  "stream_new_reviews")
    return loaded_reviews(spark, target)
