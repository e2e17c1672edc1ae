import os
import shutil

import pytest
from pyspark.sql import functions as F
from reviewlens.plans import metrics as metric_jobs
from reviewlens.plans import reviews as review_jobs
from reviewlens.sources.tables import Tables
from reviewlens.streaming import metrics, reviews
from tests.oracle import assert_same, spark_rows


def _land(spark, root, name, folder, parts):
    """Split one stored table into ``parts`` files under ``folder`` (the landing zone)."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_review_stream_batches_restart_and_replay(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, odd, "fetched_reviews", landing, 5)
    stored = Tables(spark, odd).store_reviews
    target, quarantine, ck = (str(tmp_path / n) for n in ("t", "q", "ck"))
    # first run sees some files one at a time, then a restart picks up the rest
    reviews.stream_new_reviews(spark, landing, stored, target, quarantine, ck, 1)
    got = reviews.stream_new_reviews(spark, landing, stored, target, quarantine, ck, 1)
    want = review_jobs.load_reviews(spark, spark.read.parquet(f"{odd}/fetched_reviews.parquet"),
                                    stored, str(tmp_path / "batch_t"), str(tmp_path / "batch_q"))
    assert spark_rows(got) == spark_rows(want)
    # a replayed file (same rows under a new name) adds nothing
    files = [f for f in os.listdir(landing) if f.endswith(".parquet")]
    replay = spark.read.parquet(os.path.join(landing, files[0]))
    replay.write.parquet(str(tmp_path / "landing" / "replay"))
    again = reviews.stream_new_reviews(spark, landing + "/*", stored, target, quarantine,
                                       str(tmp_path / "ck2"), 1)
    assert spark_rows(again) == spark_rows(want)


def test_only_touched_buckets_are_read(spark, odd, tmp_path):
    folder, stored = str(tmp_path / "keys"), Tables(spark, odd).store_reviews.select("product_key", "review_id")
    rows = reviews.in_buckets(stored, 4)
    reviews.write_buckets(rows, folder)
    wanted, *others = sorted(row[0] for row in rows.select("bucket").distinct().collect())
    for bucket in others:
        # not a Parquet file, so opening it fails
        (tmp_path / "keys" / f"bucket={bucket}" / "part-x.parquet").write_text("damaged on purpose for this test")
    found = reviews.read_buckets(spark, folder, reviews.KEY_SCHEMA, [wanted])
    assert others and spark_rows(found.select("product_key", "review_id")) == \
        spark_rows(rows.where(F.col("bucket") == wanted).select("product_key", "review_id"))


def test_metric_stream_in_many_batches(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, sf001, "store_reviews", landing, 4)
    t = Tables(spark, sf001)
    got = metrics.stream_daily_metrics(spark, landing, t.product_history, str(tmp_path / "m"),
                                       str(tmp_path / "ck"), 1)
    want = metric_jobs.m.daily_metrics(t.store_reviews, t.product_history)
    assert spark_rows(got) == spark_rows(want)


def test_metric_stream_resumes_after_a_stop(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    staging = str(tmp_path / "staging")
    files = _land(spark, sf001, "store_reviews", staging, 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files[:2]:
        shutil.copy(f, landing / os.path.basename(f))
    target, ck = str(tmp_path / "m"), str(tmp_path / "ck")
    metrics.stream_daily_metrics(spark, str(landing), t.product_history, target, ck, 1)
    for f in files[2:]:
        shutil.copy(f, landing / os.path.basename(f))
    got = metrics.stream_daily_metrics(spark, str(landing), t.product_history, target, ck, 1)
    want = metric_jobs.m.daily_metrics(t.store_reviews, t.product_history)
    assert spark_rows(got) == spark_rows(want)


def _one_a_batch(spark, tmp_path, dates, **options):
    """Stream made-up reviews of one product, each in a batch of its own; rows counted by day."""
    landing, target = tmp_path / "landing", str(tmp_path / "metrics")
    products = spark.createDataFrame([("k", "p")], "product_key string, product string")
    for number, date in enumerate(dates):
        row = spark.createDataFrame([("k", "p", str(number))], "product_key string, product string, review_id string")
        row.withColumn("review_date", F.lit(date).cast("date")).write.parquet(f"{landing}/part={number}")
        found = metrics.stream_daily_metrics(spark, f"{landing}/*", products, target, str(tmp_path / "ck"), **options)
    return {str(row.review_date): row.entry_count for row in found.collect()}


def test_watermark_drops_days_far_back(spark, tmp_path):
    dates = ["2024-01-01", "2024-03-01", "2024-01-01", "2024-02-20"]
    assert _one_a_batch(spark, tmp_path / "a", dates) == {"2024-01-01": 2, "2024-03-01": 1, "2024-02-20": 1}
    assert _one_a_batch(spark, tmp_path / "b", dates, late_days=30) == {
        "2024-01-01": 1, "2024-03-01": 1, "2024-02-20": 1}


def test_folded_metrics_need_no_earlier_updates(spark, tmp_path):
    dates = ["2024-01-01", "2024-01-02", "2024-01-01", "2024-01-01", "2024-01-03"]
    assert _one_a_batch(spark, tmp_path, dates, fold_every=2) == {"2024-01-01": 3, "2024-01-02": 1, "2024-01-03": 1}
    files = metrics._log(spark, str(tmp_path / "metrics")).inputFiles()
    assert {name.split("/")[-2] for name in files if "/updates/" in name} == {"batch=000000000004"}
    assert {name.split("/")[-2] for name in files if "/whole/" in name} == {"batch=000000000003"}
