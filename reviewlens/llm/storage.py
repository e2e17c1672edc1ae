"""Storing the steps of long operators in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.workspace import fresh_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them again. The shuffle files behind them, which
    may be larger than the input, go as soon as they are written."""
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(folder)
