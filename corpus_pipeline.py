"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Stages hand over Parquet
tables, so a lost executor costs no more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import exact, mixing, packing, simhash, toxicity
from reviewlens.workspace import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on the stored labels doesn't call toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash."""
    return simhash.drop_near_duplicates(docs, width=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its share of the mix, repeated where it's short."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), limit=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, capacity=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; return the packed pieces."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
