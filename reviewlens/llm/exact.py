"""Exact duplicates of texts, found by progressive refinement.

Texts are equal when they are identical after each run of ASCII white space is replaced
by one space. One scan gives every text's length and a hash of its beginning; only where
both occur more than once is the whole text hashed. Copies are counted by partial
aggregation, and the counts are stored before they join the texts: Spark then splits the join
for a text that very many rows repeat.

A null text is an empty one. Rows that repeat a doc_id and its text are copies of each
other: ``drop_duplicates`` keeps one of them. Any further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.columns import carry, restore
from reviewlens.llm.storage import stored

HEAD_CHARACTERS = 128


def normalized(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_content_key(documents: DataFrame) -> DataFrame:
    """Add ``content_key``: equal for equal texts, different for others. Texts whose length
    and beginning are unique get these as their key, all others their full hash."""
    rows = documents.withColumn("content_text", normalized("text"))
    rows = rows.withColumns({
        "content_bytes": F.octet_length("content_text"),
        "content_head": F.xxhash64(F.substring("content_text", 1, HEAD_CHARACTERS))})
    crowded = stored(rows.groupBy("content_bytes", "content_head").count().where("count > 1")
                     .select("content_bytes", "content_head", F.lit(True).alias("content_crowded")), "crowded_texts")
    key = (F.when(F.col("content_crowded"), F.sha2("content_text", 256))
           .otherwise(F.concat_ws(":", "content_bytes", "content_head")))
    return (rows.join(crowded, ["content_bytes", "content_head"], "left")
            .select(*(rows[name] for name in documents.columns), key.alias("content_key")))


def duplicate_groups(keyed: DataFrame) -> DataFrame:
    """Replace ``content_key`` by the group's smallest doc_id (``keep_id``), its size and
    whether the row stays (``kept``)."""
    groups = stored(keyed.groupBy("content_key").agg(F.min("doc_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size")), "equal_texts")
    return (keyed.join(groups, "content_key").drop("content_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of equal texts."""
    first = Window.partitionBy("content_key").orderBy(F.col("doc_id").asc_nulls_last())
    kept = (with_content_key(carry(documents, "doc_id", "text"))
            .withColumn("content_rank", F.row_number().over(first)).where("content_rank = 1"))
    return restore(kept, documents.columns)
