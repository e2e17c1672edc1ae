"""Text vectors for query-to-product matching.

``embed_text`` encodes each distinct text once. A caller-supplied encoder (a function
from a list of texts to a 2-D array, e.g. a sentence-transformer's ``encode``) runs
in ``mapInPandas`` over Arrow batches of distinct texts. Without one, an offline
encoder hashes character n-grams into a fixed number of buckets with JVM-side
operators (no Python), giving unit-length vectors whose cosine reflects shared
spelling rather than meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Encoder = Callable[[Sequence[str]], np.ndarray]


def hashed_ngram_vectors(texts: DataFrame, column: str = "text", dims: int = 24,
                         n: int = 3) -> DataFrame:
    """Unit vectors of hashed character n-gram counts of the lower-cased, space-padded
    texts (``array<float>``). The n-grams are exploded and counted with a partially
    aggregated ``groupBy`` (at most ``dims`` buckets per text), then folded back into
    one vector per text."""
    padded = F.concat(F.lit(" "), F.lower(F.col(column)), F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
    grams = texts.select(column, padded.alias("_t"), F.explode(starts).alias("_i"))
    buckets = grams.select(column, F.pmod(F.xxhash64(F.substring(F.col("_t"), F.col("_i"),
                                                                 F.lit(n))), F.lit(dims))
                           .cast("int").alias("_b"))
    counts = buckets.groupBy(column, "_b").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    per_text = counts.groupBy(column).agg(
        F.map_from_entries(F.collect_list(F.struct("_b", "_c"))).alias("_m"),
        F.sqrt(F.sum(F.col("_c") * F.col("_c"))).alias("_len"))
    return per_text.select(column, F.transform(
        F.sequence(F.lit(0), F.lit(dims - 1)),
        lambda d: (F.coalesce(F.col("_m")[d], F.lit(0.0)) / F.col("_len")).cast("float"))
        .alias("embedding"))


def _encode_batches(encoder: Encoder, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[column].fillna("").tolist()
            vecs = np.asarray(encoder(texts), dtype=np.float32) if texts else np.zeros((0, 0))
            yield pd.DataFrame({column: pdf[column], "embedding": [v.tolist() for v in vecs]})
    return run


def embed_text(df: DataFrame, column: str = "text", encoder: Encoder | None = None,
               dims: int = 24) -> DataFrame:
    """One ``(column, embedding)`` row per distinct non-null text, each encoded once."""
    texts = df.select(column).where(F.col(column).isNotNull()).distinct()
    if encoder is None:
        return hashed_ngram_vectors(texts, column, dims)
    return texts.mapInPandas(_encode_batches(encoder, column),
                             f"`{column}` string, embedding array<float>")
