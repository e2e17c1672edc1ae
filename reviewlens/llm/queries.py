"""Corpus jobs over a folder of stored tables: ``documents``, ``pages``, ``embeddings``, ``labels``.

Each job takes ``(spark, root)`` and runs one operator over its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (alignment, credentials, exact, lines, main_text, mixing, packing, repeats, search, simhash,
                            token_counts, toxicity)
from reviewlens.llm.storage import stored
from reviewlens.workspace import cut_lineage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products, over integer components, for every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    finite = "forall(embedding, x -> x is not null and abs(cast(x as double)) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    return search.top_k(vectors.where(finite).select("vec_id", whole.alias("weights")),
                        F.col("vec_id") % 100 == 0, k=10)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1,024 tokens, with checksums of the ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), capacity=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash over four-word shingles, and its component at four bits."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), width=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that over 2% of its source's documents hold."""
    return lines.drop_boilerplate(_table(spark, root, "documents"), ratio=0.02)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw a fifth of the labels."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, root, "labels"), folds=5, held_out=0)
    return toxicity.with_score(documents, model).select(
        "doc_id", (toxicity.fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.section_tokens(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighing 1, 2, 3 in turn, takes of each document."""
    documents = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix(mixing.sized(documents), weights=(1, 2, 3), limit=3).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text.extract_main_text(_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    keyed = exact.with_content_key(documents.withColumn("text_sha256", F.sha2(exact.normalized("text"), 256)))
    return exact.duplicate_groups(cut_lineage(keyed.drop("text"))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    cut = repeats.drop_repeats(_table(spark, root, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are."""
    aligned = alignment.align_tokens(_table(spark, root, "documents"))
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_tokens")
    return alignment.count_links(aligned).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
        "n_best", "count_sum", "groups_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: how many each pattern finds, and the places of all."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    def of_kind(name: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == name)).cast("long")

    known = F.filter("spans", lambda span: span.kind != "tagged")
    return credentials.find_secrets(_table(spark, root, "documents")).select(
        "doc_id", *(of_kind(name).alias(f"n_{name}") for name in ("assign", "access", "hex")),
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
