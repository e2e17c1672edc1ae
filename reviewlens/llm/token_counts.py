"""Token counts of the parts of a document, from one encoding of the whole document.

Encoding parts one by one miscounts at their borders. Here each document is encoded
once; the bytes that its tokens stand for give every token's character span, and sorted
token starts are matched with the parts' character intervals. A token that crosses a
border counts for the part in which it starts, so the counts of parts that cover a
document add up to the document's own count.

A null text is an empty one. An empty text has one empty part with no tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tokens import encoder, vocabulary_path

SCHEMA = ("doc_id long, section long, start long, end long, tokens long, doc_tokens long")


def line_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of the lines of a text, each with the line feed that ends it."""
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(characters == 10) + 1
    if not len(ends) or ends[-1] < len(characters):
        ends = np.append(ends, len(characters))
    return np.append(0, ends[:-1]), ends


def token_starts(text: str, token_bytes: np.ndarray) -> np.ndarray:
    """The character in which each token starts."""
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    data = text.encode()
    if len(data) == len(text):
        return starts
    first_bytes = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.cumsum(first_bytes)[starts] - 1


def section_tokens(documents: DataFrame, vocabulary: str | None = None,
                   spans: Callable[[str], tuple[np.ndarray, np.ndarray]] = line_spans) -> DataFrame:
    """One row per part of each document: its number from 0, its character span, its
    tokens and the tokens of the whole document. ``spans`` gives the starts and ends of a
    text's parts, which may overlap or leave gaps; by default they are its lines."""
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            doc_ids, columns = [], [[] for _ in range(5)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                at = token_starts(text, bpe.token_bytes[bpe.encode(text)])
                starts, ends = spans(text)
                tokens = np.searchsorted(at, ends) - np.searchsorted(at, starts)
                doc_ids += [doc_id] * len(starts)
                for column, values in zip(columns, (np.arange(len(starts)), starts, ends, tokens,
                                                    np.full(len(starts), len(at)))):
                    column.append(values)
            if doc_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()),
                     *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    names=["doc_id", "section", "start", "end", "tokens", "doc_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, SCHEMA)
