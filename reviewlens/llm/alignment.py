"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into runs, so their tokens' ends are two sorted lists, and
merging these finds all overlaps. The merge is cut by its diagonals: for every n-th place of the
merged list, a binary search tells how many ends of each list come before it. The pieces between
are independent and equally large, however long or short the texts are. Each gives its overlaps;
groups of tokens between common ends may cross pieces and are put together afterwards.

How many documents link a pair of ids is counted over the whole corpus. Documents are dealt out
in blocks of bounded size, and counts are looked up once a block, so that a pair found everywhere
costs a row for each block, not for each document.

Texts get a leading space. A null or empty text, and one that either tokenizer doesn't keep byte
by byte, has no tokens. Rows that share a doc_id count as one document each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.tokens import Encoder, PieceEncoder, encoder_pair, piece_model_path, vocabulary_path

PIECE_ENDS = 1 << 16
BLOCK_BYTES = 2 << 20
# Room for the second id beside the first one in a pair.
ID_BITS = 20
ALIGNED_SCHEMA = ("doc_id long, block long, n_first long, n_second long, n_groups long, n_links long, "
                  "groups string, pairs array<long>, times array<int>")


def merge_cuts(first: np.ndarray, second: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of each sorted list come before every ``piece``-th place of their merged
    list, and before its end. Of equal entries, the one of ``first`` comes first."""
    total = len(first) + len(second)
    diagonals = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(diagonals - len(second), 0), np.minimum(diagonals, len(first))
    while (searching := low < high).any():
        middle = (low + high)[searching] // 2
        before = first[middle] <= second[diagonals[searching] - 1 - middle]
        low[searching] = np.where(before, middle + 1, low[searching])
        high[searching] = np.where(before, high[searching], middle)
    return low, diagonals - low


def piece_overlaps(first: np.ndarray, second: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray]:
    """The overlaps that end in one piece, in order, as indices of both tokens. An end that both
    lists have closes one overlap, even if a cut parts the two."""
    ends, others = first[i], second[j]
    in_second, in_first = np.searchsorted(others, ends), np.searchsorted(ends, others, side="right")
    pairs = np.empty((2, len(ends) + len(others)), np.int64)
    pairs[:, np.arange(len(ends)) + in_second] = np.arange(i.start, i.stop), j.start + in_second
    own = np.arange(len(others)) + in_first
    pairs[:, own] = i.start + in_first, np.arange(j.start, j.stop)
    before = first[np.maximum(i.start + in_first - 1, 0)]
    keep = np.ones(pairs.shape[1], bool)
    keep[own] = (before != others) | (i.start + in_first == 0)
    return tuple(pairs[:, keep])


def overlaps(first: np.ndarray, second: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, given both tokenizations' sorted ends."""
    i, j = merge_cuts(first, second, piece)
    found = [piece_overlaps(first, second, slice(*ii), slice(*jj))
             for ii, jj in zip(zip(i[:-1].tolist(), i[1:].tolist()), zip(j[:-1].tolist(), j[1:].tolist()))]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


class _Block:
    """Documents that are aligned together."""

    def __init__(self, encoders: tuple[Encoder, PieceEncoder]):
        self.encoders = encoders
        self.doc_ids, self.first, self.second, self.size = [], [], [], 0

    def add(self, doc_id: int | None, text: str) -> None:
        data = f" {text}".encode()
        none = np.empty(0, np.uint32)
        ids = [encoder.encode(line) if text else none
               for encoder, line in zip(self.encoders, (f" {text}", text))]
        if any(b"".join(map(encoder.pieces.__getitem__, found.tolist())) != data
               for encoder, found in zip(self.encoders, ids)):
            ids = [none, none]
        self.doc_ids.append(doc_id)
        self.first.append(ids[0])
        self.second.append(ids[1])
        self.size += len(data)

    def aligned(self, number: int, names: list[str]) -> pa.RecordBatch:
        sizes = np.array([list(map(len, self.first)), list(map(len, self.second))])
        borders = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(sizes, axis=1)], axis=1)
        a, b = np.concatenate(self.first).astype(np.int64), np.concatenate(self.second).astype(np.int64)
        a_ends = np.cumsum(self.encoders[0].token_bytes[a])
        b_ends = np.cumsum(self.encoders[1].token_bytes[b])
        i, j = overlaps(a_ends, b_ends)
        # A group ends where tokens of both end together.
        closing = a_ends[i] == b_ends[j]
        last_a, last_b = i[closing], j[closing]
        document = np.searchsorted(borders[0], i, side="right") - 1
        found, times = np.unique((document << 2 * ID_BITS) | (a[i] << ID_BITS) | b[j], return_counts=True)
        places = np.searchsorted(found >> 2 * ID_BITS, np.arange(len(self.doc_ids) + 1)).astype(np.int32)
        count = lambda of: np.bincount(of, minlength=len(self.doc_ids))
        return pa.RecordBatch.from_arrays([
            pa.array(self.doc_ids, pa.int64()), pa.array(np.full(len(self.doc_ids), number)),
            pa.array(sizes[0]), pa.array(sizes[1]), pa.array(count(document[closing])), pa.array(count(document)),
            pa.array(self._groups(a, b, last_a, last_b, borders), pa.string()),
            pa.ListArray.from_arrays(places, pa.array(found & ((1 << 2 * ID_BITS) - 1))),
            pa.ListArray.from_arrays(places, pa.array(times.astype(np.int32)))], names=names)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                borders: np.ndarray) -> list[str]:
        """Each document's groups as text, such as ``1,2|3;4|5,6``."""
        words = _id_words(len(self.encoders[0].pieces), len(self.encoders[1].pieces))
        group_of_a = np.searchsorted(last_a, np.arange(len(a)))
        group_of_b = np.searchsorted(last_b, np.arange(len(b)))
        ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        ends_a[last_a], ends_b[last_b] = True, True
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.append(0, last_b + 1)[group_of_a]] = 2 * a + ends_a
        line[np.arange(len(b)) + (last_a + 1)[group_of_b]] = 2 * (len(self.encoders[0].pieces) + b) + ends_b
        cuts = borders.sum(axis=0).tolist()
        return ["".join(map(words.__getitem__, line[start:end].tolist()))[:-1]
                for start, end in zip(cuts, cuts[1:])]


_WORDS: dict[tuple[int, int], list[str]] = {}


def _id_words(first: int, second: int) -> list[str]:
    """Each id with the sign after it, inside a group and at its end; the second vocabulary last."""
    if (first, second) not in _WORDS:
        _WORDS[first, second] = [f"{i}{sign}" for count, signs in ((first, ",|"), (second, ",;"))
                                 for i in range(count) for sign in signs]
    return _WORDS[first, second]


def align_tokens(documents: DataFrame, vocabulary: str | None = None, piece_model: str | None = None) -> DataFrame:
    """One row per document: its number of tokens by the byte-level ``vocabulary`` (first) and the
    ``piece_model`` (second), its groups with their ids as text, its overlaps, and how often each
    pair of ids overlaps. ``block`` numbers the documents that a task aligned together, so store
    the rows before using them twice."""
    paths = vocabulary or vocabulary_path(), piece_model or piece_model_path()
    names = [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, number = encoder_pair(*paths), TaskContext.get().partitionId() << 32
        block = _Block(encoders)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py())
                if block.size >= BLOCK_BYTES:
                    yield block.aligned(number, names)
                    block, number = _Block(encoders), number + 1
        if block.doc_ids:
            yield block.aligned(number, names)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, ALIGNED_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Each document's overlaps weighed by the corpus: ``count_sum`` adds up, over all overlaps, how
    many documents link their pair of ids; ``n_best`` counts those whose pair is the one found in
    the most documents for its first id. ``aligned`` must be stored rows of ``align_tokens``, with any
    columns added or dropped that are not used here."""
    blocks = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
                    .agg(F.count(F.lit(1)).alias("documents")), "pairs_of_blocks")
    counts = blocks.groupBy("pair").agg(F.sum("documents").alias("documents"))
    first_id = F.shiftright("pair", ID_BITS)
    counts = stored(counts.withColumn("first_id", first_id), "pair_counts")
    most = counts.groupBy("first_id").agg(F.max("documents").alias("most"))
    ranked = stored(counts.join(most, "first_id").select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "ranked_pairs")
    known = blocks.select("block", "pair").join(ranked, "pair")
    kept = aligned.drop("block", "pairs", "times")
    names = [*kept.columns, "n_best", "count_sum"]
    schema = kept.withColumns({name: F.lit(0).cast("long") for name in names[-2:]}).schema

    def look_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        documents = documents.combine_chunks()
        links = documents["pairs"].combine_chunks()
        found, times = links.flatten().to_numpy(), documents["times"].combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
        order = np.argsort(pairs["pair"].to_numpy())
        at = order[np.searchsorted(pairs["pair"].to_numpy()[order], found)]
        sums = []
        for weight in (pairs["best"].to_numpy().astype(np.int64), pairs["documents"].to_numpy()):
            total = np.zeros(len(links), np.int64)
            np.add.at(total, row, times * weight[at])
            sums.append(pa.array(total))
        return pa.table([*(documents[name] for name in names[:-2]), *sums], names=names)

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
