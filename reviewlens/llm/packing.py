"""Packing token sequences for training with little padding.

Documents are dealt at random into groups of bounded size. Within a group, full
sequences are cut from long documents, and what remains is placed by first-fit
decreasing: a tournament tree over the free room of all sequences finds the first one
that fits. Gaps that are left are then filled by cutting pieces from the emptiest
sequences, so that at most one sequence of a group is short.

A null text is an empty one: it holds only the closing id. Rows that share a doc_id are
packed once each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tokens import encoder, vocabulary_path

GROUP_BYTES = 12 << 20
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Items of each bin. ``sizes`` must fall, and none may exceed ``capacity``."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item, size in enumerate(sizes):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            widest = max(room[2 * node], room[2 * node + 1])
            if room[node] == widest:
                break
            room[node] = widest
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> None:
    """Move (document, start, length) pieces from the emptiest bins into gaps of the
    fullest, cutting a piece where it doesn't fit. Emptied bins stay, empty."""
    filled = [sum(length for _, _, length in pieces) for pieces in bins]
    order = sorted(range(len(bins)), key=lambda b: (-filled[b], b))
    full, last = 0, len(bins) - 1
    while full < last:
        to, source = order[full], order[last]
        gap = capacity - filled[to]
        if not gap:
            full += 1
        elif not bins[source]:
            last -= 1
        else:
            document, start, length = bins[source].pop()
            moved = min(gap, length)
            if moved < length:
                bins[source].append((document, start, length - moved))
            bins[to].append((document, start + length - moved, moved))
            filled[to] += moved
            filled[source] -= moved


def plan_sequences(totals: Sequence[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token once."""
    full = [[(document, start, capacity)] for document, total in enumerate(totals)
            for start in range(0, total - capacity + 1, capacity)]
    rests = sorted(((total % capacity, document) for document, total in enumerate(totals)
                    if total % capacity), key=lambda rest: (-rest[0], rest[1]))
    bins = [[(rests[i][1], totals[rests[i][1]] - rests[i][0], rests[i][0]) for i in items]
            for items in first_fit_decreasing([size for size, _ in rests], capacity)]
    fill_gaps(bins, capacity)
    return full + [pieces for pieces in bins if pieces]


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 0,
                   vocabulary: str | None = None, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per piece: its document's id and token count, the place of the piece in
    the document and in its sequence, and its token ids as little-endian 32-bit integers.
    ``end_id`` closes every document. Further columns of ``documents`` are not used."""
    path = vocabulary or vocabulary_path()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    groups = max(1, -(-total // group_bytes))

    def pack(group: tuple, table: pa.Table) -> pa.Table:
        bpe = encoder(path)
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = table["doc_id"].to_pylist()
        ids = [np.append(bpe.encode(text.as_py()), np.uint32(end_id)) for text in table["text"]]
        rows = []
        for number, pieces in enumerate(plan_sequences([len(x) for x in ids], capacity)):
            offset = 0
            for document, start, length in pieces:
                rows.append((doc_ids[document], start, length,
                             ids[document][start:start + length].astype("<u4").tobytes(),
                             len(ids[document]), (group[0].as_py() << 32) + number, offset))
                offset += length
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                        names=names)

    dealt = texts.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(pack, SCHEMA)
