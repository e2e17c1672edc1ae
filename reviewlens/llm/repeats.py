"""Removing passages that an earlier document already has, with suffix arrays of shards.

Every string of ``length`` bytes has an anchor: its k-byte substring with the smallest
hash. Equal strings have equal anchors, so a document is cut into short overlapping segments
of strings with a common anchor, and each anchor belongs to one shard. Only segments whose
anchor occurs in several documents are looked at. Equal segments are merged by partial
aggregation before they are dealt out, so a passage that very many documents share costs
its shard one segment. A shard's suffix array brings equal strings together; the smallest
doc_id among their documents goes back to every place where the segment occurs.

A common phrase may be the anchor of more segments than a shard should hold, each with other
text around it. Their strings are dealt out one by one, by the whole string.

Texts are compared as UTF-8 bytes. A null text is an empty one, and texts shorter than
``length`` stay whole. Rows without a doc_id stay whole and remove nothing. Rows that share a
doc_id are taken for one document, with one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.suffixes import same_prefix, suffix_array

ANCHOR_BYTES = 16
CHUNK = 1 << 16
SHARD_BYTES = 2 << 20
BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
ODD = np.uint64(0x9E3779B97F4A7C15)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each position on."""
    hashes, width = BYTE_HASHES[data], 1
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * ODD + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * ODD


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with a common anchor: first and last start (exclusive), and the anchor."""
    found = []
    for at in range(0, len(data) - length + 1, CHUNK):
        hashes = _anchor_hashes(data[at:at + CHUNK + length - 1])
        keys = (hashes & ~np.uint64(2 * CHUNK - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        places = (keys & np.uint64(2 * CHUNK - 1)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        anchors = (hashes[places[starts]] * ODD) >> np.uint64(16)
        found.append((at + starts, at + np.append(starts[1:], len(places)), anchors.astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def batch_segments(texts: pa.BinaryArray, length: int) -> tuple[np.ndarray, ...]:
    """The segments of all texts of a batch, in order: row, first and last start (exclusive) in
    the batch's bytes, anchor, and the place of each text. Texts are cut together, as most are
    short; strings that cross from one text to the next are left out."""
    places = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0]:places[-1]]
    places -= places[0]
    rows = np.flatnonzero(np.diff(places) >= length)
    firsts, lasts = places[rows], places[rows + 1] - length + 1
    starts, ends, anchors = segments(data, length)
    # The strings of a segment share a place, so those that lie in a text lie in the same one.
    text = np.searchsorted(lasts, starts, side="right")
    starts, ends, anchors, text = (values[text < len(rows)] for values in (starts, ends, anchors, text))
    starts, ends = np.maximum(starts, firsts[text]), np.minimum(ends, lasts[text])
    inside = starts < ends
    return rows[text[inside]], starts[inside], ends[inside], anchors[inside], places


def shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, anchor, segment) of all segments whose anchor is found in more
    than one document."""
    @F.arrow_udf("array<long>")
    def anchors(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.list_(pa.int64()))
        rows, _, _, found, _ = batch_segments(batch, length)
        order = np.lexsort((found, rows))
        rows, found = rows[order], found[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[:len(rows)]
        borders = np.searchsorted(rows[new], np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(found[new]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch["text"]
            rows, starts, ends, found, places = batch_segments(texts, length)
            # An anchor that one text shares is in the lists of all texts that have it.
            wanted = np.isin(found, batch["shared"].flatten().to_numpy())
            rows, starts, ends, found = rows[wanted], starts[wanted], ends[wanted], found[wanted]
            at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
            data = memoryview(texts.buffers()[2] or b"")[at:].tobytes()
            pieces = [data[a:b] for a, b in zip(starts.tolist(), (ends + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch["doc_id"].to_numpy()[rows]), pa.array(starts - places[rows]), pa.array(found),
                 pa.array(pieces, pa.binary())], names=["doc_id", "start", "anchor", "segment"])

    # Dealt out by anchor once: finding the shared anchors and joining them use the same exchange.
    seen = texts.select("doc_id", F.explode(anchors("text")).alias("anchor")).repartition("anchor")
    several = (seen.groupBy("anchor").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
               .where("first_doc < last_doc").select("anchor"))
    shared = stored(seen.join(several, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")),
                     "anchors")
    return texts.join(shared, "doc_id").select("doc_id", "text", "shared").mapInArrow(
        cut, "doc_id long, start long, anchor long, segment binary")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def first_documents(text: np.ndarray, sizes: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in each piece of ``text``, the smallest document of
    all pieces that hold it. ``sizes`` and ``documents`` are the pieces'."""
    piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    whole = np.arange(len(text)) + length <= np.cumsum(sizes)[piece]
    order = suffix_array(text, length)
    order = order[whole[order]]
    groups = np.flatnonzero(np.append(True, ~same_prefix(text, order, length)))
    smallest = np.minimum.reduceat(documents[piece[order]], groups)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return first[whole]


def crowded_anchors(distinct: DataFrame) -> DataFrame:
    """(anchor) of those whose segments alone are more than a shard should hold. Only shards that
    are far too full are searched for them."""
    size = F.sum(F.length("segment"))
    full = stored(distinct.groupBy("shard").agg(size.alias("size")).where(F.col("size") > 4 * SHARD_BYTES)
                   .select("shard"), "full_shards")
    if full.isEmpty():
        return full.select(F.col("shard").alias("anchor"))
    return stored(distinct.join(full, "shard", "left_semi").groupBy("anchor").agg(size.alias("size"))
                   .where(F.col("size") > SHARD_BYTES).select("anchor"), "crowded_anchors")


def string_runs(distinct: DataFrame, length: int) -> DataFrame:
    """(key_a, key_b, runs) like those of a shard, from an aggregation over single strings."""
    strings = distinct.select(
        "key_a", "key_b", "first_doc", "last_doc", "segment",
        F.explode(F.sequence(F.lit(0), F.length("segment") - length)).alias("start")).withColumn(
        "string", F.expr(f"substring(segment, start + 1, {length})")).drop("segment")
    firsts = (strings.groupBy("string").agg(F.min("first_doc").alias("first"), F.max("last_doc").alias("last"))
              .where("first < last").drop("last"))
    return strings.join(firsts, "string").where("first < last_doc").select("key_a", "key_b", F.expr(
        f"array(struct(cast(start as long) as start, cast(start + {length} as long) as end, first)) as runs"))


def repeated_places(found: DataFrame, length: int) -> DataFrame:
    """(doc_id, repeats): per document, the (start, end) of bytes covered by neighbouring strings
    that a smaller doc_id has too. They overlap and are in no order."""
    # Two hashes with different seeds stand for a segment's bytes once these are compared.
    keys = {"key_a": F.xxhash64("segment"), "key_b": F.xxhash64(F.lit(1), "segment")}
    distinct = found.groupBy("anchor", "segment").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    total = found.agg(F.sum(F.length("segment"))).first()[0] or 0
    shards = max(1, -(-total // (2 * SHARD_BYTES)))
    distinct = stored(distinct, "distinct_segments").withColumns(
        {**keys, "shard": F.pmod("anchor", F.lit(shards))})
    crowded = crowded_anchors(distinct)
    some_crowded = not crowded.isEmpty()
    dealt = distinct.join(crowded, "anchor", "left_anti") if some_crowded else distinct

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor").combine_chunks()
        pieces, anchors = table["segment"].chunk(0), table["anchor"].to_numpy()
        borders = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        text, sizes = np.frombuffer(pieces.buffers()[2], np.uint8), np.diff(borders)
        own = table["first_doc"].to_numpy()
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        ends = np.append(starts[1:], len(anchors))
        firsts = np.repeat(own, sizes - length + 1)
        offsets = np.append(0, np.cumsum(sizes - length + 1))
        # An anchor's only segment has no other one to share strings with.
        several = np.flatnonzero(ends - starts > 1)
        filled = np.cumsum(borders[ends[several]] - borders[starts[several]]) // SHARD_BYTES
        for part in np.split(several, np.flatnonzero(np.diff(filled)) + 1) if len(several) else []:
            rows = _ranges(starts[part], (ends - starts)[part])
            firsts[_ranges(offsets[rows], sizes[rows] - length + 1)] = first_documents(
                text[_ranges(borders[rows], sizes[rows])], sizes[rows], own[rows], length)
        repeated = np.minimum.reduceat(firsts, offsets[:-1]) < table["last_doc"].to_numpy()
        # Neighbouring strings mostly have the same first document, so runs of them are kept.
        new = np.append(True, firsts[1:] != firsts[:-1])
        new[offsets[:-1]] = True
        at = np.flatnonzero(new)
        run_borders = np.searchsorted(at, offsets)
        start = at - np.repeat(offsets[:-1], np.diff(run_borders))
        end = start + np.diff(np.append(at, len(firsts))) + length - 1
        runs = pa.StructArray.from_arrays([start, end, firsts[at]], names=["start", "end", "first"])
        return pa.table({"key_a": table["key_a"], "key_b": table["key_b"],
                         "runs": pa.ListArray.from_arrays(pa.array(run_borders, pa.int32()), runs)}
                        ).filter(pa.array(repeated))

    runs = dealt.groupBy("shard").applyInArrow(
        compare, "key_a long, key_b long, runs array<struct<start: long, end: long, first: long>>")
    if some_crowded:
        runs = runs.union(string_runs(distinct.join(crowded, "anchor", "left_semi"), length))
    runs = stored(runs, "first_documents")
    return (found.select("doc_id", "start", *(key.alias(name) for name, key in keys.items()))
            .join(runs, list(keys)).select("doc_id", F.col("start").alias("at"), F.inline("runs"))
            .where("first < doc_id").select("doc_id", F.expr("struct(at + start as start, at + end as end) as span"))
            .groupBy("doc_id").agg(F.collect_list("span").alias("repeats")))


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Maximal (start, end) spans of the bytes that overlapping or touching spans cover."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return np.stack([starts[new], ends[np.append(new[1:], True)]], axis=1)


def drop_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text's bytes without those covered by a string of
    ``length`` bytes that also starts in a document with a smaller doc_id, and the (start, end)
    spans of the bytes that went."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = stored(shared_segments(texts.where("doc_id is not null"), length), "segments")
    places = stored(repeated_places(found, length), "repeats")

    @F.arrow_udf("struct<spans: array<struct<start: long, end: long>>, kept: binary>")
    def cut(batch: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(batch, repeats):
            data, spans = text.as_py(), []
            if found.is_valid:
                spans = merged_spans(*(found.values.field(name).to_numpy() for name in ("start", "end"))).tolist()
                ends = [0, *(end for _, end in spans)]
                data = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(data)]))
            rows.append({"spans": [{"start": a, "end": b} for a, b in spans], "kept": data})
        return pa.array(rows, pa.struct([("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                         ("kept", pa.binary())]))

    return (texts.join(places, "doc_id", "left").withColumn("result", cut("text", "repeats"))
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"), "result.spans", "result.kept"))
