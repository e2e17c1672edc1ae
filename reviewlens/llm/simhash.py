"""Near duplicates by SimHash, linked by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits share a variant that differs from each in
at most r bits. So every fingerprint stands for all its variants within half the maximum
distance, and fingerprints that meet in a variant are checked and linked. Only the lowest
bits of the variants are made before the shuffle, which deals fingerprints out by them;
the task that gets these bits makes the rest. All who meet in a variant are linked to the
smallest one, never pair by pair. With an odd distance, one of two fingerprints may be a bit
farther from the variant than the other, so the smallest of the closer ones is taken. Texts with
equal fingerprints are one node throughout.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
of fewer words than a shingle is one shingle; a text without words, or a null text, has
fingerprint zero. Rows that share a doc_id count as documents of their own. Rows without a doc_id get a component only if a row with one has the
same fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlens.llm.components import connected_components
from reviewlens.workspace import cut_lineage

SEED = 42
BITS = 64
VARIANTS_AT_ONCE = 1 << 22
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of them."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(width, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        for part in range(0, len(bits), 255):
            counts += np.add.reduce(bits[part:part + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of each document; the fingerprint's bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def _masks(bits: int, radius: int) -> list[int]:
    """All ways to flip at most ``radius`` of the lowest ``bits`` bits."""
    return [sum(1 << bit for bit in flipped) for count in range(radius + 1)
            for flipped in combinations(range(bits), count)]


def meet(prints: np.ndarray, nodes: np.ndarray, left: np.ndarray, known: int,
         spare: int = 0) -> Iterator[np.ndarray]:
    """(node, other) links of those that share a variant. The lowest ``known`` bits of the
    variants are settled, and ``left`` tells how many of the other bits may still flip. All are
    linked to the smallest node that could flip ``spare`` bits more."""
    if len(np.unique(nodes)) < 2:
        return
    masks = {count: np.array(_masks(BITS - known, count), np.uint64) for count in np.unique(left)}
    if known < BITS and sum(len(masks[count]) for count in left) > VARIANTS_AT_ONCE:
        for bit in (0, 1):
            flipped = ((prints >> np.uint64(known)) & np.uint64(1)).astype(np.int64) != bit
            stay = left >= flipped
            yield from meet(prints[stay], nodes[stay], (left - flipped)[stay], known + 1, spare)
        return
    high = prints >> np.uint64(known) if known < BITS else np.zeros_like(prints)
    variants = np.concatenate([(high[left == count][:, None] ^ mask).ravel() for count, mask in masks.items()])
    owners = np.concatenate([np.repeat(np.flatnonzero(left == count), len(mask)) for count, mask in masks.items()])
    unused = np.concatenate([np.tile(count - np.bitwise_count(mask), (left == count).sum())
                             for count, mask in masks.items()])
    order = np.argsort(variants)
    variants, owners, close = variants[order], owners[order], unused[order] >= spare
    starts = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
    sizes = np.diff(np.append(starts, len(variants)))
    none = np.iinfo(np.int64).max
    smallest = np.repeat(np.minimum.reduceat(np.where(close, nodes[owners], none), starts), sizes)
    pairs = np.stack([nodes[owners], smallest])[:, (nodes[owners] != smallest) & (smallest != none)]
    if pairs.size:
        yield np.unique(pairs, axis=1)


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (node, other) between rows of (node, fingerprint) whose fingerprints differ in
    at most ``distance`` bits. Not every such pair is linked, but all are connected."""
    radius = -(-distance // 2)
    count = nodes.count()
    made = count * len(_masks(BITS, radius))
    known = min(24, max(5, (made // (2 * VARIANTS_AT_ONCE)).bit_length()))

    def link(table: pa.Table) -> pa.Table:
        prints, owners = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
        found = list(meet(prints, owners, table["left"].to_numpy().astype(np.int64), known,
                          spare=distance % 2))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        order = np.argsort(owners)
        print_of = lambda ids: prints[order][np.searchsorted(owners[order], ids)]
        near = np.bitwise_count(print_of(pairs[0]) ^ print_of(pairs[1])) <= distance
        return pa.table({"node": pairs[0][near], "other": pairs[1][near]})

    flips = F.explode(F.array(*(F.lit(mask).cast("long") for mask in _masks(known, radius))))
    dealt = nodes.select("node", "fingerprint", flips.alias("flip")).select(
        "node", "fingerprint", (F.lit(radius) - F.bit_count("flip")).alias("left"),
        F.col("fingerprint").bitwiseAND(F.lit((1 << known) - 1)).bitwiseXOR(F.col("flip")).alias("cell"))
    return dealt.groupBy("cell").applyInArrow(link, "node long, other long").distinct()


def near_duplicates(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document: its component holds all that can
    be reached over links of at most ``distance`` bits, and is named by its smallest doc_id."""
    prints = cut_lineage(fingerprints(documents, width))
    nodes = cut_lineage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    members = cut_lineage(nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .withColumn("component", F.coalesce("component", "fingerprint")))
    first = cut_lineage(members.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = members.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Keep the document with the smallest doc_id of each component."""
    dropped = near_duplicates(documents, width, distance).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
