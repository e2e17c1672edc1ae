import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reviewlens.llm import exact, lines, mixing, packing, simhash, token_counts
from reviewlens.llm.tokens import Encoder, vocabulary_path

from .helpers import DOCUMENTS, odd_documents


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path().replace(".tiktoken", ".json"))


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_encoder_equals_tokenizer(rows, tokenizer):
    encoder = Encoder(vocabulary_path())
    hard = ["", " ", "  ", "a  b", "a \n b", "a\n  b", " a", "a ", "  x y", "x  y", "it's we'll",
            "a<|endoftext|>b c", "1 23  456", "tab\t x", "tab \tx y", "line\n\nline two", "é è ê", "x\x1c y\x1cz"]
    for text in hard + [row[1] or "" for row in rows]:
        assert list(encoder.encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("group_bytes", [1 << 24, 5_000])
def test_packing_holds_every_token_once(documents, rows, tokenizer, group_bytes):
    pieces = packing.pack_documents(documents, capacity=128, group_bytes=group_bytes).collect()
    tokens, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        tokens[p.doc_id][p.start] = [int.from_bytes(p.ids[i:i + 4], "little") for i in range(0, len(p.ids), 4)]
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        ids = [i for _, part in sorted(tokens[doc_id].items()) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    if group_bytes > 10_000:
        assert sum(sum(n for _, n in parts) < 128 for parts in sequences.values()) <= 1


def test_first_fit_decreasing_equals_plain_search():
    sizes = sorted([7, 7, 6, 5, 5, 4, 3, 3, 2, 2, 1, 1, 1], reverse=True)
    bins = []
    for item, size in enumerate(sizes):
        for held in bins:
            if sum(sizes[i] for i in held) + size <= 10:
                held.append(item)
                break
        else:
            bins.append([item])
    assert packing.first_fit_decreasing(sizes, 10) == bins


def test_exact_duplicates(documents, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[normal(row[1])].append(row[0])
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    found = exact.duplicate_groups(exact.with_content_key(documents.select("doc_id", "text"))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(rows)
    kept = exact.drop_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_repeated_rows_and_missing_ids_are_copies(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, exact.drop_duplicates(table).collect()), key=str) == [(1, "a b"), (2, None), (None, "c")]


def brute_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(documents, rows):
    expected = {r[0]: brute_fingerprint(r[1]) for r in rows}
    found = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == expected
    components = brute_components(expected, 4)
    assert {r.doc_id: r.component_id for r in found} == components
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components.values()))


@pytest.mark.parametrize("distance", [3, 4])
def test_links_reach_all_within_the_distance(spark, monkeypatch, distance):
    import random
    pick = random.Random(5)
    prints = {}
    for centre in range(12):
        value = pick.getrandbits(64)
        for _ in range(8):
            prints[len(prints)] = value
            for bit in pick.sample(range(64), pick.randint(1, 6)):
                value ^= 1 << bit
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, fingerprint long"), distance).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == brute_components(prints, distance)


def test_meeting_in_small_slices_finds_the_same(monkeypatch):
    import numpy as np
    prints = np.array([5, 4, 12, 1 << 40, 0], np.uint64)
    nodes, left = np.arange(5), np.full(5, 2)
    whole = np.unique(np.concatenate(list(simhash.meet(prints, nodes, left, 0)), axis=1), axis=1)
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 500)
    parts = np.unique(np.concatenate(list(simhash.meet(prints, nodes, left, 0)), axis=1), axis=1)
    assert (whole == parts).all()


def test_odd_distance_keeps_links_beside_smaller_neighbours(spark):
    b, c = 0, 0b111
    prints = {0: b | 1 << 20, 1: c | 1 << 30, 2: b, 3: c}
    links = simhash.near_links(spark.createDataFrame(list(prints.items()), "node long, fingerprint long"), 3).collect()
    label = {i: i for i in prints}
    for _ in prints:
        for x, y in links:
            label[x] = label[y] = min(label[x], label[y])
    assert label == brute_components(prints, 3) == dict.fromkeys(prints, 0)


def test_texts_that_share_an_id_are_all_linked(spark):
    texts = ["a b c d e f g h", "q r s t u v w x", "a b c d e f g h", "q r s t u v w x"]
    table = spark.createDataFrame(list(zip([1, 1, 5, 7], texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()} == {1: 1, 5: 1, 7: 1}


def test_boilerplate_of_small_sites_and_crlf_texts(spark):
    texts = ["Menu\r\n\r\nOne\r\n", "\tMenu\n\nTwo", "Three\n Menu ", "Alone\nMenu"]
    table = spark.createDataFrame([(i, "ab"[i > 2], t, "x") for i, t in enumerate(texts)],
                                  "doc_id long, source string, text string, lines string")
    table = table.union(table.where("doc_id = 3"))
    found = sorted((r.doc_id, r.text, r.dropped_lines) for r in lines.drop_boilerplate(table).collect())
    # The fourth text is repeated, so both its lines stand on two pages.
    assert found == [(0, "\r\nOne\r\n", 1), (1, "\nTwo", 1), (2, "Three", 1), (3, "", 2), (3, "", 2)]


def test_very_long_white_space_is_encoded(spark, tokenizer):
    texts = [" " * 3_000_000, "a" + "\n" * 2_000_000 + "b", "\r\n" * 700_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    packed = packing.pack_documents(table).groupBy("doc_id").sum("length").collect()
    assert sorted(map(tuple, packed)) == [(i, size + 1) for i, size in enumerate(sizes)]
    counted = token_counts.section_tokens(table).groupBy("doc_id").sum("tokens").collect()
    assert sorted(map(tuple, counted)) == list(enumerate(sizes))


def test_mixture(documents, rows):
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    totals = Counter()
    for r in rows:
        totals[r[2]] += sizes[r[0]]
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    fixed = set()
    while True:
        share = (sum(totals.values()) - sum(3 * totals[s] for s in fixed)) / sum(weight[s] for s in names if s not in fixed)
        over = {s for s in names if s not in fixed and share * weight[s] > 3 * totals[s]}
        if not over:
            break
        fixed |= over
    target = {s: 3 * totals[s] if s in fixed else share * weight[s] for s in names}
    mixed = mixing.mix(mixing.sized(documents.select("doc_id", "source", "text"))).collect()
    taken = Counter()
    for r in mixed:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], totals[r.source])
        assert math.isclose(r.target, target[r.source]) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names) and len(mixed) == len(rows)
    result = mixing.mixed_documents(documents)
    assert result.columns == documents.columns
    words = Counter()
    texts = {r[0]: r[1] for r in rows}
    for r in result.collect():
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert (texts[r.doc_id] or "").startswith(r.text or "")
    assert words == +taken


def test_line_tokens_add_up(documents, rows, tokenizer):
    found = defaultdict(list)
    for r in token_counts.section_tokens(documents).collect():
        found[r.doc_id].append(r)
    for doc_id, text, *_ in rows:
        text = text or ""
        parts = sorted(found[doc_id], key=lambda r: r.section)
        assert "".join(text[r.start:r.end] for r in parts) == text
        starts = [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
        if text.isascii():
            assert [r.tokens for r in parts] == [sum(r.start <= a < r.end for a in starts) for r in parts]
        assert sum(r.tokens for r in parts) == len(starts) == parts[0].doc_tokens


def test_boilerplate_lines(spark):
    table = [(i, "a", f"top\nstory {i}\n\n rare {i % 9} \nbottom ") for i in range(20)]
    table += [(20 + i, "b", "top\nbottom") for i in range(3)] + [(30, "a", None), (31, None, "top"), (32, "b", "")]
    found = {r.doc_id: r for r in lines.drop_boilerplate(
        spark.createDataFrame(table, "doc_id long, source string, text string"), ratio=0.5, least_pages=4).collect()}
    assert len(found) == len(table)
    for i, source, text in table:
        wanted = f"story {i}\n\n rare {i % 9} " if source == "a" and text else text
        assert (found[i].text, found[i].dropped_lines) == (wanted, 2 if source == "a" and text else 0)


def test_empty_tables(empty):
    assert packing.pack_documents(empty).count() == 0
    assert exact.drop_duplicates(empty).count() == 0
    assert exact.duplicate_groups(exact.with_content_key(empty)).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert token_counts.section_tokens(empty).count() == 0
    assert lines.drop_boilerplate(empty).count() == 0
