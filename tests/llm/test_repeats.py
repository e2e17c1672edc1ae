import random

import numpy as np
import pytest

from reviewlens.llm import repeats, suffixes

from .helpers import DOCUMENTS, odd_documents


@pytest.mark.parametrize("letters", [1, 2, 4, 256])
def test_suffix_array_equals_sorting(letters):
    pick = random.Random(letters)
    for size in [1, 2, 3, 10, 60, 300]:
        text = bytes(pick.randrange(letters) for _ in range(size))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), size + 1)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])


def brute_force(texts, length):
    first, result = {}, {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        covered = bytearray(len(text))
        own = {text[i:i + length] for i in range(len(text) - length + 1)}
        for i in range(len(text) - length + 1):
            if text[i:i + length] in first:
                covered[i:i + length] = b"\1" * length
        first |= dict.fromkeys(own - first.keys(), doc_id)
        edges = [i for i in range(len(text) + 1)
                 if (covered[i] if i < len(text) else 0) != (covered[i - 1] if i else 0)]
        kept = bytes(b for b, gone in zip(text, covered) if not gone)
        result[doc_id] = (len(text), list(zip(edges[::2], edges[1::2])), kept)
    return result


def test_equal_strings_have_equal_anchors_across_chunks(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 64)
    pick, passage = random.Random(6), bytes(random.Random(7).randrange(4) for _ in range(200))
    anchors = {}
    for _ in range(20):
        text = bytes(pick.randrange(4) for _ in range(pick.randint(0, 150))) + passage
        starts, ends, found = repeats.segments(np.frombuffer(text, np.uint8), 50)
        assert starts.tolist() == [0, *ends[:-1]] and ends[-1] == len(text) - 49
        for start, end, anchor in zip(starts, ends, found):
            for i in range(start, end):
                assert anchors.setdefault(text[i:i + 50], anchor) == anchor


def test_repeats_equal_brute_force(spark):
    rows = odd_documents(seed=8, count=40)
    pick = random.Random(4)
    passage = "The same long passage stands in many of the documents, word by word."
    rows += [(500 + i, f"{pick.random()} {passage * pick.randint(1, 3)}{pick.random()}", None, "", 0) for i in range(30)]
    rows += [(600, "a" * 70, None, "", 0), (601, "b" + "a" * 300, None, "", 0), (602, "ü" * 60, None, "", 0), (603, "ü" * 26, None, "", 0)]
    found = repeats.drop_repeats(spark.createDataFrame(rows, DOCUMENTS).repartition(4)).collect()
    assert len(found) == len(rows)
    expected = brute_force({row[0]: (row[1] or "").encode() for row in rows}, 50)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == expected


def test_common_phrase_in_many_contexts_is_dealt_out(spark, monkeypatch):
    """No shard gets more than its share of one anchor's segments, and the result stays the same."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    pick, dealt = random.Random(9), []
    sides = ["".join(pick.choices("abcdefgh ", k=60)) for _ in range(40)]
    texts = {i: f"{pick.choice(sides)}{pick.random()}{pick.choice(sides)[:i % 50]} all rights reserved by us {pick.choice(sides)}"
             for i in range(400)}
    group_by = type(spark.range(0)).groupBy

    def watched(rows, *columns):
        grouped = group_by(rows, *columns)
        apply = grouped.applyInArrow

        def applied(*arguments):
            dealt.append(group_by(rows, "anchor").agg({"segment": "count"}).agg({"count(segment)": "max"}).first()[0])
            return apply(*arguments)
        grouped.applyInArrow = applied
        return grouped
    monkeypatch.setattr(type(spark.range(0)), "groupBy", watched)
    found = repeats.drop_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = brute_force({i: text.encode() for i, text in texts.items()}, 50)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == expected
    assert len(dealt) == 1 and dealt[0] * 50 <= 4 * repeats.SHARD_BYTES


def test_repeats_of_none_and_of_missing_ids(spark):
    table = spark.createDataFrame([(None, "x" * 99), (1, "x" * 99), (1, "x" * 99)], "doc_id long, text string")
    assert [bytes(r.kept) for r in repeats.drop_repeats(table).collect()] == [b"x" * 99] * 3
    assert repeats.drop_repeats(table.where("false")).count() == 0
