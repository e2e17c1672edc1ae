"""Token alignment against a plain merge, and encoders against their own tokenizers."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlens.llm import alignment, tokens
from reviewlens.llm.storage import stored
from tests.llm.helpers import DOCUMENTS, odd_documents


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    bytes_bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bytes_bpe.encode_special_tokens = True
    return bytes_bpe, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


@settings(deadline=None)
@given(st.lists(st.integers(1, 5)), st.lists(st.integers(1, 5)), st.integers(1, 9))
def test_overlaps_of_any_piece_size(first, second, piece):
    gap = sum(first) - sum(second)
    first, second = first + [-gap] * (gap < 0), second + [gap] * (gap > 0)
    a, b = np.cumsum(first, dtype=np.int64), np.cumsum(second, dtype=np.int64)
    expected = sorted({(int(np.searchsorted(a, at, "right")), int(np.searchsorted(b, at, "right")))
                       for at in range(sum(first))})
    assert list(zip(*(side.tolist() for side in alignment.overlaps(a, b, piece)))) == expected


def test_encoders_agree_with_their_tokenizers(tokenizers):
    texts = [text or "" for _, text, *_ in odd_documents()]
    texts += ["a  b", "  a\n\nb ", "<|endoftext|> <s>", "\x00\t", "▁x", " " * 3_000_000, "a" + "\n" * 2_000_000 + "b"]
    first, second = tokens.encoder_pair(tokens.vocabulary_path(), tokens.piece_model_path())
    for text in texts:
        assert first.encode(text).tolist() == tokenizers[0].encode(text, add_special_tokens=False).ids
        if text:
            assert second.encode(text).tolist() == tokenizers[1].encode(text)


def test_groups_and_counts_of_whole_corpus(spark, tokenizers):
    rows = odd_documents() + [(900, "one ▁ mark", "s", "extra", 0), (900, "<|endoftext|> again", "s", "extra", 0)]
    first, second = tokens.encoder_pair(tokens.vocabulary_path(), tokens.piece_model_path())
    linked, documents = Counter(), []
    for doc_id, text, *_ in rows:
        text = text or ""
        a = tokenizers[0].encode(" " + text, add_special_tokens=False).ids if text and "▁" not in text else []
        b = tokenizers[1].encode(text) if a else []
        owner_a = [i for i, token in enumerate(a) for _ in first.pieces[token]]
        owner_b = [i for i, token in enumerate(b) for _ in second.pieces[token]]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, i, j = [], 0, 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                to_i, to_j = owner_a[at - 1] + 1, owner_b[at - 1] + 1
                groups.append(f"{','.join(map(str, a[i:to_i]))}|{','.join(map(str, b[j:to_j]))}")
                i, j = to_i, to_j
        linked.update(set(links))
        documents.append((doc_id, len(a), len(b), len(groups), links, hashlib.md5(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (a, _), count in linked.items():
        most[a] = max(most[a], count)
    expected = [(doc_id, n_a, n_b, n_groups, len(links), digest, sum(linked[link] == most[link[0]] for link in links),
                 sum(map(linked.get, links))) for doc_id, n_a, n_b, n_groups, links, digest in documents]

    aligned = alignment.align_tokens(spark.createDataFrame(rows, DOCUMENTS))
    aligned = stored(aligned.selectExpr("* except (groups)", "md5(groups) as digest"), "aligned")
    found = alignment.count_links(aligned).select(
        "doc_id", "n_first", "n_second", "n_groups", "n_links", "digest", "n_best", "count_sum")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert alignment.count_links(stored(alignment.align_tokens(empty), "aligned")).collect() == []
