"""Encoding of whole texts on executors, by byte-level BPE or by sentence pieces.

``Encoder`` gives the ids that the byte-level vocabulary's own tokenizer gives, special tokens
included unless told otherwise; ``PieceEncoder`` those of a sentence-piece model. In neither does
a token cross from a non-space character into white space, so words between single spaces are
encoded once and then looked up.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
REMEMBERED_IDS = 3_000_000


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model_path(folder: str | None = None) -> str:
    """The 32k sentence-piece model, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Words(dict):
    """Numbers of the words seen after a space; -1 where a word can't be encoded alone."""

    def __init__(self, encode: Callable[[str], list[int]], stands_alone: Callable[[str], bool]):
        super().__init__()
        self.encode, self.stands_alone = encode, stands_alone
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("q")

    def __missing__(self, word: str) -> int:
        number = -1
        if self.stands_alone(word):
            number = len(self.starts)
            ids = self.encode(word)
            self.starts.append(len(self.ids))
            self.lengths.append(len(ids))
            self.ids.extend(ids)
        self[word] = number
        return number

    def encode_all(self, words: list[str]) -> np.ndarray | None:
        """The ids of all words in a row, or None if one of them can't be encoded alone."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if numbers.min() < 0:
            return None
        lengths = np.frombuffer(self.lengths, np.int64)[numbers]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(
            np.frombuffer(self.starts, np.int64)[numbers] - ends + lengths, lengths)
        return np.frombuffer(self.ids, np.uint32)[at]


class Encoder:
    """Encodes by the rank file at ``path``. The tokenizer file beside it, of the same name, serves
    texts with white space too long for the splitting pattern. Without ``specials``, the strings of
    special tokens are ordinary text."""

    def __init__(self, path: str, specials: bool = True):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._path, self._specials = path, specials
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self._forget()
        self.pieces = [b""] * len(ranks) + [END_OF_TEXT.encode()]
        for token, rank in ranks.items():
            self.pieces[rank] = token
        self.token_bytes = np.array([len(piece) for piece in self.pieces])

    def _forget(self) -> None:
        self._words = _Words(lambda word: self._bpe.encode_ordinary(" " + word),
                             lambda word: bool(word) and not word[-1].isspace())

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, as unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if not rest or (first and first[-1].isspace()) or (self._specials and END_OF_TEXT in text):
            return self._whole(text)
        if len(self._words.ids) > REMEMBERED_IDS:
            self._forget()
        ids = self._words.encode_all(rest)
        if ids is None:
            return self._whole(text)
        return np.concatenate([self._whole(first), ids]) if first else ids

    def _whole(self, text: str) -> np.ndarray:
        specials = {"allowed_special": "all"} if self._specials else {"disallowed_special": ()}
        try:
            return self._bpe.encode_to_numpy(text, **specials).astype(np.uint32, copy=False)
        except ValueError:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.splitext(self._path)[0] + ".json")
        tokenizer.encode_special_tokens = not self._specials
        return tokenizer


class PieceEncoder:
    """Encodes by the sentence-piece model at ``path``, which puts a space before each text."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._words = _Words(self._model.encode, bool)
        model = self._model
        self.pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(len(model))]
        self.token_bytes = np.array([len(piece) for piece in self.pieces])

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, as unsigned 32-bit integers."""
        if len(self._words.ids) > REMEMBERED_IDS:
            self._words = _Words(self._model.encode, bool)
        ids = self._words.encode_all(text.split(" "))
        return np.array(self._model.encode(text), np.uint32) if ids is None else ids


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)


@lru_cache(maxsize=1)
def encoder_pair(path: str, piece_path: str) -> tuple[Encoder, PieceEncoder]:
    """One encoder of each kind per Python worker, both taking special tokens for plain text."""
    return Encoder(path, specials=False), PieceEncoder(piece_path)
