"""Secrets in texts: passwords, keys and access tokens.

Three patterns find secrets by their form or by the name they are assigned to. A linear-chain
conditional random field finds further ones: it tags every token as the beginning or inside of a
secret, or as outside, by the token's shape, its neighbours, and how much of the file is code.
Viterbi's algorithm decodes whole texts. Where a token is outside whatever its neighbours are, the
chain is cut; this changes no result, and leaves short chains around likely secrets.

The field is fitted on made-up files, see ``secret_examples``. A null text is an empty one, and has
no secrets. Rows that share a doc_id get their own results.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import add
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.secret_examples import examples

TOKEN = re.compile(r"[\w+/.\-]+=*|[^\w+/.\-\s]+")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 13
# Neighbours that a token is judged by, and last the token itself.
OFFSETS = (-2, -1, 1, 0)
FILE_LEVELS = 5
REMEMBERED_TOKENS = 400_000
SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


def _bucket(value: float, *borders: float) -> int:
    return sum(value >= border for border in borders)


def _token_features(token: str) -> tuple[tuple[str, ...], str, str]:
    """What a token tells about itself, and about its neighbours: its word and its characters."""
    core = token.rstrip("=")
    if core.isalpha() and (core.islower() or core.istitle()):
        kinds = "a" if core.islower() else "Aa"
        own = (f"size{_bucket(len(core), 2, 6, 10, 16, 20, 28)}", kinds, "", "", "")
    else:
        core = core[:256]
        classes = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "x" if c.isalpha() else "-"
                   for c in core]
        kinds, switches = "".join(sorted(set(classes))), sum(a != b for a, b in zip(classes, classes[1:]))
        shape = f"{kinds}{_bucket(switches, 1, 2, 4, 8)}"
        size = f"size{_bucket(len(core), 2, 6, 10, 16, 20, 28)}"
        vowels = sum(map(core.count, "aeiouyAEIOUY")) / max(1, len(core))
        own = (size, shape, size + shape, f"vowels{_bucket(vowels, 0.15, 0.3)}{size}",
               f"distinct{_bucket(len(set(core)), 4, 8, 12)}{kinds}")
    named = "=" if token != core else ""
    word = core[:32].lower().strip("0123456789_-") or core[:4]
    return (*own, named), word + named, kinds


@lru_cache(maxsize=1 << 16)
def _own_numbers(own: tuple[str, ...]) -> list[int]:
    return [crc32(name.encode()) % FEATURES for name in own]


def _near_numbers(word: str, kinds: str) -> list[list[int]]:
    """The numbers of both features at each offset of ``OFFSETS`` but the token's own."""
    numbers = crc32(word.encode()), crc32(f"kinds {kinds}".encode())
    return [[(number + place) % FEATURES for number in numbers] for place in (1, 2, 3)]


def _is_code(token: str) -> bool:
    return not token.isalpha()


def _file_level(tokens: int, code: int) -> int:
    return _bucket(code / max(1, tokens), 0.1, 0.25, 0.4, 0.6)


class Field(NamedTuple):
    """Weights: [feature, tag], [tag before, tag] and [file level, tag]."""
    features: np.ndarray
    moves: np.ndarray
    files: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _tags(text: str, spans: Sequence[tuple[int, int]]) -> list[int]:
    tags = []
    for match in TOKEN.finditer(text):
        within = [start for start, end in spans if match.start() < end and start < match.end()]
        tags.append(OUTSIDE if not within else BEGIN if match.start() <= within[0] else INSIDE)
    return tags


def fit(files: Sequence[tuple[str, Sequence[tuple[int, int]]]], steps: int = 250, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-4) -> Field:
    """Fit a field to texts with known spans of secrets, by gradient steps on its likelihood."""
    numbers, levels, tags = [], [], []
    for text, spans in files:
        tokens = TOKEN.findall(text)
        padded = [_token_features(token) for token in ("", "", *tokens, "")]
        own = [_own_numbers(features) for features, _, _ in padded]
        near = [_near_numbers(word, kinds) for _, word, kinds in padded]
        numbers.append(np.array([own[at] + near[at - 2][0] + near[at - 1][1] + near[at + 1][2]
                                 for at in range(2, len(tokens) + 2)], np.int64))
        levels.append(_file_level(len(tokens), sum(map(_is_code, tokens))))
        tags.append(_tags(text, spans))
    weights = [np.zeros((FEATURES, 3)), np.zeros((3, 3)), np.zeros((FILE_LEVELS, 3))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    pick = np.random.default_rng(3)
    for step in range(1, steps + 1):
        chosen = pick.choice(len(files), min(batch, len(files)), replace=False)
        for w, mean, square, slope in zip(weights, means, squares, _slopes(weights, numbers, levels, tags, chosen)):
            slope = slope / len(chosen) - decay * w
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(*weights)


def _slopes(weights: list[np.ndarray], numbers: list, levels: list, tags: list, chosen: np.ndarray) -> list[np.ndarray]:
    """The gradient of the likelihood of some files' tags: what is there, less what is expected."""
    features, moves, files = weights
    slopes = [np.zeros_like(w) for w in weights]
    length = max(len(tags[i]) for i in chosen)
    scores, real = np.zeros((len(chosen), length, 3)), np.zeros((len(chosen), length), bool)
    truth = np.zeros((len(chosen), length), np.int64)
    for row, i in enumerate(chosen):
        size = len(tags[i])
        scores[row, :size] = features[numbers[i]].sum(axis=1) + files[levels[i]]
        real[row, :size], truth[row, :size] = True, tags[i]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + moves[OUTSIDE]
    for at in range(1, length):
        through = _log_sum(ahead[:, at - 1, :, None] + moves, axis=1) + scores[:, at]
        ahead[:, at] = np.where(real[:, at, None], through, ahead[:, at - 1])
    for at in range(length - 2, -1, -1):
        through = _log_sum(moves + (scores[:, at + 1] + behind[:, at + 1])[:, None, :], axis=2)
        behind[:, at] = np.where(real[:, at + 1, None], through, 0)
    total = _log_sum(ahead[:, -1], axis=1)
    error = (np.eye(3)[truth] - np.exp(ahead + behind - total[:, None, None])) * real[..., None]
    for row, i in enumerate(chosen):
        size = len(tags[i])
        np.add.at(slopes[0], numbers[i], error[row, :size, None, :])
        slopes[2][levels[i]] += error[row, :size].sum(axis=0)
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
    np.add.at(slopes[1], (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
    slopes[1] -= pairs[real[:, 1:]].sum(axis=0)
    slopes[1][OUTSIDE] += error[:, 0].sum(axis=0)
    return slopes


@lru_cache(maxsize=1)
def default_field() -> Field:
    return fit(examples(2500))


class _Scores(dict):
    """Rows of scores of the tokens seen: what each adds to the tags of the tokens around it."""

    def __init__(self, field: Field):
        super().__init__()
        self.field, self.weights, self.own = field, field.features.tolist(), {}
        self.rows, self.code = array("d"), array("b")

    def __missing__(self, token: str) -> int:
        own, word, kinds = _token_features(token)
        for first, second in _near_numbers(word, kinds):
            self.rows.extend(map(add, self.weights[first], self.weights[second]))
        if own not in self.own:
            self.own[own] = self.field.features[_own_numbers(own)].sum(axis=0).tolist()
        self.rows.extend(self.own[own])
        self.code.append(_is_code(token))
        self[token] = len(self.code) - 1
        return self[token]


class Tagger:
    """Finds the secrets of texts by a fitted field."""

    def __init__(self, field: Field):
        self.field, self._scores = field, _Scores(field)
        moves = field.moves
        # The most that a tag other than OUTSIDE can gain by the tags beside it.
        self._gain = max((moves[:, tag, None] + moves[tag] - moves[:, OUTSIDE, None] - moves[OUTSIDE]).max()
                         for tag in (BEGIN, INSIDE))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret, in characters."""
        if len(self._scores) > REMEMBERED_TOKENS:
            self._scores = _Scores(self.field)
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        edge = self._scores[""]
        numbers = np.fromiter(map(self._scores.__getitem__, tokens), np.int64, len(tokens))
        table = np.frombuffer(self._scores.rows).reshape(-1, len(OFFSETS), 3)
        level = _file_level(len(tokens), int(np.frombuffer(self._scores.code, np.int8)[numbers].sum()))
        padded = np.concatenate([[edge, edge], numbers, [edge]])
        scores = self.field.files[level] + sum(
            table[padded[2 + offset:2 + offset + len(tokens)], i] for i, offset in enumerate(OFFSETS))
        open_at = np.flatnonzero(scores[:, 1:].max(axis=1) + self._gain >= scores[:, OUTSIDE])
        if not len(open_at):
            return []
        tags = np.zeros(len(tokens), np.int64)
        for chain in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            tags[chain] = self._decode(scores[chain[0]:chain[-1] + 1])
        if not tags.any():
            return []
        found: list[list[int]] = []
        before = OUTSIDE
        for match, tag in zip(TOKEN.finditer(text), tags.tolist()):
            if tag == BEGIN or (tag == INSIDE and before == OUTSIDE):
                found.append([match.start(), match.end()])
            elif tag == INSIDE:
                found[-1][1] = match.end()
            before = tag
        return [tuple(span) for span in found]

    def _decode(self, scores: np.ndarray) -> list[int]:
        """The best tags of a chain between two tokens that are outside."""
        moves = self.field.moves.tolist()
        best, came = [moves[OUTSIDE][tag] + score for tag, score in enumerate(scores[0].tolist())], []
        for row in scores[1:].tolist():
            from_tags = [max(range(3), key=lambda tag: best[tag] + moves[tag][to]) for to in range(3)]
            best = [best[tag] + moves[tag][to] + row[to] for to, tag in enumerate(from_tags)]
            came.append(from_tags)
        tags = [max(range(3), key=lambda tag: best[tag] + moves[tag][OUTSIDE])]
        for from_tags in reversed(came):
            tags.append(from_tags[tags[-1]])
        return tags[::-1]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that the patterns find."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(2), 0, m.end(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def find_secrets(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """(doc_id, spans): the secrets of each document by start and kind. Spans count characters and
    exclude their end. Tagged spans that touch one found by a pattern are left out."""
    fitted = field or default_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(fitted)
        for batch in batches:
            spans = []
            for text in batch["text"]:
                text = text.as_py()
                known = known_secrets(text)
                more = [(start, 3, end) for start, end in tagger.spans(text)
                        if not any(start < b and a < end for a, _, b in known)]
                spans.append([{"kind": KINDS[kind], "start": start, "end": end}
                              for start, kind, end in sorted(known + more)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, f"doc_id long, spans {SPANS_SCHEMA}")
