"""Suffix arrays of byte strings by induced sorting, in array operations.

Suffixes are classified as smaller or larger than the one after them. The substrings
between leftmost smaller suffixes are sorted and named, the string of names is sorted
recursively, and the order of all other suffixes is induced from it in two scans, one
bucket of first bytes at a time.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is not."""
    step = np.diff(text.astype(np.int16), append=-1)
    settled = np.where(step != 0, np.arange(len(text), dtype=np.int32), np.int32(len(text)))
    return step[np.minimum.accumulate(settled[::-1])[::-1]] > 0


def _append(suffixes: np.ndarray, place: np.ndarray, firsts: np.ndarray, found: np.ndarray, way: int) -> None:
    """Put ``found`` at the next free places (``place``) of their buckets, which grow ``way``."""
    order = np.argsort(firsts, kind="stable")
    counts = np.bincount(firsts, minlength=256)
    at = np.repeat(place - way * (np.cumsum(counts) - counts), counts)
    suffixes[at + way * np.arange(len(found))] = found[order]
    place += way * counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the ``leftmost`` smaller ones."""
    suffixes = np.full(len(text), -1)
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = ends - np.bincount(text, minlength=256)

    def scan(way: int, wanted: bool, place: np.ndarray, seeds: np.ndarray) -> None:
        """Let every suffix place the one before it, if that is of the ``wanted`` kind."""
        seed_ends = np.cumsum(np.bincount(text[seeds], minlength=256))
        for first in range(256)[::way]:
            done = (starts if way > 0 else ends - 1)[first]
            while done != place[first]:
                wave = suffixes[done:place[first]:way] if place[first] >= 0 else suffixes[done::way]
                done = place[first]
                before = wave[wave > 0] - 1
                before = before[smaller[before] == wanted]
                _append(suffixes, place, text[before], before, way)
            wave = seeds[seed_ends[first - 1] if first else 0:seed_ends[first]][::way]
            before = wave[wave > 0] - 1
            before = before[smaller[before] == wanted]
            _append(suffixes, place, text[before], before, way)

    heads = starts.copy()
    last = np.array([len(text) - 1])
    _append(suffixes, heads, text[last], last, 1)
    scan(1, False, heads, leftmost)
    larger = np.concatenate([suffixes[a:b] for a, b in zip(starts, heads)])
    scan(-1, True, ends - 1, larger)
    return suffixes


def _order_names(names: np.ndarray, step: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, by recursion on names of pairs."""
    if step >= depth or names.max(initial=0) + 1 == len(names):
        return names
    after = np.append(names[step:] + 1, np.zeros(min(step, len(names)), names.dtype))
    pairs = names * (names.max(initial=0) + 2) + after
    return _order_names(np.unique(pairs, return_inverse=True)[1], 2 * step, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of an array of bytes, ordered by at least their first ``depth`` bytes."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    by_first = leftmost[np.argsort(text[leftmost], kind="stable")]
    rough = _induce(text, smaller, by_first)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    lengths = np.zeros(len(text), np.int64)
    lengths[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
    before, after = rough[:-1], rough[1:]
    differs = (lengths[before] != lengths[after]) | (np.maximum(before, after) == leftmost[-1])
    open_pairs, offset = np.flatnonzero(~differs), 0
    while len(open_pairs):
        differs[open_pairs] = text[before[open_pairs] + offset] != text[after[open_pairs] + offset]
        offset += 1
        open_pairs = open_pairs[~differs[open_pairs] & (lengths[before[open_pairs]] > offset)]
    names = np.zeros(len(text), np.int64)
    names[rough] = np.append(0, np.cumsum(differs))
    ranks = _order_names(names[leftmost], 1, depth // 2 + 1)  # a name spans two bytes at least
    exact = leftmost[np.argsort(ranks, kind="stable")]
    return _induce(text, smaller, exact)


def same_prefix(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the first shares ``length`` bytes with the one before it in
    the array. Prefixes are compared in text order, where memory is read in sequence."""
    order = np.argsort(suffixes[1:])
    here, other = suffixes[1:][order], suffixes[:-1][order]
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    same = np.ones(len(here), bool)
    left = np.arange(len(here))
    for offset in [*range(0, length - 7, 8), max(0, length - 8)]:
        if length < 8:
            equal = (words[here[left]][:, :length] == words[other[left]][:, :length]).all(axis=1)
        else:
            equal = (words[here[left] + offset] == words[other[left] + offset]).all(axis=1)
        same[left[~equal]] = False
        left = left[equal]
    result = np.empty(len(here), bool)
    result[order] = same
    return result
