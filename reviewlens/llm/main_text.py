"""The main text of web pages, as the maximum-scoring subsequence of their tokens.

A page is read as words and tags. Words score by what text of their kind (in links, in short
blocks, in others) mostly is, and tags score negative, by weights learned from labelled pages. A
linear scan finds the contiguous region with the highest sum. Within it, parts whose names speak
for something else (menus, notices, adverts, forms, reader comments) are left out. Their words
score nothing, so the region spans them however long they are. Nor do their tags where they
interrupt a text; elsewhere these keep the region apart from what stands around it.

Names are classes, ids, roles and labels. Each of their words has a learned weight, and the sum
decides. A part that holds the page's article is not left out.

A null or empty page, and a page without positive words, has an empty text. Rows that share a page_id get their own results. Cut-off pages
are read up to their end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.labelled_pages import labelled_pages

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Elements whose content is never text of the page.
RAW = frozenset("script style noscript template iframe object textarea title svg math canvas audio video".split())
# Elements that stand for something other than the main text.
OTHER = frozenset("nav header footer aside form button select dialog menu head".split())
# Elements that are never a part to leave out.
WHOLE = frozenset("html body article main".split())
# Elements that hold others and are closed by their own end tag.
HOLDERS = OTHER | frozenset("html body div section article main ul ol dl table figure blockquote details center".split())
# Elements that don't end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("img br hr input meta link wbr area base col embed source track".split())
# A name that begins with one of these tells what a page has or lacks.
LAYOUT = frozenset("has no with without hide".split())
# Blocks of fewer words than this, plus one, are short.
SHORT_WORDS = 4
# Names with a lower sum of weights belong to parts that are not the main text.
PART_EVIDENCE = -1.0
TELLING_CHARACTERS = 20
PART = re.compile(r"[a-z]+")
LEAST_TAG = -0.001


class Block(NamedTuple):
    """Text between two block borders, and the tags since the block before."""
    tags: tuple[str, ...]
    kind: str
    text: str


def _name_words(attributes: str) -> list[str]:
    """The words in an element's names. Those after "has" or "no" tell of the layout, not of the part."""
    words = []
    for kind, *values in NAMES.findall(attributes):
        for name in ["".join(values)] if kind.lower() == "aria-label" else "".join(values).split():
            found = PART.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            words += found if not found or found[0] not in LAYOUT else ["layout"]
    return words


def _is_hidden(tag: str, attributes: str) -> bool:
    return bool(attributes) and tag not in WHOLE and HIDDEN.search(attributes) is not None


def _is_other(tag: str, attributes: str, inside_article: bool, weights: Mapping[str, float]) -> bool:
    if tag in OTHER and not (tag == "header" and inside_article):
        return True
    if not attributes or tag in WHOLE:
        return False
    return sum(weights.get(f"name {word}", 0.0) for word in _name_words(attributes)) < PART_EVIDENCE


def blocks(html: str, weights: Mapping[str, float], kept: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of text of a page in order, with white space and references resolved. ``weights``
    hold those of names. Elements that start at the places in ``kept`` are no parts to leave out,
    unless hidden."""
    found, text, tags = [], [], []
    # Characters of the current block inside links, and whether a link is open.
    linked, link = 0, False
    # Open holders: name, place if left out, and characters read before.
    holders: list[tuple[str, int | None, int]] = []
    # Of each article or main element: its characters, and the places of left-out parts around it.
    held: list[tuple[int, frozenset[int]]] = []
    at, other, articles, spanned, size = 0, 0, 0, False, 0
    # Depths of open holders that have text of their own.
    with_text: set[int] = set()

    def read(until: int) -> None:
        nonlocal linked
        text.append(html[at:until])
        linked += link * (until - at)

    def close() -> None:
        nonlocal size, linked
        words, length = " ".join(unescape("".join(text)).split()), sum(map(len, text))
        text.clear()
        in_links, linked = 2 * linked > length, 0
        if words:
            kind = "link" if in_links else "short" if words.count(" ") < SHORT_WORDS else "plain"
            found.append(Block(tuple(tags), "other" if other else kind, words))
            tags.clear()
            size += len(words)
            if not other and not {"html", "body"}.issuperset(name for name, *_ in holders):
                with_text.add(len(holders))

    def leave() -> str:
        nonlocal other, articles
        with_text.discard(len(holders))
        name, place, before = holders.pop()
        other -= place is not None
        if name in ("article", "main"):
            articles -= 1
            held.append((size - before, frozenset(place for _, place, _ in holders if place is not None)))
        return name

    while match := MARKUP.search(html, at):
        read(match.start())
        at = match.end()
        if not match[1]:
            continue
        tag, attributes, ends = match[1].lower(), match[2], html[match.start() + 1] == "/"
        if tag in RAW and not ends:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?:[\s/][^>]*)?(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        named = not ends and tag not in VOID and (_is_hidden(tag, attributes) or (
            match.start() not in kept and _is_other(tag, attributes, articles > 0, weights)))
        if tag == "a":
            link = not ends
        if tag in INLINE and not named:
            if not (spanned and other):
                tags.append(tag)
            continue
        close()
        if named and not other:
            spanned = articles > 0 or len(holders) in with_text
        if not (spanned and (other or named)):
            tags.append(f"/{tag}" if ends else tag)
        if ends:
            if any(name == tag for name, *_ in holders):
                while leave() != tag:
                    pass
        elif tag in HOLDERS or named:
            holders.append((tag, match.start() if named else None, size))
            other += named
            articles += tag in ("article", "main")
    read(len(html))
    close()
    while holders:
        leave()
    # Teasers and comments may be article elements too, but are short beside the page's article.
    plain = sum(len(block.text) for block in found if block.kind in ("plain", "short"))
    longest = max([plain, *(length for length, _ in held)])
    around = kept.union(*(places for length, places in held if 2 * length > longest))
    if around > kept:
        return blocks(html, weights, around)
    # A short block right before links is their heading.
    return [block._replace(kind="link") if block.kind == "short" and after and after.kind == "link" else block
            for block, after in zip(found, [*found[1:], None])]


def _named_parts(html: str) -> Iterator[tuple[list[str], str]]:
    """The words in the names of each named element, and the element's text."""
    opened: list[tuple[str, list[str], int]] = []
    for match in MARKUP.finditer(html):
        tag = (match[1] or "").lower()
        if html[match.start() + 1] != "/" and tag and tag not in VOID:
            opened.append((tag, _name_words(match[2]), match.end()))
        while tag and html[match.start() + 1] == "/" and opened:
            name, words, start = opened.pop()
            if words:
                yield words, " ".join(unescape(MARKUP.sub(" ", html[start:match.start()])).split())
            if name == tag:
                break


def learn_weights(pages: Sequence[tuple[str, Sequence[str]]]) -> dict[str, float]:
    """Log odds to belong to the main text, from pages and the blocks of their main text: of the words
    in the names of parts, of each tag, and of words in links, in short blocks and in others. Tags get
    a negative weight in any case."""
    inside, outside = Counter(), Counter()
    odds = lambda names: {name: log((inside[name] + 0.5) / (outside[name] + 0.5)) for name in names}
    for html, main in pages:
        # Shorter blocks may stand elsewhere by chance.
        telling = [block for block in main if len(block) >= TELLING_CHARACTERS]
        for words, text in _named_parts(html):
            (inside if any(block in text for block in telling) else outside).update({"", *(f"name {word}" for word in words)})
    weights = odds(inside | outside)
    # How many parts of either sort there are tells nothing about a name.
    usual = weights.pop("", 0.0)
    weights = {name: value - usual for name, value in weights.items()}
    inside.clear()
    outside.clear()
    for html, main in pages:
        wanted = Counter(main)
        for block in blocks(html, weights):
            is_main = wanted[block.text] > 0
            wanted[block.text] -= is_main
            count = inside if is_main else outside
            if block.kind != "other":
                count[f"word {block.kind}"] += len(block.text.split())
            if block.kind not in ("other", "link"):
                count.update(block.tags)
    return weights | {name: value if name.startswith("word ") else min(value, LEAST_TAG)
                      for name, value in odds(inside | outside).items()}


@lru_cache(maxsize=1)
def default_weights() -> dict[str, float]:
    return learn_weights(labelled_pages())


def main_text(html: str, weights: Mapping[str, float]) -> str:
    """The blocks of the best region, joined by line feeds."""
    page = blocks(html, weights)
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(page):
        total += sum(weights.get(tag, LEAST_TAG) for tag in block.tags)
        if total <= 0:
            total, start = 0.0, i
        if block.kind != "other":
            total += weights[f"word {block.kind}"] * len(block.text.split())
        if total > best:
            best, best_span = total, (start, i + 1)
    return "\n".join(block.text for block in page[slice(*best_span)] if block.kind != "other")


def extract_main_text(pages: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) of each page. ``weights`` may come from ``learn_weights``."""
    learned = dict(weights or default_weights())

    @F.arrow_udf("string")
    def extracted(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "", learned) for html in htmls], pa.string())

    return pages.select("page_id", "url", extracted("html").alias("text"))
