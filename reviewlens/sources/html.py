"""Facts from fetched HTML pages: title, review items, result links.

Pages are parsed once each, on the executors, by a tolerant parser built on the
standard library's ``html.parser`` (markup need not be well-formed; tag names
ignore case; entities are decoded). The parse runs in ``mapInPandas`` over Arrow
batches and returns one row of facts per page; everything after it (choosing the
first match, filtering by text, typing fields) is done with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# Elements whose start closes an open paragraph.
_CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
             "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "ol", "p", "pre",
             "section", "table", "ul"}

FACTS_SCHEMA = (
    "page_id bigint, query string, url string, title string, "
    "items array<struct<position:int, review_ref:string, reviewer_text:string, "
    "date_text:string, rating_text:string, body:string, recommendation_text:string>>, "
    "h4_href string, h4_text string, links array<struct<href:string, text:string>>"
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def walk(self):
        stack = [self]
        while stack:
            node = stack.pop()
            if not isinstance(node, str):
                yield node
                stack.extend(reversed(node.children))

    def first(self, tag: str, pred=None):
        for node in self.walk():
            if node is not self and node.tag == tag and (pred is None or pred(node)):
                return node
        return None

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def _close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        open_tags = [n.tag for n in self.stack]
        if tag in _CLOSES_P and "p" in open_tags:
            self._close("p")
        if tag == "li" and "li" in open_tags:
            last_list = max((i for i, t in enumerate(open_tags) if t in ("ul", "ol")), default=-1)
            last_li = max(i for i, t in enumerate(open_tags) if t == "li")
            if last_li > last_list:
                del self.stack[last_li:]
        node = _Node(tag, {k.lower(): v for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag.lower(), {k.lower(): v for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        self._close(tag.lower())

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _text_of(node) -> str | None:
    return None if node is None else node.text()


def _attr(node, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)


def page_facts(html: str) -> dict:
    """Title, exact ``review-item`` entries, the first linked ``h4`` and all links."""
    root = parse(html)
    title = root.first("title")
    items = []
    for li in (n for n in root.walk() if n.tag == "li" and n.classes() == ["review-item"]):
        paras = [n for n in li.walk() if n is not li and n.tag == "p"]
        rec = li.first("div", lambda n: n.classes() == ["ugc-recommendation"])
        items.append({
            "position": len(items),
            "review_ref": _attr(li.first("h4"), "id"),
            "reviewer_text": _text_of(li.first("strong")),
            "date_text": _attr(li.first("time"), "title"),
            "rating_text": _text_of(paras[0]) if paras else None,
            "body": _text_of(paras[1]) if len(paras) > 1 else None,
            "recommendation_text": _text_of(rec),
        })
    h4_href = h4_text = None
    for h4 in (n for n in root.walk() if n.tag == "h4"):
        link = h4.first("a", lambda n: n.attrs.get("href") is not None)
        if link is not None:
            h4_href, h4_text = link.attrs["href"], link.text()
            break
    links = [{"href": n.attrs.get("href"), "text": n.text()} for n in root.walk() if n.tag == "a"]
    return {"title": _text_of(title), "items": items, "h4_href": h4_href, "h4_text": h4_text,
            "links": links}


def _facts_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        facts = [page_facts(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "page_id": pdf["page_id"].to_numpy(),
            "query": pdf["query"].to_numpy(),
            "url": pdf["url"].to_numpy(),
            "title": [f["title"] for f in facts],
            "items": [f["items"] for f in facts],
            "h4_href": [f["h4_href"] for f in facts],
            "h4_text": [f["h4_text"] for f in facts],
            "links": [f["links"] for f in facts],
        })


def extract_page_facts(pages: DataFrame) -> DataFrame:
    """One row of parsed facts per page (only id, query, URL and HTML cross to Python)."""
    return pages.select("page_id", "query", "url", "html").mapInPandas(_facts_batches, FACTS_SCHEMA)


def extract_reviews(pages: DataFrame) -> DataFrame:
    """One raw field row per exact ``review-item`` element, with its 0-based position."""
    facts = extract_page_facts(pages).select("page_id", "url", F.explode("items").alias("i"))
    return facts.select("page_id", "i.position", "i.review_ref", "i.reviewer_text",
                        "i.date_text", "i.rating_text", "i.body", "i.recommendation_text", "url")


def review_fields(facts: DataFrame, pages: DataFrame) -> DataFrame:
    """The review items of parsed pages as raw fetched fields, with their page's title, URL and
    fetch time. ``fetch_id`` is the item's place: (page_id, position)."""
    items = facts.select("page_id", "url", F.col("title").alias("page_title"), F.explode("items").alias("i"))
    return (items.join(pages.select("page_id", "page", "fetched_at"), on="page_id")
            .select(F.struct("page_id", "i.position").alias("fetch_id"), "page", "page_title", "url",
                    "fetched_at", "i.*"))


def extract_product_links(pages: DataFrame) -> DataFrame:
    """Per page, the link in the first result heading (``h4``) that has one."""
    return (extract_page_facts(pages).where(F.col("h4_href").isNotNull())
            .select("page_id", F.col("h4_href").alias("href"), F.col("h4_text").alias("text")))


def extract_links_by_text(pages: DataFrame, needle: str = "united states") -> DataFrame:
    """Per page, the first link whose text contains ``needle``, ignoring case."""
    links = extract_page_facts(pages).select("page_id", F.posexplode("links").alias("n", "l"))
    hits = links.where(F.lower(F.col("l.text")).contains(needle.lower()))
    return (hits.groupBy("page_id").agg(F.min_by("l", "n").alias("l"))
            .select("page_id", "l.href", "l.text"))


def page_titles(pages: DataFrame) -> DataFrame:
    """Per page: its query and the text of its first ``title`` element (null if none)."""
    return extract_page_facts(pages).select("page_id", "title")
