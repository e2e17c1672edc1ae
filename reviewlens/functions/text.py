"""Text rules of the review pipeline as JVM-side column expressions.

Everything here returns a ``Column`` so the rules run inside whole-stage codegen
and never leave the JVM. Site-specific strings are parameters with defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Affixes a store puts around a product title on its review pages.
TITLE_PREFIX = "Customer Reviews: "
TITLE_SUFFIX = " - Acme Store"
# Origin of the store's site, used to turn relative product links into review URLs.
SITE_ORIGIN = "https://shop.example"
# Template of a search-results URL; the term is appended unencoded.
SEARCH_URL_PREFIX = "https://shop.example/site/searchpage.jsp?st="
# Prefix of a saved review extract's version name.
VERSION_PREFIX = "StoreAll-"
# Characters a file name may not hold, removed from titles in version names.
FILE_NAME_FORBIDDEN = '\\/:*?"<>|'
# Time stamp inside version names, e.g. Mon-Jul-1-12-00-00-2024 (day not padded).
VERSION_STAMP_FORMAT = "EEE-MMM-d-HH-mm-ss-yyyy"
# Sub-string that marks a stated recommendation as negative ("No, I would not ...").
NEGATIVE_MARK = "no"
# All Unicode white space, for trimming watchlist entries (trim() strips only spaces).
_WS = r"[\s\p{Z}\x{0085}\x{001C}-\x{001F}]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_review_body(col: str | Column) -> Column:
    """Delete ASCII double quotes and apostrophes, then the two characters backslash-n,
    right single quotes (U+2019), commas and line feeds. No space is inserted, so
    words on both sides of a line break join. Null stays null."""
    no_quotes = F.translate(_c(col), "\"'", "")
    return F.regexp_replace(no_quotes, r"\\n|\x{2019}|,|\n", "")


def clean_title(page_title: str | Column, prefix: str = TITLE_PREFIX,
                suffix: str = TITLE_SUFFIX) -> Column:
    """Product title from a review page title: affixes deleted wherever they occur,
    then every slash and backslash deleted."""
    t = F.replace(_c(page_title), F.lit(prefix), F.lit(""))
    t = F.replace(t, F.lit(suffix), F.lit(""))
    return F.translate(t, "/\\", "")


def product_key(product: str | Column) -> Column:
    """The product key: md5 hex of the title's UTF-8 bytes."""
    return F.md5(_c(product))


def review_id_from_ref(ref: str | Column) -> Column:
    """Review id from an element id like ``rev-item-id-1a2b3c4d-5e6f-7a8b``: split on '-',
    drop the first three parts and join the rest with nothing ('' when too few parts)."""
    parts = F.split(_c(ref), "-")
    return F.array_join(F.slice(parts, 4, F.greatest(F.size(parts) - 3, F.lit(0))), "")


def review_date_from_text(text: str | Column) -> Column:
    """Date from a text like ``Aug 5, 2023 9:14 PM``: its first three words read as
    ``MMM d, yyyy``; null when unparseable or impossible (Feb 30)."""
    return F.try_to_date(F.substring_index(_c(text), " ", 3), "MMM d, yyyy")


def rating_from_text(text: str | Column) -> Column:
    """Rating from ``Rated 4 out of 5 stars``: the second space-separated word as an
    integer; null when it is not one (``4.5``)."""
    return F.split_part(_c(text), F.lit(" "), F.lit(2)).try_cast("int")


def recommendation_from(text: str | Column, rating: str | Column,
                        negative_mark: str = NEGATIVE_MARK) -> Column:
    """Stated recommendation if any text (false when its lower case contains the
    negative mark, as a plain substring), else imputed as rating > 3."""
    t = _c(text)
    return F.when(t.isNotNull(), ~F.lower(t).contains(negative_mark)).otherwise(_c(rating) > 3)


def version_name(product: str | Column, as_of: str | Column,
                 prefix: str = VERSION_PREFIX) -> Column:
    """Name of a saved review extract: prefix, title without file-name characters and with
    each double space halved (one left-to-right pass), a time stamp, ``.csv``."""
    title = F.replace(F.translate(_c(product), FILE_NAME_FORBIDDEN, ""), F.lit("  "), F.lit(" "))
    ts = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return F.concat(F.lit(prefix), title, F.lit("-"), F.date_format(ts, VERSION_STAMP_FORMAT),
                    F.lit(".csv"))


def slug(product: str | Column) -> Column:
    """URL slug of a title: spaces to '-', commas, full stops and double quotes deleted."""
    return F.translate(_c(product), ' ,."', "-")


def short_label(product: str | Column) -> Column:
    """Short label: the first floor(0.9 n) of the title's n single-space-separated words
    (a double space yields an empty word); a one-word title gives ''."""
    words = F.split(_c(product), " ")
    keep = F.floor(F.size(words) * 9 / 10).cast("int")
    return F.array_join(F.slice(words, 1, keep), " ")


def page_url(url: str | Column, page: str | Column) -> Column:
    """The URL with the text after its last '=' replaced by the page number."""
    return F.concat(F.regexp_extract(_c(url), r"(?s)^(.*=)", 1), _c(page).cast("string"))


def review_url_from_link(href: str | Column, origin: str = SITE_ORIGIN) -> Column:
    """Review URL (without sort and page) from a product link like
    ``/site/x/123.p?skuId=123``: origin, 'reviews/' after the first path segment's
    slash, '.p?' turned into '?variant=A&'."""
    path = F.regexp_replace(_c(href), r"^(/[^/]*/)", "$1reviews/")
    path = F.replace(path, F.lit(".p?"), F.lit("?variant=A&"))
    return F.concat(F.lit(origin), path)


def strip_unicode_space(col: str | Column) -> Column:
    """Remove all Unicode white space (spaces, tabs, line breaks, no-break spaces) at both ends."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+\z", "")


def normalize_label(col: str | Column) -> Column:
    """Sentiment label text: every pair of consecutive line feeds deleted, then lower-cased."""
    return F.lower(F.replace(_c(col), F.lit("\n\n"), F.lit("")))
