"""The main text of web pages, found by comparing each page with its nearest neighbour.

Pages of one site that lie next to each other in the order of their URL paths
are usually made from the same template.  Each page becomes a list of lines,
one per block of its layout; the lines are aligned with the neighbour's by
longest common subsequence, and shared lines are deleted.  Marked structure
sets the limits: what a page declares to be a menu, footer, advert and so on
goes even if no neighbour has it, and lines inside its article stay even if a
neighbour holds the same article.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import in_small_batches
from panelspark.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.DOTALL)
#: Elements whose content is no markup; it ends at their own end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are not part of the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"} | RAW
#: Elements that stand inside a line; all others begin a new one.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold the main text, whatever their class, id or role says.
WHOLE = {"html", "body", "main", "article"}
#: Elements that may hold the text of a page without an article, although they are marked as asides.
BLOCKS = {"form", "div", "section"}
#: Names in an element's class, id or role that say the same as the elements in ASIDE.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsored "
    "subscribe toolbar widget ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comments-area "
    "comments-section cookie-banner cookie-consent cookie-notice footer-widgets main-menu main-nav main-navigation nav-bar nav-links nav-menu "
    "navbar-nav newsletter-signup page-footer page-header post-navigation related-articles related-posts share-buttons sidebar-widget "
    "site-footer site-header site-nav site-navigation social-links social-media social-share top-bar widget-area".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE or name in WHOLE:
        return name in ASIDE
    said = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return not ASIDE_WORDS.isdisjoint(said.replace("_", "-").split())


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page outside marked asides, and whether each is in an article or main element.

    Marked elements around an article that is longer than all text outside
    asides hold the page's main text, so they are no asides.  Nor is the longest
    one of a page that has no text outside them, unless it is a menu, a footer
    or the like by its own name.
    """
    lines, hidden = _read_lines(html, frozenset())
    if not lines:
        hidden = [h for h in hidden if h[0]] or _read_lines(html, frozenset(), blocks=True)[1]
    size, around = max(hidden, key=lambda h: h[0], default=(0, frozenset()))
    return _read_lines(html, around)[0] if size > sum(len(text) for text, _ in lines) else lines


def _read_lines(html: str, no_asides: frozenset[int], blocks: bool = False) -> tuple[list[tuple[str, bool]], list[tuple[int, frozenset[int]]]]:
    """The lines, and the length of each article (or with ``blocks`` of each form, div and section) inside asides with the places of those asides.

    Elements at the places ``no_asides`` are none, whatever they are marked as.  An end tag closes the nearest open element of its name with all that are
    open inside it; one without such an element is ignored.  A page that is cut
    off ends there.
    """
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int]] = []
    """Names, with the place of an aside or 0."""
    hidden: list[tuple[int, frozenset[int]]] = []
    asides = articles = at = 0

    def end_line() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append((text, articles > 0))
        parts.clear()

    while at < len(html):
        tag = TAG.search(html, at)
        if not asides:
            parts.append(html[at : tag.start() if tag else len(html)])
        elif articles and hidden and len(hidden[-1][1]) == asides:
            hidden[-1] = (hidden[-1][0] + len(" ".join(html[at : tag.start() if tag else len(html)].split())), hidden[-1][1])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_line()
        if tag[1]:
            if any(name == other for other, _ in open_elements):
                while open_elements:
                    other, aside = open_elements.pop()
                    asides -= aside > 0
                    articles -= other in (BLOCKS if blocks else ("article", "main"))
                    if other == name:
                        break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            # An article's own header holds its heading.
            own_header = name == "header" and articles > 0
            aside = at if at not in no_asides and not own_header and _is_aside(name, tag[3]) else 0
            open_elements.append((name, aside))
            asides += aside > 0
            if name in (BLOCKS if blocks else ("article", "main")):
                articles += 1
                if asides:
                    hidden.append((0, frozenset(place for _, place in open_elements if place)))
    end_line()
    return lines, hidden


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    Each row of the usual table is one large integer, a bit for each line of
    ``other``, so long pages are aligned a machine word at a time.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        row = rows[-1]
        match = row & places.get(line, 0)
        rows.append(((row + match) | (row - match)) & full)

    def zeros(row: int, upto: int) -> int:
        """Length of the longest common subsequence with the first ``upto`` lines of ``other``."""
        return upto - (row & ((1 << upto) - 1)).bit_count()

    shared, j = set(), len(other)
    for i in range(len(own), 0, -1):
        # Go left while the subsequence stays as long, then up unless this line lengthens it.
        while j and zeros(rows[i], j - 1) == zeros(rows[i], j):
            j -= 1
        if j and zeros(rows[i - 1], j) < zeros(rows[i], j):
            shared.add(i - 1)
            j -= 1
    return shared


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    """The article's lines, or without an article those that the neighbour doesn't share, joined by spaces."""
    outside = [i for i, (_, article) in enumerate(lines) if not article]
    if len(outside) < len(lines):
        return " ".join(text for text, article in lines if article)
    common = shared_lines([lines[i][0] for i in outside], [text for text, article in neighbour if not article])
    return " ".join(text for i, (text, _) in enumerate(lines) if i not in common)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars``.

    Pages are sorted by host and path over the whole table, so a host of any
    size spreads over many tasks, and each is compared with the page before it,
    the first of a task with the one after it.  Pages of other hosts are no
    neighbours.  A null page is an empty one; a null URL has no neighbours.
    """

    @F.pandas_udf("binary")
    def packed(html: pd.Series) -> pd.Series:
        return html.map(lambda h: zlib.compress((h or "").encode(), 1))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Texts in the pages' order, each one page late, so that the next page is known."""
        before = page = None
        for batch in chain(batches, [None]):
            following = [None] if batch is None else (
                (i, u, h, page_lines(zlib.decompress(p).decode())) for i, u, h, p in zip(batch["page_id"], batch["url"], batch["host"], batch["packed"])
            )
            out = []
            for after in following:
                if page:
                    page_id, url, host, lines = page
                    near = next((n[3] for n in (before, after) if n and host and n[2] == host), [])
                    text = main_text(lines, near)
                    out.append((page_id, url, text, len(text)))
                before, page = page, after
            yield pd.DataFrame(out, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64", "n_chars": "Int64"})

    place = F.regexp_extract("url", r"^(?:[a-zA-Z][^:/?#]*:)?//([^/?#]*)([^?#]*)", 1), F.regexp_extract("url", r"^(?:[^:/?#]+:)?//[^/?#]*([^?#]*)", 1)
    rows = in_small_batches(pages).select("page_id", "url", F.lower(place[0]).alias("host"), place[1].alias("path"), packed("html").alias("packed"))
    near = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_main_text(read_table(spark, sf_dir, "pages", ["page_id", "url", "html"]))
