"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes a line, and blocks that are
menus, notices, adverts and the like become blank lines. The lengths of the lines,
summed over a sliding window, surge where the article begins and dive where it ends;
all blocks between these points are the text. Article elements only add weight: text
inside them and text outside counts by the share of the page's text that stands there, and
short lines inside them count for more.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines whose lengths are summed, and the sum at which an article begins.
WINDOW_LINES = 3
SURGE = 80
#: A line of a marked article weighs as much as one of this length at least, so that its short lines count too.
MARKED_LINE = 60

#: Parts that are never text, with all that they hold.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.I | re.S,
)
#: One attribute as browsers read it: an unquoted value may hold quotes, and a quoted one anything else.
_ATTRIBUTE = r"""[^\s/>=<][^\s/>=<]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'><][^\s><]*+)?+)?+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/><]*+)((?:[\s/=]++|{_ATTRIBUTE})*+)>|<[!?][^>]*+>")
_NAMED_VALUE = re.compile(r"""([^\s/>=<]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'><][^\s><]*+))?+""")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside dialog button menu label legend".split())
#: Elements whose end tag may be missing: another one ends them, unless one of these was opened in between.
_LEFT_OPEN = {
    "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",),
}
#: Words in a class, id or role that name something other than the article; comments are never taken for it.
_COMMENTS = frozenset("comment comments disqus replies".split())
_ASIDE_NAMES = _COMMENTS | frozenset(
    (
        "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal sidebar menu nav navbar navigation"
        " breadcrumb breadcrumbs header footer share sharing social related recommended newsletter subscribe signup login search complementary contentinfo dialog alert"
    ).split()
)
#: Words before such a name that make it a remark on the layout, as in has-sidebar.
_REMARKS = frozenset("no has with without".split())
_WORD = re.compile(r"[^\s_-]+")


def _attributes(written: str) -> dict[str, str]:
    """Attributes by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in _NAMED_VALUE.findall(written):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in style


def _names(attributes: dict[str, str]) -> set[str]:
    """The words of ``_ASIDE_NAMES`` in class, id and role."""
    found = set()
    for value in " ".join(attributes.get(name, "") for name in ("class", "id", "role")).lower().split():
        words = _WORD.findall(value)
        if words and words[0] not in _REMARKS:
            found |= _ASIDE_NAMES.intersection(words)
    return found


def page_lines(html: str, window: int = WINDOW_LINES) -> list[tuple[str, bool, int]]:
    """The blocks of a page in order: text, whether it stands in a marked article, and characters outside links.

    Forms and blocks whose name speaks of something else are left out. One of them stays if it holds most
    of the text and enough for an article to begin: then it is the frame of the page. Comments never stay.
    """
    html = _HIDDEN.sub(" ", html)
    kept: set[int] = set()
    while True:
        lines, held = _lines(html, kept, window)
        largest = max(held, key=held.get, default=None)
        if largest is None or held[largest] < SURGE or 2 * held[largest] <= sum(held.values()) + sum(size for *_, size in lines):
            return lines
        kept.add(largest)


def _lines(html: str, kept: set[int], window: int) -> tuple[list[tuple[str, bool, int]], dict[int, int]]:
    """The blocks, and the characters outside links in each block left out that could stay, by its place; those in ``kept`` stay."""
    lines: list[tuple[str, bool, int]] = []
    held: dict[int, int] = {}
    open_tags: list[tuple[str, int, bool, bool]] = []  # name; aside, article and link from there on
    places: dict[str, list[int]] = defaultdict(list)  # of each name in open_tags
    aside = 0  # the end of the tag that opened a block that could stay, or -1 in one that is never text
    article = link = False
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, article, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    def close(name: str, within: tuple[str, ...] = ()) -> None:
        """Close the last open ``name`` and all in it, unless one of ``within`` was opened after it."""
        last = places[name][-1] if places[name] else -1
        if last >= 0 and all(not places[outer] or places[outer][-1] < last for outer in within):
            while len(open_tags) > last:
                places[open_tags.pop()[0]].pop()

    at = 0
    for tag in _TAG.finditer(html):
        if not aside and tag.start() > at:
            text = html[at : tag.start()]
            parts.append(text)
            linked += len(text) if link else 0
        elif aside > 0 and not link:
            held[aside] = held.get(aside, 0) + len(html[at : tag.start()].strip())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            close(name, _LEFT_OPEN.get(name, ()))
        elif name not in _EMPTY:
            if name not in _INLINE:
                close("p")
                if name in _LEFT_OPEN:
                    close(name, _LEFT_OPEN[name])
            _, aside, article, link = open_tags[-1] if open_tags else ("", 0, False, False)
            attributes = _attributes(tag[3]) if tag[3] else {}
            was_aside = aside
            inside = name in ("article", "main") or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
            names = set() if name in ("html", "body", "article", "main") else _names(attributes)
            if name in _ASIDE or _is_hidden(attributes) or names & _COMMENTS:
                aside = -1
            elif not aside and at not in kept and (name == "form" or names):
                aside = at
            places[name].append(len(open_tags))
            open_tags.append((name, aside, article or inside, link or name == "a"))
            if aside and not was_aside:
                end_block()
                if not article:
                    lines.extend([("", False, 0)] * window)
        _, aside, article, link = open_tags[-1] if open_tags else ("", 0, False, False)
    if not aside and at < len(html):
        parts.append(html[at:])
    end_block()
    return lines, held


def article_text(html: str | None, window: int = WINDOW_LINES) -> str:
    """The blocks of the article of a page, one to a line; empty if there is none."""
    lines = page_lines(html or "", window)
    inside = np.array([inside and bool(text) for text, inside, _ in lines], bool)
    sizes = np.array([size for *_, size in lines], float)
    if not sizes.sum():
        # an article of nothing but links is still one
        sizes = np.array([len(text) if inside else 0 for text, inside, _ in lines], float)
        if not sizes.sum():
            return ""
    share = sizes[inside].sum() / sizes.sum()
    weighted = [np.maximum(sizes, MARKED_LINE) * inside * share, sizes * ~inside * (1 - share)]
    sums = [np.convolve(own, np.ones(window))[window - 1 :] for own in weighted]  # of each line and those after it
    least = min(SURGE, np.max(sums))
    ends = []
    for own, total in zip(weighted, sums):
        high = np.flatnonzero((total >= least) & (own > 0))
        if len(high):
            ends += [high[0], high[-1] + np.flatnonzero(own[high[-1] : high[-1] + window])[-1]]
    return "\n".join(text for text, *_ in lines[min(ends) : max(ends) + 1] if text)


def extract_article_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html) with its length in characters.

    Returns page_id, url, text and n_chars. A null or empty page and one without an
    article give an empty text. Repeated rows are kept; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts = [article_text(html.as_py()) for html in batch.column("html")]
                columns = [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", F.col("url").cast("string").alias("url"), "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
