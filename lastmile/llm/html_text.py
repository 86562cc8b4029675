"""Main text of web pages.

A streaming parser turns a page into a tree of elements and into lines, one per block of text, each with its share of text to
tags. The ratios are smoothed with a Gaussian and split into two clusters; the high cluster marks where the content is. The
smallest element around most of that content is the core, and the region grows from there: to the whole article or wrapper that holds the
core, to sections like it beside it, and to the headings before it. All lines of the region are returned, short ones too. Where there is no such
element, all lines but link lists are.

Elements that say what they are (menus, footers, forms, adverts, comments and the like) do not count, unless one stands around the article
itself: around its main element, or most of the page's text. Menus and footers that are never closed are treated alike. Every step is linear in the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can be the region around an article; paragraphs, headings and items are parts of one.
CONTAINERS = frozenset("html body main article section div center table td".split())
# An open element of the first kind ends where one of the second begins, closed or not.
IMPLIED_ENDS = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
BOILERPLATE_TAGS = frozenset("head title script style noscript template button select textarea iframe object svg canvas dialog".split())
# Parts of a page beside its article. Authors forget to close them.
SECTIONS = frozenset("nav footer aside menu".split())
HEAD_TAGS = frozenset("title script style noscript template".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
# Words in a class or id that name something other than the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer cookie cookies consent gdpr notice notices newsletter subscribe subscription signup login popup modal overlay "
    "comment comments disqus reply replies share sharing social related recommended pagination pager widget".split()
)

# Elements that exist to hold the article.
ARTICLES = frozenset(("article", "main"))
PAGES = frozenset(("html", "body"))
TITLES = frozenset(("h1", "h2"))

SMOOTHING = 1.0
# Share of the content that the region must hold, and what is enough for an element that declares itself an article.
REGION_SHARE, ARTICLE_SHARE = 0.8, 0.5

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_boilerplate(attributes: list[tuple[str, str | None]]) -> bool:
    for name, value in attributes:
        if name in ("class", "id") and value:
            if any(part.lower() in BOILERPLATE_NAMES for part in _NAME_PARTS.findall(value)):
                return True
        elif name == "role" and value and value.lower() in BOILERPLATE_ROLES:
            return True
    return False


def _hidden(attributes: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attributes)


# What an element is: part of the text, never text, or left out unless it stands around the article.
_TEXT, _NEVER, _NAMED, _SECTIONING = range(4)


class PageTree(HTMLParser):
    """Collects a page's elements and lines. Element 0 stands for the whole page; a parent has a lower number than its children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.kinds, self.looks = [0], [""], [_TEXT], [""]
        self.closed: set[int] = set()
        # A line is its pieces of text, each with its element and whether it is in a link, and the number of tags before its end.
        self.lines: list[tuple[list[tuple[str, int, bool]], int]] = []
        self._open = [0]
        self._count: Counter[str] = Counter()
        self._pieces: list[tuple[str, int, bool]] = []
        self._seen = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self._seen += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if self.tags[self._open[-1]] == "head" and tag not in HEAD_TAGS:
            self._close(len(self._open) - 1)
        if tag not in INLINE:
            self._end_implied(tag)
        self._open.append(len(self.tags))
        self.parents.append(self._open[-2])
        self.tags.append(tag)
        self.kinds.append(self._kind(tag, attributes))
        self.looks.append(next((value or "" for name, value in attributes if name == "class"), ""))
        self._count[tag] += 1

    def _kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        if tag in SECTIONS:
            return _SECTIONING
        # A header at the top of the page names the site; one further in belongs to an article.
        if tag == "header" and self.tags[self._open[-2]] in ("", *PAGES):
            return _SECTIONING
        if tag in BOILERPLATE_TAGS:
            return _NEVER
        if tag in ARTICLES or tag in PAGES:
            return _TEXT
        if attributes and _hidden(attributes):
            return _NEVER
        return _NAMED if tag == "form" or (attributes and _names_boilerplate(attributes)) else _TEXT

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # A slash does not close an HTML element, except that void elements have nothing to close.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._seen += 1
        if tag not in INLINE:
            self.end_line()
        if not self._count[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name == tag:
                self.closed.add(self._open[depth])
                self._close(depth)
                break
            # An inline element cannot end a block around it.
            if tag in INLINE and name not in INLINE:
                break

    def _close(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._count[self.tags[element]] -= 1
        del self._open[depth:]

    def _end_implied(self, tag: str) -> None:
        """Close the paragraph or item that a new block ends."""
        if not self._count["p"] and not any(self._count[name] for name, ends in IMPLIED_ENDS.items() if tag in ends):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name == "p" or tag in IMPLIED_ENDS.get(name, ()):
                self.closed.add(self._open[depth])
                self._close(depth)
                break
            if name in CONTAINERS or name in ("ul", "ol", "dl"):
                break

    def handle_data(self, data: str) -> None:
        self._pieces.append((data, self._open[-1], self._count["a"] > 0))

    def end_line(self) -> None:
        if self._pieces:
            self.lines.append((self._pieces, self._seen))
            self._pieces = []

    def inherited(self, own: list[bool]) -> list[bool]:
        """For every element whether it or one around it is marked."""
        marked = list(own)
        for element in range(1, len(marked)):
            marked[element] = marked[element] or marked[self.parents[element]]
        return marked

    def totals(self, own: list[float]) -> list[float]:
        """For every element the sum over it and all that it holds."""
        sums = list(own)
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def left_out(self) -> list[bool]:
        """Which elements are not read: all that is never text, and what is named like boilerplate without standing around the article."""
        never = [kind == _NEVER or (kind == _SECTIONING and e in self.closed) for e, kind in enumerate(self.kinds)]
        named = [kind in (_NAMED, _SECTIONING) and not never[e] for e, kind in enumerate(self.kinds)]
        unread, hidden = self.inherited(never), self.inherited([a or b for a, b in zip(never, named)])
        every, plain = [0.0] * len(self.tags), [0.0] * len(self.tags)
        for pieces, _ in self.lines:
            for text, element, _ in pieces:
                if not unread[element]:
                    size = len("".join(text.split()))
                    every[element] += size
                    plain[element] += 0 if hidden[element] else size
        every, plain = self.totals(every), self.totals(plain)
        if any(tag in ARTICLES and plain[e] for e, tag in enumerate(self.tags)):
            return hidden
        mains, articles = (self.totals([float(tag == name and not unread[e]) for e, tag in enumerate(self.tags)]) for name in ("main", "article"))
        around = [named[e] and mains[e] > 0 for e in range(len(named))]
        if not any(around):
            around = [named[e] and (2 * every[e] > every[0] or (articles[e] > 0 and every[e] > plain[0])) for e in range(len(named))]
        return self.inherited([never[e] or (named[e] and not around[e]) for e in range(len(named))])


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; the ends are weighted by what is there."""
    reach = max(1, int(np.ceil(2 * width)))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    inside = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[inside] / np.convolve(np.ones(len(ratios)), kernel)[inside]


def cluster_threshold(values: np.ndarray) -> float:
    """The cut between two clusters of values, by alternating means; all values are above it if they are alike."""
    low, high = float(values.min()), float(values.max())
    if high <= 2 * low:
        return low
    for _ in range(20):
        cut = (low + high) / 2
        means = float(values[values < cut].mean()), float(values[values >= cut].mean())
        if means == (low, high):
            break
        low, high = means
    return (low + high) / 2


@dataclass
class _Line:
    text: str
    element: int
    tags: int
    linked: bool


def _read_lines(page: PageTree) -> list[_Line]:
    """The lines with text outside left-out elements, and the number of tags since the one before."""
    left_out = page.left_out()
    lines, before = [], 0
    for pieces, seen in page.lines:
        read = [piece for piece in pieces if not left_out[piece[1]]]
        text = " ".join("".join(text for text, _, _ in read).split())
        if text:
            linked = sum(len(text) for text, _, link in read if link)
            block = read[0][1]
            while page.tags[block] in INLINE:
                block = page.parents[block]
            lines.append(_Line(text, block, seen - before, linked > 0.5 * len(text)))
            before = seen
    return lines


def _core(page: PageTree, lines: list[_Line]) -> int:
    """The smallest element around most of the content, or 0."""
    lengths = np.array([len(line.text) for line in lines], dtype=float)
    linked = np.array([line.linked for line in lines])
    values = smoothed(np.where(linked, 0.0, lengths / np.maximum([line.tags for line in lines], 1)))
    content = (values >= cluster_threshold(values)) & ~linked
    weights = [0.0] * len(page.tags)
    for k in np.flatnonzero(content).tolist():
        weights[lines[k].element] += lengths[k]
    weights = page.totals(weights)
    for element in range(len(weights) - 1, 0, -1):
        tag = page.tags[element]
        if tag in CONTAINERS and weights[0] and weights[element] >= (ARTICLE_SHARE if tag in ARTICLES else REGION_SHARE) * weights[0]:
            # Elements are numbered in page order, so the last one that is heavy enough is the innermost.
            return 0 if tag in PAGES else element
    return 0


def _grown(page: PageTree, core: int) -> set[int]:
    """The elements that make up the region: the article around the core, or else its outermost wrapper and sections like it."""
    around = [core]
    while page.parents[around[-1]] and page.tags[page.parents[around[-1]]] not in PAGES:
        around.append(page.parents[around[-1]])
    article = next((element for element in around if page.tags[element] in ARTICLES), None)
    if article is not None:
        return {article}
    top = around[-1]
    same = (page.parents[top], page.tags[top], page.looks[top])
    return {e for e in range(1, len(page.tags)) if (page.parents[e], page.tags[e], page.looks[e]) == same}


def main_text(html: str | None) -> str:
    """The article of a page in page order, its lines joined by one space. Empty for null and pages without content."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = _read_lines(page)
    if not lines:
        return ""
    core = _core(page, lines)
    if not core:
        return " ".join(line.text for line in lines if not line.linked)
    region = _grown(page, core)
    inside = page.inherited([element in region for element in range(len(page.tags))])
    in_core = page.inherited([element == core or page.tags[element] in ARTICLES for element in range(len(page.tags))])
    # Link lists beside the core are menus.
    taken = [inside[line.element] and (in_core[line.element] or not line.linked) for line in lines]
    first = taken.index(True)
    if not any(take and page.tags[line.element] in TITLES for take, line in zip(taken, lines)):
        # The title stands before the region, perhaps with a lead after it.
        begin = first
        while begin and not lines[begin - 1].linked:
            begin -= 1
        titles = [k for k in range(begin, first) if page.tags[lines[k].element] in TITLES]
        if titles:
            taken[titles[-1] : first] = [True] * (first - titles[-1])
    return " ".join(line.text for take, line in zip(taken, lines) if take)


def extracted_text(html: Column) -> Column:
    """main_text of a whole html column; never null."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], type=pa.string())

    return extracted.asNondeterministic()(html)
