"""Main text of web pages from parser events and text-to-tag ratios.

The standard parser streams a page's events into lines, one per block of
text, each with the number of tags it took.  Lines rich in text and poor in
tags are content, links and buttons are not: the ratios are smoothed along
the page with a Gaussian and split into two clusters.  The element that holds
all content lines and their headings is the region, and every line in it
counts, short ones too, except what its markup names as something else (menus,
adverts, comments).  A form counts as something else unless the page's article
or most of its text is inside.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select style
svg template textarea title""".split())
#: Words in class, id or role that mark an element as something other than main text.
LABELS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
comments complementary contentinfo cookie cookies consent disqus footer form login masthead menu modal nav
navbar navigation newsletter notice notices notification pagination pager popup promo promoted promotion related
replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where or how large an element is, and nothing about what it holds.
PLACES = frozenset("""area bar block bottom box center column container content global group inner item left list main
outer page panel post primary right secondary section site slot top unit wrap wrapper""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REGIONS = frozenset("article main".split())
_CONTAINERS = _REGIONS | frozenset("body div section table tbody td tr".split())
#: An open paragraph ends where one of these starts.
_ENDS_PARAGRAPH = BLOCKS - frozenset("body html option legend caption td th tr tbody thead tfoot".split())
#: Elements whose names say nothing: headings belong to their section, and pages and articles are named by topic.
_UNNAMED = _HEADINGS | _REGIONS | frozenset("html body form".split())
_NO_LETTERS = re.compile(r"[^a-z]+")
_OPEN_END = re.compile(r"<[/!?]?[a-zA-Z][^<>]*\Z")
_SPREAD = 1.5


class _Element:
    """An open or closed element with what its ancestors say about it."""

    __slots__ = ("tag", "parent", "other", "header", "form", "region", "heading")

    def __init__(self, tag: str, parent: _Element | None, other: bool = False, header: bool = False):
        self.tag, self.parent = tag, parent
        self.other = other or bool(parent and parent.other)
        self.header = header or bool(parent and parent.header)
        # The outermost form around the element, as forms don't nest.
        self.form: _Element | None = parent and parent.form or (self if tag == "form" else None)
        #: The innermost article around the element, and whether a heading inside that article holds it.
        self.region: _Element | None = self if tag in _REGIONS else parent and parent.region
        self.heading = tag not in _REGIONS and (tag in _HEADINGS or bool(parent and parent.heading))


def _named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element's names mark it as no main text, and whether they mark it as a header.

    One telling class is enough.  Ids are often made from the heading of a
    section, so an id has to consist of such words only.
    """
    if tag in _UNNAMED:
        return False, False
    aside = header = False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            words = [w for w in _NO_LETTERS.split(value.lower()) if w and (name != "id" or w not in PLACES)]
            telling = [w in LABELS for w in words]
            aside |= bool(words) and (all(telling) if name == "id" else any(telling))
            header |= words == ["header"] if name == "id" else "header" in words
    return aside, header


class _Lines(HTMLParser):
    """Collects (text, tags, element) for each block of text outside menus, adverts and the like."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, _Element]] = []
        self.here = _Element("", None)
        #: All elements, each after its parent, and how many of each tag are open.
        self.elements = [self.here]
        self.open: dict[str, int] = {}
        self.page_forms: set[_Element] = set()
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.tags, self.here))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in _ENDS_PARAGRAPH:
            self.close_open("p", _CONTAINERS | {"li", "blockquote"})
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        aside, header = _named_aside(tag, attrs)
        aside |= tag in ASIDE or tag == "label" and self.here.form is not None
        self.here = _Element(tag, self.here, aside, header or tag == "header")
        self.elements.append(self.here)
        self.open[tag] = self.open.get(tag, 0) + 1
        if tag in _REGIONS and self.here.form and not self.here.other:
            self.page_forms.add(self.here.form)

    def close_open(self, tag: str, within: frozenset) -> None:
        """Leave the innermost open ``tag`` unless one of ``within`` was opened since."""
        if not self.open.get(tag):
            return
        element = self.here
        while element.parent and element.tag != tag and element.tag not in within:
            element = element.parent
        if element.parent and element.tag == tag:
            while self.here is not element.parent:
                self.open[self.here.tag] -= 1
                self.here = self.here.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag not in VOID:
            self.close_open(tag, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        # Of a header only the headings are text of the article.
        here = self.here
        if not here.other and (not here.header or here.region and here.heading):
            self.text.append(data)

    def page_lines(self) -> list[tuple[str, int, _Element]]:
        """The lines without those of forms that hold neither an article nor most of the text."""
        sizes: dict[_Element | None, int] = {}
        for text, _, element in self.lines:
            sizes[element.form] = sizes.get(element.form, 0) + len(text)
        kept = {form for form, size in sizes.items()
                if form is None or form in self.page_forms or 2 * size > sum(sizes.values())}
        return [line for line in self.lines if line[2].form in kept]


def smooth(values: np.ndarray, spread: float = _SPREAD) -> np.ndarray:
    """Gaussian mean over neighbouring lines, with less weight missing at the ends."""
    reach = math.ceil(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    full = lambda x: np.convolve(x, kernel)[reach:reach + len(values)]
    return full(values) / full(np.ones(len(values)))


def content_threshold(values: np.ndarray) -> float:
    """Border between the two clusters of ``values``; below all of them if they form one."""
    low, high = float(values.min()), float(values.max())
    if high < 2 * low:
        return low
    while True:
        border = (low + high) / 2
        means = float(values[values <= border].mean()), float(values[values > border].mean())
        if means == (low, high):
            return border
        low, high = means


def _region(lines: list[tuple[str, int, _Element]], elements: list[_Element]) -> _Element:
    """The article around all content lines, or else the innermost container that holds them."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    smoothed = smooth(ratios)
    content = smoothed >= content_threshold(smoothed)
    for k in range(len(lines) - 2, -1, -1):
        content[k] |= content[k + 1] and lines[k][2].tag in _HEADINGS
    held: dict[_Element, int] = {}
    for (text, _, element), wanted in zip(lines, content):
        if wanted:
            held[element] = held.get(element, 0) + len(text)
    total = sum(held.values())
    region = elements[0]
    # Children come after their parents, so the first container found with everything in it is the innermost.
    for element in reversed(elements):
        size = held.get(element, 0)
        if size == total and (element.tag in _CONTAINERS or not element.parent):
            region = element
            break
        if size and element.parent:
            held[element.parent] = held.get(element.parent, 0) + size
    return region.region or region


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, one per line; empty for a page without any."""
    parser = _Lines()
    parser.feed(_OPEN_END.sub("", html or ""))
    parser.close()
    parser.end_line()
    lines = parser.page_lines()
    if not lines:
        return ""
    region, inside = _region(lines, parser.elements), set()
    for element in parser.elements:
        if element is region or element.parent in inside:
            inside.add(element)
    return "\n".join(text for text, _, element in lines if element in inside)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                            "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Main text of each page: one row per input row with ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by line breaks.  Null, empty
    and contentless pages give an empty text.  Pages cut off in the middle
    give what is there.  Other columns of ``pages`` are ignored.
    """
    kinds = dict(pages.dtypes)
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html")).mapInPandas(
        _extract, f"page_id {kinds[id_col]}, url {kinds[url_col]}, text string, n_chars long")
