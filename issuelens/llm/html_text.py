"""Extracts the main text of web pages.

The standard library's parser reports tags and text as events.  They make
lines, one for each block of text, with a ratio of text to tags.  Articles are
long stretches of lines with much text, so the ratios are smoothed with a
Gaussian along the page, and the lines above a threshold form clusters.  The element
around the clusters is the article, and all its lines belong to it, short headings too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre"
    " section select summary table tbody td tfoot th thead title tr ul".split()
)
CONTAINERS = frozenset("article body div html main section table tbody td tr ul ol".split())
ARTICLES = frozenset(("article", "main"))
# Elements that hold no article text.
ASIDE = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object option script select"
    " style svg template textarea title".split()
)
# Words of classes, ids and roles that mark an element as no part of the article, unless it holds the
# main text.  Forms are marked without them.
MARKS = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter"
    " notice popup promo promoted promotion related search share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
NAME_WORD = re.compile(r"[^\s_-]+")
# Readers' words can outweigh the article and still are none of it.
TALK = frozenset(("comment", "comments", "disqus"))
SPREAD = 1.0  # of the Gaussian, in lines
REACH = 3


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags and the innermost element around it.

    The text is in pieces, each with the numbers of the marked elements it is in.  Elements
    are numbered as they open, and containers know the one around them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag and number of every open element
        self.open_tags: Counter[str] = Counter()
        self.hidden = 0  # open elements that hold no article text
        self.hides: list[bool] = []
        self.count = 0
        self.marks: tuple[int, ...] = ()  # numbers of the open marked elements
        self.talk: set[int] = set()
        self.around = [0]  # numbers of the open containers, after the page itself
        self.parent: dict[int, int] = {}  # of each container
        self.last: dict[int, int] = {}  # number of the last element in each closed container
        self.articles: set[int] = set()  # containers that are articles
        self.in_article: set[int] = set()  # containers that are articles or in one
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.tags = 0
        self.lines: list[tuple[list[tuple[str, tuple[int, ...]]], int, int]] = []

    def end_line(self) -> None:
        if any(piece and not piece.isspace() for piece, _ in self.text):
            self.lines.append((self.text, self.tags, self.around[-1]))
        self.text, self.tags = [], 0

    def parse_comment(self, i: int, report: int = 1) -> int:
        """An unclosed comment ends at the next ``>``, and the page goes on."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else self._after_bracket(i)

    def parse_html_declaration(self, i: int) -> int:
        end = super().parse_html_declaration(i)
        return end if end >= 0 else self._after_bracket(i)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A marked section, known or not, is a comment."""
        return self._after_bracket(i)

    def _after_bracket(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag, attrs) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open and self.open[-1][0] == tag == "p":
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.text.append(("\n", ()))
        self.tags += 1
        if tag in VOID:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        words = NAME_WORD.findall(named)
        inside = self.around[-1] in self.in_article
        hides = (
            tag in ASIDE
            or (tag == "header" and not inside)
            or any(k == "hidden" for k, _ in attrs)
        )
        self.count += 1
        if tag == "form" or (tag not in ("html", "body") and not MARKS.isdisjoint(words)):
            self.marks += (self.count,)
            if not TALK.isdisjoint(words):
                self.talk.add(self.count)
        if tag in CONTAINERS:
            self.parent[self.count] = self.around[-1]
            self.around.append(self.count)
            if tag in ARTICLES:
                self.articles.add(self.count)
            if inside or tag in ARTICLES:
                self.in_article.add(self.count)
        self.open.append((tag, self.count))
        self.open_tags[tag] += 1
        self.hides.append(hides)
        self.hidden += hides

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if self.open_tags[tag]:
            self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def _close(self, i: int) -> None:
        self.hidden -= sum(self.hides[i:])
        first = self.open[i][1]
        while self.marks and self.marks[-1] >= first:
            self.marks = self.marks[:-1]
        while self.around[-1] >= first:
            self.last[self.around.pop()] = self.count
        self.open_tags.subtract(tag for tag, _ in self.open[i:])
        del self.open[i:], self.hides[i:]

    def handle_data(self, data) -> None:
        if not self.hidden:
            self.text.append((data, self.marks))


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = np.arange(-REACH, REACH + 1)
    weights = np.exp(-0.5 * (reach / SPREAD) ** 2)
    return np.convolve(ratios, weights / weights.sum())[REACH : REACH + len(ratios)]


def _dense(lines) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the lines, and which of them are in clusters of much text."""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    smooth = _smooth(sizes / np.array([1 + tags for _, tags, _ in lines]))
    return sizes, smooth >= min(smooth.std(), smooth.max())


def _shown(page: _Lines) -> set[int]:
    """The marked elements that hold most of the clustered text, which is the article then."""
    joined = [("".join(piece for piece, _ in pieces), tags, around) for pieces, tags, around in page.lines]
    _, dense = _dense(joined)
    clustered = []
    for i in np.flatnonzero(dense):
        pieces, _, around = page.lines[i]
        inside = around in page.in_article
        for piece, marks in pieces:
            clustered.append((len(piece.strip()), marks, inside))
    # Comments, and what stands beside an article, count only if there is nothing else.
    if any(size and inside and page.talk.isdisjoint(marks) for size, marks, inside in clustered):
        clustered = [c for c in clustered if c[2]]
    clustered = [c for c in clustered if c[0] and page.talk.isdisjoint(c[1])] or clustered
    held: dict[int, int] = {}
    for size, marks, _ in clustered:
        for mark in marks:
            held[mark] = held.get(mark, 0) + size
    half = sum(size for size, _, _ in clustered) / 2
    return {mark for mark, size in held.items() if size > half}


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    shown = _shown(page) if any(marks for pieces, _, _ in page.lines for _, marks in pieces) else set()
    lines = []
    for pieces, tags, around in page.lines:
        text = " ".join("".join(piece for piece, marks in pieces if shown.issuperset(marks)).split())
        if text:
            lines.append((text, tags, around))
    if not lines:
        return ""
    sizes, dense = _dense(lines)
    held = dict.fromkeys([0, *page.parent], 0.0)
    for i in np.flatnonzero(dense):
        held[lines[i][2]] += sizes[i]
    for element in reversed(page.parent):  # inner elements have the larger numbers
        held[page.parent[element]] += held[element]
    del held[0]
    # An article element with most of the clustered text, or the smallest element with all of it.
    total = sizes[dense].sum()
    articles = [e for e in page.articles if held[e] >= 0.7 * total]
    whole = [e for e, size in held.items() if size >= total]
    if not articles and not whole:
        return "\n".join(text for text, _, _ in lines)
    region = min(articles) if articles else max(whole)
    last = page.last.get(region, page.count)
    return "\n".join(text for text, _, around in lines if region <= around <= last)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or empty page has an empty text, and so has a page
    without an article.  Repeated pages are returned once for each time they occur.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    wanted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    out = wanted.mapInArrow(run, "page_id long, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))
