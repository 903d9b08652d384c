"""Main text of web pages from parser events and text-to-tag ratios.

Every block of a page is a line with a ratio of text characters to tags.  Articles
are runs of high ratios, menus and lists of links runs of low ones.  The ratios are
smoothed with a Gaussian, so that a short paragraph or a linked title stands with its
neighbours, and lines above the threshold form the content clusters.  The clusters
choose the region: the smallest element that holds nearly all of their text, or the
article, main or content element around it.  All blocks of an article are main text,
links and short lines included.  In a region that no element names, a run of linked
lines counts only if its smoothed ratios do, and clusters outside count as well.

Elements that say that they stand beside an article, by tag, role, class or id, are
left out unless the article is inside them.  A word marked so within a sentence stays.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag, and elements that do not end a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without text to read, and elements that stand beside an article.
SKIPPED = frozenset("button head iframe noscript object script select style svg template textarea".split())
BESIDE = frozenset("aside dialog footer form menu nav".split())
ARTICLES = frozenset(("article", "main"))
# Names (role, class or id) made up of these words say the same; words of place may be added to them.
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
PLACE_WORDS = frozenset("area block bottom box container left list right section top".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Share of a page's text from which a form, or an element with such a name, holds the page itself.
PAGE_SHARE = 0.75
SIGMA = 2.0
# Lines belong to a cluster from this part of the mean smoothed ratio on.
THRESHOLD = 0.3
# Share of the clusters' text that the region has to hold.
REGION_SHARE = 0.9
# Share of linked characters from which a line is a link.
LINKED_SHARE = 0.8
OUT_ROWS = 500


def _named(attrs, words: frozenset[str]) -> bool:
    """Whether a whole role, class or id is made up of the given words."""
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for one in value.lower().split():
                parts = {part for part in re.split(r"[^a-z]+", one) if part}
                if parts & words and parts <= words | PLACE_WORDS:
                    return True
    return False


class Blocks(HTMLParser):
    """Collects a page's blocks as (text, tags, linked characters, innermost block element).

    Block elements are numbered as they open, from 1, so that element e holds the numbers
    from e up to `ends[e]`, that one not included; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.ends = [0]
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, number or 0 if inline, skipped, marked
        self.named: Counter[str] = Counter()  # open elements by tag
        self.around = [("", 0)]  # open block elements
        self.tags = self.linked = 0
        self.skipped = self.marked = 0
        self.parts: list[str] = []
        self.plain = False  # whether the block has text outside marked elements
        self.beside: dict[int, bool] = {}  # elements beside an article; true if they may hold the page itself
        self.articles: list[int] = []
        self.contents: list[int] = []

    def _end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and self.plain:
                self.blocks.append((text, self.tags, min(self.linked, len(text)), self.around[-1][1]))
            self.parts = []
        self.plain = False
        self.tags = self.linked = 0

    def _place(self, tag, attrs, number):
        """Note what a block element says about itself."""
        if tag in ARTICLES or ("role", "main") in attrs:
            self.articles.append(number)
        elif tag in BESIDE or tag == "header" and not any(self.named[name] for name in ARTICLES):
            self.beside[number] = tag == "form"
        elif tag not in ("html", "body"):
            if _named(attrs, BESIDE_WORDS):
                self.beside[number] = True
            elif _named(attrs, CONTENT_WORDS):
                self.contents.append(number)

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        inline = tag in INLINE
        if not inline:
            self._end_block()
            if self.around[-1][0] == "p":  # a block ends the paragraph before it
                self.handle_endtag("p")
        elif tag == "br" and not self.skipped:
            self.parts.append(" ")
        if tag in VOID:
            return
        number = 0
        if not inline:
            number = len(self.ends)
            self.ends.append(0)
            self.around.append((tag, number))
            self._place(tag, attrs, number)
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        skipped = hidden or tag in SKIPPED
        marked = inline and _named(attrs, BESIDE_WORDS)
        self.open.append((tag, number, skipped, marked))
        self.named[tag] += 1
        self.skipped += skipped
        self.marked += marked

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close_last(self) -> str:
        tag, number, skipped, marked = self.open.pop()
        self.named[tag] -= 1
        self.skipped -= skipped
        self.marked -= marked
        if number:
            self.around.pop()
            self.ends[number] = len(self.ends)
        return tag

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        if self.named[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)
            if self.named["a"]:
                self.linked += len(data)
            if not self.marked and not data.isspace():
                self.plain = True

    def close(self):
        super().close()
        self._end_block()
        while self.open:
            self._close_last()
        self.ends[0] = len(self.ends)


class Tree:
    """Which lines the elements of a page hold; `place` has the innermost element of every line."""

    def __init__(self, ends: list[int], place: np.ndarray):
        self.ends, self.place = np.array(ends), place

    def held(self, weights: np.ndarray) -> np.ndarray:
        """The sum of its lines' weights for every element."""
        sums = np.r_[0.0, np.cumsum(np.bincount(self.place, weights, len(self.ends)))]
        return sums[self.ends] - sums[: len(self.ends)]

    def inside(self, elements: np.ndarray) -> np.ndarray:
        """Whether a line lies in any of the elements."""
        steps = np.zeros(len(self.ends) + 1, dtype=np.int64)
        np.add.at(steps, elements, 1)
        np.add.at(steps, self.ends[elements], -1)
        return np.cumsum(steps)[self.place] > 0

    def holding(self, elements: np.ndarray, inner: int) -> np.ndarray:
        """Those of the elements that hold the element `inner` or are it, the outermost first."""
        return elements[(elements <= inner) & (inner < self.ends[elements])]


def _beside(page: Blocks, tree: Tree, sizes: np.ndarray) -> np.ndarray:
    """Whether a line lies in an element beside the page's article."""
    beside = np.array(sorted(page.beside), dtype=np.int64)
    held = tree.held(sizes)
    articles = [e for e in page.articles if held[e]]
    if articles:
        around = tree.holding(beside, max(articles, key=lambda e: (held[e], -e)))
    else:
        may_hold = np.array([page.beside[e] for e in beside], dtype=bool)
        total = sizes[~tree.inside(beside[~may_hold])].sum()
        around = beside[may_hold & (held[beside] >= PAGE_SHARE * total)]
    return tree.inside(np.setdiff1d(beside, around))


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    total = np.convolve(np.ones(len(ratios)), weights, "full")[reach : reach + len(ratios)]
    return np.convolve(ratios, weights, "full")[reach : reach + len(ratios)] / total


def _main_lines(page: Blocks, tree: Tree, sizes: np.ndarray, tags: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Whether a line belongs to the main text; all given lines may."""
    own = sizes - linked
    smooth = _smooth(own / np.maximum(tags, 1))
    threshold = THRESHOLD * smooth.mean()
    content = smooth >= threshold
    clusters = np.where(content, own, 0.0)
    articles = np.array(page.articles, dtype=np.int64)
    in_article = tree.inside(articles)
    if not own.any():
        return in_article
    held = tree.held(clusters)
    # Elements that hold nearly all text lie within each other, so the last one is the innermost.
    region = int(np.flatnonzero(held >= REGION_SHARE * clusters.sum())[-1])
    named = tree.holding(np.sort(np.r_[articles, np.array(page.contents, dtype=np.int64)]), region)
    if len(named):
        return tree.inside(named[:1])
    if 2 * clusters[in_article].sum() >= clusters.sum():
        return in_article
    links = linked >= LINKED_SHARE * sizes
    run = np.cumsum(np.r_[0, links[1:] != links[:-1]])
    level = (np.bincount(run, smooth) / np.bincount(run))[run]
    return np.where(links, level >= threshold, content | tree.inside(np.array([region])))


def main_text(html: str | None) -> list[str]:
    """The blocks of a page's main text, in page order."""
    if not html:
        return []
    cut = html.rfind("<")
    if html.find(">", cut) < 0 and re.match("[a-zA-Z/!]", html[cut + 1 : cut + 2]):
        html = html[:cut]  # a page that ends within a tag
    page = Blocks()
    page.feed(html)
    page.close()
    if not page.blocks:
        return []
    texts = [block[0] for block in page.blocks]
    tags, linked, place = np.array([block[1:] for block in page.blocks], dtype=np.int64).T
    sizes = np.array([len(t) for t in texts], dtype=float)
    left = np.flatnonzero(~_beside(page, Tree(page.ends, place), sizes))
    if not len(left):
        return []
    main = _main_lines(page, Tree(page.ends, place[left]), sizes[left], tags[left], linked[left])
    return [texts[i] for i in left[main]]


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace every page's HTML by its main text, blocks joined by an empty line.

    All rows and other columns stay; a null or empty page, or one without an
    article, has an empty text.  Cut and badly nested pages are read as far as they
    go.  A column already named `text_col` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`").alias(text_col))

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                last = len(batch.columns) - 1
                texts = pa.array(("\n\n".join(main_text(h.as_py())) for h in batch.column(last)), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:last], texts], batch.schema.names)

    return rows.mapInArrow(scan, rows.schema)
