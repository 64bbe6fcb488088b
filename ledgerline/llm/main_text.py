"""Main text of web pages: parser events give lines, smoothed text-to-tag ratios tell content from page furniture."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.shared import per_batch

# Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg annotation annotation-xml head title iframe object canvas audio video select".split())
# What a head may hold; anything else begins the body, as </head> may be left out.
HEAD_CONTENT = frozenset("title meta link base basefont bgsound script style noscript template".split())
# Elements around the article rather than of it.
FURNITURE = frozenset("nav footer aside button menu dialog".split())
# Words in class, id or role that name furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|"
    r"subscribe|nav\w*|menu|breadcrumbs?|sidebar|side|widget|related|recommend\w*|share|sharing|social|comments?|disqus|"
    r"respon(?:se|d)s?|footer|masthead|site-?header|complementary|navigation|contentinfo|search|login|pagination|pager)(?:$|[\s_-])",
    re.IGNORECASE)
# Class names that tell of a layout, not of what the element is: with-sidebar, elementor-widget.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:with|has|no|without)-\S+|elementor-widget(?:-container|-wrap)?)", re.IGNORECASE)
# Names of furniture that often holds more text than the article, or articles of its own.
APART_NAMES = re.compile(r"comment|disqus|respon[sd]|related|recommend|footer|cookie|consent|gdpr|contentinfo", re.IGNORECASE)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
# Elements that group blocks, and those that name what follows.
GROUPS = frozenset("article center div fieldset form main section td".split())
HEADINGS = frozenset("h1 h2 h3".split())
SPACES = re.compile(r"\s+")
TAG_START = re.compile("<[A-Za-z/!?]")


class _Element(NamedTuple):
    """An open element: what it changed when it began, the block it is or lies in, and its group of blocks."""

    tag: str
    skip: bool
    article: bool
    boxed: bool
    block: str
    group: int


class _Line(NamedTuple):
    """A line of text with its tags, linked characters, article region, block element and group of blocks."""

    text: str
    tags: int
    linked: int
    region: int
    block: str
    group: int


PAGE = _Element("", False, False, False, "", 0)


class _Box:
    """A form or an element named like furniture, which may yet wrap the article; the first box is the page."""

    def __init__(self, outer: _Box | None, apart: bool = False) -> None:
        self.outer, self.apart = outer, apart
        self.own = self.whole = 0  # characters outside links: in no inner box, and in all
        self.has_article = self.holds_article = self.holds_main = False
        self.shown = outer is None


class _Lines(HTMLParser):
    """Cuts a page into lines at block elements and counts each line's text and tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.counts: Counter[str] = Counter()  # open elements of each kind
        self.groups = 0
        self.hidden = self.links = self.tags = 0
        self.boxes = [_Box(None)]
        self.within = [self.boxes[0]]
        self.around = [0]  # for each article region the one it lies in
        self.regions = [0]
        self.words: list[tuple[str, _Box, bool]] = []
        self.raw: list[tuple[list[tuple[str, _Box, bool]], int, int, _Element]] = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head(tag == "body")
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if tag == "p" and self.open and self.open[-1].tag == "p":
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.words.append((" ", self.boxes[0], False))
        if tag in VOID:
            return
        skip = tag in HIDDEN or tag in FURNITURE or tag == "header" and len(self.regions) == 1
        names = [] if skip or self.hidden or tag in ("html", "body", "article", "main") else [
            value for name, value in attributes if name in ("class", "id", "role") and value and FURNITURE_NAMES.search(value)
            and FURNITURE_NAMES.search(LAYOUT_NAMES.sub("", value))]
        boxed = bool(names) or tag == "form" and not self.hidden
        if boxed:
            self.within.append(_Box(self.within[-1], any(map(APART_NAMES.search, names))))
            self.boxes.append(self.within[-1])
        outer = self.open[-1] if self.open else PAGE
        self.groups += tag in GROUPS
        self.open.append(_Element(tag, skip, tag in ARTICLE, boxed, tag if tag in BLOCKS else outer.block,
                                  self.groups if tag in GROUPS else outer.group))
        self.counts[tag] += 1
        self.hidden += skip
        self.links += tag == "a"
        if tag in ARTICLE:
            self.around.append(self.regions[-1])
            self.regions.append(len(self.around) - 1)
            if not self.hidden:
                self.within[-1].has_article = True
                self.within[-1].holds_main |= tag == "main"

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self._close_last(tag)

    def _end_head(self, anywhere: bool = False) -> None:
        if self.hidden and (self.open[-1].tag == "head" or anywhere):
            self._close_last("head")

    def _close_last(self, tag: str) -> None:
        if self.counts[tag]:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)

    def _close(self, at: int) -> None:
        for element in self.open[at:]:
            self.counts[element.tag] -= 1
            self.hidden -= element.skip
            del self.regions[len(self.regions) - element.article:]
            del self.within[len(self.within) - element.boxed:]
            self.links -= element.tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.hidden and self.open[-1].tag == "head" and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.words.append((data, self.within[-1], bool(self.links)))
            if not self.links:
                self.within[-1].own += len(data.strip())

    def end_line(self) -> None:
        if self.words:
            self.raw.append((self.words, self.tags, self.regions[-1], self.open[-1] if self.open else PAGE))
            self.words, self.tags = [], 0

    def lines(self) -> list[_Line]:
        """The lines that aren't furniture."""
        self._show_wrappers()
        lines, tags = [], 0
        for words, own_tags, region, element in self.raw:
            tags += own_tags
            words = [(data, linked) for data, box, linked in words if box.shown]
            text = SPACES.sub(" ", "".join(data for data, _ in words)).strip()
            if text:
                lines.append(_Line(text, tags, sum(len(data) for data, linked in words if linked), region, element.block, element.group))
                tags = 0
        return lines

    def _show_wrappers(self) -> None:
        """Shows the boxes that wrap the article.

        These hold the main element, most of the page's text (nearly all of it where an article stands
        outside), or an article where none stands outside and less text does. Comments and the like count
        only if no article stands outside and next to nothing is left without them.
        """
        for box in reversed(self.boxes):
            box.whole += box.own
            box.holds_article |= box.has_article
            if box.outer:
                box.outer.whole += box.whole
                box.outer.holds_article |= box.holds_article
                box.outer.holds_main |= box.holds_main
        page = self.boxes[0]
        for box in self.boxes[1:]:
            outer = box.outer
            if not outer.shown:
                continue
            if box.apart:
                box.shown = box.holds_main or not outer.has_article and box.whole > 0.9 * page.whole
            else:
                box.shown = (box.holds_main or box.whole > (0.9 if outer.has_article else 0.5) * page.whole
                             or box.holds_article and not outer.has_article and box.whole > outer.own)
            box.has_article |= outer.has_article
            box.own += outer.own


def main_text(html: str | None, deviation: float = 1.0) -> str:
    """The article of a page as blocks joined by two line feeds; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left out
    by their elements and names, unless a form or a name turns out to wrap the article. Each remaining line's
    text-to-tag ratio is smoothed over its neighbours, and two clusters of ratios part content from the rest.
    If an article or main element holds more content than lies outside all of them, the text is that of every
    such element with content and of those around it, short lines too; else it is the content lines with the
    title and the short blocks that belong to them. A tag that the end of the page cuts off is left out.
    """
    html = html or ""
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    parser = _Lines()
    parser.feed(html[:unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_line()
    lines = parser.lines()
    keep = content_lines(np.array([max(len(text) - 2 * linked, 0) / (tags + 1) for text, tags, linked, *_ in lines]), deviation)
    sizes: dict[int, int] = {}
    for line, kept in zip(lines, keep):
        sizes[line.region] = sizes.get(line.region, 0) + len(line.text) * bool(kept)
    if not max(sizes, key=sizes.__getitem__, default=0):
        return "\n\n".join(line.text for line, kept in zip(lines, with_short_blocks(lines, keep)) if kept)
    chosen = {0}
    for region in (region for region, size in sizes.items() if size):
        while region not in chosen:
            chosen.add(region)
            region = parser.around[region]
    return "\n\n".join(line.text for line in lines if line.region and line.region in chosen)


def with_short_blocks(lines: list[_Line], content: np.ndarray, reach: int = 4) -> np.ndarray:
    """Content lines and the short ones among and next to them; two or more lines in a row that are only links part them.

    Before the first and after the last content line, lines in the same group of blocks belong to the article, and so
    does a heading at most ``reach`` lines before it with what lies between.
    """
    links = np.array([line.linked >= len(line.text) for line in lines], bool)
    menu = links & (np.append(links[1:], False) | np.append(False, links[:-1]))
    groups = {line.group for line, kept in zip(lines, content) if kept}
    keep = content.copy()
    ends = [-1, *np.flatnonzero(menu).tolist(), len(lines)]
    for before, after in zip(ends, ends[1:]):
        found = np.flatnonzero(content[before + 1:after]) + before + 1
        if len(found):
            first, last = int(found[0]), int(found[-1])
            while first - 1 > before and lines[first - 1].group in groups:
                first -= 1
            titles = [at for at in range(max(before + 1, first - reach), first) if lines[at].block in HEADINGS]
            while last + 1 < after and lines[last + 1].group in groups:
                last += 1
            keep[min([first, *titles[-1:]]):last + 1] = True
    return keep


def content_lines(ratios: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Which lines are content: ratios are smoothed by a Gaussian and split into two clusters by their means."""
    if not len(ratios):
        return np.zeros(0, bool)
    reach = int(np.ceil(3 * deviation))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach:reach + len(ratios)]
    levels = np.log1p(smooth)
    border = levels.mean()
    for _ in range(20):
        low, high = levels[levels < border], levels[levels >= border]
        if not len(low) or not len(high):
            break
        border = (low.mean() + high.mean()) / 2
    if not len(low) or high.mean() - low.mean() < 1:
        return ratios > 0  # lines of one kind
    return (levels >= border) & (ratios > 0)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a page without main text has an empty text."""
    def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array([len(text) for text in texts], pa.int64())})

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(per_batch(lambda: handle), f"page_id {dict(rows.dtypes)['page_id']}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main texts of the table ``pages``."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
