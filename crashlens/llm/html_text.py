"""Extracts the main text of web pages from the density of text between tags.

A page is read as parser events. Text between two block tags is a line, and its density is the number of
characters outside links for each tag in it. Articles are stretches of dense lines; menus, footers and notices
are thin. Densities are smoothed along the page with a Gaussian, so that a short paragraph is carried by its
neighbours, and the threshold that best parts them in two clusters decides which regions of the page are kept.
A region is the text of one container, or of a whole marked article, and is kept or left as a whole.

Elements that say themselves what they are (navigation, forms, comments, adverts...) never take part, and text
that a page marks as its article counts as denser. Blocks known only by their names, and forms, may also be wrapped
around a whole page: one that holds the only marked article, or else most of the text, is read like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table

#: Elements whose content is not shown as text, or is a control.
UNSEEN = {"script", "style", "noscript", "template", "head", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video", "select", "button", "textarea", "dialog", "menu"}
#: Elements around an article.
AROUND = {"nav", "header", "footer", "aside"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold several blocks. Inside an article only these can be something else, by their names.
GROUPS = {"div", "dl", "fieldset", "form", "ol", "section", "table", "ul"}
#: Elements that part a page into regions.
CONTAINERS = {"article", "body", "div", "main", "section", "table"}
#: Elements that may stand in a page's head. Any other ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: How much denser text in a marked article counts.
MARKED = 8
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements inside a line of text; all others begin and end a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Formulas stand inside a line, with all their elements.
INLINE |= {"annotation", "annotation-xml", "math", "mfenced", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
#: A new one of these ends an open one of the same group, whose end tag may be left out.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words of class, id and role that name what is not the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|disqus|replies|respond|"
    r"cookies?\w*|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|"
    r"pagination|pager|search|complementary|contentinfo|navigation|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of layouts, which say what stands beside an element's content.
LAYOUTS = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-][^\s_-]+", re.IGNORECASE)
ARTICLE_PARTS = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story)[_-]?(?:body|content|text)(?:$|\s)", re.IGNORECASE)


class _Lines(HTMLParser):
    """Collects the lines of a page: text, density, region, whether it is a heading, whether it is in a marked article,
    and the numbers of the blocks around it that are left out unless they wrap the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, float, int, bool, bool, tuple[int, ...]]] = []
        self.open = [("", False, False, 0, ())]  # tag; whether hidden, in a marked article; region; blocks
        self.parts: list[str] = []
        self.tags = self.linked = self.links = self.regions = self.headings = self.blocks = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, _, marked, region, blocks = self.open[-1]
            density = max(0, len(text) - self.linked) / max(1, self.tags) * (MARKED if marked else 1)
            self.lines.append((text, density, region, self.headings > 0, marked, blocks))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag not in IN_HEAD:
            self._close({"head"})
        if tag in ENDS_ITSELF:
            self._close(ENDS_ITSELF[tag], stop={"ul", "ol", "dl", "table", *CONTAINERS})
        _, hidden, inside, region, blocks = self.open[-1]
        values = dict(attrs)
        names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        marked = tag in ("article", "main") or values.get("itemprop") == "articleBody" or bool(ARTICLE_PARTS.search(names))
        hidden = hidden or tag in UNSEEN or "hidden" in values or values.get("aria-hidden") == "true"
        hidden = hidden or tag in AROUND and not (tag == "header" and inside)
        named = not marked and (tag in GROUPS if inside else tag not in ("html", "body")) and OTHER_PARTS.search(LAYOUTS.sub("", names))
        if tag == "form" or named:
            if tag in INLINE:
                hidden = True
            elif not hidden:
                self.blocks += 1
                blocks = (*blocks, self.blocks)
        if not inside and (marked or tag in CONTAINERS):
            region = self.regions = self.regions + 1
        self.links += tag == "a"
        self.headings += tag in HEADINGS
        self.open.append((tag, hidden, inside or marked, region, blocks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math", "mspace"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.end_line()
        self.tags += 1
        self._close({tag})

    def _close(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        """End the innermost open element of `tags` and all inside it, unless one of `stop` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.links -= sum(x[0] == "a" for x in self.open[at:])
                self.headings -= sum(x[0] in HEADINGS for x in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in stop:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            self.linked += len(data) * bool(self.links)


def seen_lines(lines: list[tuple[str, float, int, bool, bool, tuple[int, ...]]]) -> list[tuple[str, float, int, bool]]:
    """The lines outside all left-out blocks. Blocks are opened from the outside until a marked article is seen."""
    opened: set[int] = set()
    total = sum(len(x[0]) for x in lines)
    while True:
        around = [next((b for b in x[5] if b not in opened), 0) for x in lines]
        if any(x[4] and not b for x, b in zip(lines, around, strict=True)):
            break
        wraps = {b for x, b in zip(lines, around, strict=True) if x[4]}
        if not wraps:
            sizes: Counter[int] = Counter()
            for x, b in zip(lines, around, strict=True):
                sizes[b] += len(x[0])
            wraps = {b for b, n in sizes.items() if b and 2 * n > total}
        if not wraps:
            break
        opened |= wraps
    return [x[:4] for x, b in zip(lines, around, strict=True) if not b]


def smoothed(density: np.ndarray, width: float) -> np.ndarray:
    """Means of neighbouring lines under a Gaussian of `width` lines."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    around = np.convolve(np.ones(len(density)), kernel)[reach:][: len(density)]
    return np.convolve(density, kernel)[reach:][: len(density)] / around


def two_clusters(values: np.ndarray) -> float:
    """The threshold with the greatest variance between the values on its two sides."""
    values = np.sort(values)
    if len(values) < 2:
        return -np.inf
    n = np.arange(1, len(values))
    below = np.cumsum(values)[:-1]
    between = n * n[::-1] * (below / n - (values.sum() - below) / n[::-1]) ** 2
    at = between.argmax()
    return (values[at] + values[at + 1]) / 2


def main_text(html: str, width: float = 1.0, apart: float = 4.0) -> str:
    """The article of a page, its blocks parted by empty lines. A page without text gives an empty text.

    Regions whose density is within the factor `apart` of the densest one are never parted from it.
    """
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = seen_lines(page.lines)
    if not lines:
        return ""
    texts, densities, regions, _ = zip(*lines, strict=True)
    level = np.log1p(smoothed(np.array(densities), width))
    _, region = np.unique(regions, return_inverse=True)
    sizes = np.array([len(x) for x in texts])
    score = np.bincount(region, level * sizes) / np.bincount(region, sizes)
    dense = score >= min(two_clusters(level), score.max() - np.log(apart))
    kept = [dense[r] for r in region]
    for i in range(len(texts) - 2, -1, -1):  # a heading goes with what it stands above
        kept[i] = kept[i] or lines[i][3] and kept[i + 1]
    return "\n\n".join(text for text, keep in zip(texts, kept, strict=True) if keep)


def extract_text(html: Column) -> Column:
    """The main text of a column of HTML pages. NULL and pages without an article give an empty text.

    References are decoded, white space within a block becomes one blank, blocks are parted by an empty line.
    Pages of any length are read whole; broken markup is read as far as it makes sense.
    """

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(x or "") for x in batch], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page, as plain text to train on."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
