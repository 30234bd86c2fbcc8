"""Main text of web pages by the ratio of text to tags.

The standard library's streaming parser turns a page into lines (one per
block). Menus, notices and the like are left out by their element or class, but not
an element of that kind that is wrapped around the whole article. Each remaining
line has a ratio of characters to tags; smoothed by a Gaussian over neighbouring
lines, the ratios split into two clusters. Where the upper cluster's text lies is the
content region: all articles, the main element, or the smallest element that holds
it all, and never one section of several. All lines of the region belong to the text,
so short paragraphs stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from ticksmith.llm.staging import read_table

#: Elements that never hold article text.
LEFT_OUT = frozenset("button head iframe noscript object script select style svg template textarea".split())
#: Elements beside an article; the last one may also be wrapped around it.
BESIDE = frozenset("aside footer header menu nav form".split())
#: Elements that can hold an article, and those that begin a new block besides them.
CONTAINERS = frozenset("article body div main section td".split())
BLOCKS = CONTAINERS | LEFT_OUT | BESIDE | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li ol p pre summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark what surrounds an article. Layout names such as "has-sidebar" don't.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter"
    r"|notices?|pop-?up|promo\w*|(?:related|social)(?:[_-](?:articles?|bar|buttons?|content|icons?|links?|media|posts?|share|stories))?"
    r"|share|sharing|sidebar|sponsor\w*|subscribe|widget)(?:$|\s|[_-](?!history))", re.IGNORECASE)


@dataclass
class Element:
    """An open element: the number of its container (0 if it is none), and whether it lies beside an article."""

    tag: str
    left_out: bool
    container: int
    beside: bool


class PageLines(HTMLParser):
    """Lines of a page with their tag counts and enclosing containers; ``wrappers`` enclose an article or a main heading."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], tuple[int, ...]]] = []
        self.open: list[Element] = []
        self.kinds: dict[int, str] = {}
        self.wrappers: set[int] = set()
        self.in_the_open = False
        self.hidden = self.tags = 0
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, tuple(e.container for e in self.open if e.tag in CONTAINERS),
                               tuple(e.container for e in self.open if e.beside)))
            self.tags = 0
        self.text = []

    def close_to(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``within`` lies between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in tags:
                self.hidden -= sum(e.left_out for e in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_to(("p",), tuple(BLOCKS))
            if tag == "li":
                self.close_to(("li",), ("ul", "ol", "menu"))
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if not self.hidden:
            self.tags += 1
        if tag in VOID:
            return
        if tag in ("article", "main", "h1") and not self.hidden:
            around = [e for e in self.open if e.beside]
            self.in_the_open |= not around
            if all(e.tag == "form" or e.tag not in BESIDE for e in around):
                self.wrappers |= {e.container for e in around}
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        beside = tag in BESIDE or tag not in ("html", "body", "article", "main") and bool(SURROUNDINGS.search(named))
        if beside or tag in BLOCKS:
            number = len(self.kinds) + 1
            self.kinds[number] = tag
            self.open.append(Element(tag, tag in LEFT_OUT, number, beside))
            self.hidden += tag in LEFT_OUT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.close_to((tag,))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)

    def visible(self) -> list[tuple[str, int, tuple[int, ...]]]:
        """The lines that don't lie beside the article."""
        wrappers = set() if self.in_the_open else self.wrappers
        return [(text, tags, path) for text, tags, path, beside in self.lines if wrappers.issuperset(beside)]


def smoothed(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Values averaged over their neighbours with Gaussian weights."""
    offsets = np.arange(-3, 4)
    weights = np.exp(-offsets**2 / (2 * width**2))
    padded = np.pad(values, 3, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """The members of the higher of two clusters around their own means."""
    limit = values.mean()
    for _ in range(20):
        upper = values >= limit
        if upper.all():
            break
        moved = (values[upper].mean() + values[~upper].mean()) / 2
        if moved == limit:
            break
        limit = moved
    return values >= min(limit, values.max())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blank lines; empty for null and for pages without text."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.visible()
    if not lines:
        return ""
    chosen = upper_cluster(smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines])))
    held: dict[int, int] = {}
    for (text, _, path), content in zip(lines, chosen):
        for container in path if content else ():
            held[container] = held.get(container, 0) + len(text)
    total = sum(len(text) for (text, _, _), content in zip(lines, chosen) if content)
    for kind in "article", "main":
        regions = {k for k, of in page.kinds.items() if of == kind}
        if any(k in held for k in regions):
            break
    else:
        regions = {max((k for k, size in held.items() if size == total and page.kinds[k] != "section"), default=0)}
    return "\n\n".join(text for text, _, path in lines if regions == {0} or not regions.isdisjoint(path))


@F.pandas_udf(StringType())
def extracted(html: pd.Series) -> pd.Series:
    """Main text of each page."""
    return html.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; other columns are ignored."""
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, root, "pages"))
