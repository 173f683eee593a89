"""The main text of web pages, by text-to-tag ratios.

The standard library's parser streams through a page.  Each block of text (a
paragraph, heading, list item, ...) is a line with its characters and the tags
seen in it.  The ratio of the two, smoothed over neighbouring lines with a
Gaussian, is high where prose is; lines above the threshold between the two
clusters of ratios mark where the content lies.  Where article elements hold
most of the marked text, only theirs counts.  The innermost part of the page that
holds all of it is the content region, and all its lines are kept, short headings
and one-word paragraphs included.

Parts that their tags or names call navigation, adverts, notices, forms or
comments never count as text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.tables import table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that are never article text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea iframe svg canvas "
    "object audio video dialog menu".split()
)

#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

#: Elements that a new block of the same kind closes.
CLOSES = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
          "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
          "option": frozenset(["option"])}

#: Elements that can be the content region.
REGIONS = frozenset("html body main article section div td center".split())

#: Words in class, id or role that name something other than the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|comment-?list|consent|contentinfo|"
    r"cookies?|disqus|footer|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|"
    r"promoted|recommended|related|replies|respond|search|share|sharing|sidebar|site-?header|skip|social|sponsor|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


class _Lines(HTMLParser):
    """Collects lines of text, each with its tags and the regions around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, region
        self.parents = [-1]
        self.lines: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.parts: list[str] = []
        self.seen = 0
        self.articles: set[int] = set()

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append(text)
                self.tags.append(self.seen)
                self.regions.append(self._state()[1])
                self.seen = 0
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.seen += 1
        if tag not in INLINE:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in CLOSES:
            self._close_open(CLOSES[tag])
        skipped, region = self._state()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        header = tag == "header" and not any(x[0] in ("article", "main") for x in self.open)
        skipped = skipped or tag in SKIPPED or header or any(k == "hidden" for k, _ in attrs) or (
            bool(names) and tag not in ("html", "body", "article", "main") and bool(SKIPPED_NAMES.search(names)))
        if tag in REGIONS:
            self.parents.append(region)
            region = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(region)
        self.open.append((tag, skipped, region))

    def _close_open(self, tags: frozenset[str]) -> None:
        """Close an element whose end tag was left out, within its own region."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        self.seen += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)


def content_threshold(ratios: np.ndarray) -> float:
    """The border between the two clusters of ``ratios``, found by two means."""
    low, high = float(ratios.min()), float(ratios.max())
    for _ in range(20):
        border = (low + high) / 2
        above = ratios > border
        if not above.any() or above.all():
            break
        new = float(ratios[~above].mean()), float(ratios[above].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Gaussian mean over ``radius`` lines on both sides."""
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(radius / 2, 0.5)) ** 2)
    total = np.convolve(ratios, weights)[radius : radius + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights)[radius : radius + len(ratios)]


def main_text(html: str | None, share: float = 0.5) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines, regions, parents = parser.lines, parser.regions, parser.parents
    if not lines:
        return ""
    sizes = np.array([len(x) for x in lines], float)
    ratios = smoothed(sizes / np.maximum(parser.tags, 1))
    marked = sizes * (ratios >= content_threshold(ratios))
    in_article = np.zeros(len(parents), bool)
    for region in range(1, len(parents)):
        in_article[region] = region in parser.articles or in_article[parents[region]]
    if (in_articles := marked * in_article[regions]).sum() > share * marked.sum():
        marked = in_articles
    held = np.zeros(len(parents))
    np.add.at(held, regions, marked)
    for region in range(len(parents) - 1, 0, -1):
        held[parents[region]] += held[region]
    best = max(k for k in range(len(parents)) if held[k] == held[0])
    inside = np.zeros(len(parents), bool)
    inside[best] = True
    for region in range(best + 1, len(parents)):
        inside[region] = inside[parents[region]]
    return "\n".join(line for line, region in zip(lines, regions) if inside[region])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page; empty for null or empty pages.

    A column of that name is replaced.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", text_of(F.col(html_col)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = extract_main_text(table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
