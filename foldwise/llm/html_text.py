"""Extract the main text of web pages by text density."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

#: Elements that never hold main text.
EXCLUDED = frozenset("head script style noscript template nav footer aside form button select textarea svg iframe "
                     "menu dialog title object canvas".split())
#: Elements that hold regions of a page; a page header counts as excluded outside an article.
REGIONS = frozenset("article main section div header td body blockquote".split())
#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark a region as page furniture.
FURNITURE = re.compile(r"(?i)(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|"
                       r"breadcrumbs?|header|footer|comments?|disqus|cookies?|consent|notice|newsletter|subscribe|"
                       r"popup|modal|share|social|related|complementary|contentinfo)(?![a-z])")
WHITE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Turns parser events into lines: text, text outside links, tags, and the region they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # element, excluded, region
        self.parts: list[str] = []
        self.tags = self.linked = self.links = self.regions = 0

    def end_line(self) -> None:
        text = WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.tags, self.open[-1][2] if self.open else 0))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_line()
        self.links, self.tags = 0, 1
        if tag in REGIONS or tag in EXCLUDED:
            outside = not any(t in ("article", "main") for t, *_ in self.open)
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            excluded = (bool(self.open) and self.open[-1][1] or tag in EXCLUDED or tag == "header" and outside
                        or tag not in ("body", "article", "main") and bool(FURNITURE.search(named)))
            self.regions += 1
            self.open.append((tag, excluded, self.regions))

    def handle_startendtag(self, tag, attrs):
        if tag in INLINE:
            self.handle_starttag(tag, attrs)
            self.links -= tag == "a"
        else:
            self.end_line()

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_line()
        if any(t == tag for t, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing whose weights add up to one at the ends too."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = np.convolve(values, kernel)[reach:reach + len(values)]
    return full / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.25, full: float = 160.0) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if it has none.

    From full characters per tag on, a line is as dense as prose gets: longer ones don't outweigh other sections.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, plain, tags, regions = zip(*parser.lines)
    ratio = smoothed(np.minimum(full, np.array(plain) / np.maximum(1, tags)), sigma)
    # Regions cluster by their densest line: those near the densest region's density are content. Lines of links
    # get their density from their neighbours only, so they don't speak for their region.
    ratio[np.array(plain) < threshold * np.array([len(t) for t in texts])] = 0
    names, region = np.unique(regions, return_inverse=True)
    density = np.zeros(len(names))
    np.maximum.at(density, region, ratio)
    return "\n\n".join(t for t, keep in zip(texts, density[region] >= threshold * density.max()) if keep)


def extract_main_text(html: str = "html") -> Column:
    """A column with the main text of each whole page.

    Lines of text are weighed by characters outside links per tag, up to those of an ordinary paragraph, and smoothed
    over neighbouring lines; regions
    whose densest line reaches a share of the page's densest are kept whole, in page order. Character
    references are decoded and white space inside a block becomes one space. Null, empty and text-free pages
    give an empty text; pages cut short keep the text that they have.
    """
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extracted(html)
