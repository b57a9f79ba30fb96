"""The main text of web pages, from parser events and the density of text between tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER = set("head title script style noscript template nav aside footer button select textarea iframe "
            "object svg canvas menu dialog".split())
OUTER = {"header"}  # the header of a page, but not the headline part of an article
MAIN = {"article", "main"}
HINTS = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|"
                   r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|comments?|discussion|replies|related|share|sharing|"
                   r"social|newsletter|subscribe|popup|modal|footer|widget)(?:$|[\s_-])", re.IGNORECASE)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
# Start tags that end open elements whose end tag may be left out, and what such an element is searched up to.
CELLS = {"td", "th"}
ROWS = {"tr", *CELLS}
ENDS = {"li": ({"li"}, None), "dt": ({"dt", "dd"}, None), "dd": ({"dt", "dd"}, None), "td": (CELLS, {"table", "tr"}),
        "th": (CELLS, {"table", "tr"}), "tr": (ROWS, {"table"}), "tbody": (ROWS, {"table"}), "tfoot": (ROWS, {"table"})}
ENDS_P = set("address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
AROUND_P = {"table", "caption", "button", "object", "template", *CELLS}
WRAPPER = 0.75
SIGMA = 1.0
REACH = 3


class Lines(HTMLParser):
    """Cuts a page into lines at its block elements, as the parser's events stream past.

    Each line has its text, the number of tags in it, the elements around it and those of them
    whose class or id names a side part. Text inside menus, forms and the like is left out at once.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, tuple[int, ...]]] = []  # name, number, left out, hinted
        self.elements = 0
        self.main: dict[int, str] = {}
        self.lines: list[tuple[str, int, tuple[int, ...], tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, tuple(number for _, number, _, _ in self.open),
                               self.open[-1][3] if self.open else ()))
            self.tags = 0
        self.parts = []

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER or tag in OUTER and not any(name in MAIN for name, *_ in self.open):
            return True
        if tag in MAIN or tag in ("html", "body"):
            return False
        given = dict(attrs)
        return (given.get("role") or "").lower() in ROLES or "hidden" in given

    def close_unended(self, tag: str) -> None:
        """Close the elements that this start tag ends by the rules of HTML."""
        for names, around in (ENDS.get(tag, (set(), set())), ({"p"} if tag in ENDS_P else set(), AROUND_P)):
            for place in range(len(self.open) - 1, -1, -1) if names else ():
                name = self.open[place][0]
                if name in names:
                    del self.open[place:]
                    if around is None or name == "p":
                        break
                elif name in around if around is not None else name not in INLINE | {"address", "div", "p"}:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE and not attrs:
            return
        if tag not in INLINE:
            self.end_line()
            self.close_unended(tag)
        if tag == "body":
            self.open.clear()
        if tag in VOID or tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and not attrs:
            return
        out = bool(self.open and self.open[-1][2]) or self.left_out(tag, attrs)
        hints = self.open[-1][3] if self.open else ()
        # A form is a side part too, unless it is wrapped around the whole page.
        named = tag == "form" or any(name in ("class", "id") and HINTS.search(value or "") for name, value in attrs)
        if tag in INLINE:
            out = out or named
        elif tag in MAIN:
            hints = hints if named else ()  # a comment may be an article too
        elif named and tag not in ("html", "body"):
            hints += (self.elements + 1,)
        if tag in ("p", "li", *INLINE) and not out and not named:
            return  # often never closed, and needed only to leave something out
        self.elements += 1
        self.open.append((tag, self.elements, out, hints))
        if tag in MAIN:
            self.main[self.elements] = tag

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break
            if self.open[place][0] in MAIN and tag in INLINE | {"p", "li"}:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def dense_lines(lines: list[tuple[str, int, tuple[int, ...]]]) -> np.ndarray:
    """Marks the lines in regions with much text for their tags.

    The ratio of characters to tags is smoothed along the page, and the lines fall into two
    clusters around the threshold midway between the means of both.
    """
    ratio = np.array([len(text) / (tags + 1) for text, tags, _ in lines])
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SIGMA) ** 2)
    weight = np.convolve(np.ones(len(ratio)), kernel)[REACH:-REACH]
    smooth = np.convolve(ratio, kernel)[REACH:-REACH] / weight
    bound = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < bound], smooth[smooth >= bound]
        if not len(low) or bound == (middle := (low.mean() + high.mean()) / 2):
            break
        bound = middle
    return smooth >= min(bound, smooth.max())


def without_side_parts(page: Lines) -> list[tuple[str, int, tuple[int, ...]]]:
    """The lines outside the elements whose class or id names a side part.

    Some such elements only wrap the whole layout ("has-sidebar"). On pages without an article
    elsewhere, those that hold nearly all dense text are therefore no side parts.
    """
    wrappers = set()
    if not any(number in page.main for _, _, around, hints in page.lines if not hints for number in around):
        lines = [line[:3] for line in page.lines]
        dense = [line for line, good in zip(page.lines, dense_lines(lines)) if good]
        mass = Counter()
        for text, _, _, hints in dense:
            mass.update(dict.fromkeys(hints, len(text)))
        wrappers = {number for number in mass if mass[number] > WRAPPER * sum(len(line[0]) for line in dense)}
    kept, waiting = [], 0
    for text, tags, around, hints in page.lines:
        waiting += tags
        if wrappers.issuperset(hints):
            kept.append((text, waiting, around))
            waiting = 0
    return kept


def main_text(html: str) -> str:
    """The text of the elements that hold the dense regions of a page, without their side matter.

    Those are all article and main elements with dense lines or, on pages where none has any, the
    smallest element around all dense lines. All their lines are kept, short ones too.
    """
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = without_side_parts(page) if page.lines else []
    if not lines:
        return ""
    dense = [line for line, good in zip(lines, dense_lines(lines)) if good]
    regions = {number for _, _, around in dense for number in around if number in page.main}
    if not regions:
        shared = set.intersection(*(set(around) for _, _, around in dense))
        regions = {max(shared, default=None)} - {None}
    return " ".join(text for text, _, around in lines if not regions or not regions.isdisjoint(around))


def main_text_column(html: Column) -> Column:
    """``main_text`` of a column; null pages have an empty text."""

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(main_text).astype(object)

    return extracted(F.coalesce(html, F.lit("")))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    White space within a block becomes one space, and blocks are joined by one in page order.
    One row per row of ``pages``; other columns are ignored.
    """
    return (pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
