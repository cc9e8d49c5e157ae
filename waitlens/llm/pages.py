"""The main text of web pages.

The parser's events are gathered into *lines*, one for each block of text, with
the number of tags in it.  Running text has many characters per tag; menus and
link lists have few.  The ratios are smoothed with a Gaussian kernel, so that a
short paragraph between long ones counts as text, and lines above a threshold
mark the regions (containers) that hold content.  Lists of links get nothing
from the text beside them, and neighbouring containers with the same parent are
one region unless such a list lies between them.  Of the regions with content
every line is kept, whatever its own ratio.  Elements that never hold content, such as
menus, forms and comments, are left out by their tag, role or class.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a start tag of the same group ends, up to the nearest of the containers.
CLOSED_BY_SAME = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(("tr",), ({"tr"}, {"table"})),
}
NEVER_CONTENT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
NO_CONTENT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that name something beside the article.
NO_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about what a container holds.
STRUCTURE_NAMES = frozenset(
    "area article bar block body bottom box btn button buttons container content entry form group icons inner item items "
    "left link links list main outer page panel post posts right row section site thread title top wrap wrapper".split()
)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_MAIN = frozenset(("article", "main"))
HEADINGS = frozenset(f"h{i}" for i in range(1, 7))


def _is_beside(tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> bool:
    if tag in NEVER_CONTENT or tag == "header" and not in_main:
        return True
    if not attrs or tag in ("html", "body", "main", "article"):
        return False
    own = {k: v or "" for k, v in attrs}
    if "hidden" in own or own.get("aria-hidden") == "true" or own.get("role", "").lower() in NO_CONTENT_ROLES:
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", own.get("style", ""), re.I):
        return True
    if tag in HEADINGS:
        return False  # Their ids are often made from their text.
    # A whole name counts: "social-share" is beside the article, "social-history" may be a chapter of it.
    for name in f"{own.get('class', '')} {own.get('id', '')}".split():
        words = {x.lower() for x in _NAME.findall(name) if not x.isdigit()}
        if words & NO_CONTENT_NAMES and words <= NO_CONTENT_NAMES | STRUCTURE_NAMES:
            return True
    return False


class Region(NamedTuple):
    number: int
    in_main: bool
    parent: int


class Line(NamedTuple):
    text: str
    tags: int
    region: Region
    links: int
    #: Whether more than half of the text is in links.
    linked: bool


class Lines(HTMLParser):
    """Collects each block of text outside elements that never hold content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Open elements: tag, whether it is beside the content, and whether it lies in an article.
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]
        self.open_tags: Counter[str] = Counter()
        self.regions = [Region(0, False, -1)]
        self.parts: list[str] = []
        self.tags = self.count = self.links = self.link_chars = 0
        self.in_link = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags + 1, self.regions[-1], self.links, 2 * self.link_chars > len(text)))
        self.parts, self.tags, self.links, self.link_chars = [], 0, 0, 0

    def _pop_to(self, at: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in self.open[at:]):
            self.flush()
        self.open_tags.subtract(tag for tag, _, _ in self.open[at:])
        del self.open[at:], self.regions[at:]

    def _close_implied(self, tag: str) -> None:
        ended, within = CLOSED_BY_SAME.get(tag, (set(), set()))
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in ended or name == "p" and tag in BLOCKS:
                self._pop_to(at)
                return
            if name in within or name in BLOCKS and not ended:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._close_implied(tag)
            self.flush()
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, beside, in_main = self.open[-1]
        region = self.regions[-1]
        if tag in _MAIN and not in_main or tag in ("div", "section", "td") and not in_main:
            self.count += 1
            region = Region(self.count, tag in _MAIN, region.number)
        self.open.append((tag, beside or _is_beside(tag, attrs, in_main), in_main or tag in _MAIN))
        self.open_tags[tag] += 1
        self.regions.append(region)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if not self.open_tags[tag]:
            return
        at = next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] == tag)
        self._pop_to(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.in_link and (size := len(data.strip())):
                self.links += 1
                self.link_chars += size


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    kernel = np.exp(-0.5 * (np.arange(-2 * radius, 2 * radius + 1) / radius) ** 2)
    around = np.convolve(ratios, kernel)[2 * radius : 2 * radius + len(ratios)]
    return around / np.convolve(np.ones(len(ratios)), kernel)[2 * radius : 2 * radius + len(ratios)]


def in_link_lists(lines: list[Line]) -> np.ndarray:
    """Which lines are links in a row; a single link between two lines of text belongs to the text."""
    linked = np.array([True, *(x.linked for x in lines), True])
    several = np.array([x.links > 1 for x in lines])
    return linked[1:-1] & (linked[:-2] | linked[2:] | several)


def joined_regions(lines: list[Line], listed: np.ndarray) -> list[int]:
    """The region of each line, where neighbouring containers with the same parent are one."""
    first: dict[int, int] = {}

    def top(number: int) -> int:
        while first.get(number, number) != number:
            number = first[number]
        return number

    for i in range(1, len(lines)):
        a, b = lines[i - 1].region, lines[i].region
        if a.parent == b.parent and a != b and not listed[i - 1] and not listed[i]:
            first[top(b.number)] = top(a.number)
    return [top(x.region.number) for x in lines]


def main_text(html: str) -> str:
    """Lines of the regions with content, joined by line feeds."""
    last = html.rfind("<")
    if ">" not in html[last:] and re.match(r"<[/!?A-Za-z]", html[last:]):
        html = html[:last]  # A tag that the end of the page cuts off.
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    lines = parser.lines
    if any(x.region.in_main for x in lines):
        lines = [x for x in lines if x.region.in_main]
    if not lines:
        return ""
    ratios = np.array([len(x.text) / x.tags for x in lines])
    around = smoothed(ratios)
    listed = in_link_lists(lines)
    dense = np.where(listed, np.minimum(ratios, around), around)
    threshold = min(around.mean(), around.std() or np.inf, dense.max())
    regions = joined_regions(lines, listed)
    content = {regions[i] for i in np.flatnonzero(dense >= threshold)}
    return "\n".join(x.text for x, region in zip(lines, regions) if region in content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    White space within a block becomes one space and blocks are joined by one
    line feed.  A null or empty page, and one without content, has the empty
    text.  Repeated rows are all returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(h.as_py() or "") for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return own.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    found = extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
