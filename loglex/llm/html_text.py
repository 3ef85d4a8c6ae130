"""The main text of web pages, from parser events and the text-to-tag ratio of their lines.

Python's streaming HTML parser feeds a small state: the open containers and the current
line, which ends wherever a block element begins or ends. Each line's ratio is its text
length over its tags. The ratios are smoothed along the page with a Gaussian, and lines
above a threshold from their spread form the content clusters. The main region is the
innermost container around all of these clusters; on pages that mark their articles, only
clusters in articles count. All lines of the region are kept, except those in parts that
serve the site rather than the text: navigation, footers, sidebars, notices, adverts, forms
and comments. On pages that mark no article, list items that are only a link go as well,
unless they stand in a cluster.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

#: Elements without any text to read.
SILENT = frozenset("head title script style noscript template svg math iframe object canvas audio video select button textarea".split())
#: Elements that can stand in the head. Any other ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("head title base basefont bgsound link meta noframes noscript script style template".split())
#: Elements that serve the site.
SERVICE = frozenset("nav footer aside form dialog menu".split())
#: Elements that start and end lines.
BLOCKS = SERVICE | frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup "
    "hr html legend li main ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open in the same container.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Words in class, id and role that mark a part as serving the site.
SERVICE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disclaimer disqus dropdown footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices "
    "notification overlay pagination pager popup promo promotion related replies respond reviews share sharing sidebar signup "
    "skip social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0
#: Elements that can be the main region. Paragraphs, headings and lists are parts of one.
CONTAINERS = frozenset(["", *"article body div html main section td".split()])  # "" is the page itself
#: The articles of a page hold its content if they have this share of the text in the clusters.
ARTICLE_SHARE = 0.8
ARTICLES = ("article", "main")


@dataclass
class Element:
    """An open or closed container. What it takes over from its parent is stored, not looked up."""

    tag: str
    parent: Element | None
    service: bool = False  # it serves the site, or something around it does, by tag or by being hidden
    by_words: bool = False  # only its own class, id or role says so
    in_article: bool = False
    dropped: bool = False
    in_region: bool = False
    held: int = 0  # characters of text inside
    clustered: int = 0  # content lines inside


@dataclass
class Line:
    element: Element
    text: str
    tags: int
    linked: int


@dataclass
class _Open:
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


class LineParser(HTMLParser):
    """Collects the lines of a page with the element each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.top = Element("", None)
        self.elements = [self.root]  # parents stand before their children
        self.open: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.line = _Open()
        self.silent: list[str] = []
        self.silenced: Counter[str] = Counter()
        self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.line.parts).split())
        if text:
            self.lines.append(Line(self.top, text, self.line.tags, self.line.linked))
        self.line = _Open()

    def handle_starttag(self, tag, attrs):
        self.line.tags += 1
        if self.silent and self.silent[0] == "head" and (tag == "body" or len(self.silent) == 1 and tag not in HEAD_PARTS):
            self.end_head()
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
                self.silenced[tag] += 1
            return
        marks = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "style", "aria-hidden")}
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(marks.get(k, "") for k in ("class", "id", "role"))).lower())
        hidden = "hidden" in marks or marks.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", marks.get("style", ""))
        by_words = not SERVICE_WORDS.isdisjoint(words) and tag not in ("html", "body", "main")
        if tag in BLOCKS:
            self.end_line()
            self.end_implied(CLOSES.get(tag, {"p"}))
        if tag == "a":
            self.links += 1
        if tag not in VOID and (tag in BLOCKS or by_words or hidden):
            by_words = by_words and tag not in SERVICE
            serves = tag in SERVICE or bool(hidden) or tag == "header" and not self.top.in_article
            self.top = Element(tag, self.top, self.top.service or serves and not by_words, by_words, self.top.in_article or tag in ARTICLES)
            self.elements.append(self.top)
            self.open[tag] += 1

    def handle_endtag(self, tag):
        self.line.tags += 1
        if self.silent:
            while self.silenced[tag]:
                last = self.silent.pop()
                self.silenced[last] -= 1
                if last == tag:
                    break
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_line()
        if self.open[tag]:
            self.end_line()
            while self.top.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data):
        if len(self.silent) == 1 and self.silent[0] == "head" and data.strip():
            self.end_head()
        if not self.silent:
            self.line.parts.append(data)
            if self.links:
                self.line.linked += len(data.strip())

    def end_head(self) -> None:
        self.silent.clear()
        self.silenced.clear()

    def leave(self) -> None:
        self.open[self.top.tag] -= 1
        self.top = self.top.parent

    def end_implied(self, tags: set[str]) -> None:
        """End elements that their follower closes; an outer container stops the search."""
        while self.top.tag in tags:
            self.leave()


def ended_markup(html: str) -> str:
    """The page without markup that never ends, which the parser would search for again and again.

    A comment that nothing closes loses its opening, so its text stays. A tag that the page
    breaks off in goes, as in browsers. Marked sections become comments, as HTML has none.
    """
    html = re.sub(r"<!--(?=-?>)", "<!", html).replace("<![", "<! ")
    closed = max((m.end() for m in re.finditer(r"--\s*>", html)), default=0)
    html = html[:closed] + html[closed:].replace("<!--", "<!>")
    broken = re.compile(r"<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    return html[: broken.start()] if broken else html


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to a cluster of high text-to-tag ratios."""
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(ratios, weights, "same") if len(ratios) >= len(weights) else np.convolve(ratios, weights)[reach : reach + len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str) -> str:
    """The text of a page's main content, lines joined by one blank; empty if there is none."""
    parser = LineParser()
    parser.feed(ended_markup(html))
    parser.close()
    parser.end_line()
    lines = [x for x in parser.lines if not x.element.service]

    # A part that only its class or id marks, but which holds most of the text, is the content.
    for line in lines:
        line.element.held += len(line.text)
    for e in reversed(parser.elements[1:]):
        e.parent.held += e.held
    for e in parser.elements[1:]:
        e.dropped = e.parent.dropped or e.by_words and 2 * e.held <= parser.root.held
    lines = [x for x in lines if not x.element.dropped]
    if not lines:
        return ""

    chosen = content_lines(np.array([len(x.text) / x.tags for x in lines]))
    content = [x for x, is_content in zip(lines, chosen, strict=True) if is_content]
    in_articles = [x for x in content if x.element.in_article]
    if sum(len(x.text) for x in in_articles) >= ARTICLE_SHARE * sum(len(x.text) for x in content):
        content = in_articles

    for line in content:
        line.element.clustered += 1
    for e in reversed(parser.elements[1:]):
        e.parent.clustered += e.clustered
    region = content[0].element
    while region.clustered < len(content) or region.tag not in CONTAINERS:
        region = region.parent
    while region.in_article and region.tag not in ARTICLES:
        region = region.parent
    region.in_region = True
    for e in parser.elements[1:]:
        e.in_region = e.in_region or e.parent.in_region
    return " ".join(
        x.text
        for x, is_content in zip(lines, chosen, strict=True)
        if x.element.in_region and (is_content or region.in_article or x.linked < 0.9 * len(x.text) or x.element.tag != "li")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text, the main text of the whole html, to every row of ``pages``.

    Other columns stay. Pages that are null, empty or without content give an empty text.
    Character references are decoded, and white space within a line becomes one blank.
    """

    @pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda x: main_text(x) if x else "")

    return pages.withColumn("text", extract("html"))
