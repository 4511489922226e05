"""The main text of web pages: the article without menus, adverts, forms or reader comments.

The standard library's parser streams a page's events. Block tags end a line; a line keeps its
text, its number of tags and the elements that hold it. Three steps then choose the text:

1. Elements that are boilerplate by name or label (``nav``, ``class="ad"``, ``hidden``) give
   lines without a value.
2. Each line's ratio of text to tags is smoothed with a Gaussian over its neighbours. Lines
   above one standard deviation form the content cluster.
3. The article is the innermost element that holds nearly all of the cluster. Its short lines
   belong to it too, so headings and one-word paragraphs stay. Within it, lists of links go,
   and, where no ``article`` or ``main`` names it, so do parts without a line in the cluster.

A null or empty page, and one that is all boilerplate, has an empty text. Pages without any tag
are one line. Very long pages take memory in proportion to one page. Each row is judged on its
own, so repeated rows give equal texts; other columns of the input are neither read nor changed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
GROUPS = frozenset("article aside blockquote body center details div dl footer form header main nav ol section table td th ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = GROUPS | HEADINGS | frozenset(
    "address br caption dd dt fieldset figcaption figure hr html li option p pre summary tbody tfoot thead tr".split()
)
DROPPED = frozenset(
    "aside audio button canvas dialog embed footer form head iframe input math menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# an element closes an open one of these kinds when it starts
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

# words in class, id or role that mark boilerplate
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended "
    "related respond search share sharing sidebar signup skip social sponsor sponsored submenu subscribe toc toolbar "
    "trending widget".split()
)
COMMENTS = frozenset("comment comments commentlist disqus respond".split())
_LABEL = re.compile(r"(?:(?:has|with|no|without)[-_])?[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Group:
    """An element that holds lines or other groups."""

    tag: str
    parent: Group | None
    named: bool  # an article or main element, or inside one
    headed: bool = False
    lines: list[int] = field(default_factory=list)
    inner: list[Group] = field(default_factory=list)


@dataclass
class Line:
    text: str
    tags: int
    linked: int
    links: int
    value: bool  # not boilerplate


class PageLines(HTMLParser):
    """Collects a page's lines and the groups that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Group("html", None, False)
        self.lines: list[Line] = []
        self.open: list[tuple[str, Group, bool, bool]] = [("html", self.root, False, False)]
        self._start_line()

    def _start_line(self) -> None:
        self.pieces: list[str] = []
        self.tags, self.linked, self.links = 1, 0, 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            tag, group, dropped, _ = self.open[-1]
            group.headed |= not dropped and any(x[0] in HEADINGS for x in self.open[-3:])
            group.lines.append(len(self.lines))
            self.lines.append(Line(text, self.tags, self.linked, self.links, not dropped))
        self._start_line()

    def _close(self, at: int) -> None:
        if any(x[0] in BLOCKS or x[2] != self.open[at - 1][2] for x in self.open[at:]):
            self.end_line()
        del self.open[at:]

    def _find(self, tags: tuple[str, ...], barrier: frozenset[str] = GROUPS) -> int:
        """Place of the innermost open element of ``tags`` within the nearest ``barrier``; 0 if none."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return at
            if self.open[at][0] in barrier:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            at = self._find(CLOSES.get(tag, ())) or (self._find(("p",)) if tag != "br" else 0)
            if at:
                self._close(at)
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        _, group, dropped, linked = self.open[-1]
        skip = dropped or self._is_boilerplate(tag, dict(attrs), group)
        if skip and not dropped:
            self.end_line()
        if tag in GROUPS:
            group = Group(tag, group, group.named or tag in ("article", "main"))
            group.parent.inner.append(group)
        self.links += tag == "a"
        self.open.append((tag, group, skip, linked or tag == "a"))

    def _is_boilerplate(self, tag: str, attrs: dict[str, str | None], group: Group) -> bool:
        if tag in DROPPED or (tag == "header" and not group.named):
            return True
        if not attrs or tag in ("html", "body"):
            return False
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _UNSEEN.search((attrs.get("style") or "").lower()):
            return True
        if tag == "main" or tag in HEADINGS:
            return False
        label = " ".join(attrs.get(x) or "" for x in ("class", "id", "role"))
        found = set(_LABEL.findall(_CAMEL.sub(" ", label).lower()))
        if tag != "article" and not group.named and "header" in found:
            return True
        return not found.isdisjoint(COMMENTS if tag == "article" else LABELS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # browsers ignore the slash, except within pictures and formulas
        if tag not in ("svg", "math") and not any(x[0] in ("svg", "math") for x in self.open):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        barrier = frozenset(("table",)) if tag in GROUPS and tag != "table" else frozenset() if tag == "table" else GROUPS
        at = self._find((tag,), barrier)
        if at:
            self._close(at)
        elif tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        _, _, dropped, linked = self.open[-1]
        self.pieces.append(data)
        if linked and not dropped:
            self.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # unknown declarations are comments, as in browsers


def content_lines(lines: list[Line], width: float = 1.0) -> np.ndarray:
    """Which lines belong to the content cluster."""
    ratio = np.array([(len(x.text) - x.linked) / x.tags if x.value else 0.0 for x in lines])
    reach = np.arange(-round(3 * width), round(3 * width) + 1)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    smooth = np.convolve(ratio, kernel / kernel.sum(), mode="full")[len(reach) // 2 :][: len(ratio)]
    return (smooth > smooth.std()) & np.array([x.value for x in lines])


def _is_link_list(lines: list[Line]) -> bool:
    chars, links = sum(len(x.text) for x in lines), sum(x.links for x in lines)
    return links > 1 and sum(x.linked for x in lines) > 0.6 * chars and chars < 60 * links


def main_text(html: str | None, share: float = 0.9) -> str:
    """The article's blocks in page order, joined by one space."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    if not any(x.value for x in lines):
        return ""
    content = content_lines(lines)
    weight = np.array([len(x.text) for x in lines]) * (content if content.any() else [x.value for x in lines])

    held: dict[int, list[int]] = {}
    order, at = [page.root], 0
    while at < len(order):  # all groups, parents first
        order += order[at].inner
        at += 1
    for group in reversed(order):
        held[id(group)] = group.lines + [i for x in group.inner for i in held[id(x)]]

    article = page.root
    while not article.headed:
        inner = max(article.inner, key=lambda x: weight[held[id(x)]].sum(), default=None)
        if inner is None or weight[held[id(inner)]].sum() < share * weight.sum():
            break
        article = inner
    while article.named and article.tag not in ("article", "main") and article.parent.named:
        article = article.parent

    chosen: list[int] = []
    waiting = [article]
    while waiting:
        group = waiting.pop()
        chosen += group.lines
        for inner in group.inner:
            within = [i for i in held[id(inner)] if lines[i].value]
            if within and not _is_link_list([lines[i] for i in within]) and (article.named or content[within].any()):
                waiting.append(inner)
    return " ".join(lines[i].text for i in sorted(chosen) if lines[i].value)


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``: the main text of the column ``html``."""

    @F.pandas_udf("string")
    def texts(values: pd.Series) -> pd.Series:
        return values.map(main_text)

    return pages.withColumn(text, texts(F.col(html)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = with_main_text(read(spark, root, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
