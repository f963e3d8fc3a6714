"""The main text of web pages, found by scoring the tree of elements.

Every paragraph passes points for its length and commas to the elements
around it, less the further out they are; an element's points are discounted
by the share of its text that is links. The element with the most points
holds the article. Menus, adverts, forms, comments and the like are left out
by their element, role, class or id before anything is scored, but never an
element that holds most of the page's text: there the name must mean something else.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
# Elements whose own text is a container's, not a paragraph's.
CONTAINER = {"article", "body", "div", "html", "main", "section", "td", "#root"}
# Elements that never hold the article's text.
DROPPED = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
DROPPED_ROLES = {
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search",
}
# Words in a class name or id that mark what is not the article.
DROPPED_NAMES = {
    "ad", "ads", "adsense", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "consent",
    "cookie", "cookies", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "notification", "outbrain", "pager", "pagination", "popup", "promo", "promoted", "recommended", "related",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "taboola", "toolbar", "widget",
}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
# A heading of such a name heads a section of the article.
HEADING_NAMES = {"banner", "header", "masthead"}
# "has-sidebar", "content-with-sidebar", "ad-free" and "comments-open" say something about an element that is none.
NEGATED_AFTER = {"has", "is", "no", "non", "not", "with", "without"}
NEGATED_BEFORE = {"closed", "disabled", "enabled", "free", "less", "open"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An open element of the value set ends when the key starts; the search stops at a container.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
SCOPE = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "ol", "section", "table", "ul", "dl", "#root"}

MIN_PARAGRAPH = 25
MIN_ARTICLE = 200
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(names: str) -> set[str]:
    """The listed words of a class or id list, those that mark an advert, a menu, comments or the like."""
    found = set()
    for name in names.split():
        words = ["", *(w.lower() for w in _WORD.findall(name)), ""]
        for before, word, after in zip(words, words[1:], words[2:], strict=False):
            if (word in DROPPED_NAMES or word in COMMENT_NAMES) and before not in NEGATED_AFTER and after not in NEGATED_BEFORE:
                found.add(word)
    return found


class _Page(HTMLParser):
    """Collects the runs of text of a page and the tree of elements around them.

    Elements are numbers in page order; ``parents`` and ``tags`` describe them.
    ``runs`` holds (element, text, in a link), or ``None`` where a block starts or ends.
    ``doubtful`` holds elements that look like page furniture, with the listed words in their names.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["#root"], [0]
        self.open = [0]
        # Positions in ``open``, by tag, and those of elements that end tags inside don't reach beyond.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.walls = [0]
        self.dropped = 0  # the open element that is left out with all it holds
        self.doubtful: dict[int, set[str]] = {}
        self.runs: list[tuple[int, str, bool] | None] = []

    def _left_out(self, tag: str) -> bool:
        # The header of the page is; an article's own header holds its title.
        return tag in DROPPED or tag == "header" and not (self.places["article"] or self.places["main"])

    def _doubt(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Note an element that looks like page furniture."""
        if tag in ("html", "body", "main"):
            return
        names = {word for k, v in attrs if k in ("class", "id") for word in _named(v or "")}
        if tag in HEADINGS:
            names -= HEADING_NAMES
        doubt = bool(names) or tag == "form"
        if tag != "article":
            for name, value in attrs:
                value = value or ""
                doubt |= name == "hidden" or name == "aria-hidden" and value == "true"
                doubt |= name == "role" and value.lower() in DROPPED_ROLES
                doubt |= name == "style" and re.search(r"display\s*:\s*none", value, re.I) is not None
        if doubt:
            self.doubtful[self.open[-1]] = names

    def _end(self, at: int) -> None:
        """Close the open elements from position ``at`` of the stack on."""
        for i in reversed(self.open[at:]):
            self.places[self.tags[i]].pop()
            if self.tags[i] in SCOPE:
                self.walls.pop()
            if i == self.dropped:
                self.dropped = 0
        if any(self.tags[i] in BLOCK for i in self.open[at:]):
            self.runs.append(None)
        del self.open[at:]

    def _find(self, tags: Iterable[str], wall: int) -> int:
        """Position of the innermost open element of ``tags`` if no ``wall`` lies inside it, or 0."""
        at = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        return at if at >= wall else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK and (at := self._find(("p",), self.walls[-1])) or tag in ENDS and (at := self._find(ENDS[tag], self.walls[-1])):
            self._end(at)
        if tag in BLOCK:
            self.runs.append(None)
        elif tag in ("br", "td", "th", "img"):
            self.handle_data(" ")
        if tag in VOID:
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.places[tag].append(len(self.open))
        if tag in SCOPE:
            self.walls.append(len(self.open))
        self.open.append(len(self.tags) - 1)
        if not self.dropped:
            if self._left_out(tag):
                self.dropped = self.open[-1]
            else:
                self._doubt(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        wall = 0 if tag in BLOCK or tag in DROPPED else max(self.walls[-1], *self.places["p"][-1:], 0)
        if at := self._find((tag,), wall):
            self._end(at)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.runs.append((self.open[-1], data, bool(self.places["a"])))


def _furniture(page: _Page) -> list[bool]:
    """For each element, whether it is page furniture or lies in some.

    A doubtful element is none if it holds more than half of the text that
    matters, and not mostly as links. That is the text in articles and main
    elements, or all text if there is none in those; comments never matter.
    With a telling name, an element of less than :data:`MIN_ARTICLE` characters is always furniture.
    """
    n = len(page.tags)
    comment, marked = [False] * n, [False] * n
    for i in range(1, n):  # parents come first
        names = page.doubtful.get(i)
        comment[i] = comment[page.parents[i]] or names is not None and not COMMENT_NAMES.isdisjoint(names)
        marked[i] = marked[page.parents[i]] or page.tags[i] in ("article", "main") and names is None
    texts = [(i, len(text.strip()), link) for i, text, link in filter(None, page.runs) if not comment[i]]
    texts = [x for x in texts if marked[x[0]] and x[1]] or texts
    length, linked = [0] * n, [0] * n
    for i, size, link in texts:
        length[i] += size
        linked[i] += size * link
    for i in range(n - 1, 0, -1):
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    out = [False] * n
    for i in range(1, n):
        names = page.doubtful.get(i)
        most = 2 * length[i] > length[0] and 2 * linked[i] < length[i] and (not names or length[i] >= MIN_ARTICLE)
        out[i] = out[page.parents[i]] or names is not None and not most
    return out


def _paragraphs(page: _Page) -> list[tuple[int, str, int]]:
    """Block element, text and length of its links for each stretch of text between block boundaries."""
    furniture, block_of = _furniture(page), [0] * len(page.tags)
    for i, tag in enumerate(page.tags):
        block_of[i] = i if tag in BLOCK or tag in CONTAINER else block_of[page.parents[i]]
    out, now = [], []
    for run in [*page.runs, None]:
        if run is not None:
            if not furniture[run[0]]:
                now.append(run)
        elif now:
            text = " ".join("".join(t for _, t, _ in now).split())
            if text:
                first = next((i for i, t, _ in now if t.strip()), now[0][0])
                out.append((block_of[first], text, sum(len(t) for _, t, link in now if link)))
            now = []
    return out


def _article(page: _Page, paragraphs: list[tuple[int, str, int]]) -> set[int]:
    """The elements whose text is the article: the best container and those of its siblings that belong to it."""
    n = len(page.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for block, text, links in paragraphs:
        length[block] += len(text)
        linked[block] += links
        if len(text) >= MIN_PARAGRAPH:
            score = 1 + sum(text.count(c) for c in ",，、") + min(len(text) // 100, 3)
            at = block if page.tags[block] in CONTAINER else page.parents[block]
            for share in (1, 2, 6):
                points[at] += score / share
                if not at:
                    break
                at = page.parents[at]
    for i in range(n - 1, 0, -1):
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    points = [p * (1 - min(1.0, l / t)) if t else 0.0 for p, l, t in zip(points, linked, length, strict=True)]
    best = max(range(n), key=points.__getitem__)
    if not points[best]:
        return {0}
    around = [best]
    while around[-1]:
        around.append(page.parents[around[-1]])
    enough, chosen = 0.2 * points[best], best
    for landmark in ("article", "main"):
        if marked := [i for i in around if page.tags[i] == landmark]:
            chosen = marked[-1]
            # A landmark counts as much as the best element in it, however deep that lies.
            for i in range(n - 1, 0, -1):
                points[page.parents[i]] = max(points[page.parents[i]], points[i])
            break
    if not chosen or page.tags[chosen] in ("body", "html"):
        return {chosen}
    kept = {chosen}
    for i in range(1, n):
        if page.parents[i] == page.parents[chosen] and length[i]:
            plain = linked[i] < 0.25 * length[i]
            if points[i] >= enough or plain and page.tags[i] not in CONTAINER:
                kept.add(i)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line feeds; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    paragraphs = _paragraphs(page)
    kept = _article(page, paragraphs)
    inside = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):  # parents come first
        inside[i] = i in kept or inside[parent]
    return "\n".join(text for block, text, _ in paragraphs if inside[block])


@F.pandas_udf(T.StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with column ``text`` (added or replaced): the main text of each row's ``html``.

    NULL, empty and unreadable pages give an empty text, equal pages equal
    texts. The other columns stay as they are.
    """
    return pages.withColumn(text, main_texts(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
