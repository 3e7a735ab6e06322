"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element leaves one line and each menu,
footer or other surrounding part leaves blank ones. The text lengths in a
sliding window of lines surge where an article starts and dive where it ends;
every stretch between with enough text is kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in the sliding window, and blank lines that a surrounding part leaves.
WINDOW = 3
#: Share of the page's fullest window that a stretch must reach to be text although no element says so.
SURGE = 0.2
#: Wrappers around the whole page that are looked into one by one; beyond that, all are.
WRAPPERS = 4

#: Elements whose content is never article text.
_HIDDEN = frozenset(
    "title script style noscript template nav header footer aside form button select textarea iframe object svg canvas menu dialog".split()
)
#: Words in a class or id that mark menus, adverts, notices, sidebars and reader comments.
_MARKS = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without)-)(?:[^\s]*[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"sidebar|menu|navbar|nav|breadcrumbs?|header|footer|comments?|disqus|related|share|social)(?:$|[\s_-])",
    re.IGNORECASE,
)
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold text themselves; the other ones hold blocks.
_TEXTS = frozenset("dd dt h1 h2 h3 h4 h5 h6 hr legend p pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


#: Start tags that end an open element whose own end tag may be left out.
_ENDED_BY = {
    "p": _BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr", "tbody"]),
    "tr": frozenset(["tr", "tbody"]),
}
#: Elements that a part holds only if it wraps the page.
_STRUCTURE = frozenset("article main nav header footer h1".split())
#: Marks of parts that are no article, whatever they hold.
_NEVER_TEXT = re.compile(r"comments?|disqus", re.IGNORECASE)


class _Open:
    """Open elements, innermost last; ending one ends all inside it."""

    def __init__(self):
        self.tags: list[str] = []
        self.count: Counter = Counter()

    def start(self, tag: str) -> None:
        self.tags.append(tag)
        self.count[tag] += 1

    def end(self, tag: str) -> bool:
        """Whether such an element was open."""
        if not self.count[tag]:
            return False
        while True:
            last = self.tags.pop()
            self.count[last] -= 1
            if last == tag:
                return True


class _Lines(HTMLParser):
    """Collects one line of text per block; blank lines separate the article from its surroundings."""

    def __init__(self, opened: frozenset[int] | None):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.text: list[str] = []
        self.hidden = _Open()  # elements inside a surrounding part
        self.articles = 0
        self.in_article: list[bool] = []  # for each line
        self.open = _Open()  # blocks that hold blocks
        self.began: list[bool] = [False]  # whether text began in the page and in each of them
        self.opened = opened  # hidden parts to look into; None for all
        self.parts = self.part = 0  # doubtful parts so far, and the one that is hidden now
        self.wrapping: set[int] = set()
        self.sizes: Counter = Counter()  # text in each of them, and under 0 all other text

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append(line)
            self.in_article.append(self.articles > 0)
        self.text = []

    def gap(self) -> None:
        self.end_line()
        self.lines += [""] * WINDOW
        self.in_article += [False] * WINDOW

    def _hides(self, tag: str, attrs) -> bool:
        """Whether a part is none of the article's. A form or a marked element may still wrap the page."""
        if tag in _HIDDEN and tag != "form":
            self.part = -1
            return True
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag != "form" and (tag in _VOID or tag in ("html", "body", "article", "main") or not _MARKS.search(marks)):
            return False
        self.parts += 1
        self.part = -1 if _NEVER_TEXT.search(marks) else self.parts
        return self.part < 0 or (self.opened is not None and self.part not in self.opened)

    def handle_starttag(self, tag, attrs):
        if self.hidden.tags:
            if tag in _STRUCTURE:
                self.wrapping.add(self.part)
            if len(self.hidden.tags) > 1 or tag not in _ENDED_BY.get(self.hidden.tags[0], ()):
                if tag not in _VOID:
                    self.hidden.start(tag)
                return
            self.hidden.end(self.hidden.tags[0])
        if self._hides(tag, attrs):
            self.hidden.start(tag)
            # Inside an article or between paragraphs, a part is taken out without ending the text.
            self.end_line() if self.articles or self.began[-1] else self.gap()
            return
        if tag in ("article", "main"):
            if not self.articles:
                self.gap()
            self.articles += 1
        elif tag in _BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in _BLOCKS and tag not in _TEXTS:
            self.open.start(tag)
            self.began.append(False)

    def handle_endtag(self, tag):
        if self.hidden.tags:
            outermost = self.hidden.tags[0]
            if self.hidden.end(tag) or outermost not in _ENDED_BY or not self.open.count[tag]:
                return
            # The end of what holds a part whose end tag was left out.
            self.hidden.end(outermost)
        if tag in ("article", "main") and self.articles:
            self.end_line()
            self.articles -= 1
            if not self.articles:
                self.gap()
        elif tag in _BLOCKS:
            self.end_line()
        if self.open.end(tag):
            del self.began[len(self.open.tags) + 1 :]

    def handle_data(self, data):
        if self.hidden.tags:
            if self.part > 0:
                self.sizes[self.part] += len(data) - data.count(" ")
        else:
            self.text.append(data)
            self.sizes[0] += len(data) - data.count(" ")
            self.began[-1] |= not data.isspace()


def _read(html: str, opened: frozenset[int] | None) -> _Lines:
    page = _Lines(opened)
    # What follows the last tag is text, also if it holds the start of another one.
    end = html.rfind(">") + 1
    page.feed(html[:end])
    page.close()
    page.handle_data(unescape(html[end:]))
    page.end_line()
    return page


def main_text(html: str | None) -> str:
    """The text of a page without its surroundings, its blocks joined by line breaks; empty if there is none.

    Kept are all ``article`` and ``main`` elements or, if they have no text, every
    stretch with a surge of it. A form or an element named like an advert or a menu is a
    surrounding part unless it wraps the page: it then holds a heading, menu or
    article, and more text than all the rest.
    """
    opened = frozenset()
    page = _read(html or "", opened)
    while wrappers := [part for part in page.wrapping if page.sizes[part] > page.sizes.total() / 2]:
        opened = opened | {*wrappers} if len(opened) < WRAPPERS else None
        page = _read(html, opened)
    if not page.lines:
        return ""
    lengths = np.array([len(x) for x in page.lines])
    # Text in the WINDOW lines from each line on: 0 only where a gap starts.
    total = np.r_[0, np.cumsum(lengths), np.full(WINDOW, lengths.sum())]
    window = total[WINDOW : WINDOW + len(lengths)] - total[: len(lengths)]
    turns = np.flatnonzero(np.diff(np.r_[False, window > 0, False].astype(np.int8))).reshape(-1, 2)
    return "\n".join(
        x
        for start, stop in turns
        if (any(page.in_article[start:stop]) if any(page.in_article) else window[start:stop].max() >= SURGE * window.max())
        for x in page.lines[start:stop]
        if x
    )


def extract_main_text(html: Column | str) -> Column:
    """Column of :func:`main_text`; null pages have an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


_UNSEEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|$)|<!--.*?(?:-->|$)|<[^<>]*>", re.IGNORECASE | re.DOTALL)


def extract_visible_text(html: Column | str) -> Column:
    """Column of all text of a page, title and surroundings included; null for null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: unescape(_UNSEEN.sub(" ", page)), na_action="ignore")

    return extract(html)
