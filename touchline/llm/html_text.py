"""Main text of web pages: parser events, text-to-tag ratios, smoothing and threshold clustering.

The standard-library parser streams a page as events. Each block element gives one line with its
text and its number of tags. The text-to-tag ratio of the lines is smoothed with a Gaussian, and
lines above a threshold are content. The article is then every line from the first to the last of the
page's sections that hold content, so that its short lines and short sections stay. On a page with text in an
article or main element, only such elements are looked at. Elements that are furniture by their tag, role or class
(menus, adverts, forms, reader comments and the like) are left out before.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrow import with_computed

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
FURNITURE = frozenset("head title script style noscript template nav footer aside form button select textarea iframe svg object canvas dialog menu".split())
SECTIONS = frozenset("html body article main section div table td aside header footer nav".split())
# An open element that a new one of the same group ends.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_NAME = (r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
         r"sidebar|menu|nav|navigation|breadcrumbs?|footer|masthead|comments?|replies|disqus|related|share|social|widget|toolbar|pagination)")
_OWNER = "(?:site|page|main|top|user|post|reader|visitor|blog|article)"
_PLACE = r"(?:\d|left|right|top|bottom|box|bar|area|block|list|links|section|slot|unit|container|wrapper|wrap|thread)"
# A whole class or id: such names, perhaps with their owner, a number or a place.
FURNITURE_NAMES = re.compile(rf"(?:^|\s)(?:{_OWNER}[_-])?{_NAME}(?:[_-]?(?:{_NAME}|{_PLACE}))*(?:$|\s)", re.I)
# Elements that hold the article, whatever their names.
HOLDERS = frozenset("html body main article".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar".split())
BLANKS = re.compile(r"\s+")

SMOOTHING = 1.0
REACH = 2
_WEIGHTS = [math.exp(-k * k / (2 * SMOOTHING ** 2)) for k in range(REACH + 1)]


class PageLines(HTMLParser):
    """Turns parser events into lines: [section, tags, text pieces]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, str]] = []
        self.pieces: list[str] = []
        self.tags = 0
        self.sections = 0
        self.articles: set[int] = set()
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]  # tag, furniture, section, inside an article

    def flush(self) -> None:
        if self.pieces:
            text = BLANKS.sub(" ", "".join(self.pieces)).strip()
            if text:
                self.lines.append((self.open[-1][2], self.tags, text))
            self.pieces = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in ENDS.get(tag, ()):
                    del self.open[k:]
                    break
                if self.open[k][0] in SECTIONS or self.open[k][0] in ("ul", "ol", "dl", "tr") and tag not in ("tr", "td", "th"):
                    break
        _, furniture, section, article = self.open[-1]
        furniture = furniture or tag in FURNITURE or tag == "header" and not article
        for name, value in attrs if not furniture and tag not in HOLDERS else ():
            if value and (name in ("class", "id") and FURNITURE_NAMES.search(value) or name == "role" and value.lower() in FURNITURE_ROLES) or name == "hidden":
                furniture = True
        if tag in SECTIONS and not article:
            self.sections += 1
            section = self.sections
            if tag in ("article", "main"):
                self.articles.add(section)
        self.open.append((tag, furniture, section, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.pieces.append(data)


def content_lines(lines: list[tuple[int, int, str]]) -> list[bool]:
    """Lines from the first to the last section that holds a line of high smoothed text-to-tag ratio."""
    ratios = [len(text) / max(1, tags) for _, tags, text in lines]
    smooth = []
    for k in range(len(ratios)):
        near = [(ratios[j], _WEIGHTS[abs(j - k)]) for j in range(max(0, k - REACH), min(len(ratios), k + REACH + 1))]
        smooth.append(sum(r * w for r, w in near) / sum(w for _, w in near))
    # Two clusters along the line of ratios: the threshold settles midway between their means.
    threshold = sum(smooth) / len(smooth) if smooth else 0.0
    for _ in range(20):
        low, high = [x for x in smooth if x < threshold], [x for x in smooth if x >= threshold]
        middle = (sum(low) / len(low) + sum(high) / len(high)) / 2 if low and high else threshold
        if middle == threshold:
            break
        threshold = middle
    content = {section for (section, _, _), ratio in zip(lines, smooth, strict=True) if ratio >= threshold}
    places = [k for k, (section, _, _) in enumerate(lines) if section in content]
    return [places[0] <= k <= places[-1] for k in range(len(lines))] if places else [False] * len(lines)


def main_text(html: str) -> str:
    """The article's blocks in page order, one line each; empty if the page has no text."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.flush()
    lines = [line for line in page.lines if line[0] in page.articles] or page.lines
    return "\n".join(text for (_, _, text), keep in zip(lines, content_lines(lines), strict=True) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without ``html``, with the main text in column ``into`` (replacing one of that name).

    A null or empty page gives an empty text. Rows stay as they are otherwise, repeated ones too.
    """
    def compute():
        return lambda texts: [pa.array([main_text(x or "") for x in texts.to_pylist()], pa.string())]

    found = with_computed(pages, html, {into: "string"}, compute)
    return found if into == html else found.drop(html)
