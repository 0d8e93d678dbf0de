"""Match blocks of stored results pages, read in one pass over each page's tags.

The pass keeps a stack of the open elements, so blocks may be any element and may hold others of any kind
and depth. Elements are recognised by the words of their class list.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

HOME, AWAY, TIME = "event__participant--home", "event__participant--away", "event__time"
BLOCK, BOARD, LABELS = "event__match", "scoreboard", ("date", TIME)
KNOWN = {BLOCK, BOARD, HOME, AWAY, *LABELS}
# Elements that have no content, hence no closing tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SCORE = re.compile(r"([0-9]+)\s*[-–]\s*([0-9]+)")
MATCH = [("label", pa.string()), ("time", pa.string()), ("home", pa.string()), ("away", pa.string()), ("home_score", pa.string()), ("away_score", pa.string())]
MATCHES = pa.list_(pa.struct(MATCH))


class _Element:
    """An element of a known class, with the trimmed text pieces inside it."""

    def __init__(self, label: "_Element | None"):
        self.texts: list[str] = []
        self.label = label  # the last date or time before it
        self.parts: dict[str, _Element] = {}  # the first element of each class inside it

    def joined(self) -> str:
        return "".join(self.texts)


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, _Element | None]] = []
        self.open: list[_Element] = []
        self.label: _Element | None = None
        self.blocks: list[_Element] = []
        self.boards: list[_Element] = []

    def handle_starttag(self, tag, attrs):
        classes = KNOWN.intersection((dict(attrs).get("class") or "").split())
        element = _Element(self.label) if classes else None
        if element:
            for around in self.open:
                for name in classes:
                    around.parts.setdefault(name, element)
            if BLOCK in classes:
                self.blocks.append(element)
            if BOARD in classes:
                self.boards.append(element)
            if classes.intersection(LABELS):
                self.label = element
        if tag not in VOID:
            self.stack.append((tag, element))
            if element:
                self.open.append(element)

    def handle_endtag(self, tag):
        if any(tag == name for name, _ in self.stack):
            closed = None
            while closed != tag:  # elements that were never closed end with the one around them
                closed, element = self.stack.pop()
                if element:
                    self.open.remove(element)

    def handle_data(self, data):
        text = data.strip()
        if text:
            for element in self.open:
                element.texts.append(text)


def read_page(html: str) -> tuple[list[tuple], list[str]]:
    """The matches of a page in order, (label, time, home, away, home_score, away_score), and its scoreboards' texts.

    label: the last date or time element that starts before the block; time: the block's own. A block without both
    participants or without a score has neither teams nor scores.
    """
    page = _Page()
    page.feed(html)
    page.close()
    matches = []
    for block in page.blocks:
        score = SCORE.search(" | ".join(block.texts))  # pieces stay apart, so digits of neighbours don't join
        own = block.parts.get(TIME)
        found = (block.parts[HOME].joined(), block.parts[AWAY].joined(), *score.groups()) if score and HOME in block.parts and AWAY in block.parts else (None,) * 4
        matches.append((block.label and block.label.joined(), own and own.joined(), *found))
    return matches, [" | ".join(board.texts) for board in page.boards]


def read_pages(pages: DataFrame) -> DataFrame:
    """page_id, fetched_at, matches and boards (see ``read_page``) of every results page; a null page has none."""
    def run(batches):
        for batch in batches:
            found = [read_page(html or "") for html in batch.column(2).to_pylist()]
            names = [name for name, _ in MATCH]
            matches = pa.array([[dict(zip(names, match, strict=True)) for match in matches] for matches, _ in found], MATCHES)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), matches, pa.array([boards for _, boards in found], pa.list_(pa.string()))],
                                             ["page_id", "fetched_at", "matches", "boards"])

    match = ", ".join(f"{name}: string" for name, _ in MATCH)
    return pages.select("page_id", "fetched_at", "html").mapInArrow(
        run, f"page_id bigint, fetched_at {dict(pages.dtypes)['fetched_at']}, matches array<struct<{match}>>, boards array<string>")
