"""HTML pages as the text that a reader sees.

A tree builder adds the end tags that HTML lets authors omit; rendering then
follows the layout: hidden parts are left out, blocks stand on lines of their own,
paragraphs are set apart by a blank line, list items carry their marker and table
cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from unicodedata import combining, east_asian_width

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
BLANKS = re.compile(r"[ \t\n\r\f]+")
HIDING = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
# The tree is so deep at most; what is visible further down moves up, as in browsers.
DEEPEST = 150

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea".split())
UNSEEN = frozenset("head script style title template noscript datalist iframe object audio video canvas rp".split())
# What a head can hold; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks with a blank line before and after, and those that only stand on their own lines.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article nav aside header footer main address form details summary dialog figcaption legend dt dd li center search hgroup".split()
)
CELLS = frozenset(("td", "th"))
PARTS = frozenset(("thead", "tbody", "tfoot"))
# What a start tag ends, and the elements beyond which it doesn't look for that.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}),
    "th": (CELLS, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    **{x: (PARTS | {"tr", "caption"}, {"table"}) for x in PARTS},
    "option": ({"option"}, {"select", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{x: ({"p"}, {"td", "th", "table", "button", "li"}) for x in BLOCKS - {"li", "dt", "dd", "html", "body"}},
}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """The element tree of a page or fragment."""
    root = Element("html")
    opened = [root]
    # Where each tag stands among the opened elements, so that none is searched for.
    places: defaultdict[str, list[int]] = defaultdict(list)
    last_close = html.rfind(">")
    at = 0

    def pop() -> None:
        places[opened.pop().tag].pop()

    def end(tags: frozenset[str] | set[str], beyond: frozenset[str] | set[str]) -> None:
        last = max((places[t][-1] for t in tags if places[t]), default=0)
        if last and last >= max((places[t][-1] for t in beyond if places[t]), default=0):
            while len(opened) > last:
                pop()

    def add_text(text: str) -> None:
        if opened[-1].tag == "head" and text.strip(" \t\n\r\f"):
            pop()
        opened[-1].children.append(text)

    while at < len(html):
        mark = html.find("<", at)
        if mark != at:
            add_text(unescape(html[at : mark if mark >= 0 else len(html)]))
            if mark < 0:
                break
        # Without a bracket to come only a comment can follow.
        found = TOKEN.match(html, mark) if mark < last_close or html.startswith("<!--", mark) else None
        if not found:
            add_text("<")
            at = mark + 1
            continue
        at = found.end()
        closing, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            end({tag}, {"td", "th", "table"} - {tag} if tag not in PARTS | {"tr", "table"} else {"table"} - {tag})
            continue
        if tag in ENDS:
            end(*ENDS[tag])
        element = Element(tag, {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(rest)} if rest else {})
        if tag == "body":
            end({"head"}, {"noscript", "template"})
        if tag in ("html", "body"):
            continue
        if opened[-1].tag == "head" and tag not in IN_HEAD:
            pop()
        if len(opened) < DEEPEST or tag in VOID | RAW:
            opened[-1].children.append(element)
        elif not is_unseen(element) and not VISIBILITY.search(element.attributes.get("style", "")):
            # Its text joins the last element that the tree has room for; a hidden one stays outside.
            if tag in BLOCKS:
                opened[-1].children.append(Element("br"))
            element.children = opened[-1].children
        if tag in RAW:
            close = re.compile(rf"</{tag}\b", re.I).search(html, at)
            stop = html.find(">", close.end()) if close else -1
            element.children.append(html[at : close.start() if stop >= 0 else len(html)])
            at = stop + 1 if stop >= 0 else len(html)
        elif tag not in VOID:
            places[tag].append(len(opened))
            opened.append(element)
    return root


def is_unseen(element: Element) -> bool:
    """Whether an element shows nothing of what it holds."""
    return element.tag in UNSEEN or is_hidden(element) or element.tag == "dialog" and "open" not in element.attributes


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(0 if combining(c) else 1 + (east_asian_width(c) in "WF") for c in text)


class Page:
    """Lines of text, with the blank lines that blocks ask for between them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0

    def end_line(self, gap: int = 0) -> None:
        text = BLANKS.sub(" ", "".join(self.inline)).strip(" ")
        self.inline.clear()
        if text:
            self.add([text.replace(" ", " ")])
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str], gap: int = 0) -> None:
        if lines:
            self.lines += [""] * (self.gap if self.lines else 0)
            self.lines += lines
            self.gap = gap


def options_of(element: Element) -> Iterator[Element]:
    """The options of a select, also those in groups."""
    for child in element.children:
        if isinstance(child, Element) and child.tag == "option":
            yield child
        elif isinstance(child, Element) and child.tag == "optgroup":
            yield from options_of(child)


def render(element: Element, page: Page, shown: bool = True, pre: bool = False) -> None:
    """Write the visible text of an element to the page."""
    tag, attributes = element.tag, element.attributes
    style = attributes.get("style", "")
    if is_unseen(element):
        return
    if change := VISIBILITY.search(style):
        shown = change[1].lower() == "visible"
    children = element.children
    if tag == "br":
        if not page.inline and page.lines:
            page.gap = max(page.gap, 1)
        page.end_line()
        return
    if tag == "input":
        if shown and attributes.get("type", "text").lower() in ("text", "submit", "button", "reset", "search", "email", "url"):
            page.inline.append(f" {attributes.get('value', '')} ")
        return
    if tag == "details" and "open" not in attributes:
        children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
    if tag == "select":
        options = list(options_of(element))
        children = [c for c in options if "selected" in c.attributes][:1] or options[:1]
    gap = int(tag in SPACED)
    if tag in BLOCKS:
        page.end_line(gap)
    if tag == "table":
        page.add(table_lines(element, shown), gap)
    elif tag in ("ul", "ol", "menu"):
        page.add(list_lines(element, shown), gap)
    else:
        for child in children:
            if isinstance(child, Element):
                render(child, page, shown, pre or tag == "pre")
            elif shown and (pre or tag in ("pre", "textarea")):
                first, *more = child.replace("\r\n", "\n").split("\n")
                page.inline.append(first.replace(" ", " ").replace("\t", " " * 4))
                for line in more:
                    if not page.inline[-1]:
                        page.gap = max(page.gap, int(bool(page.lines)))
                    page.end_line()
                    page.inline.append(line.replace(" ", " ").replace("\t", " " * 4))
            elif shown:
                page.inline.append(child)
    if tag in BLOCKS:
        page.end_line(gap)


def inner_lines(element: Element, shown: bool) -> list[str]:
    """The lines of an element on a page of its own."""
    page = Page()
    for child in element.children:
        if isinstance(child, Element):
            render(child, page, shown)
        elif shown:
            page.inline.append(child)
    page.end_line()
    return page.lines


def is_hidden(element: Element) -> bool:
    return "hidden" in element.attributes or bool(HIDING.search(element.attributes.get("style", "")))


def list_lines(element: Element, shown: bool) -> list[str]:
    """Items behind a dash or their number; further lines are indented as far."""
    start = element.attributes.get("start", "")
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    out: list[str] = []
    for item in element.children:
        if isinstance(item, str):
            item = Element("span", children=[item])
        if is_hidden(item):
            continue
        lines = inner_lines(item if item.tag == "li" else Element("li", children=[item]), shown)
        marker = "  " if item.tag != "li" else f"{number}. " if element.tag == "ol" else "- "
        number += item.tag == "li"
        out += [(" " * len(marker) if i else marker) + line if line else "" for i, line in enumerate(lines)]
    return out


def table_lines(element: Element, shown: bool) -> list[str]:
    """Rows with their cells aligned in columns two spaces apart; spans keep the columns they cover free."""
    rows, captions, waiting = [], [], list(reversed(element.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            captions += [child] if child.strip() else []
        elif is_hidden(child):
            continue
        elif child.tag in PARTS:
            waiting += reversed(child.children)
        elif child.tag == "tr":
            rows.append(child)
        elif child.tag not in ("colgroup", "col"):
            captions.append(child)
    grid: list[dict[int, list[str]]] = []
    taken: dict[int, int] = {}  # by column, the rows that a cell above still covers
    for row in rows:
        cells, column = {}, 0
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Element) and is_hidden(cell):
                continue
            while taken.get(column, 0):
                column += 1
            cell = cell if isinstance(cell, Element) and cell.tag in CELLS else Element("td", children=[cell])
            cells[column] = inner_lines(cell, shown)
            across, down = (int(x) if re.fullmatch("[0-9]{1,3}", x := cell.attributes.get(a, "1")) else 1 for a in ("colspan", "rowspan"))
            for c in range(column, column + max(1, across)):
                taken[c] = max(1, down)
            column += max(1, across)
        taken = {c: n - 1 for c, n in taken.items() if n > 1}
        grid.append(cells)
    widths: dict[int, int] = {}
    for cells in grid:
        for column, lines in cells.items():
            widths[column] = max(widths.get(column, 0), *map(width, lines), 0)
    columns = sorted(c for c, n in widths.items() if n)
    out = inner_lines(Element("caption", children=captions), shown)
    for cells in grid:
        for i in range(max(map(len, cells.values()), default=0)):
            parts = (lines[i] if i < len(lines := cells.get(c, [])) else "" for c in columns)
            out.append("  ".join(p + " " * (widths[c] - width(p)) for c, p in zip(columns, parts)).rstrip())
    return out


def visible_text(html: str | None) -> str | None:
    """The page as a reader sees it; None for None."""
    if html is None:
        return None
    page = Page()
    render(parse(html), page)
    page.end_line()
    return "\n".join(page.lines)


def render_pages(pages: DataFrame) -> DataFrame:
    """Every page's page_id and visible text.

    NULL html gives NULL, a page without visible text an empty one.  Repeated rows
    each get their result; other columns are ignored.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "text": [visible_text(h) for h in batch["html"]]})

    return pages.select("page_id", "html").mapInPandas(texts, "page_id long, text string")
