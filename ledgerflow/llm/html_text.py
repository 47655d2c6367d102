"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags and table rows that authors may
leave out. Its visible text is then rendered: blocks on lines of their own with
blank lines between paragraphs, list items with marks and indents, preformatted
text as it is, and tables with aligned columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.llm.text import text_slices

TOKEN = (
    r"<!--.*?(?:-->|\Z)|<(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>{attributes}*+)>|<(?![a-zA-Z]|/[a-zA-Z])[!?/][^>]*>|(?P<text><|[^<]+)"
)
QUOTED = re.compile(TOKEN.format(attributes=r"(?:[^>\"']|\"[^\"]*\"|'[^']*')"), re.DOTALL)
#: For the rest of a page in which a quote is never closed: any ">" ends a tag.
UNQUOTED = re.compile(TOKEN.format(attributes="[^>]"), re.DOTALL)
TAG_START = re.compile("</?[a-zA-Z]")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that browsers do not show.
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object audio video canvas defs metadata desc".split())
#: Elements that may stand in a head; any other, and text, begins the body.
IN_HEAD = set("title meta link base basefont bgsound style script noscript noframes template".split())
#: Elements on lines of their own; those in SPACED have a blank line around them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr menu".split())
BLOCK = SPACED | set(
    "html body div article section nav header footer main aside address form li dt dd tr caption details summary "
    "figcaption legend center dialog hgroup search thead tbody tfoot option optgroup svg text".split()
)
#: The open elements that a start tag ends, and the elements that keep it from looking further out.
ENDED_BY_START = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
    "option": ({"option"}, {"select"}),
}
#: Columns and rows that a cell can span, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Deeper elements become children of the element at this depth, as in browsers.
DEEPEST = 200


class Element:
    """A tag with its content. ``visible`` is None where it is that of the element around it."""

    __slots__ = ("tag", "hidden", "visible", "start", "columns", "rows", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.start, self.columns, self.rows = tag, [], 1, 1, 1
        self.hidden, self.visible = tag in UNSEEN, None
        if attributes and not attributes.isspace():
            found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
            style = found.get("style", "")
            self.hidden |= "hidden" in found or bool(NO_DISPLAY.search(style))
            if stated := VISIBILITY.findall(style):
                self.visible = stated[-1].lower() == "visible"
            if tag == "ol":
                self.start = number(found.get("start", ""), 1)
            elif tag in ("td", "th"):
                self.columns = min(max(number(found.get("colspan", ""), 1), 1), MOST_COLUMNS)
                self.rows = min(number(found.get("rowspan", ""), 1) or MOST_ROWS, MOST_ROWS)


def number(text: str, otherwise: int) -> int:
    """A short whole number; browsers pass over other text."""
    return int(text) if re.fullmatch(r"\s*-?[0-9]{1,9}\s*", text) else otherwise


def parse(page: str) -> Element:
    """The tree of a page; any text gives one, and elements left open end with their parents.

    Each character is looked at a few times at most, whatever is left unclosed.
    """
    root = Element("html")
    open_, position, token = [root], 0, QUOTED
    kinds, last = Counter(), page.rfind(">")

    def close(tags: set[str], within: set[str]) -> None:
        if not any(kinds[tag] for tag in tags):
            return
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in tags:
                kinds.subtract(element.tag for element in open_[depth:])
                del open_[depth:]
                return
            if open_[depth].tag in within:
                return

    def start(tag: str, attributes: str = "") -> None:
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            close({"head"}, set())
        element = Element(tag, attributes)
        open_[min(len(open_), DEEPEST) - 1].children.append(element)
        if tag not in VOID:
            open_.append(element)
            kinds[tag] += 1

    def add(text: str) -> None:
        text = html.unescape(text)
        if open_[-1].tag == "head" and SPACE.sub("", text):
            close({"head"}, set())
        open_[min(len(open_), DEEPEST) - 1].children.append(text)

    while position <= last and (match := token.match(page, position)):
        if match["text"] == "<" and token is QUOTED and TAG_START.match(page, position):
            token = UNQUOTED
            continue
        position = match.end()
        if text := match["text"]:
            add(text)
        elif tag := match["tag"]:
            tag = tag.lower()
            if match["end"]:
                if tag == "br":
                    start("br")
                close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())
                continue
            if tag in ("html", "body"):
                close({"head"}, set())
                continue
            if tag in BLOCK:
                close({"p"}, {"table", "td", "th", "li", "button"})
            if tag in ENDED_BY_START:
                close(*ENDED_BY_START[tag])
            if tag in ("td", "th") and open_[-1].tag != "tr":
                start("tr")
            start(tag, match["attrs"])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)|\Z", re.IGNORECASE).search(page, position)
                open_[-1].children.append(html.unescape(page[position : end.start()]))
                close({tag}, set())
                position = end.end()
    # No tag ends here any more, but a comment may begin.
    if rest := page[position:].partition("<!--")[0]:
        add(rest)
    return root


class Layout:
    """Lines of text, built from words and breaks."""

    def __init__(self, visible: bool = True):
        self.visible = visible
        self.lines: list[str] = []
        self.line, self.indent, self.mark, self.gap = "", "", "", False

    def words(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        self.line += text.lstrip() if not self.line or self.line.endswith((" ", "\n")) else text

    def end_line(self) -> None:
        if line := self.line.rstrip(" "):
            self.add(line)
        self.line = ""

    def add(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.lines.append(self.mark + line if self.mark else self.indent + line)
        self.mark, self.gap = "", False

    def element(self, element: Element, preformatted: bool = False) -> None:
        outer = self.visible
        if element.visible is not None:
            self.visible = element.visible
        self.content(element, preformatted)
        self.visible = outer

    def content(self, element: Element, preformatted: bool) -> None:
        tag, number = element.tag, element.start
        if tag == "br":
            self.end_line()
            return
        if tag in BLOCK:
            self.end_line()
            self.gap |= tag in SPACED and not (tag in ("ul", "ol") and self.indent)
        if tag == "table":
            self.table(element)
        elif tag != "hr":
            for child in element.children:
                if isinstance(child, str):
                    if not self.visible:
                        continue
                    if preformatted or tag == "pre":
                        *whole, self.line = (self.line + child).split("\n")
                        for line in whole:
                            self.add(line)
                    else:
                        self.words(child)
                elif child.hidden:
                    continue
                elif child.tag == "li":
                    self.item(child, f"{number}. " if tag == "ol" else "- ")
                    number += 1
                else:
                    self.element(child, preformatted or tag == "pre")
        if tag in BLOCK:
            self.end_line()
            self.gap |= tag in SPACED and not (tag in ("ul", "ol") and self.indent)

    def item(self, element: Element, mark: str) -> None:
        self.end_line()
        outer = self.indent
        self.mark, self.indent = outer + mark, outer + " " * len(mark)
        self.element(element)
        self.end_line()
        self.mark, self.indent = "", outer

    def table(self, element: Element) -> None:
        """Rows on lines, cells below each other in their columns, captions above."""
        rows = []
        for child in element.children:
            grouped = not isinstance(child, str) and not child.hidden and child.tag in ("thead", "tbody", "tfoot")
            around = self.visible if not grouped or child.visible is None else child.visible
            rows += [row for part in (child.children if grouped else [child]) if (row := cells(part, around))]
        columns = max(map(len, rows), default=0)
        placed, below = [], {}
        for row in rows:
            taken, column, line = set(below), 0, []
            # Rows that cells above still reach into, by column.
            below = {place: left - 1 for place, left in below.items() if left > 1}
            for text, wide, high in row:
                while column in taken:
                    column += 1
                wide = min(wide, columns)
                line.append((wide, column, text))
                if high > 1:
                    below |= dict.fromkeys(range(column, column + wide), high - 1)
                column += wide
            placed.append(line)
        # Narrow cells set the widths; one across several columns widens its last one if it must.
        widths = Counter()
        for wide, column, text in sorted(cell for line in placed for cell in line):
            room = sum(widths[place] + 2 for place in range(column, column + wide)) - 2
            widths[column + wide - 1] += max(0, len(text) - room)
        starts = [0]
        for place in range(max(widths, default=0)):
            starts.append(starts[-1] + widths[place] + 2)
        for line in placed:
            written = ""
            for _, column, text in line:
                written = written.ljust(starts[column]) + text
            if written.strip():
                self.add(written.rstrip())


def cell_text(content: Element | str, visible: bool) -> str:
    inner = Layout(visible)
    if isinstance(content, Element):
        inner.element(content)
    elif visible:
        inner.words(content)
    inner.end_line()
    return " ".join(line.strip() for line in inner.lines if line)


def cells(row: Element | str, visible: bool) -> list[tuple[str, int, int]]:
    """The cells of a table row, with the columns and rows they span; anything else in a table is a row of one cell."""
    if isinstance(row, str) or row.tag != "tr":
        text = "" if isinstance(row, Element) and row.hidden else cell_text(row, visible)
        return [(text, 1, 1)] if text else []
    if row.hidden:
        return []
    visible = visible if row.visible is None else row.visible
    shown = (cell for cell in row.children if not (cell.isspace() if isinstance(cell, str) else cell.hidden))
    return [(cell_text(cell, visible), *((1, 1) if isinstance(cell, str) else (cell.columns, cell.rows))) for cell in shown]


def visible_text(page: str) -> str:
    """The text that a page shows, laid out in lines."""
    layout = Layout()
    layout.element(parse(page))
    return "\n".join(layout.lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of ``html`` in the column ``text``.

    One row per input row, all columns kept; a ``text`` column that was there is
    replaced. Null and empty pages have an empty text.
    """
    pages = pages.drop("text")

    def extract(batches):
        for batch in text_slices(batches, "html"):
            texts = [visible_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    schema = StructType([*pages.schema.fields, StructField("text", StringType())])
    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of a folder's ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).drop("html")
