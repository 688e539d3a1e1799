"""Visible text of HTML pages, laid out in plain lines.

Tags are turned into properly nested open and close events, with the end tags that HTML lets authors
leave out. A writer then lays out what a reader would see: blocks on lines of their own, blank lines
around paragraphs, list markers with indents, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
import textwrap
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payledger.llm import words

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Content up to the end tag is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head script style template noscript title iframe noembed noframes object audio video canvas datalist".split())
#: Parts of drawings and formulas that are not shown, and those that stand at a place of their own.
HIDDEN_PARTS = set("annotation annotation-xml desc defs metadata symbol clippath".split())
PLACED_PARTS = set("text foreignobject mtr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure table ul ol dl menu".split())
BLOCKS = PARAGRAPHS | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "hr html legend li main nav optgroup option section summary tbody td tfoot th thead tr".split()
)
LISTS = set("ul ol menu dl".split())
#: An opening tag ends these open elements, looking no further out than the given ones.
IMPLIED_END = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}), "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}), "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "optgroup": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = BLOCKS - set("td th tr tbody thead tfoot caption option optgroup html body".split())
_BARRIER = set("table td th caption button object".split())
#: Longer lines are wrapped where a cell follows, so that layout tables stay about as small as their text.
ALIGNED = 60
SPACE = " \t\n\r\f"


def attributes(source: str) -> dict[str, str]:
    """Attributes of a tag; the first of a repeated name counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), html.unescape(value.strip("\"'")))
    return found


def nested(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Events ``open``, ``close`` and ``text``; every opened element is closed in order."""
    stack: list[str] = []
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open, so that no search walks the stack

    def innermost(tags: Iterable[str]) -> int:
        return max((depths[t][-1] for t in tags if depths[t]), default=-1)

    def push(tag: str) -> None:
        depths[tag].append(len(stack))
        stack.append(tag)

    def end(tags: set[str], barrier: set[str]) -> Iterator[tuple[str, str, dict[str, str]]]:
        depth = innermost(tags)
        if depth >= 0 and depth >= innermost(barrier):
            while len(stack) > depth:
                depths[stack[-1]].pop()
                yield "close", stack.pop(), {}

    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            yield "text", page[at : match.start()], {}
        at = match.end()
        closing, tag, rest = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            yield from end({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in ("tr", "td", "th", "tbody", "thead", "tfoot") else {"td", "th"})
            continue
        if tag in _ENDS_PARAGRAPH:
            yield from end({"p"}, _BARRIER)
        if tag in IMPLIED_END:
            yield from end(*IMPLIED_END[tag])
        if tag in ("td", "th") and innermost(["table"]) > innermost(["tr"]):
            push("tr")
            yield "open", "tr", {}
        yield "open", tag, attributes(rest) if rest.strip() else {}
        if tag in VOID or (rest.endswith("/") and (tag in ("svg", "math") or innermost(["svg", "math"]) >= 0)):
            yield "close", tag, {}
        elif tag in RAW:
            close = re.compile(f"</{tag}[^>]*>|\\Z", re.I).search(page, at)
            content = page[at : close.start()]
            yield "text", re.sub(r"\A\r?\n", "", content) if tag == "textarea" else content, {}
            yield "close", tag, {}
            at = close.end()
        else:
            push(tag)
    if at < len(page):
        yield "text", page[at:], {}
    while stack:
        yield "close", stack.pop(), {}


def _shown_options(events: list[tuple[str, str, dict[str, str]]]) -> set[int]:
    """Places of the options that a reader sees: all of a list box, else the last selected or the first enabled one."""
    shown: set[int] = set()
    options: list[tuple[int, dict[str, str]]] = []
    box, off = False, False
    for i, (kind, value, given) in enumerate(events):
        if kind == "open" and value == "select":
            size = given.get("size", "")
            options, box = [], "multiple" in given or (size.isdecimal() and int(size) > 1)
        elif value == "optgroup" and kind != "text":
            off = kind == "open" and "disabled" in given
        elif kind == "open" and value == "option":
            options.append((i, given | {"disabled": ""} if off else given))
        elif kind == "close" and value == "select":
            chosen = [x for x, given in options if "selected" in given][-1:] or [x for x, given in options if "disabled" not in given][:1]
            shown.update([x for x, _ in options] if box else chosen)
    return shown


class Writer:
    """Lines of text with collapsed white space."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, "", ""

    def line(self, blank: int = 0) -> None:
        """End the current line, with at least ``blank`` empty lines before whatever follows."""
        self.breaks, self.space = max(self.breaks, blank + 1), False

    def _begin(self) -> None:
        if self.breaks or not self.parts:
            self.parts.append("\n" * (self.breaks if self.parts else 0))
            self.parts.append(self.indent[: len(self.indent) - len(self.marker)] + self.marker)
            self.breaks, self.marker = 0, ""
        elif self.space:
            self.parts.append(" ")
        self.space = False

    def text(self, text: str) -> None:
        found = re.split(f"[{SPACE}]+", text)
        words_only = " ".join(w for w in found if w)
        if not words_only:
            self.space |= bool(text)
            return
        self.space |= not found[0]
        self._begin()
        self.parts.append(words_only)
        self.space = not found[-1]

    def exact(self, text: str) -> None:
        """Text whose own line breaks and spaces stay."""
        for i, line in enumerate(text.split("\n")):
            if i:
                self.breaks += 1
            if line.strip(SPACE):
                self.space = False
                self._begin()
                self.parts.append(line.rstrip("\r"))

    def result(self) -> str:
        return "".join(self.parts)


def _wrapped(cell: str) -> list[str]:
    """Lines of a cell, wrapped at ``ALIGNED``; a longer word stays whole."""
    lines = []
    for line in cell.split("\n"):
        indent = line[: len(line) - len(line.lstrip(" "))]
        lines += [line] if len(line) <= ALIGNED else textwrap.wrap(
            line, ALIGNED, subsequent_indent=indent, expand_tabs=False, replace_whitespace=False, break_long_words=False, break_on_hyphens=False
        )
    return lines or [""]


class Table:
    """Cells at their columns, which cells above and before them may have moved to the right."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, str]]] = []  # first column, the column behind the last, text
        self.taken: dict[int, int] = {}  # per column, the row at which a cell from above has ended

    def add(self, text: str, across: int, down: int) -> None:
        row, at = self.rows[-1], self.rows[-1][-1][1] if self.rows[-1] else 0
        while self.taken.get(at, 0) >= len(self.rows):
            at += 1
        row.append((at, at + across, text))
        if down > 1:
            self.taken.update(dict.fromkeys(range(at, at + across), len(self.rows) + down - 1))

    def result(self) -> str:
        """Cells side by side, each column as wide as its longest line up to ``ALIGNED``."""
        columns = sorted({first for row in self.rows for first, _, _ in row})
        widths = [0] * len(columns)
        split = []
        for row in self.rows:
            cells = [(bisect_left(columns, first), bisect_left(columns, behind), text) for first, behind, text in row]
            split.append([(a, b, text.split("\n") if n == len(cells) else _wrapped(text)) for n, (a, b, text) in enumerate(cells, 1)])
        aside = [(b - a, a, b, min(ALIGNED, max(map(len, lines)))) for row in split for a, b, lines in row[:-1]]
        for _, a, b, width in sorted(aside):  # a cell over several columns widens the last one if they are too narrow
            widths[b - 1] = max(widths[b - 1], width - sum(widths[a : b - 1]) - 2 * (b - a - 1))
        starts = [0]
        for width in widths:
            starts.append(starts[-1] + width + 2)
        out = []
        for row in split:
            for n in range(max((len(lines) for _, _, lines in row), default=0)):
                line = ""
                for a, _, lines in row:
                    if n < len(lines) and lines[n]:
                        line = line.ljust(starts[a]) if len(line) + 2 <= starts[a] or not line else line + "  "
                        line += lines[n]
                out.append(line.rstrip(" "))
        return "\n".join(out)


def _span(given: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell takes, up to the most that browsers allow."""
    value = given.get(name, "").strip()
    return min(max(int(value[:9]), 1), most) if value.isdecimal() else 1


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees; a null page has none."""
    out, outer = Writer(), []  # outer: writers and tables around the current cell
    table = Table()
    spans: list[tuple[int, int]] = []  # columns and rows of each open cell
    lists: list[list] = []  # kind and next number
    hidden, exact = 0, 0
    shut: list[bool] = []  # per open element, whether it hides its content
    seen: list[bool] = [True]  # per open element, its visibility, which elements inside it can change back
    folded: list[int] = []  # depths of closed details elements
    foreign: list[bool] = []  # per open drawing or formula, whether it has lines of its own
    events = nested(page or "")
    if choices := re.search("<select", page or "", re.I):
        events = list(events)
    shown = _shown_options(events) if choices else set()
    for i, (kind, value, given) in enumerate(events):
        if kind == "text":
            if not hidden and seen[-1] and not (folded and len(shut) == folded[-1]):
                (out.exact if exact else out.text)(html.unescape(value) if "&" in value else value)
            continue
        if kind == "open":
            folds = bool(folded) and len(shut) == folded[-1] and value != "summary"
            hides = folds or value in HIDDEN or (foreign and value in HIDDEN_PARTS) or (value == "option" and choices and i not in shown) or "hidden" in given or bool(_NOT_DISPLAYED.search(given.get("style", ""))) or (value == "dialog" and "open" not in given)
            shut.append(bool(hides))
            visibility = _VISIBILITY.search(given.get("style", ""))
            seen.append(visibility[1].lower() == "visible" if visibility else seen[-1])
            hidden += bool(hides)
            if value in ("svg", "math"):
                foreign.append(given.get("display") == "block")
            if value == "details" and "open" not in given:
                folded.append(len(shut))
        else:
            if folded and value == "details" and len(shut) == folded[-1]:
                folded.pop()
            own_lines = value in ("svg", "math") and foreign.pop()
            was_hidden = shut.pop()
            seen.pop()
            hidden -= was_hidden
            if was_hidden:
                continue
        if hidden:
            continue
        opens = kind == "open"
        if value in ("svg", "math"):
            if foreign[-1] if opens else own_lines:
                out.line()
        elif foreign and value in PLACED_PARTS:
            out.line()
        elif foreign and value == "mtd":
            out.space = True
        elif value == "textarea":
            out.line()
            exact += 1 if opens else -1
        elif value == "br":
            if opens:
                out.breaks, out.space = out.breaks + 1, False
        elif value == "img":
            if opens and given.get("alt") and seen[-1]:
                out.text(f" {given['alt']} ")
        elif value == "table":
            out.line(1)
            if opens:
                outer.append((out, table, lists, exact))
                out, table, lists, exact = Writer(), Table(), [], 0
            else:
                stray, cells = out.result(), table.result()
                out, table, lists, exact = outer.pop()
                out.exact("\n".join(x for x in (stray, cells) if x))
                out.line(1)
        elif value == "tr" and outer:
            if opens:
                table.rows.append([])
        elif value in ("td", "th") and outer:
            if opens:
                spans.append((_span(given, "colspan", 1000), _span(given, "rowspan", 65_534)))
                outer.append((out, table, lists, exact))
                out, table, lists, exact = Writer(), Table(), [], 0
            else:
                cell = out.result()
                out, table, lists, exact = outer.pop()
                table.add(cell, *spans.pop())
        elif value in BLOCKS:
            nested_list = value in LISTS and len(lists) > (not opens)
            out.line(1 if value in PARAGRAPHS and not nested_list and not out.marker else 0)
            if value in LISTS:
                lists.append([value, int(given["start"]) if given.get("start", "").isdecimal() else 1]) if opens else lists.pop()
            elif value == "li" or value == "dd":
                mark = "  " if value == "dd" else f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
                if opens:
                    if mark[0].isdigit():
                        lists[-1][1] += 1
                    out.indent, out.marker = out.indent + " " * len(mark), mark
                    lists.append(["item", len(mark)])
                else:
                    out.indent, out.marker = out.indent[: len(out.indent) - lists.pop()[1]], ""
            elif value == "pre":
                exact += 1 if opens else -1
    return out.result()


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the page source in ``column`` by its visible text, in a column ``text``.

    A null page gives the empty text. An input column named ``text`` is replaced; all others are kept.
    """
    carried = pages if column == "text" else pages.drop("text")
    at, names = carried.columns.index(column), [c for c in carried.columns if c != column]
    words.send_code(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            _, bounds = words.text_bytes(whole.column(at))
            for a, b in words.blocks(bounds):
                batch = whole.slice(a, b - a)
                texts = pa.array([visible_text(p.as_py()) for p in batch.column(at)], pa.string())
                yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), texts], [*names, "text"])

    types = [f"`{c}` {t}" for c, t in carried.dtypes if c != column]
    return carried.mapInArrow(run, ", ".join([*types, "text string"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
