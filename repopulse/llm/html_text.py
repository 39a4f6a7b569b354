"""Layout-aware text of web pages.

A tree builder reads the tags, closes elements whose end tag may be left out,
and renders each element as it closes: blocks stand on lines of their own with
blank lines around paragraphs and headings, list items get their mark and
indent, table cells are aligned in columns, preformatted text stays as it is.
What a browser does not show is left out; all other text is kept.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: A slash at the end belongs to such a value; otherwise it closes an element of a drawing or formula.
_UNQUOTED = re.compile(r"""=\s*[^\s"'=]+$""")
_SPACE = re.compile(r"[ \t\r\n\f]+")
_MAY_HIDE = re.compile(r"(?i)hidden|style")
#: Parts of style sheets: what says how an element looks, a rule, comments and blocks of rules for other media, and a selector by tag, class or id.
_LOOK = re.compile(r"(?:^|;)(display|visibility):([a-z-]+)")
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_NOT_A_RULE = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.S)
_SIMPLE = re.compile(r"[a-zA-Z][\w-]*|[a-zA-Z]?[\w-]*[.#][\w-]+")
_NO_CONTENT = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head script style template noscript title datalist object iframe audio video canvas".split())
#: Drawings and formulas are shown, but for these elements in them.
_DRAWN = {"svg", "math"}
_UNDRAWN = set("title desc defs metadata annotation annotation-xml".split())
_PLAIN = set("script style title textarea iframe noscript".split())
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCK = _SPACED | set("html body div article section nav header footer main aside address form fieldset legend li dt dd figcaption details summary caption center hgroup search menu tr thead tbody tfoot option optgroup".split())
#: A start tag closes these open elements, unless one of the others lies in between.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
_CLOSES = (
    {tag: ({"p"}, {"table", "td", "th", "caption", "button"}) for tag in _BLOCK - {"html", "body", "option", "optgroup", "tr", "thead", "tbody", "tfoot", "caption", "legend"}}
    | {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"})}
    | {"td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"})}
    | {tag: (_ROWS | {"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}
    | {"body": ({"head"}, set())}
)
_IN_HEAD = set("html head title meta link base script style template noscript".split())


class _Element:
    """An open element.  ``parts`` are text, preformatted text in a tuple, or the least number of line breaks."""

    __slots__ = ("tag", "shown", "visible", "parts", "rows", "count", "mark", "span")

    def __init__(self, tag: str, shown: bool, visible: bool = True):
        self.tag, self.shown, self.visible, self.parts, self.rows, self.count, self.mark, self.span = tag, shown, visible, deque(), [], 0, "", (1, 1)


def _layout(parts: Iterable) -> str:
    """Joins parts: white space shrinks to one space, adjoining breaks to the largest."""
    out, breaks, gap = [], 0, False
    for part in parts:
        if isinstance(part, int):
            breaks, gap = max(breaks, part), False
            continue
        text = part[0] if isinstance(part, tuple) else _SPACE.sub(" ", part)
        if isinstance(part, str):
            gap, text = gap or text.startswith(" "), text.strip(" ")
        if text:
            if out:
                out.append("\n" * breaks if breaks else " " * gap)
            out.append(text)
            breaks = 0
        gap = isinstance(part, str) and (part[-1:].isspace() or gap and not text)
    return "".join(out)


def _look(style: str) -> dict[str, str]:
    """The values of ``display`` and ``visibility`` in CSS declarations."""
    return {m[1]: m[2] for m in _LOOK.finditer(_SPACE.sub("", style.lower()))}


def _sheet(css: str) -> Iterator[tuple[str, dict[str, str]]]:
    """What rules of a style sheet for a tag, a class or an id say about how elements look.

    Rules for other media or for elements within others are left out.
    """
    for selectors, style in _RULE.findall(_NOT_A_RULE.sub("", css)):
        for selector in selectors.split(","):
            if _SIMPLE.fullmatch(selector.strip()):
                yield selector.strip().lower(), _look(style)


def _shown(tag: str, attributes: str, sheet: dict[str, dict[str, str]]) -> tuple[bool, bool | None]:
    """Whether an element is shown with what it holds, and whether it is visible itself (None: as the one around it)."""
    if tag in _HIDDEN:
        return False, None
    if not sheet and tag != "dialog" and not (attributes and _MAY_HIDE.search(attributes)):
        return True, None
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    look = dict(sheet.get(tag, {}))
    for name in [*(f".{c}" for c in found.get("class", "").lower().split()), "#" + found.get("id", "").lower()] if sheet else ():
        look |= sheet.get(name, {}) | sheet.get(tag + name, {})
    look |= _look(found.get("style", ""))
    closed = "hidden" in found or tag == "input" and found.get("type", "").lower() == "hidden" or tag == "dialog" and "open" not in found
    seen = look.get("visibility")
    return not closed and look.get("display") != "none", None if seen is None else seen not in ("hidden", "collapse")


def _number(attributes: str, name: str) -> int | None:
    """An attribute's whole number, if it has one."""
    found = attributes and re.search(rf"""(?i)(?:^|\s){name}\s*=\s*["']?\s*(-?\d{{1,9}})""", attributes)
    return int(found[1]) if found else None


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells in aligned columns, each a text with the columns and rows that it spans; one of several lines keeps them."""
    placed, taken = [], {}
    for row in rows:
        column, cells = 0, []
        for text, across, down in row:
            while taken.get(column, 0):
                column += 1
            cells.append((column, across, text.split("\n")))
            taken |= {k: down for k in range(column, column + across)}
            column += across
        placed.append(cells)
        taken = {k: n - 1 for k, n in taken.items() if n > 1}
    widths: dict[int, int] = {}
    for column, across, lines in sorted((c for cells in placed for c in cells), key=lambda c: c[1]):
        held = sum(widths.get(k, 0) for k in range(column, column + across)) + 2 * (across - 1)
        last = column + across - 1  # what a cell needs beyond its columns widens the last one
        widths[last] = widths.get(last, 0) + max(0, max(map(len, lines)) - held)
    starts, at = {}, 0
    for column in range(max(widths, default=-1) + 1):
        starts[column], at = at, at + widths.get(column, 0) + 2
    drawn = []
    for cells in placed:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                line = line.ljust(starts[column]) + lines[k] if k < len(lines) and lines[k] else line
            drawn.append(line.rstrip())
    return "\n".join(drawn)


def _close(element: _Element, stack: list[_Element], in_list: bool) -> None:
    """Hands what the element shows to the one around it."""
    outer, tag = stack[-1], element.tag
    if not element.shown:
        return
    if tag in _CELLS:
        row = next((e for e in reversed(stack) if e.tag in ("tr", "table")), None)
        if row:
            row.rows.append((_layout(element.parts), *element.span))
            return
    if tag == "tr":
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
        if table:
            table.rows.append(element.rows)
            outer.parts.extend(element.parts)
            return
        element.parts += [1, (_table([element.rows]),)] if element.rows else []
    if tag == "table":
        rows = [r if isinstance(r, list) else [r] for r in element.rows]
        element.parts += [1, (_table(rows),)] if rows else []
    if tag == "li":
        lines = _layout(element.parts)
        element.parts = deque() if not lines and not element.visible else deque([(element.mark + lines.replace("\n", "\n" + " " * len(element.mark)),)])
    if tag in ("blockquote", "dd"):
        element.parts = deque([("  " + _layout(element.parts).replace("\n", "\n  "),)])
    breaks = [2 if tag in _SPACED else 1] if tag in _BLOCK else []
    if tag == "text" and any(e.tag == "svg" for e in stack):  # each label of a drawing has its own place
        breaks = [1]
    if tag in ("ul", "ol") and in_list:
        breaks = [1]
    outer.parts += breaks
    if len(outer.parts) < len(element.parts):  # move the shorter, so that deep nesting stays cheap
        element.parts.extendleft(reversed(outer.parts))
        outer.parts = element.parts
    else:
        outer.parts += element.parts
    outer.parts += breaks


def render(html: str | None) -> str:
    """The visible text of a page; empty for NULL."""
    html = html or ""
    stack, at = [_Element("", True)], 0
    opened: Counter[str] = Counter()
    sheet: dict[str, dict[str, str]] = {}

    def add(text: str) -> None:
        if text and stack[-1].shown and stack[-1].visible:
            text = unescape(text)
            stack[-1].parts.append((text,) if opened["pre"] else text)

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            _close(element, stack, opened["li"] > 0)

    while found := _MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        ends, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag:
            continue
        if ends:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close_to(depth)
                    break
                if stack[depth].tag in _CELLS | {"table"} and tag not in _ROWS | {"table", "thead", "tbody", "tfoot", "body", "html"}:
                    break
            continue
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            close_to(len(stack) - 1)
        closed, fence = _CLOSES.get(tag, ((), ()))
        for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in closed) else ():
            if stack[depth].tag in fence:
                break
            if stack[depth].tag in closed:
                close_to(depth)
                if tag not in ("tr", "thead", "tbody", "tfoot"):
                    break
        if tag == "br":
            stack[-1].parts.append(("\n",) if opened["pre"] else 1)
        if tag == "hr":
            stack[-1].parts.append(2)
        if tag in _NO_CONTENT:
            continue
        drawn = opened["svg"] or opened["math"]
        if (drawn or tag in _DRAWN) and attributes.endswith("/") and not _UNQUOTED.search(attributes):
            if tag in _DRAWN or next(e.tag for e in reversed(stack) if e.tag in _DRAWN | {"foreignobject"}) in _DRAWN:
                continue
        if stack[-1].tag in ("mfrac", "mtr"):  # numbers above or beside each other are not one number
            stack[-1].parts.append(" ")
        shown, visible = _shown(tag, attributes, sheet)
        element = _Element(tag, stack[-1].shown and shown and not (drawn and tag in _UNDRAWN), stack[-1].visible if visible is None else visible)
        if tag in _CELLS and "span" in attributes.lower():
            element.span = tuple(min(max(_number(attributes, name) or 1, 1), 1000) for name in ("colspan", "rowspan"))
        if tag == "ol":
            first = _number(attributes, "start")
            element.count = 0 if first is None else first - 1
        if tag == "li":
            around = next((e for e in reversed(stack) if e.tag in ("ul", "ol", "menu")), stack[0])
            value = _number(attributes, "value")
            around.count = around.count + 1 if value is None else value
            element.mark = f"{around.count}. " if around.tag == "ol" else "- "
        stack.append(element)
        opened[tag] += 1
        if tag in _PLAIN:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            inside = html[at : end.start() if end else len(html)]
            add(inside)
            if tag == "style":
                for selector, look in _sheet(inside):
                    sheet[selector] = sheet.get(selector, {}) | look
            at = end.end() if end else len(html)
            close_to(len(stack) - 1)
    add(html[at:])
    close_to(1)
    return _layout(stack[0].parts).replace("\xa0", " ")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the visible text, of every page; a NULL page has an empty text."""
    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def rendered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "text": frame["html"].map(render, na_action=None)})

    return source.mapInPandas(rendered, f"id {source.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
