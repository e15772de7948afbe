"""Locating the column inside a captured article page.

Spark has no tolerant HTML parser, so this small helper uses the standard
library's ``html.parser`` and runs inside ``mapInArrow`` on the executors,
a few pages at a time.  It finds, in order, the element with the
column's id, the first element matching each fallback selector, and ``body``,
and returns the text of the first candidate that has any.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_NEWLINE = re.compile("\n")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p",
    "pre", "section", "table", "td", "th", "tr", "ul",
}
SKIP = {"script", "style"}


def _matches(selector: str, tag: str, attrs: dict) -> bool:
    if selector.startswith("#"):
        return attrs.get("id") == selector[1:]
    if selector.startswith("."):
        return selector[1:] in (attrs.get("class") or "").split()
    return tag == selector


class _Candidates(HTMLParser):
    def __init__(self, source: str, element_id: str, selectors: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.element_id = element_id
        self.selectors = selectors
        self.line_starts = [0] + [m.end() for m in _NEWLINE.finditer(source)]
        self.stack: list[list] = []  # [tag, candidate keys]
        self.texts: dict[str, list[str]] = {}
        self.open_keys: list[str] = []
        self.skip_depth = 0
        self.inner_start: int | None = None
        self.inner_html: str | None = None
        self.id_depth: int | None = None

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _emit(self, s: str) -> None:
        for key in self.open_keys:
            self.texts[key].append(s)

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        amap = {k.lower(): (v or "") for k, v in attrs}
        keys = []
        if self.element_id and amap.get("id") == self.element_id and self.element_id not in self.texts:
            keys.append(self.element_id)
            self.inner_start = self._offset() + len(self.get_starttag_text() or "")
            self.id_depth = len(self.stack)
        for sel in self.selectors:
            if sel not in self.texts and sel not in keys and _matches(sel, tag, amap):
                keys.append(sel)
        if tag == "body" and "body" not in self.texts:
            keys.append("body")
        for k in keys:
            self.texts[k] = []
            self.open_keys.append(k)
        if tag in BLOCK:
            self._emit("\n")
        if tag in VOID:
            for k in keys:
                self.open_keys.remove(k)
            return
        if tag in SKIP:
            self.skip_depth += 1
        self.stack.append([tag, keys])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag.lower() not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in VOID:
            if tag in BLOCK:
                self._emit("\n")
            return
        idx = None
        for j in range(len(self.stack) - 1, -1, -1):
            if self.stack[j][0] == tag:
                idx = j
                break
        if idx is None:
            return
        if self.id_depth is not None and idx <= self.id_depth and self.inner_html is None:
            self.inner_html = self.source[self.inner_start:self._offset()]
        while len(self.stack) > idx:
            t, keys = self.stack.pop()
            if t in SKIP:
                self.skip_depth -= 1
            if t in BLOCK:
                self._emit("\n")
            for k in keys:
                if k in self.open_keys:
                    self.open_keys.remove(k)

    def handle_data(self, data):
        if self.skip_depth == 0:
            self._emit(data)


def visible_lines(parts: list[str]) -> str:
    lines = [ln.strip() for ln in "".join(parts).split("\n")]
    return "\n".join(ln for ln in lines if ln)


def locate_content(html: str, element_id: str, selectors: tuple[str, ...]):
    """(selector, inner_html, content) of the first candidate with text."""
    if html is None:
        return None, None, None
    p = _Candidates(html, element_id, selectors)
    try:
        p.feed(html)
        p.close()
    except Exception:
        pass
    if p.inner_start is not None and p.inner_html is None:
        p.inner_html = html[p.inner_start:]
    inner = p.inner_html if p.inner_start is not None else None
    order = ([element_id] if element_id else []) + list(selectors) + ["body"]
    for key in order:
        if key in p.texts:
            text = visible_lines(p.texts[key])
            if text:
                return key, inner, text
    return None, inner, None
