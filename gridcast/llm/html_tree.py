"""Pages as light trees of elements, with the text blocks each element holds itself."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees.
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
#: What may stand in a head besides hidden elements. Anything else ends a head whose end tag is left out.
_IN_HEAD = frozenset("base head html link meta".split())
#: An element that opens closes an open one of these names, unless a list or table stands between.
_CLOSES = {
    **{t: {"li"} for t in ("li",)}, **{t: {"dt", "dd"} for t in ("dt", "dd")}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_SCOPES = frozenset("ul ol dl table select body html".split())


@dataclass
class Element:
    tag: str
    names: tuple[str, ...] = ()
    parent: int = -1
    depth: int = 0
    #: Blocks of text by their place in the page.
    blocks: dict[int, list[str]] = field(default_factory=dict)
    link_chars: int = 0
    children: int = 0


class PageTree(HTMLParser):
    """Elements of a page in document order; inline markup belongs to the block around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page")]
        self._open = [0]
        self._hidden: list[str] = []
        self._links = 0
        self._block = 0
        self.feed(html)
        self.close()

    def _close(self, tags: set[str] | frozenset[str], scope: frozenset[str]) -> None:
        for place in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[place]].tag
            if tag in tags:
                del self._open[place:]
                return
            if tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            in_head = self._hidden[-1] == "head"
            if in_head and tag not in _IN_HEAD | HIDDEN:
                self._hidden.clear()
            else:
                if tag == self._hidden[-1] or in_head and tag in HIDDEN:
                    self._hidden += [tag] if tag != "head" else []
                return
        if tag in HIDDEN:
            self._hidden.append(tag)
            return
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self._block += 1
        self._links = 0
        if tag in VOID:
            return
        self._close({"p"}, frozenset({"button", "table"}))
        self._close(_CLOSES.get(tag, set()), _SCOPES)
        parent = self._open[-1]
        self.elements[parent].children += 1
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v).lower()
        for mark in "-_:/.":
            names = names.replace(mark, " ")
        self.elements.append(Element(tag, tuple(names.split()), parent, self.elements[parent].depth + 1))
        self._open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == "head" and "head" in self._hidden:
                self._hidden.clear()
            elif tag == self._hidden[-1]:
                self._hidden.pop()
        elif tag in INLINE:
            self._links -= tag == "a" and self._links > 0
        else:
            self._block += 1
            self._links = 0
            self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if not self._hidden:
            element = self.elements[self._open[-1]]
            element.blocks.setdefault(self._block, []).append(data)
            if self._links:
                element.link_chars += len(data.strip())
