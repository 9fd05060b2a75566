"""Parse an HTML page into its visible elements, with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hgroup ol p pre table ul".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (PROSE_TAGS | CONTAINER_TAGS).union(
    "address aside br caption dd details dialog dt fieldset figcaption footer header hr legend li"
    " menu nav summary tbody tfoot th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"p", "td", "th", "tr", "thead", "tbody"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with counts aggregated over its visible subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None
    # The nearest enclosing block and article, which may be this element itself.
    block: Element | None = None
    article: Element | None = None
    unseen: bool = False
    in_link: bool = False
    furniture: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    @property
    def own_link_chars(self) -> int:
        """Number of characters directly in this element that count as link text."""
        return self.own_chars if self.in_link or self.furniture else 0


@dataclass(frozen=True)
class Page:
    """A page's elements, starting at the body, and its (element, text) pairs, in document order.

    A `None` entry in `texts` marks a block boundary.
    """

    elements: list[Element]
    texts: list[tuple[Element, str] | None]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at EOF."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    compute_subtree_counts(parser.page.elements)
    return parser.page


def compute_subtree_counts(elements: list[Element]) -> None:
    """Aggregate counts over each element's subtree. Boilerplate (`furniture`) counts as links."""
    for element in elements:
        element.chars, element.tags, element.link_tags = element.own_chars, 0, 0
        element.link_chars = element.own_link_chars
    for element in reversed(elements):
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (
                element.tag == "a" or element.furniture
            )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("body", {})
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self.page = Page([self._current], [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self._current.block.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent, attributes = self._current, dict(attrs)
        element = Element(tag, attributes, parent)
        element.unseen = (
            parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        element.block = (
            element if tag in BLOCK_TAGS or tag in _INVISIBLE_TAGS else parent.block
        )
        element.article = element if tag == "article" else parent.article
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if not element.unseen:
            self.page.elements.append(element)
            self._mark_edge(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest matching element and its descendants. Inline tags can't close blocks."""
        can_close_blocks = tag in BLOCK_TAGS or tag in _INVISIBLE_TAGS
        while self._open[tag] and (
            can_close_blocks or self._current.tag not in BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._mark_edge(closed)
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._current.own_chars += len(data.strip())
            self.page.texts.append((self._current, data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base implementation can raise."""
        return self.parse_bogus_comment(i, report)

    def _mark_edge(self, element: Element) -> None:
        if element.tag in BLOCK_TAGS and not element.unseen:
            self.page.texts.append(None)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
