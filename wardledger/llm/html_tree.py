"""A linear-time HTML parser that tolerates malformed markup and builds a tree of element and text nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard: void elements have no content, and raw text is not parsed as markup.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Block-level elements start a new text block. All other elements are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

TEXT_NODE_TAG = "#text"

# Unterminated markup consumes the rest of the input, as in a browser, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A DOM node. `source` holds the raw attribute string of an element, or the decoded text for `TEXT_NODE_TAG`."""

    tag: str
    source: str = ""
    parent: Node | None = field(default=None, repr=False)
    children: list[Node] = field(default_factory=list, repr=False)

    def attributes(self) -> dict[str, str]:
        """Parse the element's attributes, lowercasing names and values."""
        return {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.source.lower())
        }

    def subtree(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order. Callers may prune the yielded node's children."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, ending with the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _OpenElementStack:
    """The parser's stack of open elements, with an index of the depths at which each tag occurs."""

    def __init__(self, body: Node):
        self._nodes = [body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def _deepest(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._nodes):
            tag = self._nodes.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()

    def add(self, tag: str, source: str) -> Node:
        node = Node(tag, source, self._nodes[-1])
        node.parent.children.append(node)
        return node

    def start(self, tag: str, source: str, is_empty: bool) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(
                self._deepest(
                    ("p", *HEADING_TAGS)
                    if tag == "p" or tag in HEADING_TAGS
                    else ("p",)
                )
            )
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        node = self.add(tag, source)
        if not is_empty:
            self._depths[tag].append(len(self._nodes))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._nodes))
            self._nodes.append(node)

    def end(self, tag: str) -> None:
        depth = self._deepest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if not depth and tag in ("br", "p"):
            self.add(tag, "")
        # The end tag of a formatting element opened outside the current block must not close that block.
        elif (
            tag not in ("b", "em", "font", "i", "span", "strong")
            or depth > self._block_depths[-1]
        ):
            self._close_from(depth)


def _decode_entities(text: str) -> str:
    # Truncate overlong numeric references: Python rejects integers with thousands of digits, and eight
    # significant digits already exceed the Unicode range.
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def parse_html(html: str) -> Node:
    """Parse a page and return its body node, excluding comments, scripts, styles and the title."""
    body = Node("body")
    open_elements = _OpenElementStack(body)
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            open_elements.add(
                TEXT_NODE_TAG, _decode_entities(html[pos : markup.start()])
            )
        slash, tag, raw_attrs = markup.groups("")
        tag, pos = tag.lower(), markup.end()
        if tag in ("", "html", "head", "body", "meta", "link", "base"):
            continue
        is_empty = tag in VOID_TAGS or (
            raw_attrs.endswith("/")
            and _SELF_CLOSING_PATTERN.search(raw_attrs) is not None
        )
        if slash:
            open_elements.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            open_elements.start(tag, raw_attrs, is_empty)
        elif not is_empty:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    if pos < len(html):
        open_elements.add(TEXT_NODE_TAG, _decode_entities(html[pos:]))
    return body
