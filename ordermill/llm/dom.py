"""A lenient HTML parser that keeps only what extraction needs: the block tree and its text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"

# HTML tags grouped by role. Tags in none of these sets are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (HEADINGS | _BOILERPLATE_TAGS).union(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())

# Maps a start tag to the open elements it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Truncate to eight digits: that already exceeds any code point, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Deeper elements become siblings, as in a browser, so tree traversals cannot overflow the stack.
_MAX_DEPTH = 100


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node if its tag is `TEXT`. `shape` hashes the subtree's structure.

    `is_furniture` is true if the markup identifies it as boilerplate, such as a menu or an advert.
    """

    tag: str
    label: str
    is_furniture: bool = False
    text: str = ""
    is_link: bool = False
    children: list[Node] = field(default_factory=list)
    shape: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse(html: str) -> Node:
    """Parse any string into a tree, decoding character references and collapsing whitespace."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if is_end_tag:
            builder.close(tag)
        elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
            end_match = _end_tag_pattern(tag).search(html, pos)
            pos = end_match.start() if end_match else len(html)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


@lru_cache
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b", re.IGNORECASE)


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label for matching, its boilerplate markers, and whether it is hidden."""
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", identifiers)}
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    label = ".".join([tag, *re.sub(r"\d+", "", identifiers).split()[:1]])
    return label, _BOILERPLATE_NAMES & words | _BOILERPLATE_TAGS & {tag}, is_hidden


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("", "")]
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked_chars += self._in_link and len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, *_classify_element(tag, attributes))
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            _, boilerplate_markers, is_hidden = _classify_element(tag, attributes)
            self._in_link |= tag == "a"
            suppresses_text = (
                boilerplate_markers - {"comment", "header"}
                or is_hidden
                or tag in _CONTROL_TAGS
            )
            if (
                suppresses_text or self._muted_by[-1:] == [tag]
            ) and not attributes.endswith("/"):
                self._muted_by.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            matching_tags = HEADINGS if tag in HEADINGS else (tag,)
            for depth in reversed(range(len(self._open))):
                if self._open[depth].tag in matching_tags:
                    self._close_to(depth)
                    break
        elif self._muted_by[-1:] == [tag]:
            self._muted_by.pop()
        self._in_link &= tag != "a"

    def finish(self) -> Node:
        self._end_text()
        root = self._open[0]
        self._close_to(0)
        return root

    def _open_block(
        self, tag: str, label: str, boilerplate_markers: frozenset[str], is_hidden: bool
    ) -> None:
        self._end_block()
        tags_to_close = _CLOSED_BY.get(tag, ())
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in tags_to_close
            or len(self._open) > _MAX_DEPTH
        ):
            self._close_to(len(self._open) - 1)
        if "header" in boilerplate_markers and any(
            node.tag == "article" for node in self._open
        ):
            boilerplate_markers -= {"header"}
        node = Node(tag, label, is_hidden or bool(boilerplate_markers))
        self._open[-1].children.append(node)
        self._open.append(node)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            node.shape = hash((node.label, *(child.shape for child in node.children)))

    def _end_block(self) -> None:
        self._end_text()
        self._muted_by.clear()

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link = 3 * self._linked_chars >= 2 * len(text)
                self._open[-1].children.append(
                    Node(TEXT, TEXT, text=text, is_link=is_link)
                )
            self._pieces, self._linked_chars = [], 0
