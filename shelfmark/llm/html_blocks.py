"""Parse an HTML page into text blocks, recording the tags and names of their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Inside these elements, classes are only used for syntax highlighting.
CODE_TAGS = ("code", "pre")
NAMING_ATTRIBUTES = ("class", "id", "itemprop")

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar", "tag-social" or "comments-open" describe context, a topic or a state.
_MODIFIER_CLASS = re.compile(
    r"(?<![^\s_-])(?:category|has|no|tag|with)[_-]\S*|(?<!\S)\S+[_-](?:closed|disabled|enabled|open)(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    role: str | None = None
    # Each class, id and itemprop value, split into lower-case words.
    names: tuple[tuple[str, ...], ...] = ()
    id: tuple[str, ...] = ()
    # Whether text directly inside this element is skipped, and whether it is part of a link.
    unread: bool = False
    linked: bool = False


@dataclass
class Block:
    """A run of whitespace-normalized text and its innermost enclosing block-level element.

    ``wrapped_in`` holds the name words common to the inline elements that wrap each of its text fragments.
    """

    text: str
    link_density: float
    element: Element
    wrapped_in: frozenset[str]


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements in document order. The first element is the root."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.blocks, parser.elements


def name_words(name: str) -> tuple[str, ...]:
    """Split a name in any case style, such as ``side-bar`` or ``sideBar``, into lower-case words."""
    return tuple(word.lower() for word in _NAME_WORDS.findall(name))


class _PageParser(HTMLParser):
    """Tracks nesting as leniently as a browser: unmatched end tags are ignored, and missing ones are implied."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("", None, 0)
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open, self._open_blocks = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._wrapped_in: frozenset[str] | None = None
        self._linked_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        self._close_implied(tag, is_block)
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        enclosing = self._open[-1]
        is_skipped = tag in SKIPPED_TAGS or bool(attributes) and _is_hidden(attributes)
        element = Element(
            tag,
            self._open_blocks[-1],
            len(self.blocks),
            role=attributes.get("role"),
            unread=enclosing.unread or is_skipped and tag not in ("html", "body"),
            linked=enclosing.linked or tag == "a" and "href" in attributes,
        )
        names = attributes and " ".join(
            filter(None, map(attributes.get, NAMING_ATTRIBUTES))
        )
        if names and not any(map(self._open_tags.get, CODE_TAGS)):
            element.names = tuple(
                filter(None, map(name_words, _MODIFIER_CLASS.sub("", names).split()))
            )
            element.id = name_words(attributes.get("id", ""))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        enclosing = self._open[-1]
        if not enclosing.unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._wrapped_in != frozenset() and not data.isspace():
                words = frozenset(
                    chain.from_iterable(
                        () if enclosing is self._open_blocks[-1] else enclosing.names
                    )
                )
                self._wrapped_in = (
                    words if self._wrapped_in is None else words & self._wrapped_in
                )
            if enclosing.linked:
                self._linked_length += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as HTML does. The base class fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Don't emit a truncated tag or comment at the end of the page as text.
        if not self.rawdata.startswith("<"):
            super().close()
        self._close("")

    def _close_implied(self, tag: str, is_block: bool) -> None:
        if is_block and self._open_blocks[-1].tag == "p":
            self._close("p")
        stack = self._open_blocks if is_block else self._open
        while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(stack[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop().end = len(self.blocks)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = self._linked_length / len(text)
                self.blocks.append(
                    Block(text, link_density, self._open_blocks[-1], self._wrapped_in)
                )
            self._pieces, self._wrapped_in, self._linked_length, self._after_break = (
                [],
                None,
                0,
                False,
            )


def _is_hidden(attributes: dict[str, str]) -> bool:
    # Content with hidden="until-found" is only collapsed, so it counts as visible.
    hidden = (
        attributes.get("hidden", "until-found") != "until-found"
        or attributes.get("aria-hidden") == "true"
    )
    return hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
