"""Parse possibly malformed HTML into a flat element tree and text blocks in linear time."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block-level elements: those that hold a single paragraph, plus larger containers.
PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd th caption figcaption summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup main menu nav ol section table tbody td tfoot thead tr ul".split()
)
# Void elements, raw text elements (not parsed as markup), and elements that display no prose.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = set("iframe noembed noframes noscript script style textarea title".split())
IGNORED_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps a start tag to the open blocks it implicitly closes. Any block also closes an open <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element in the flat tree.

    ``parent`` and ``block`` are tree indices. ``block`` is the nearest block-level ancestor, or the
    element itself if it is block-level.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    linked: bool = False
    silent: bool = False


class Block(NamedTuple):
    """A contiguous block of text with whitespace collapsed."""

    element: int
    text: str
    link_chars: int


class Page:
    """A parsed page: its ``elements``, with parents before children, and its visible text."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", {}, 0, 0)]
        # The text runs of each block, as (innermost element index, text) pairs.
        self._runs: list[list[tuple[int, str]]] = [[]]
        self._open, self._open_tags = [0], Counter()
        for text, tag, attributes in _tokenize(
            _OVERLONG_CHAR_REF.sub("&#xFFFD;", html)
        ):
            if text and not self._current.silent:
                self._runs[-1].append((self._open[-1], unescape(text)))
            if tag in ("br", "hr"):
                self._end_block()
            elif attributes is None:
                self._close(tag)
            elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, attributes)

    def blocks(self, excluded: Sequence[bool]) -> list[Block]:
        """Return blocks in document order, omitting text directly inside ``excluded`` elements."""
        blocks = []
        for runs in self._runs:
            included_runs = [
                (self.elements[idx], run) for idx, run in runs if not excluded[idx]
            ]
            if text := " ".join("".join(run for _, run in included_runs).split()):
                link_chars = sum(
                    len(run.strip()) for element, run in included_runs if element.linked
                )
                blocks.append(
                    Block(included_runs[-1][0].block, text, min(link_chars, len(text)))
                )
        return blocks

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (open_tag := self.elements[self._current.block].tag) in (
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._close(open_tag)
        elif raw_attrs.endswith("/") and tag != "a":
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
        parent, idx = self._current, len(self.elements)
        element = Element(
            tag, attrs, self._open[-1], idx if tag in BLOCK_TAGS else parent.block
        )
        element.linked = parent.linked or (tag == "a" and "href" in attrs)
        element.silent = parent.silent or is_hidden or tag in IGNORED_TAGS
        self.elements.append(element)
        self._open.append(idx)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags never close a block."""
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._current.tag not in BLOCK_TAGS
        ):
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if self._runs[-1]:
            self._runs.append([])


def _tokenize(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag, attributes) tuples. Attributes are None except for start tags."""
    position = 0
    while match := _MARKUP.search(html, position):
        slash, tag, attributes = match.groups("")
        tag, is_start_tag = tag.lower(), bool(tag and not slash)
        yield html[position : match.start()], tag, attributes if is_start_tag else None
        position = match.end()
        if is_start_tag and tag in RAW_TAGS and not attributes.endswith("/"):
            position = _RAW_ENDS[tag].search(html, position).start()
    yield html[position:], "", None
