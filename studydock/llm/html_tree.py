"""Parse HTML, including malformed markup, into elements and text blocks in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Groups of element names from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)

# Open elements implicitly closed by each start tag. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a tag, comment or declaration. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_END_OF_RAW_TEXT = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: str
    parent: int


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, stored as (parent element index, text) pairs."""

    element: int
    pieces: list[tuple[int, str]] = field(default_factory=list)


class Page:
    """A parsed HTML page with `elements` in document order (root first) and text `blocks`."""

    def __init__(self, source: str):
        self.elements = [Element("body", "", -1)]
        self.blocks = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        self._block: Block | None = None
        position = 0
        while markup := _MARKUP.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position, (closing_slash, tag, attributes) = markup.end(), markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _END_OF_RAW_TEXT[tag].search(source, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references to stay under Python's integer parsing limit.
            # Eight digits are already outside the Unicode range.
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if self._block is None:
            if not text or text.isspace():
                return
            self._block = Block(self._open_blocks[-1])
            self.blocks.append(self._block)
        self._block.pieces.append((self._open[-1], text))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._block, tags_to_close = None, _IMPLIED_END_TAGS.get(tag, ())
            while (
                block_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or block_tag in tags_to_close:
                self._end(block_tag)
        elif tag == "a":
            self._end(tag)
        if tag not in VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            self.elements.append(Element(tag, attributes, self._open[-1]))
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1
            if is_block:
                self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in BLOCK_TAGS:
            self._block = None
        block_tag = self.elements[self._open_blocks[-1]].tag
        tag = block_tag if tag in HEADING_TAGS and block_tag in HEADING_TAGS else tag
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1] == self._open_blocks[-1]:
                if tag not in BLOCK_TAGS:
                    return
                self._open_blocks.pop()
            self._open_tags[self.elements[self._open.pop()].tag] -= 1
