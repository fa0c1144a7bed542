"""Parse HTML into a tree of block elements and text blocks, following browser nesting rules.

Inline markup is flattened into the surrounding text. The parser tolerates unclosed tags, unmatched
end tags and truncated pages.
"""

import html
import re
from dataclasses import dataclass, field

# Elements nested deeper than this still split text blocks but are not added to the tree.
MAX_DEPTH = 100

TEXT = "#text"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(["body", "br", "hr"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Maps a start tag to the open elements it implicitly closes. Block tags also close paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_SKIPPED_TAGS = "script|style|title|textarea|select|noscript|template|iframe|svg"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({_SKIPPED_TAGS})(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.I | re.S | re.X,
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_HIDDEN_PATTERN = re.compile(
    r"""(?<![\w-])hidden(?=\s*(?:$|=|\s[\w-]+=))|display\s*:\s*none""", re.I
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Block:
    """A text block with its index in document order and its count of characters inside links."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. ``label`` is the tag followed by its class, id and role tokens, without digits."""

    tag: str
    label: str
    children: list["Element | Block"] = field(default_factory=list)


def _label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    tokens = _NAME_WORD_PATTERN.findall(
        " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return " ".join(
        [tag, *tokens, *["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))]
    ).lower()


def _unescape(text: str) -> str:
    """Decode character references, truncating long decimal ones to stay within Python's int parsing limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("html", "html")]
        self.pieces: list[str] = []
        self.link_chars = self.n_blocks = 0
        self.in_link = False

    def add_text(self, raw: str) -> None:
        self.pieces.append(_unescape(raw) if "&" in raw else raw)
        self.link_chars += self.in_link * len(self.pieces[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.open[-1].children.append(
                Block(self.n_blocks, text, min(self.link_chars, len(text)))
            )
            self.n_blocks += 1
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (top := self.open[-1].tag) in tags_to_close
            or tag != "button"
            and (top == "p" or top in _HEADING_TAGS)
        ):
            self.open.pop()
        if len(self.open) <= MAX_DEPTH:
            self.open[-1].children.append(
                element := Element(tag, _label(tag, attributes))
            )
            self.open.append(element)

    def end(self, tag: str) -> None:
        self.in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return


def parse(page: str) -> Element:
    """Parse a page into a tree of block elements and text, skipping comments, scripts, styles and the title."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag == "a":
            builder.in_link = not is_end_tag
        elif builder.pieces and (tag in _BLOCK_TAGS or tag in _BREAK_TAGS):
            builder.end_block()
        if tag in _BLOCK_TAGS and is_end_tag:
            builder.end(tag)
        elif tag in _BLOCK_TAGS:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.open[0]
