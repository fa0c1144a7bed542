"""Wrapper induction: union-free regular expressions inferred by page alignment (Crescenzi, Mecca and Merialdo, 2001).

A single page is an expression that matches only itself. Aligning it with another page generalises it at
each mismatch: differing texts become a variable slot, tags missing on one side become optional, and
consecutive repeats become a repeated group. Two expressions align in the same way as two pages,
so a site's wrapper can be built by merging partial wrappers.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from adscreen.llm.html_tokens import TEXT, Block, Element

MAX_GROUP = 4
# Minimum number of distinct pages on which text must appear to count as template text.
# A node therefore never needs to track more articles than this.
TEMPLATE_PAGES = 3


@dataclass(slots=True)
class Node:
    """An element or text node of a wrapper, with aggregate statistics over everything it has matched.

    For a text node, ``constant`` is the text's checksum, or None once it becomes a slot. ``joined`` puts a
    repeated node in the same group as its previous sibling. ``blocks`` holds the text blocks of a single page.
    ``articles`` holds the :data:`TEMPLATE_PAGES` smallest checksums of the articles the node co-occurred with.
    """

    label: str
    children: list["Node"]
    constant: int | None = None
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    blocks: list[Block] = field(default_factory=list)
    articles: Sequence[int] = ()

    @classmethod
    def of_page(cls, dom_node: Element | Block) -> "Node":
        """Build the expression for one page, merging repeated groups and dropping elements that contain no text."""
        if isinstance(dom_node, Block):
            checksum = zlib.crc32(dom_node.text.encode())
            return cls(
                TEXT,
                [],
                checksum,
                chars=len(dom_node.text),
                link_chars=dom_node.link_chars,
                blocks=[dom_node],
            )
        children = [
            node
            for node in map(cls.of_page, dom_node.children)
            if node.children or node.blocks
        ]
        # Distinguish anonymous layout containers by the tag of their first child.
        is_container = dom_node.label in ("div", "td") and children
        return cls(
            f"{dom_node.label} >{children[0].tag}" if is_container else dom_node.label,
            _merge_repeated_groups(children),
        )

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def absorb(self, other: "Node", same_page: bool = False) -> None:
        """Merge ``other``, which must have the same label, into this expression, generalising it to match both."""
        self.constant = self.constant if self.constant == other.constant else None
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.joined |= other.joined
        self.pages += 0 if same_page else other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.blocks += other.blocks
        if self.articles != other.articles:
            self.articles = sorted({*self.articles, *other.articles})[:TEMPLATE_PAGES]
        merged = []
        for child, other_child in align(self.children, other.children):
            if child and other_child:
                child.absorb(other_child, same_page)
            else:
                (child or other_child).optional = True
            merged.append(child or other_child)
        self.children = merged

    def prune(self, max_nodes: int) -> None:
        """Remove the nodes that occur on the fewest pages until at most ``max_nodes`` remain."""
        nodes = list(self.walk())
        retained_ids = set(
            map(id, sorted(nodes, key=lambda node: -node.pages)[:max_nodes])
        )
        for node in nodes:
            node.children = [
                child for child in node.children if id(child) in retained_ids
            ]

    def expression(self) -> str:
        """Render the wrapper as a human-readable string, such as ``<ul>(<li>#slot</li>)+</ul>(<p>#text</p>)?``."""
        if self.label == TEXT:
            return "#slot" if self.constant is None else TEXT
        groups: list[list] = []
        for child in self.children:
            if not (child.joined and groups):
                groups.append([False, ""])
            groups[-1][0] |= child.repeated
            groups[-1][1] += (
                f"({child.expression()})?" if child.optional else child.expression()
            )
        inner = "".join(
            f"({group})+" if repeated else group for repeated, group in groups
        )
        return f"<{self.label.partition(' >')[0]}>{inner}</{self.tag}>"

    def shape(self) -> list:
        """Return the expression's structure as nested lists, without text checksums or statistics."""
        return [
            self.label,
            self.optional,
            self.repeated,
            self.joined,
            [child.shape() for child in self.children],
        ]

    def totals(self) -> list[list]:
        return [
            [node.constant, node.pages, node.chars, node.link_chars, *node.articles]
            for node in self.walk()
        ]

    def to_json(self) -> str:
        return json.dumps([self.shape(), self.totals()], separators=(",", ":"))

    @classmethod
    def from_json(cls, serialized: str) -> "Node":
        def build_node(
            label: str, optional: bool, repeated: bool, joined: bool, children: list
        ) -> Node:
            return cls(
                label,
                [build_node(*child) for child in children],
                None,
                optional,
                repeated,
                joined,
            )

        shape, totals = json.loads(serialized)
        root = build_node(*shape)
        for node, stats in zip(root.walk(), totals):
            node.constant, node.pages, node.chars, node.link_chars, *node.articles = (
                stats
            )
        return root


def align(
    left: list[Node], right: list[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align two node sequences by label, preserving order. Unmatched nodes are paired with None."""
    labels = [node.label for node in left], [node.label for node in right]
    if labels[0] == labels[1]:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *labels
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        else:
            yield from ((node, None) for node in left[left_start:left_end])
            yield from ((None, node) for node in right[right_start:right_end])


def _merge_repeated_groups(nodes: list[Node]) -> list[Node]:
    """Merge consecutive repeats of a sequence of up to :data:`MAX_GROUP` labels into one repeated group."""
    merged: list[Node] = []
    labels: list[str] = []
    for node in nodes:
        merged.append(node)
        labels.append(node.label)
        for size in range(1, min(MAX_GROUP, len(labels) // 2) + 1):
            if labels[-size:] == labels[-2 * size : -size]:
                for position, (first, second) in enumerate(
                    zip(merged[-2 * size : -size], merged[-size:])
                ):
                    first.absorb(second, same_page=True)
                    first.repeated = True
                    first.joined |= position > 0
                del merged[-size:], labels[-size:]
                break
    return merged
