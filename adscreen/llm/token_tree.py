"""A segment tree over a text's pre-tokens, used to update its token count incrementally.

A byte-pair encoder splits text into pre-tokens with a regex, then encodes each one independently.
The token count is therefore a sum over pre-tokens, and an edit affects only the nearby ones.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from operator import add

import numpy as np
import regex

LEAF_PIECES = 32
# The pre-tokenization pattern looks ahead over one whitespace run or one contraction, which spans at
# most three pre-tokens. An edit therefore cannot affect pre-tokens beyond this distance.
CONTEXT_PRETOKENS = 4


class TokenTree:
    """Segment tree of character, pre-token (``pieces``) and token counts.

    Nodes are stored in heap order: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.
    Each leaf covers about :data:`LEAF_PIECES` consecutive pre-tokens, which keeps the tree at about a
    tenth of the size of its text.
    """

    def __init__(self, chars: list[int], pieces: list[int], tokens: list[int]):
        self.chars = chars
        self.pieces = pieces
        self.tokens = tokens

    @classmethod
    def build(
        cls, text: str, pattern: regex.Pattern, count: Callable[[str], int]
    ) -> "TokenTree":
        """Build the tree for ``text``.

        ``pattern`` must match every character and must not use lookbehind. ``count`` returns the
        number of tokens in one pre-token.
        """
        pretokens = pattern.findall(text)
        return cls(
            *map(
                _build_sum_tree,
                _build_leaves(pretokens, count, -(-len(pretokens) // LEAF_PIECES)),
            )
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "TokenTree":
        return cls(*np.frombuffer(serialized, "<i4").reshape(3, -1).tolist())

    def to_bytes(self) -> bytes:
        return np.array(self._sums, "<i4").tobytes()

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def _sums(self) -> tuple[list[int], list[int], list[int]]:
        return self.chars, self.pieces, self.tokens

    def _locate(self, sums: list[int], position: int) -> tuple[int, int, int]:
        """Find the leaf containing a character or pre-token position, clamped to the valid range.

        Returns the leaf's index and the number of characters and pre-tokens before it.
        """
        position = max(min(position, sums[1] - 1), 0)
        node, char_offset, pretoken_offset = 1, 0, 0
        while 2 * node < len(sums):
            node *= 2
            if position >= sums[node]:
                position -= sums[node]
                char_offset = char_offset + self.chars[node]
                pretoken_offset = pretoken_offset + self.pieces[node]
                node += 1
        return node, char_offset, pretoken_offset

    def update(
        self,
        text: str,
        start: int,
        removed: int,
        pattern: regex.Pattern,
        count: Callable[[str], int],
    ) -> int:
        """Update the tree for an edit that replaced ``removed`` characters at ``start`` to produce ``text``.

        Re-tokenizes from just before the edit until a pre-token ends on an existing leaf boundary,
        after which the tokenization is unchanged. Returns the number of characters re-encoded.
        """
        length_delta = len(text) - self.chars[1]
        first_leaf, span_start, _ = self._locate(
            self.pieces, self._locate(self.chars, start)[2] - CONTEXT_PRETOKENS
        )
        last_leaf, last_leaf_offset, _ = self._locate(self.chars, start + removed)
        span_end = last_leaf_offset + self.chars[last_leaf] + length_delta
        pretokens = []
        for match in pattern.finditer(text, span_start):
            pretokens.append(match[0])
            while match.end() > span_end:
                last_leaf += 1
                span_end += self.chars[last_leaf]
            if match.end() == span_end:
                break
        self._replace(first_leaf, last_leaf, pretokens, count)
        return span_end - span_start

    def _replace(
        self, first: int, last: int, pretokens: list[str], count: Callable[[str], int]
    ) -> None:
        """Distribute ``pretokens`` over leaves ``first`` through ``last`` and recompute their ancestors' sums.

        If the leaves would overflow, rebuild the tree with additional leaves.
        """
        if len(pretokens) > 4 * LEAF_PIECES * (last - first + 1):
            for sums, leaves in zip(
                self._sums,
                _build_leaves(pretokens, count, len(pretokens) // LEAF_PIECES),
            ):
                all_leaves = (*sums[len(sums) // 2 : first], *leaves, *sums[last + 1 :])
                sums[:] = _build_sum_tree([size for size in all_leaves if size])
            return
        for sums, leaves in zip(
            self._sums, _build_leaves(pretokens, count, last - first + 1)
        ):
            sums[first : last + 1] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                for sums in self._sums:
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_leaves(
    pretokens: list[str], count: Callable[[str], int], n_leaves: int
) -> tuple[list[int], list[int], list[int]]:
    """Split ``pretokens`` evenly into ``n_leaves`` leaves and return their character, pre-token and token counts."""
    bounds = [len(pretokens) * i // max(n_leaves, 1) for i in range(n_leaves + 1)]
    groups = [pretokens[start:end] for start, end in pairwise(bounds)]
    return (
        [len("".join(group)) for group in groups],
        list(map(len, groups)),
        [sum(map(count, group)) for group in groups],
    )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree in heap order, zero-padding the leaves to a power of two."""
    level = heap = leaves + [0] * (
        (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        heap = level + heap
    return [0, *heap]
