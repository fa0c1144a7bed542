"""Exact word n-gram index that maps each anchor n-gram to the targets to compare wherever it occurs."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from adscreen.llm import words

_MULTIPLIER = 0x9E3779B97F4A7C15
# Prefiltering on the leading hash bits lets most n-grams skip the binary search.
_TABLE_BITS = 20


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return range_idx, starts[range_idx] + words.segment_positions(ends - starts)


@dataclass(frozen=True)
class Anchors:
    """Word n-grams sorted by hash. N-gram ``i`` has ``reach[i]`` and ``targets[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    table: np.ndarray
    widths: frozenset[int]
    reach: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ngrams: Iterable[tuple[list[int], int, int]]) -> "Anchors":
        """Index ``(word hashes, target, reach)`` tuples. Duplicate n-grams keep all targets and the maximum reach."""
        targets = defaultdict(set)
        reaches = defaultdict(int)
        widths = set()
        for ngram, target, reach in ngrams:
            ngram_hash = 0
            for word_hash in ngram:
                ngram_hash = (ngram_hash * _MULTIPLIER + word_hash) % 2**64
            targets[ngram_hash].add(target)
            reaches[ngram_hash] = max(reaches[ngram_hash], reach)
            widths.add(len(ngram))
        sorted_hashes = sorted(targets)
        hashes = np.array(sorted_hashes, np.uint64)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[hashes >> (64 - _TABLE_BITS)] = True
        flat_targets = np.array(
            [target for ngram_hash in sorted_hashes for target in targets[ngram_hash]],
            np.int64,
        )
        offsets = words.counts_to_offsets(
            np.array(
                [len(targets[ngram_hash]) for ngram_hash in sorted_hashes], np.int64
            )
        )
        return cls(
            hashes,
            table,
            frozenset(widths),
            np.array([*map(reaches.get, sorted_hashes)], np.int64),
            flat_targets,
            offsets,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram index of every anchor match in a sequence of word hashes."""
        rolling_hashes = np.zeros(len(hashes) + 1, np.uint64)
        positions = [np.zeros(0, np.int64)]
        ngram_ids = [np.zeros(0, np.int64)]
        for shift in range(max(self.widths, default=0)):
            rolling_hashes = rolling_hashes[:-1]
            rolling_hashes *= np.uint64(_MULTIPLIER)
            rolling_hashes += hashes[shift:]
            if shift + 1 in self.widths:
                candidate_positions = np.flatnonzero(
                    self.table.take(
                        (rolling_hashes >> (64 - _TABLE_BITS)).view(np.int64)
                    )
                )
                candidate_ids = np.searchsorted(
                    self.hashes, rolling_hashes[candidate_positions]
                )
                is_match = (
                    self.hashes.take(candidate_ids, mode="clip")
                    == rolling_hashes[candidate_positions]
                )
                positions.append(candidate_positions[is_match])
                ngram_ids.append(candidate_ids[is_match])
        return np.concatenate(positions), np.concatenate(ngram_ids)

    def targets_of(self, ngram_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``ngram_ids`` and their targets, with one entry per target."""
        input_idx, target_idx = expand_ranges(
            self.offsets[ngram_ids], self.offsets[ngram_ids + 1]
        )
        return input_idx, self.targets[target_idx]
