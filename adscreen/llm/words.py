"""Vectorized tokenization and word hashing of text batches, using flat NumPy arrays to avoid Python loops."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size, to bound worker memory and fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans for a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length in 8-byte blocks."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        block_offsets = 8 * segment_positions(n_tail_blocks) + 8
        tail_blocks = (
            windows[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
            counts_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self.data)
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).cast(pa.string())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the booleans or integers in each segment. An empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts``, each followed by a space, and their offsets. Nulls are not supported."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = counts_to_offsets(pc.binary_length(padded_texts).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[: offsets[-1]] = np.frombuffer(
        padded_texts.buffers()[2] or b"", np.uint8, offsets[-1]
    )
    return data, offsets


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _words(data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return _words(data, offsets, (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r"))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, so that comparisons ignore case and punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    word_mask = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    # Exclude Latin-1 symbols, general punctuation and CJK punctuation, identified by their first two UTF-8 bytes.
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    prefixes = data[lead_idx].astype(np.uint16) << 8 | data[lead_idx + 1]
    word_mask[lead_idx[prefixes < 0xC300, None] + np.arange(2)] = False
    word_mask[
        lead_idx[np.isin(prefixes, (0xE280, 0xE281, 0xE380)), None] + np.arange(3)
    ] = False
    return _words(data, offsets, word_mask)


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence within its segment."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles, and their offsets.

    A text shorter than ``width`` words produces a single shingle; a text with no words produces none.
    """
    padded = np.insert(hashes, np.repeat(counts_to_offsets(counts)[1:], width - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(
        rolling_hashes[
            np.repeat(counts_to_offsets(counts + width - 1)[:-1], sizes)
            + segment_positions(sizes)
        ]
    )
    is_first = sort_segments(shingles, counts_to_offsets(sizes))
    return shingles[is_first], counts_to_offsets(is_first)[counts_to_offsets(sizes)]


def iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that split a batch into chunks of about :data:`CHUNK_BYTES`.

    Individual texts are never split, and each counts as at least 256 bytes.
    """
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256)
    split_points = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(texts)])


def steps(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the chunks defined by :func:`iter_chunk_bounds`, replacing nulls with empty strings."""
    return (texts[start:end].fill_null("") for start, end in iter_chunk_bounds(texts))


def iter_row_chunks(
    texts: pa.Array, *other_columns: pa.Array
) -> Iterator[Iterator[tuple]]:
    """Yield chunks of rows as Python tuples, using the :func:`iter_chunk_bounds` of ``texts`` for all columns."""
    for start, end in iter_chunk_bounds(texts):
        yield zip(
            *(column[start:end].to_pylist() for column in (texts, *other_columns))
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of texts, replacing nulls with empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in steps(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
