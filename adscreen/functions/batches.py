"""Arrow helpers that convert a batch of texts into words, phrases and sparse vectors within a task.

Spark has no hash lookup or sequence matching inside an array. Using joins and windows instead would
shuffle every word of every ad, even though ads are independent of each other. These helpers look up
each distinct word once per batch and do the rest with vectorized array operations.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffix-based fallback part-of-speech (POS) tags for lemmas missing from the lexicon.
SUFFIX_TAGS = {
    "VBG": ("ing",),
    "VBD": ("ed",),
    "RB": ("ly",),
    "JJ": ("ble", "ous", "ive", "ful"),
    "VB": ("ize", "ify"),
}
NOUN = "NN"

# Phrase rules by number. Each lead-in rule matches maximal runs of the given tags followed by one noun.
LEAD_IN_RULES = {1: ("JJ",), 3: ("VB",), 5: ("VB", "NN", "JJ"), 6: ("VB", "JJ")}
NOUN_RUN_RULE = 2
SINGLE_NOUN_RULE = 4

# Approximate number of cells a Python worker processes at a time when building vectors.
CELLS_PER_CHUNK = 2**19

_PHRASE_TAGS = (NOUN, "JJ", "VB")
_ENTRY_TYPE = pa.struct(
    {
        "lemma": pa.string(),
        "tag": pa.string(),
        "changed": pa.bool_(),
        "guessed": pa.bool_(),
        "stop": pa.bool_(),
    }
)


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def group_values_by_row(
    values: pa.Array | np.ndarray, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    if sizes.sum() < limit:
        return [slice(0, len(sizes))] if len(sizes) else []
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def iter_text_chunks(
    texts: pa.Array, max_texts: int, max_bytes: int
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts or entry lists, limited to ``max_texts`` rows and roughly ``max_bytes``."""
    for start in range(0, len(texts), max_texts):
        batch = texts.slice(start, max_texts)
        length_func = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        lengths = length_func(batch).fill_null(0).to_numpy()
        yield from (
            batch[chunk]
            for chunk in split_by_size(
                lengths * (batch.nbytes / max(lengths.sum(), 1)), max_bytes
            )
        )


def apply_in_chunks(
    func: Callable[..., pa.Array], columns: Sequence[pa.ListArray]
) -> pa.Array:
    """Apply a row-wise function to list columns, about ``CELLS_PER_CHUNK`` cells at a time. Rows are never split."""
    cell_counts = np.max(
        [column.value_lengths().fill_null(0).to_numpy() for column in columns], axis=0
    )
    chunks = split_by_size(cell_counts, CELLS_PER_CHUNK) or [np.s_[:]]
    result = pa.concat_arrays(
        [func(*(column[chunk] for column in columns)) for chunk in chunks]
    )
    # Arrow's allocator otherwise retains freed pages, even while the worker is idle between tasks.
    pa.default_memory_pool().release_unused()
    return result


class WordLookups(NamedTuple):
    """In-memory lemma, POS tag and stop word lookups used within a task."""

    lemmas: Mapping[str, str]
    tags: Mapping[str, str]
    stop_words: Set[str]

    def entry(self, word: str) -> tuple[str, str, bool, bool, bool]:
        lemma = self.lemmas.get(word, word)
        tag = self.tags.get(lemma)
        is_guessed = tag is None
        if is_guessed:
            tag = next(
                (
                    tag
                    for tag, suffixes in SUFFIX_TAGS.items()
                    if lemma.endswith(suffixes)
                ),
                NOUN,
            )
        return lemma, tag, lemma != word, is_guessed, lemma.lower() in self.stop_words


class WordBatch:
    """A tokenized batch of texts. Word ``i`` belongs to text ``rows[i]`` and has entry ``entries[ids[i]]``."""

    def __init__(
        self, row_count: int, rows: np.ndarray, ids: np.ndarray, entries: pa.StructArray
    ):
        self.row_count = row_count
        self.rows = rows
        self.ids = ids
        self.entries = entries

    @classmethod
    def from_texts(cls, texts: pa.Array, lookups: WordLookups) -> "WordBatch":
        """Build a batch from ``normalize_letters`` output. Letter detection and lowercasing are left to Spark."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().dictionary_encode()
        entries = pa.array(
            list(map(lookups.entry, words.dictionary.to_numpy(zero_copy_only=False))),
            _ENTRY_TYPE,
        )
        return cls(
            len(texts),
            get_parent_indices(tokens)[is_word],
            words.indices.to_numpy()[is_word],
            entries,
        )

    @classmethod
    def from_entries(cls, entry_lists: pa.ListArray) -> "WordBatch":
        """Build a batch from precomputed lookup entries, given as one list per text."""
        entries = entry_lists.flatten()
        return cls(
            len(entry_lists),
            get_parent_indices(entry_lists),
            np.arange(len(entries)),
            entries,
        )

    def flags(self, field: str) -> np.ndarray:
        return self.entries.field(field).to_numpy(zero_copy_only=False)[self.ids]

    def tag_codes(self, tags: tuple[str, ...]) -> np.ndarray:
        """Encode each word's tag as its index in ``tags``, or ``len(tags)`` if it is not listed."""
        codes = pc.index_in(self.entries.field("tag"), pa.array(tags, pa.string()))
        return codes.fill_null(len(tags)).to_numpy()[self.ids]

    def _lists(self, field: str, mask: np.ndarray | slice = np.s_[:]) -> pa.ListArray:
        return group_values_by_row(
            self.entries.field(field).take(self.ids[mask]),
            self.rows[mask],
            self.row_count,
        )

    def count_per_text(self, mask: np.ndarray) -> pa.Array:
        return pa.array(
            np.bincount(self.rows[mask], minlength=self.row_count), pa.int32()
        )

    def lemmas(self) -> pa.ListArray:
        return self._lists("lemma")

    def tags(self) -> pa.ListArray:
        return self._lists("tag")

    def kept(self) -> pa.ListArray:
        return self._lists("lemma", ~self.flags("stop"))

    def changed(self) -> pa.Array:
        return self.count_per_text(self.flags("changed"))

    def guessed(self) -> pa.Array:
        return self.count_per_text(self.flags("guessed"))

    def removed(self) -> pa.Array:
        return self.count_per_text(self.flags("stop"))

    def _spans(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the start (inclusive) and end (exclusive) word indices of each rule's matches.

        Consecutive words with the same tag form a run. Every rule ends in a noun run, so checking the
        runs that precede each noun run is equivalent to a greedy left-to-right scan.
        """
        codes = self.tag_codes(_PHRASE_TAGS)
        starts = np.flatnonzero(
            (np.diff(codes, prepend=-1) != 0) | (np.diff(self.rows, prepend=-1) != 0)
        )
        ends = np.append(starts[1:], len(codes))
        run_codes = codes[starts]
        run_rows = self.rows[starts]

        nouns = np.flatnonzero(codes == _PHRASE_TAGS.index(NOUN))
        noun_runs = np.flatnonzero(run_codes == _PHRASE_TAGS.index(NOUN))
        long_runs = noun_runs[ends[noun_runs] - starts[noun_runs] > 1]
        spans = {
            SINGLE_NOUN_RULE: (nouns, nouns + 1),
            NOUN_RUN_RULE: (starts[long_runs], ends[long_runs]),
        }
        for rule_no, lead_in in LEAD_IN_RULES.items():
            runs = noun_runs[noun_runs >= len(lead_in)]
            for offset, tag in enumerate(reversed(lead_in), 1):
                runs = runs[run_codes[runs - offset] == _PHRASE_TAGS.index(tag)]
            runs = runs[run_rows[runs - len(lead_in)] == run_rows[runs]]
            spans[rule_no] = (starts[runs - len(lead_in)], starts[runs] + 1)
        return dict(sorted(spans.items()))

    def _matches(self) -> tuple[np.ndarray, pa.StructArray]:
        """Return each match's row index and ``(rule_no, start_pos, phrase)``, sorted by row, rule and position."""
        spans = self._spans()
        rules = np.repeat(
            np.array(list(spans), np.int32),
            [len(starts) for starts, _ in spans.values()],
        )
        starts, ends = map(np.concatenate, zip(*spans.values()))
        order = np.argsort(self.rows[starts], kind="stable")
        rules, starts, lengths = rules[order], starts[order], (ends - starts)[order]

        offsets = np.append(0, np.cumsum(lengths))
        word_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], lengths
        )
        lemmas = self.entries.field("lemma").take(self.ids[word_indices])
        phrases = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, lemmas), pa.scalar(" ", lemmas.type)
        )
        rows = self.rows[starts]
        positions = (
            starts - np.searchsorted(self.rows, np.arange(self.row_count))[rows]
        ).astype(np.int32)
        return rows, pa.StructArray.from_arrays(
            [rules, positions, phrases], ["rule_no", "start_pos", "phrase"]
        )

    def chunks(self) -> pa.ListArray:
        rows, matches = self._matches()
        return group_values_by_row(matches, rows, self.row_count)

    def phrases(self) -> pa.ListArray:
        rows, matches = self._matches()
        return group_values_by_row(matches.field("phrase"), rows, self.row_count)

    def bag(self) -> pa.MapArray:
        rows, matches = self._matches()
        return self._tally(matches.field("phrase"), rows)

    def gaps(self) -> pa.MapArray:
        is_guessed = self.flags("guessed")
        return self._tally(
            self.entries.field("lemma").take(self.ids[is_guessed]),
            self.rows[is_guessed],
        )

    def _tally(self, terms: pa.Array, rows: np.ndarray) -> pa.MapArray:
        """Return a term-to-count map for each text."""
        encoded = terms.dictionary_encode()
        vocab_size = max(len(encoded.dictionary), 1)
        cells, counts = np.unique(
            rows * vocab_size + encoded.indices.to_numpy(), return_counts=True
        )
        per_row = group_values_by_row(
            counts.astype(np.int32), cells // vocab_size, self.row_count
        )
        return pa.MapArray.from_arrays(
            per_row.offsets, encoded.dictionary.take(cells % vocab_size), per_row.values
        )


class SparseRows(NamedTuple):
    """A batch of sparse vectors in coordinate (COO) format, with entries in any order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_terms(
        cls,
        terms: pa.ListArray,
        counts: pa.ListArray,
        vocabulary: pa.Array,
        subset: np.ndarray | None = None,
    ) -> "SparseRows":
        """Store the count of ``vocabulary[i]`` in column ``i``, optionally only for the columns in ``subset``."""
        if subset is not None:
            sparse_rows = cls.of_terms(terms, counts, vocabulary.take(subset))
            return sparse_rows._replace(columns=subset[sparse_rows.columns])
        columns = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
        in_vocab = columns >= 0
        return cls(
            get_parent_indices(terms)[in_vocab],
            columns[in_vocab],
            counts.flatten().to_numpy()[in_vocab],
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "SparseRows":
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns])

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Return the vectors with column ``i`` multiplied by ``factors[i]``."""
        return self._replace(values=self.values * factors[self.columns])

    def beside(self, other: "SparseRows", column_offset: int) -> "SparseRows":
        """Concatenate horizontally with ``other``, whose columns start at ``column_offset``."""
        shifted = other._replace(columns=other.columns + column_offset)
        return SparseRows(*map(np.concatenate, zip(self, shifted)))

    def as_lists(self, row_count: int) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each row's column indices in ascending order and the corresponding values."""
        order = np.argsort((self.rows << 32) + self.columns)
        rows = self.rows[order]
        return (
            group_values_by_row(self.columns[order].astype(np.int32), rows, row_count),
            group_values_by_row(self.values[order].astype(np.float64), rows, row_count),
        )

    def as_vectors(self, row_count: int, size: int) -> pa.StructArray:
        """Return one sparse vector per row in the storage format of MLlib's ``VectorUDT``."""
        fields = [
            np.zeros(row_count, np.int8),
            np.full(row_count, size, np.int32),
            *self.as_lists(row_count),
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])
