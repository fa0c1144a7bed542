"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Split documents and items into passages, weighted by TF-IDF over the whole corpus.
2. Fit a latent space with a randomised SVD (Halko, Martinsson and Tropp, 2011) of all passages. The
   products with the passage matrix are sums over the corpus, computed in Spark.
3. Compare every short, overlapping document passage with every item passage by cosine similarity in the
   latent space. This misses short quotations and loose paraphrases with the answer, which overlap too
   little with their item, so passages near an exact quotation or answer are also candidates.
4. Verify each candidate at the word level, using the longest common subsequence (LCS) and
   whether the item's answer appears nearby.

No text is shuffled: each step is one scan. The benchmark is processed in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.llm import words
from adscreen.llm.anchors import Anchors, expand_ranges
from adscreen.llm.sums import sum_over_texts

# A passage is two strides long, so any STRIDE + 1 consecutive words fall within some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Passage length for fitting the IDF weights and latent space, long enough for related words to co-occur.
CONTEXT_WORDS = 256
# Words are hashed into 2**TERM_BITS terms for retrieval. Term 0 is padding.
TERM_BITS = 18
# Approximate size of a benchmark block in characters. Each block has its own latent space.
BLOCK_CHARS = 500_000
MISSING_ITEM_ID = -1

_DENSE_CELLS = 1 << 21
_PASSAGES_PER_BATCH = 96
_CANDIDATES_PER_BATCH = 2_048

_MATCHES_TYPE = "array<struct<lcs_share: double, answer_found: boolean, cosine: double, item_id: long>>"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and verification.

    The latent space has ``rank`` dimensions and takes ``passes`` scans to fit. A candidate's cosine must reach
    ``min_cosine`` times the value it would have if the longer passage fully contained the shorter,
    unless it is near a quotation of the item or its answer.
    It is a leak if a ``min_lcs`` fraction of the item passage's words appear in order and close together, or a
    ``min_lcs_with_answer`` fraction do and the answer is nearby. Either way at least ``min_words`` words must
    match, because shorter matches occur by chance. If an item has no answer, its last ``answer_words``
    words are used instead. A quotation of ``quoted_words`` consecutive words is also a leak.
    So is an item shorter than ``min_words`` that appears verbatim near its explicit answer. If their combined
    length is still below ``min_words``, the gap between them must be shorter than the item.
    """

    rank: int = 128
    oversampling: int = 16
    passes: int = 1
    min_cosine: float = 0.3
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.4
    min_words: int = 8
    answer_words: int = 5
    quoted_words: int = 13
    seed: int = 42


class Passages(NamedTuple):
    """Word hashes of texts, in zero-padded rows of one stride. A passage is ``span`` rows starting at ``first``."""

    strides: np.ndarray
    span: int
    first: np.ndarray
    text: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, stride: int = STRIDE, span: int = PASSAGE_WORDS // STRIDE
    ) -> "Passages":
        tokens = words.tokenize_alphanumeric(texts)
        counts = tokens.counts
        n_strides = np.maximum(-(-counts // stride), span * (counts > 0))
        n_passages = np.maximum(n_strides - span + 1, 0)
        starts = words.counts_to_offsets(n_strides)
        padded = np.zeros(starts[-1] * stride, np.uint64)
        padded[
            np.repeat(starts[:-1] * stride - tokens.offsets[:-1], counts)
            + np.arange(counts.sum())
        ] = tokens.hashes()
        text_idx = np.repeat(np.arange(len(counts)), n_passages)
        return cls(
            padded.reshape(-1, stride),
            span,
            starts[text_idx] + words.segment_positions(n_passages),
            text_idx,
            starts * stride,
        )

    def terms(self) -> np.ndarray:
        return (self.strides >> (64 - TERM_BITS)).astype(np.int32)

    def bags(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms of each passage and a mask marking the first occurrence of each term."""
        rows = self.terms().take(self.first[:, None] + np.arange(self.span), axis=0)
        bags = np.sort(
            rows.reshape(len(rows), self.span * self.strides.shape[1]), axis=1
        )
        is_first = np.ones(bags.shape, bool)
        is_first[:, 1:] = bags[:, 1:] != bags[:, :-1]
        return bags, is_first

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, squaring a count n by summing the first n odd numbers."""
        bags, is_first = self.bags()
        positions = np.arange(bags.shape[1], dtype=np.int16)
        repeats = positions - np.maximum.accumulate(is_first * positions, axis=1)
        weights = idf.take(bags)
        return np.sqrt(
            np.einsum("ij,ij->i", weights * (2 * repeats + 1), weights)
        ) + np.float32(1e-6)

    def around(self, passage_idx: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return one row of word hashes per selected passage, including context, zero-padded at text boundaries."""
        positions = STRIDE * self.first[passage_idx, None] + np.arange(
            -before, PASSAGE_WORDS + after
        )
        text_idx = self.text[passage_idx, None]
        in_bounds = (positions >= self.text_offsets[text_idx]) & (
            positions < self.text_offsets[text_idx + 1]
        )
        return np.where(in_bounds, self.strides.ravel().take(positions, mode="clip"), 0)


def _build_context_windows(texts: pa.Array) -> Passages:
    return Passages.of(texts, CONTEXT_WORDS, span=1)


class TermMatrix:
    """L2-normalised TF-IDF vectors of passages, restricted to the vocabulary of a benchmark block.

    Out-of-vocabulary terms cannot add to the cosine with an item, so they share column 0, which has zero weight.
    They still count towards a passage's norm.
    """

    def __init__(self, passages: Passages, idf: np.ndarray, terms: np.ndarray):
        term_to_column = np.zeros(len(idf), np.min_scalar_type(len(terms)))
        term_to_column[terms] = np.arange(len(terms))
        self._columns = term_to_column.take(passages.terms())
        self._weights = idf[terms]
        self._strides = passages.first[:, None] + np.arange(passages.span)
        self.norms = passages.norms(idf)

    def _pieces(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.norms), batch_size):
            yield self._strides[start : start + batch_size], self.norms[
                start : start + batch_size, None
            ]

    def dense(self) -> Iterator[np.ndarray]:
        """Yield the dense matrix in row batches of bounded size."""
        for strides, norms in self._pieces(max(_DENSE_CELLS // len(self._weights), 1)):
            columns = self._columns[strides].reshape(len(strides), -1)
            matrix = np.zeros((len(strides), len(self._weights)), np.float32)
            flat_idx = columns + len(self._weights) * np.arange(len(strides))[:, None]
            np.add.at(
                matrix.ravel(),
                flat_idx.ravel(),
                (self._weights.take(columns) / norms).ravel(),
            )
            yield matrix

    def gram_times(self, basis: np.ndarray) -> np.ndarray:
        return sum(matrix.T @ (matrix @ basis) for matrix in self.dense())

    def projections(self, basis: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the projection onto ``basis`` in row batches. For short passages, summing basis rows is fastest."""
        term_vectors = self._weights[:, None] * basis
        ones = np.ones(self._columns.shape[1], np.float32)
        for strides, norms in self._pieces(_PASSAGES_PER_BATCH):
            stride_sums = ones @ term_vectors.take(
                self._columns[strides[0, 0] : strides[-1, -1] + 1], axis=0
            )
            yield reduce(
                np.add, stride_sums.take(strides.T - strides[0, 0], axis=0)
            ) / norms


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed, passage-level IDF of every term and the number of passages."""

    def accumulate_counts(counts: np.ndarray, texts: pa.Array) -> None:
        bags, is_first = _build_context_windows(texts).bags()
        counts[1:] += np.bincount(bags[is_first], minlength=len(counts))[1:]
        counts[0] += len(bags)

    counts = sum_over_texts(docs, (1 << TERM_BITS,), accumulate_counts)
    idf = (np.log((counts[0] + 1) / (counts + 1)) + 1).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def fit_latent_basis(
    docs: DataFrame,
    items: TermMatrix,
    idf: np.ndarray,
    terms: np.ndarray,
    n_passages: int,
    config: RetrievalConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top right singular vectors (as columns) and singular values of the full passage matrix.

    The corpus is scaled to the same total weight as the items. Otherwise its most frequent words would
    dominate the space and leave items indistinguishable. Each pass multiplies a basis by the Gram matrix,
    starting from random combinations of items, and a Nyström step derives the SVD from the last product.
    """
    sketch_size = min(config.rank + config.oversampling, len(terms) - 1)
    rng = np.random.default_rng(config.seed)
    sketch = sum(
        matrix.T @ rng.standard_normal((len(matrix), sketch_size), np.float32)
        for matrix in items.dense()
    )
    sketch[1:] += 1e-3 * rng.standard_normal((len(terms) - 1, sketch_size), np.float32)
    for _ in range(config.passes):
        basis = np.linalg.qr(sketch.astype(np.float32))[0]

        def accumulate_gram_product(
            total: np.ndarray, texts: pa.Array, basis: np.ndarray = basis
        ) -> None:
            total += TermMatrix(_build_context_windows(texts), idf, terms).gram_times(
                basis
            )

        corpus_product = sum_over_texts(docs, basis.shape, accumulate_gram_product) * (
            len(items.norms) / max(n_passages, 1)
        )
        sketch = corpus_product + items.gram_times(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    vectors, values, _ = np.linalg.svd(
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    )
    return vectors[:, : config.rank].astype(np.float32), values[: config.rank]


def common_subsequence_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the row-wise LCS length of passages and texts with a bit-parallel algorithm (Hyyrö, 2004).

    Zero is padding and never matches.
    """
    state = np.full(len(patterns), 2**PASSAGE_WORDS - 1, np.uint32)
    for word in texts.T:
        match_mask = np.packbits(patterns == word[:, None], bitorder="little").view(
            "<u4"
        )
        matched = state & match_mask * (word != 0)
        state = (state + matched) | (state - matched)
    return np.bitwise_count(~state)


def common_substring_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the row-wise longest common substring length of passages and texts, in words."""
    run_lengths = np.zeros((len(patterns), PASSAGE_WORDS + 1), np.int8)
    longest = np.zeros(len(patterns), np.int8)
    for word in texts.T[:, :, None]:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (
            (patterns == word) & (word != 0)
        )
        np.maximum(longest, run_lengths.max(axis=1), out=longest)
    return longest


def windowed_subsequence_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return the maximum :func:`common_subsequence_lengths` over sliding windows 1.5 times the passage length.

    Without this limit, any long enough text would contain a short item's common words in order by chance.
    """
    max_width = PASSAGE_WORDS * 3 // 2
    windows = sliding_window_view(
        np.pad(texts, ((0, 0), (0, max_width - 1))), max_width, axis=1
    )
    windows = windows * (
        2 * np.arange(max_width) < 3 * np.count_nonzero(patterns, axis=1)[:, None, None]
    )
    lengths = common_subsequence_lengths(
        patterns.repeat(texts.shape[1], axis=0), windows.reshape(-1, max_width)
    )
    return lengths.reshape(texts.shape).max(axis=1)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Latent-space index of one benchmark block. ``is_short`` flags items too short to match without their answer."""

    item_ids: np.ndarray
    answers: list[bytes]
    passages: Passages
    idf: np.ndarray
    terms: np.ndarray
    basis: np.ndarray
    probes: np.ndarray
    norms: np.ndarray
    reaches: np.ndarray
    is_short: np.ndarray
    anchors: Anchors
    retrieval: RetrievalConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        items: pa.Table,
        idf: np.ndarray,
        n_passages: int,
        config: RetrievalConfig,
    ):
        """Build an index of ``items(item_id, text, answer)``, or return None if their texts contain no words."""
        texts, explicit_answers = (
            items[name].combine_chunks().fill_null("") for name in ("text", "answer")
        )
        passages = Passages.of(texts)
        terms = np.union1d(passages.terms(), [0])
        if len(terms) == 1:
            return None
        matrix = TermMatrix(passages, idf, terms)
        basis, singular_values = fit_latent_basis(
            docs, matrix, idf, terms, n_passages, config
        )
        # Dividing by the singular values downweights components common to all passages, such as language. The
        # probes are then scaled so that an item has cosine 1 with itself, regardless of projection loss.
        latent = np.concatenate(list(matrix.projections(basis)))
        probes = latent / singular_values.astype(np.float32) ** 2
        probes /= np.einsum("ij,ij->i", latent, probes)[:, None] + np.float32(1e-9)
        answers = [
            (answer if len(answer) else text[-config.answer_words :]).tobytes()
            for answer, text in zip(
                _hash_words_per_text(explicit_answers), _hash_words_per_text(texts)
            )
        ]
        reaches = np.diff(passages.text_offsets) + [
            len(answer) // 8 + PASSAGE_WORDS for answer in answers
        ]
        anchors = Anchors.of(_iter_anchor_ngrams(passages, answers, reaches, config))
        is_short = (words.tokenize_alphanumeric(texts).counts < config.min_words) & (
            words.tokenize_alphanumeric(explicit_answers).counts > 0
        )
        item_ids = items["item_id"].to_numpy()
        norms = matrix.norms
        return cls(
            item_ids,
            answers,
            passages,
            idf,
            terms,
            basis,
            probes,
            norms,
            reaches,
            is_short,
            anchors,
            config,
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, item passage, cosine) arrays for pairs similar in the latent space or linked by an anchor.

        Batch size is bounded because a common answer such as "yes" produces a very large number of pairs.
        """
        buffer, n_buffered = [], 0
        for batch in self._candidate_pieces(passages):
            for start in range(0, len(batch[0]), _CANDIDATES_PER_BATCH):
                buffer.append(
                    [column[start : start + _CANDIDATES_PER_BATCH] for column in batch]
                )
                n_buffered += len(buffer[-1][0])
                if n_buffered >= _CANDIDATES_PER_BATCH:
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _candidate_pieces(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        matrix = TermMatrix(passages, self.idf, self.terms)
        start = 0
        anchored_idx, ngram_ids = self._anchored(passages)
        for latent in matrix.projections(self.basis):
            cosines = latent @ self.probes.T
            end = start + len(latent)
            is_candidate = cosines >= self.retrieval.min_cosine * np.minimum(
                self.norms / matrix.norms[start:end, None], 1
            )
            in_batch = slice(*anchored_idx.searchsorted((start, end)))
            if in_batch.start < in_batch.stop:
                hit_idx, probe_idx = self.anchors.targets_of(ngram_ids[in_batch])
                is_candidate[anchored_idx[in_batch][hit_idx] - start, probe_idx] = True
            passage_idx, probe_idx = np.divmod(
                np.flatnonzero(is_candidate), len(self.probes)
            )
            yield start + passage_idx, probe_idx, cosines[passage_idx, probe_idx]
            start = end

    def _anchored(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of passages within range of an anchor match, and the matching n-gram indices."""
        positions, ngram_ids = self.anchors.find(passages.strides.ravel())
        starts = STRIDE * passages.first
        reach = self.anchors.reach[ngram_ids]
        n_ngrams = len(self.anchors.hashes)
        hit_idx, passage_idx = expand_ranges(
            starts.searchsorted(positions - reach - PASSAGE_WORDS),
            starts.searchsorted(positions + reach, "right"),
        )
        return np.divmod(
            np.unique(passage_idx * n_ngrams + ngram_ids[hit_idx]), n_ngrams
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best match per leaked item for each text."""
        passages = Passages.of(texts)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for passage_idx, item_idx, lcs_share, cosine, is_quoted in self._aligned(
            passages
        ):
            answer_found = self._answer_is_near(passages, passage_idx, item_idx)
            if is_quoted or answer_found or lcs_share >= self.retrieval.min_lcs:
                leaks, item_id = best_matches[passages.text[passage_idx]], int(
                    self.item_ids[item_idx]
                )
                evidence = (
                    lcs_share,
                    answer_found,
                    round(min(cosine, 1.0), 2),
                    item_id,
                )
                leaks[item_id] = max(evidence, leaks.get(item_id, evidence))
        fields = {
            "lcs_share": pa.float64(),
            "answer_found": pa.bool_(),
            "cosine": pa.float64(),
            "item_id": pa.int64(),
        }
        return pa.array(
            [list(leaks.values()) for leaks in best_matches],
            pa.list_(pa.struct(fields)),
        )

    def _aligned(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield ``(passage_idx, item_idx, lcs_share, cosine, is_quoted)`` for each candidate that may be a leak."""
        for passage_idx, probe_idx, cosine in self.candidates(passages):
            patterns = self.passages.around(probe_idx, 0, 0)
            regions = passages.around(passage_idx, STRIDE, STRIDE)
            word_counts = np.count_nonzero(patterns, axis=1)
            min_lengths = np.maximum(
                self.retrieval.min_lcs_with_answer * word_counts,
                self.retrieval.min_words,
            )
            lcs_lengths = common_subsequence_lengths(patterns, regions)
            meets_min_length, is_quoted = (
                lcs_lengths >= min_lengths,
                lcs_lengths >= self.retrieval.quoted_words,
            )
            is_quoted[is_quoted] = (
                common_substring_lengths(patterns[is_quoted], regions[is_quoted])
                >= self.retrieval.quoted_words
            )
            lcs_lengths[meets_min_length] = windowed_subsequence_lengths(
                patterns[meets_min_length], regions[meets_min_length]
            )
            item_idx = self.passages.text[probe_idx]
            for i in np.flatnonzero(
                self.is_short[item_idx] & (lcs_lengths == word_counts)
            ):
                is_quoted[i] |= self._stands_with_answer(
                    passages, passage_idx[i], item_idx[i], patterns[i, : word_counts[i]]
                )
            columns = (
                passage_idx,
                item_idx,
                lcs_lengths / word_counts,
                cosine,
                is_quoted,
            )
            yield from zip(
                *(
                    column[is_quoted | (lcs_lengths >= min_lengths)].tolist()
                    for column in columns
                )
            )

    def _stands_with_answer(
        self, passages: Passages, passage_idx: int, item_idx: int, question: np.ndarray
    ) -> bool:
        """Check whether a short item appears verbatim near its answer, ignoring answers inside the question."""
        answer = np.frombuffer(self.answers[item_idx], np.uint64)
        reach = int(self.reaches[item_idx])
        context = passages.around(np.array([passage_idx]), reach, reach)[0]
        question_starts, answer_starts = (
            np.flatnonzero(
                (sliding_window_view(context, len(ngram)) == ngram).all(axis=1)
            )
            for ngram in (question, answer)
        )
        gaps = np.maximum(
            answer_starts - question_starts[:, None] - len(question),
            question_starts[:, None] - answer_starts - len(answer),
        )
        gap_limit = (
            len(context)
            if len(question) + len(answer) >= self.retrieval.min_words
            else len(question)
        )
        return bool(((gaps >= 0) & (gaps < gap_limit)).any())

    def _answer_is_near(
        self, passages: Passages, passage_idx: int, item_idx: int
    ) -> bool:
        """Check whether the answer appears verbatim within the item's search radius around the passage."""
        reach = int(self.reaches[item_idx])
        return (
            self.answers[item_idx]
            in passages.around(np.array([passage_idx]), reach, reach).tobytes()
        )


def _iter_anchor_ngrams(
    passages: Passages,
    answers: list[bytes],
    reaches: np.ndarray,
    config: RetrievalConfig,
) -> Iterator[tuple[list[int], int, int]]:
    """Yield each item passage's answer prefix and ``quoted_words``-grams, with its index and their search radius."""
    width = config.quoted_words
    for probe_idx, (item_idx, padded) in enumerate(
        zip(passages.text, passages.around(np.arange(len(passages.text)), 0, 0))
    ):
        yield np.frombuffer(answers[item_idx], np.uint64)[
            :width
        ].tolist(), probe_idx, reaches[item_idx]
        pattern = padded[padded != 0].tolist()
        yield from (
            (pattern[start : start + width], probe_idx, STRIDE)
            for start in range(len(pattern) - width + 1)
        )


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    tokens = words.tokenize_alphanumeric(texts)
    return np.split(tokens.hashes(), tokens.offsets[1:-1])


def _iter_block_matches(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the block's items found in ``text``."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    items = (
        items.fillna(MISSING_ITEM_ID, "item_id")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length(F.concat_ws(" ", "text", "answer")))).first()[0] or 0)
        / BLOCK_CHARS
    )
    if not n_blocks:
        return
    idf, n_passages = compute_idf(docs)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_idx
        ).toArrow()
        sorted_block = block.sort_by([(name, "ascending") for name in items.columns])
        if index := BenchmarkIndex.fit(docs, sorted_block, idf, n_passages, config):
            yield words.make_text_udf(index.matches, _MATCHES_TYPE)("text")


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> Column:
    return reduce(
        F.concat,
        _iter_block_matches(docs, benchmark, config),
        F.array().cast(_MATCHES_TYPE),
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Flag whether each row of ``docs(doc_id, text)`` leaks an item from ``benchmark(item_id, text[, answer])``.

    Returns ``doc_id, contaminated, n_items``, followed by ``item_id, lcs_share, answer_found, cosine`` for the
    best match, which are null for a clean document. Case and punctuation are ignored. Null and empty
    texts are clean. Each row is evaluated on its own text, regardless of its ID. Items that are null, or shorter
    than ``min_words`` with no answer, never match; an item without an ID is reported as
    :data:`MISSING_ITEM_ID`.
    """
    doc_leaks = docs.select(
        "doc_id", _find_leaked_items(docs, benchmark, config).alias("leaks")
    )
    return doc_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct(F.col("leaks")["item_id"])).alias("n_items"),
        *[
            F.array_max("leaks")[name].alias(name)
            for name in ("item_id", "lcs_share", "answer_found", "cosine")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`detect_contamination` would flag, preserving all columns."""
    return docs.filter(F.size(_find_leaked_items(docs, benchmark, config)) == 0)
