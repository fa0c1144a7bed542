"""Text quality classifier trained with positive-unlabelled (PU) learning, using trusted texts as positives.

The unlabelled corpus is a mix of positives (good text) and negatives (bad text). Given the class prior,
the fraction of positives, the risk on the negatives is the corpus loss minus the prior-weighted loss on
the trusted texts. That estimate is kept non-negative to prevent overfitting (Kiryo et al., 2017).

Each text is encoded as a profile: the bin indices of ten language-neutral signals. There are at most
:data:`N_PROFILES` profiles, and the risk depends only on the trusted and unlabelled counts per profile.
A single aggregation is therefore enough to fit the model on every document of a corpus of any size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.llm import words
from adscreen.llm.learning import Adam, sigmoid
from adscreen.operators.distributed import materialize_columns, salted_lookup_join

# Bin edges for each quality signal.
SIGNAL_CUTS = {
    "words": (1, 10, 50),
    "bytes_per_word": (3.5, 7, 10),
    "short_word_share": (0.05, 0.15, 0.6),
    "sentence_end_share": (0.01, 0.4),
    "symbol_share": (0.01, 0.03, 0.06, 0.16),
    "capital_share": (0.003, 0.1, 0.25, 0.5),
    "digit_share": (0.05, 0.2),
    "echo_share": (0.05, 0.15, 0.35),
    "top_word_share": (0.15, 0.3),
    "repeated_triple_share": (0.1, 0.3, 0.6),
}
_LEVELS = tuple(len(edges) + 1 for edges in SIGNAL_CUTS.values())
N_PROFILES = math.prod(_LEVELS)

_IS_SYMBOL = np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`SIGNAL_CUTS` signals over each full text. Ratios with a zero denominator are 0."""
    data, byte_offsets = words.text_bytes(texts)
    tokens = words.tokenize_whitespace(texts)
    counts = tokens.counts
    lengths = tokens.ends - tokens.starts
    hashes = tokens.hashes()
    n_words = np.maximum(counts, 1)
    n_bytes = np.maximum(words.segment_sums(lengths, tokens.offsets), 1)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[tokens.offsets] = False
    n_distinct_trigrams = np.diff(words.shingle_sets(hashes, counts, 3)[1])
    run_starts = np.flatnonzero(words.sort_segments(hashes, tokens.offsets))
    top_word_count = np.ones(len(counts), np.int64)
    top_word_count[counts > 0] = np.maximum.reduceat(
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, tokens.offsets[:-1][counts > 0]),
    )
    return {
        "words": counts,
        "bytes_per_word": (counts > 0) * n_bytes / n_words,
        "short_word_share": count_per_text(lengths <= 3, tokens.offsets) / n_words,
        "sentence_end_share": count_per_text(
            _ENDS_SENTENCE[data[tokens.ends - 1]], tokens.offsets
        )
        / n_words,
        "symbol_share": count_per_text(_IS_SYMBOL.take(data), byte_offsets) / n_bytes,
        "capital_share": count_per_text(
            words.in_ascii_range(data, "A", "Z"), byte_offsets
        )
        / n_bytes,
        "digit_share": count_per_text(
            words.in_ascii_range(data, "0", "9"), byte_offsets
        )
        / n_bytes,
        "echo_share": count_per_text(repeats_previous, tokens.offsets) / n_words,
        "top_word_share": (top_word_count - 1) / n_words,
        "repeated_triple_share": np.maximum(counts - 2 - n_distinct_trigrams, 0)
        / n_words,
    }


def _compute_profiles(texts: pa.Array) -> pa.Array:
    signals = compute_signals(texts)
    bin_indices = [
        np.digitize(signals[name], edges) for name, edges in SIGNAL_CUTS.items()
    ]
    return pa.array(np.ravel_multi_index(bin_indices, _LEVELS), pa.int32())


def text_profile(text: Column | str) -> Column:
    """Return the profile id of a text. Null is treated as an empty string."""
    return words.make_text_udf(_compute_profiles, "int")(text)


def _get_weight_indices(profiles: np.ndarray) -> np.ndarray:
    """Return each profile's indices into the weight vector: one per signal, followed by the bias index."""
    bin_indices = np.stack(
        [*np.unravel_index(profiles, _LEVELS), np.zeros_like(profiles)], axis=1
    )
    return bin_indices + words.counts_to_offsets(np.array(_LEVELS))


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. ``prior`` is the fraction of good text in the corpus, or None to estimate it.

    ``decay`` is the L2 weight decay, expressed as an equivalent number of trusted texts.
    """

    prior: float | None = None
    decay: float = 0.3
    steps: int = 500
    learning_rate: float = 0.1


def _minimize_risk(
    weight_idx: np.ndarray,
    n_trusted: np.ndarray,
    n_corpus: np.ndarray,
    prior: float,
    config: QualityTrainingConfig,
):
    """Return the weights that minimise the non-negative PU risk under the logistic loss."""
    positive_mass = prior * n_trusted / max(n_trusted.sum(), 1)
    corpus_mass = n_corpus / max(n_corpus.sum(), 1)
    decay = config.decay / max(n_trusted.sum(), 1)
    weights = np.zeros(sum(_LEVELS) + 1)
    optimizer = Adam([weights])
    for step in range(config.steps):
        margins = weights[weight_idx].sum(axis=1)
        scores = sigmoid(margins)
        neg_class_risk = (corpus_mass - positive_mass) @ np.logaddexp(0, margins)
        neg_class_grad = (corpus_mass - positive_mass) * scores
        # A risk estimate below zero indicates overfitting, so take a gradient ascent step to correct it.
        margin_grad = (
            neg_class_grad + positive_mass * (scores - 1)
            if neg_class_risk >= 0
            else -neg_class_grad
        )
        gradient = np.bincount(
            weight_idx.ravel(),
            np.repeat(margin_grad, weight_idx.shape[1]),
            len(weights),
        )
        gradient[:-1] += decay * weights[:-1]
        optimizer.step([gradient], config.learning_rate * (1 - step / config.steps))
    return weights


def _best_bin_prior(
    margins: np.ndarray, n_trusted: np.ndarray, n_corpus: np.ndarray
) -> float:
    """Estimate the class prior using Best Bin Estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the ratio of the corpus tail fraction to the
    trusted tail fraction equals the prior. The threshold minimises the upper confidence bound on this ratio.
    """
    _, ranks = np.unique(-margins, return_inverse=True)
    trusted_tail, corpus_tail = (
        np.cumsum(np.bincount(ranks, counts)) / counts.sum()
        for counts in (n_trusted, n_corpus)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum())) for counts in (n_trusted, n_corpus)
    )
    best_bin = np.argmin((corpus_tail + error_bound) / np.maximum(trusted_tail, 1e-12))
    return corpus_tail[best_bin] / trusted_tail[best_bin]


def _estimate_prior(
    weight_idx: np.ndarray,
    fold_mask: np.ndarray,
    n_trusted: np.ndarray,
    n_corpus: np.ndarray,
    config: QualityTrainingConfig,
):
    """Estimate the class prior from out-of-fold margins, using a two-fold split of the corpus."""
    margins = np.zeros(len(weight_idx))
    for holdout in (fold_mask, ~fold_mask):
        weights = _minimize_risk(
            weight_idx[~holdout], n_trusted[~holdout], n_corpus[~holdout], 0.5, config
        )
        margins[holdout] = weights[weight_idx[holdout]].sum(axis=1)
    return float(np.clip(_best_bin_prior(margins, n_trusted, n_corpus), 0.01, 0.99))


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per signal bin followed by the bias, and the class prior used to fit it."""

    weights: tuple[float, ...]
    prior: float

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        trusted_ids: DataFrame,
        config: QualityTrainingConfig = QualityTrainingConfig(),
    ) -> "QualityModel":
        """Fit the model on ``profiles(doc_id, profile)`` for the whole corpus and ``trusted_ids(doc_id)``.

        Every row counts as unlabelled, and also as trusted if its id is listed. Trusted ids are deduplicated.
        With no trusted rows the model cannot be trained, and every text scores 0.5.
        """
        trusted_flags = trusted_ids.select(
            "doc_id", F.lit(1).alias("trusted")
        ).distinct()
        counts = (
            salted_lookup_join(
                profiles.select("doc_id", "profile"), trusted_flags, "doc_id"
            )
            .groupBy("profile", (F.xxhash64("doc_id") < 0).alias("half"))
            .agg(F.count("trusted").alias("trusted"), F.count("*").alias("corpus"))
            .toArrow()
            .sort_by([("profile", "ascending"), ("half", "ascending")])
        )
        profile_ids, fold_mask, n_trusted, n_corpus = (
            column.to_numpy() for column in counts.columns
        )
        if not n_trusted.sum():
            return cls((0.0,) * (sum(_LEVELS) + 1), 0.5)
        weight_idx = _get_weight_indices(profile_ids.astype(np.int64))
        prior = config.prior or _estimate_prior(
            weight_idx, fold_mask, n_trusted, n_corpus, config
        )
        return cls(
            tuple(
                _minimize_risk(weight_idx, n_trusted, n_corpus, prior, config).tolist()
            ),
            prior,
        )

    def score(self, profile: Column) -> Column:
        """Return the probability that a text with this profile is high quality."""
        margin = F.lit(self.weights[-1])
        offset = 0
        stride = N_PROFILES
        for n_bins in _LEVELS:
            stride //= n_bins
            bin_idx = (F.floor(profile / stride) % n_bins).cast("int")
            margin += F.lit(list(self.weights[offset : offset + n_bins]))[bin_idx]
            offset += n_bins
        return 1 / (1 + F.exp(-margin))


def _materialize_profiles(docs: DataFrame) -> DataFrame:
    return materialize_columns(
        docs.select("doc_id", text_profile("text").alias("profile"))
    )


def quality_scores(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Fit a model on ``docs(doc_id, text)`` and ``trusted_ids(doc_id)``, and return ``(doc_id, score)`` per document.

    For a given model, the score depends only on the text. Null text is scored as an empty string.
    """
    profiles = _materialize_profiles(docs)
    model = QualityModel.fit(profiles, trusted_ids, config)
    return profiles.select("doc_id", model.score(F.col("profile")).alias("score"))


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_score: float,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``min_score``; see :func:`quality_scores`.

    The text column is scanned twice but never shuffled.
    """
    model = QualityModel.fit(_materialize_profiles(docs), trusted_ids, config)
    return docs.filter(model.score(text_profile("text")) >= min_score)
