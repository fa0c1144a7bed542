"""Character-level CNN (Zhang, Zhao and LeCun, 2015) that classifies a string given its context.

The model consists of character embeddings, one convolutional layer, global max pooling and a logistic
output. The strings in a batch are concatenated into one array to avoid truncation and padding.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.llm.learning import Adam, sigmoid
from adscreen.llm.words import counts_to_offsets
from adscreen.operators.distributed import materialize_columns

# Number of context characters on each side of a string.
CONTEXT_CHARS = 24

_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 48
_POSITIONS_PER_BATCH = 1 << 15
# Each embedding is the sum of two vectors: one for the character (shared by all non-ASCII characters) and one
# for its character class and segment (before, inside or after the string).
_CHAR_VOCAB_SIZE = 129
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_CHAR_TO_CLASS = np.array(
    [
        [*(chr(code) in char_class for char_class in _CHAR_CLASSES), True].index(True)
        for code in range(_CHAR_VOCAB_SIZE)
    ]
)
_N_ROLES = 3 * (len(_CHAR_CLASSES) + 1)


class Finding(NamedTuple):
    before: str
    value: str
    after: str


def _encode(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the two embedding indices of every character and the start offset of each finding.

    Findings are separated by null characters so that no convolution window spans two of them.
    """
    separator = "\0" * (_KERNEL - 1)
    parts = [
        part
        for before, value, after in findings
        for part in (separator + before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS])
    ]
    lengths = np.array([*map(len, parts), len(separator)])
    codes = np.minimum(
        np.frombuffer("".join([*parts, separator]).encode("utf-32-le"), np.uint32),
        _CHAR_VOCAB_SIZE - 1,
    )
    roles = (
        _CHAR_VOCAB_SIZE
        + 3 * _CHAR_TO_CLASS[codes]
        + np.repeat(np.arange(len(lengths)) % 3, lengths)
    )
    return np.stack([codes, roles]), counts_to_offsets(lengths)[::3]


class Network(NamedTuple):
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        embeddings = init_weights(0.3, _CHAR_VOCAB_SIZE + _N_ROLES, _EMBEDDING)
        filters = init_weights(0.2, _KERNEL * _EMBEDDING, _FILTERS)
        return cls(
            embeddings,
            filters,
            init_weights(0, _FILTERS),
            init_weights(0.1, _FILTERS),
            init_weights(0, 1),
        )

    def _windows(self, input_ids: np.ndarray) -> np.ndarray:
        embedded = self.embeddings[input_ids[0]] + self.embeddings[input_ids[1]]
        return np.ascontiguousarray(
            sliding_window_view(embedded.ravel(), _KERNEL * _EMBEDDING)[::_EMBEDDING]
        )

    def margins(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated log odds that each finding is a secret."""
        input_ids, offsets = _encode(findings)
        pooled = np.full((len(findings), _FILTERS), -np.inf, self.filters.dtype)
        for start in range(0, offsets[-1], _POSITIONS_PER_BATCH):
            responses = (
                self._windows(
                    input_ids[:, start : start + _POSITIONS_PER_BATCH + _KERNEL - 1]
                )
                @ self.filters
            )
            in_batch = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(responses)),
            )
            pooled[in_batch] = np.maximum(
                pooled[in_batch],
                np.maximum.reduceat(
                    responses, np.maximum(offsets[in_batch] - start, 0)
                ),
            )
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, findings: Sequence[Finding], labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean logistic loss, which flows only through each filter's maximum response."""
        input_ids, offsets = _encode(findings)
        windows = self._windows(input_ids)
        responses = windows @ self.filters + self.filter_bias
        max_idx = np.stack(
            [
                start + responses[start:end].argmax(axis=0)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        features = np.maximum(np.take_along_axis(responses, max_idx, axis=0), 0)
        errors = (sigmoid(features @ self.output + self.output_bias) - labels) / len(
            labels
        )
        grad_responses = np.zeros_like(responses)
        np.put_along_axis(
            grad_responses,
            max_idx,
            np.outer(errors, self.output) * (features > 0),
            axis=0,
        )
        grad_windows = (grad_responses @ self.filters.T).reshape(
            len(windows), _KERNEL, _EMBEDDING
        )
        grad_chars = np.zeros((input_ids.shape[1], _EMBEDDING), responses.dtype)
        for shift in range(_KERNEL):
            grad_chars[shift : shift + len(windows)] += grad_windows[:, shift]
        grad_embeddings = np.stack(
            [
                np.bincount(input_ids.ravel(), np.tile(column, 2), len(self.embeddings))
                for column in grad_chars.T
            ],
            axis=1,
        )
        return Network(
            grad_embeddings,
            windows.T @ grad_responses,
            grad_responses.sum(axis=0),
            errors @ features,
            errors.sum(),
        )


@dataclass(frozen=True)
class NetworkTrainingConfig:
    """Training settings. The network is fitted on at most ``max_findings`` labelled findings, sampled by hash.

    ``recall`` is the fraction of true secrets that must score at or above the threshold.
    """

    max_findings: int = 8_000
    recall: float = 0.99
    epochs: int = 4
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class Classifier:
    """A network with its Platt scaling coefficients and the probability threshold for flagging a secret."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        config: NetworkTrainingConfig = NetworkTrainingConfig(),
    ) -> "Classifier":
        """Train and calibrate a classifier on ``findings(before, value, after, is_secret)``.

        A quarter of the distinct values, with all their findings, form the holdout set, which is used in full
        for calibration and threshold selection. Rows with a null value or label are dropped, null contexts are
        treated as empty, and rows are deduplicated. Raises ``ValueError`` unless both splits contain both labels.
        """
        labelled = findings.select(*Finding._fields, "is_secret").dropna(
            subset=["value", "is_secret"]
        )
        labelled = materialize_columns(labelled.fillna("").distinct())
        is_holdout = F.pmod(F.xxhash64("value", F.lit(config.seed)), F.lit(4)) == 0
        sample = (
            labelled.filter(~is_holdout)
            .orderBy(F.xxhash64(*labelled.columns))
            .take(config.max_findings)
        )
        network = _train(
            [Finding(*row[:3]) for row in sample],
            np.array([row[3] for row in sample], bool),
            config,
        )
        margins, positives, negatives = _margin_counts(
            network, labelled.filter(is_holdout)
        )
        if len({row.is_secret for row in sample}) < 2 or not (
            positives.any() and negatives.any()
        ):
            raise ValueError(
                "too few labelled findings: secrets and harmless strings are both needed"
            )
        slope, intercept = _fit_platt_scaling(margins, positives, negatives)
        # Find the lowest margin that must be accepted to meet the target recall on unseen secrets.
        max_false_negatives = max(
            math.floor((positives.sum() + 1) * (1 - config.recall)) - 1, 0
        )
        min_margin = margins[
            np.searchsorted(np.cumsum(positives), max_false_negatives, "right")
        ]
        return cls(
            network,
            slope,
            intercept,
            min(float(sigmoid(slope * min_margin + intercept)), 0.5),
        )

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(
            self.slope * self.network.margins(findings).astype(np.float64)
            + self.intercept
        )


def _train(
    findings: list[Finding], labels: np.ndarray, config: NetworkTrainingConfig
) -> Network:
    rng = np.random.default_rng(config.seed)
    network = Network.untrained(rng)
    optimizer = Adam(network)
    order = np.concatenate(
        [rng.permutation(len(findings)) for _ in range(config.epochs)]
    )
    for start in range(0, len(order), config.batch_size):
        batch = order[start : start + config.batch_size]
        gradients = network.gradients([findings[i] for i in batch], labels[batch])
        optimizer.step(gradients, config.learning_rate * (1 - start / len(order)))
    return network


def _margin_counts(
    network: Network, findings: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted margins, clipped to [-50, 50] and floored to two decimals, with secret and non-secret counts."""

    @F.arrow_udf("double")
    def compute_margin_bin(
        before: pa.Array, value: pa.Array, after: pa.Array
    ) -> pa.Array:
        margins = network.margins(
            list(zip(before.to_pylist(), value.to_pylist(), after.to_pylist()))
        )
        return pa.array(
            np.floor(100 * np.clip(margins.astype(np.float64), -50, 50)) / 100
        )

    counts = findings.groupBy(compute_margin_bin(*Finding._fields).alias("margin")).agg(
        F.count_if("is_secret").alias("secrets"),
        F.count_if(~F.col("is_secret")).alias("harmless"),
    )
    return tuple(
        column.to_numpy() for column in counts.toArrow().sort_by("margin").columns
    )


def _fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept to the holdout margins using Platt's (1999) smoothed targets."""
    counts = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(coefficients @ design)
        hessian = (design * counts * fitted * (1 - fitted)) @ design.T + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, design @ (counts * fitted - targets))
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
