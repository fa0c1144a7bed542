"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adscreen.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    _minimize_risk,
    quality_scores,
    compute_signals,
    text_profile,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose


def make_low_quality_text(rng: random.Random) -> str:
    words = prose(rng, rng.randint(20, 200)).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * 40),
            " 0451 ".join(words),
        ]
    )


def test_signals_match_hand_computed_values():
    signals = compute_signals(pa.array(["", "Go go go go NOW! 42", "42"]))
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "words": 6,
            "bytes_per_word": 14 / 6,
            "short_word_share": 5 / 6,
            "sentence_end_share": 1 / 6,
            "symbol_share": 1 / 14,
            "capital_share": 4 / 14,
            "digit_share": 2 / 14,
            "echo_share": 3 / 6,
            "top_word_share": 3 / 6,
            "repeated_triple_share": 1 / 6,
        }
    )
    assert [values[0] for values in signals.values()] + [signals["echo_share"][2]] == [
        0
    ] * 11


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_learns_prior_and_classifier_from_positive_unlabeled_data(spark, good_share):
    rng = random.Random(4)
    is_good = [rng.random() < good_share for _ in range(3000)]
    docs = documents(
        spark,
        [
            (
                n,
                (
                    prose(rng, rng.randint(20, 200))
                    if good
                    else make_low_quality_text(rng)
                ),
            )
            for n, good in enumerate(is_good)
        ],
    )
    trusted_ids = spark.createDataFrame(
        [(n,) for n, good in enumerate(is_good) if good and n % 3 == 0] * 2,
        "doc_id long",
    )
    profiles = docs.select("doc_id", text_profile("text").alias("profile"))
    model = QualityModel.fit(profiles, trusted_ids)
    assert model.prior == pytest.approx(good_share, abs=0.05)
    unlabeled_scores = (
        profiles.filter("doc_id % 3 > 0")
        .select("doc_id", model.score(F.col("profile")))
        .collect()
    )
    assert (
        np.mean(
            [(score >= 0.3) == is_good[doc_id] for doc_id, score in unlabeled_scores]
        )
        > 0.99
    )


def test_weights_do_not_diverge_when_prior_is_overestimated():
    feature_indices = np.array([[0], [1]])
    trusted_counts = np.array([100, 0])
    corpus_counts = np.array([500, 500])
    weights = _minimize_risk(
        feature_indices,
        trusted_counts,
        corpus_counts,
        0.9,
        QualityTrainingConfig(decay=0),
    )
    assert (corpus_counts / 1000 - 0.9 * trusted_counts / 100) @ np.logaddexp(
        0, weights[:2]
    ) > -0.01


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "")]
    scores = quality_scores(
        documents(spark, rows), spark.createDataFrame([(3,), (None,)], "doc_id long")
    ).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (0, 1, None)}) == 1


def test_score_is_neutral_without_trusted_documents(spark):
    assert quality_scores(
        documents(spark, [(1, "!!")]), spark.createDataFrame([], "doc_id long")
    ).collect() == [(1, 0.5)]
