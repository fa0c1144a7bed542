import math

import numpy as np
import pytest

from adscreen.llm.neighbours import (
    HASH_BITS,
    PrefixForest,
    SearchConfig,
    measure_recall,
    nearest_neighbours,
)
from tests.llm.made_up import with_colliding_columns


def make_embeddings_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def test_candidates_have_longest_common_hash_prefixes():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((300, 8))
    queries = rng.standard_normal((5, 8))
    forest = PrefixForest(vectors, SearchConfig(trees=4))
    vector_hashes = forest.hash_strings(vectors)
    query_hashes = forest.hash_strings(np.vstack([queries, vectors[:1]]))
    for query_hash, candidate_mask in zip(
        query_hashes.T, forest.candidates(query_hashes, 20)
    ):
        prefix_lengths = np.array(
            [
                HASH_BITS - int(xor).bit_length()
                for xor in (vector_hashes ^ query_hash[:, None]).min(axis=0)
            ]
        )
        assert (
            candidate_mask.tolist()
            == (prefix_lengths >= np.sort(prefix_lengths)[-20]).tolist()
        )


def test_default_config_meets_recall_target_on_full_unclustered_shard():
    config = SearchConfig()
    vectors = np.random.default_rng(1).standard_normal((config.shard_rows + 100, 64))
    queries, vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [100]
    )
    forest = PrefixForest(vectors, config)
    candidate_mask = forest.candidates(forest.hash_strings(queries), config.candidates)
    assert (
        np.take_along_axis(
            candidate_mask, np.argsort(-queries @ vectors.T)[:, :5], axis=1
        ).mean()
        >= 0.9
    )
    assert candidate_mask.mean() < 0.4


def test_measured_recall_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((40, 16)).repeat(
        50, axis=0
    ) + 0.4 * rng.standard_normal((2000, 16))
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries = embeddings.filter("vec_id % 50 = 0")
    config = SearchConfig(trees=16, candidates=30, shard_rows=700, block_queries=25)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    neighbours = nearest_neighbours(embeddings, queries, 5, config).collect()
    assert [row.score for row in neighbours] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in neighbours],
        abs=1e-14,
    )
    recall = len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) / len(ground_truth)
    assert measure_recall(embeddings, queries, 5, config) == recall >= 0.9


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = (
        [(vec_id, [3.0, 4.0]) for vec_id in range(100, 400)]
        + list(enumerate(invalid_vectors))
        + [(100, [3.0, 4.0]), (None, [3.0, 4.0])]
    )
    embeddings = make_embeddings_df(
        spark, [*rows, (50, [1e300, 0.0, 0.0]), (51, [-1e-300, 0.0, 0.0]), (52, [1.0])]
    )
    neighbours = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id < 60 OR vec_id = 101"),
        3,
        SearchConfig(4, 10, 100),
    )
    assert sorted(neighbours.collect()) == [
        (50, 1, 51, -1),
        (51, 1, 50, -1),
        (101, 1, 100, 1),
        (101, 2, 102, 1),
        (101, 3, 103, 1),
    ]
    assert nearest_neighbours(embeddings.limit(0), embeddings).collect() == []
