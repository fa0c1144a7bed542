import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adscreen.llm.components import connected_components
from adscreen.llm.near_duplicates import (
    MinMaxHash,
    _find_cross_group_candidates,
    find_near_duplicates,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(valid_indices, 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(3)
    original = prose(rng, 150)
    omitted_original = prose(rng, 120)
    passage = prose(rng, 80)
    long_text = prose(rng, 20_000)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *[original] * 60,
        original.upper().replace("É", "é").replace(" ", "\n"),
        *(
            replace_random_words(rng, source, rng.randint(1, 8))
            for source in (original, omitted_original)
            for _ in range(60)
        ),
        *(f"{prose(rng, rng.randint(3, 40))} {passage}" for _ in range(40)),
        *chain,
        *(
            long_text,
            replace_random_words(rng, long_text, 100),
            f"{long_text[:20_000]} {prose(rng, 9_000)}",
        ),
        *("a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    return [*rows, rows[0], rows[70], (rows[71][0], prose(rng, 30)), (None, original)]


def test_duplicate_groups_match_brute_force(spark, cluster_plans):
    rows = make_edge_case_corpus()
    actual = find_near_duplicates(documents(spark, rows), MinMaxHash(shingle_words=4))
    assert_same_rows(
        actual,
        spark.createDataFrame(brute_force_dedup(rows, 4), actual.schema.toNullable()),
    )


def test_no_candidate_pairs_within_large_group_or_with_outliers(spark):
    def make_variant(node: int, num_changed: int) -> list[int]:
        return [
            1000 * (node + 1) + i if (i - node) % 100 < num_changed else i
            for i in range(100)
        ]

    rows = [(node, 0, make_variant(node, 4)) for node in range(300)]
    rows += [(node, node, make_variant(node, 14)) for node in range(300, 400)]
    shingles_df = spark.createDataFrame(
        rows, "node long, group long, shingles array<long>"
    )
    assert _find_cross_group_candidates(shingles_df, MinMaxHash()).isEmpty()


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(400):
        hasher = MinMaxHash(shingle_words=1, miss_rate=0.3, seed=seed)
        hashes, offsets = hasher.shingles(
            pa.array([f"a{seed} b{seed} c{seed}", f"b{seed} c{seed} d{seed}"])
        )
        signatures = hasher.signatures(hashes, offsets[:-1])
        estimates.append(np.mean(signatures[..., 0] == signatures[..., 1]))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.var(estimates) < 0.85 * 0.5 * 0.5 / (2 * hasher.permutations)


def test_long_chains_and_stars_each_become_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 300)]
        + [(500, 501)] * 2
    )
    components = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert sorted(
        count for _, count in components.groupBy("component").count().collect()
    ) == [2, 61, 200]
