import random
from collections import Counter

import pytest

from adscreen.llm.mixing import Mix, MixConfig, cyclic_weights
from tests.llm.made_up import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import assert_same_rows

SOURCES = ("", "B", "a", "hot", "é", "ｚ", "𝒜", None)


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_by_water_filling(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        level = (budget - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights.keys() - capped
            if level * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, level * weight)
                for source, weight in weights.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ["w " * rng.randint(1, 20) for _ in range(1500)] + list(EDGE_CASE_TEXTS)
    rows = [
        (doc_id, text, rng.choice(SOURCES + ("hot",) * 3))
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, rows[0], (None, "no id", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(
            3
        )
    )


def test_mix_meets_source_targets_overall_and_in_every_prefix(
    rows, docs, cluster_plans
):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    budget = 1.5 * sizes.total()
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    targets = allocate_by_water_filling(
        sizes, dict(zip(SOURCES, (5, 2, 1) * 3)), budget
    )

    mix = Mix.plan(docs, cyclic_weights(docs, (5, 2, 1)))
    ledger = mix.ledger().collect()
    sampled_words = Counter()
    assert Counter(row[:2] for row in ledger) == Counter(
        (doc_id, size(text)) for doc_id, text, _ in rows
    )
    for row in ledger:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=40)
    assert sampled_words.total() == pytest.approx(budget, abs=20)

    emitted_words = Counter()
    for row in mix.documents(docs).collect():
        assert row.word_offset == emitted_words.total() or row.doc_id == 0
        emitted_words[row.source] += size(row.text)
        assert emitted_words[row.source] == pytest.approx(
            targets[row.source] * emitted_words.total() / budget, abs=60
        )
    assert emitted_words == sampled_words


def test_mix_is_deterministic_and_excludes_unweighted_sources(spark, docs):
    weights = spark.createDataFrame(
        [("hot", 1.0), ("hot", 3.0), (None, 1.0), ("a", 0.0), ("B", None)],
        "source string, weight double",
    )
    first, second = (
        Mix.plan(
            docs.repartition(num_partitions), weights, MixConfig(budget=0.2)
        ).ledger()
        for num_partitions in (1, 5)
    )
    assert_same_rows(first, second)
    targets = dict(
        first.join(docs.select("doc_id", "source"), "doc_id")
        .filter("taken > 0")
        .select("source", "target")
        .collect()
    )
    assert targets == {"hot": pytest.approx(3 * targets[None]), None: targets[None]}
