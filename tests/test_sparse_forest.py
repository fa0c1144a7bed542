"""Test the sparse forest used for datasets too large to densify, by forcing small synthetic datasets onto that path."""

from dataclasses import replace

import numpy as np
import pytest
from adscreen.model.forest import ForestSettings, TrainingSet, fit_forest
from adscreen.model.space import SCALARS
from adscreen.operators import vocabulary

SMALL_FOREST_SETTINGS = ForestSettings(trees=20, max_depth=3)


@pytest.fixture(scope="module", autouse=True)
def without_mllib_forests():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("adscreen.model.forest._Classifier", None)
        yield


@pytest.fixture
def sparse(monkeypatch):
    monkeypatch.setattr("adscreen.model.forest.MAX_EXPANDED_BYTES", 0)


def make_synthetic_examples(spark, num_rows: int, num_phrases: int):
    """Build examples where every tenth ad is fraudulent and only those ads contain the phrase 'wire transfer'."""
    bag_expr = f"map(string(id % {num_phrases}), 1 + int(id % 3), if(id % 10 = 0, 'wire transfer', 'salary'), 1) AS bag"
    scalar_exprs = [
        f"string(id % {modulus}) AS {name}" for modulus, name in enumerate(SCALARS, 1)
    ]
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id ad_id", "if(id % 10 = 0, 't', 'f') fraudulent", bag_expr, *scalar_exprs
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_synthetic_examples(spark, 400, 7)


@pytest.fixture(scope="module")
def forest(examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("adscreen.model.forest.MAX_EXPANDED_BYTES", 0)
        return fit_forest(examples, SMALL_FOREST_SETTINGS)


def test_scoring_handles_blank_ads_and_empty_batches(spark, forest):
    blank_df = spark.range(2).selectExpr(
        "map('unknown', 1) AS bag", *[f"string(NULL) AS {name}" for name in SCALARS]
    )
    first, second = forest.score(blank_df).collect()
    assert 0 <= first.probability == second.probability <= 1
    assert forest.score(blank_df.filter("rand() > 1")).collect() == []


def test_large_wide_dataset_is_fitted_on_all_rows_without_densifying(spark):
    training_set = TrainingSet.build(
        make_synthetic_examples(spark, 40_000, 7_001), SMALL_FOREST_SETTINGS
    )
    root_class_counts = np.array(
        [tree.counts[0] for tree in training_set.fit().trees.trees]
    )
    assert training_set.fitted_rows == training_set.rows == 72_000
    assert root_class_counts.mean(axis=0) == pytest.approx([36_000, 36_000], rel=0.01)


def test_truncated_deep_forest_matches_shallow_forest(examples, forest, sparse):
    training_set = TrainingSet.build(examples, SMALL_FOREST_SETTINGS)
    assert (
        max(tree.depth[-1] for tree in training_set.fit(max_depth=5).trees.trees)
        > SMALL_FOREST_SETTINGS.max_depth
    )
    np.testing.assert_equal(training_set.fit().trees.trees, forest.trees.trees)


def test_phrase_counts_are_persisted_to_disk_only(examples, monkeypatch):
    storage_levels = []
    original_cutoff = vocabulary._cutoff
    monkeypatch.setattr(
        vocabulary,
        "_cutoff",
        lambda *args: storage_levels.append(args[0].storageLevel)
        or original_cutoff(*args),
    )
    fitted_vocabulary = vocabulary.Vocabulary.learn(examples, 400, max_size=1)
    assert fitted_vocabulary.table.select("phrase", "occurrences").collect() == [
        ("salary", 360)
    ]
    assert [(level.useDisk, level.useMemory) for level in storage_levels] == [
        (True, False)
    ]
