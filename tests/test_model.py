"""Test invariants of the random forest's components, since the model has no exact reference result."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from adscreen.model.forest import (
    ForestSettings,
    TrainingSet,
    fit_forest,
    labelled_examples,
)
from adscreen.model.space import SCALARS
from adscreen.operators.features import ad_features
from adscreen.operators.words import Dictionaries
from adscreen.sources.tables import read_table
from tests.support import assert_same_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=3)


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    features_df = ad_features(read_table(spark, awkward_dir, "job_ads"))
    return labelled_examples(features_df, Dictionaries.read(spark, awkward_dir))


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.build(examples, SMALL_FOREST_SETTINGS)


def test_vectors_contain_scaled_values_for_every_slot(examples, training):
    space = training.space
    expected = {
        (row.ad_id, row.slot): row.value for row in space.cells(examples).collect()
    }
    actual = {
        (row.ad_id, space.varying_slots[index]): value
        for row in space.with_vector(examples).collect()
        for index, value in zip(row.vector.indices, row.vector.values)
    }
    assert actual == pytest.approx(expected)


def test_phrase_at_min_document_frequency_is_included_in_vector(spark):
    bag_expr = "CASE WHEN id < 5 THEN map('rare', 1) WHEN id < 9 THEN map('rarer', 1) ELSE map('common', 1) END AS bag"
    ads_df = spark.range(5000).selectExpr(
        "id AS ad_id",
        "'f' AS fraudulent",
        bag_expr,
        *[f"'0' AS {name}" for name in SCALARS],
    )
    space = TrainingSet.build(ads_df, SMALL_FOREST_SETTINGS).space
    slot_names = dict(space.slot_names(spark).collect())
    assert [slot_names[slot] for slot in space.varying_slots] == ["common", "rare"]
    assert [
        list(row.vector.indices)
        for row in space.with_vector(ads_df.filter("ad_id IN (4, 5)")).collect()
    ] == [[1], []]


def test_slots_per_node_is_sqrt_of_total_scaled_by_varying_fraction(training):
    space = training.space
    total_slots = len(SCALARS) + space.vocabulary.size
    assert space.slots_per_node == pytest.approx(
        len(space.varying_slots) / total_slots**0.5, abs=2
    )


def test_training_vectors_include_oversampled_rows(training):
    label_counts = dict(training.vectors.groupBy("label").count().collect())
    assert training.ratio > 1
    assert label_counts == {
        0: training.classes.genuine,
        1: training.ratio * training.classes.fraud,
    }
    assert sum(label_counts.values()) == training.rows


def test_max_rows_limits_only_classifier_input(examples, training):
    limited_set = TrainingSet.build(
        examples, replace(SMALL_FOREST_SETTINGS, max_rows=40)
    )
    assert limited_set.vectors.count() == 40
    assert (limited_set.space.varying_slots, limited_set.rows) == (
        training.space.varying_slots,
        training.rows,
    )


def test_forest_is_independent_of_input_partitioning(examples):
    forests = [
        fit_forest(examples.repartition(num_partitions), SMALL_FOREST_SETTINGS)
        for num_partitions in (1, 5)
    ]
    assert_same_rows(
        *[forest.score(examples).select("ad_id", "probability") for forest in forests]
    )


@pytest.mark.parametrize(
    ("kept", "probability"),
    [("fraudulent = 't'", 1), ("fraudulent = 'f'", 0), ("false", 0)],
)
def test_single_class_or_empty_training_set_gives_constant_predictions(
    spark, examples, kept, probability
):
    forest = fit_forest(examples.filter(kept), SMALL_FOREST_SETTINGS)
    assert forest.score(examples).select(
        "probability", "prediction"
    ).distinct().collect() == [(probability,) * 2]
    assert forest.importances(spark).agg(F.max("importance")).first()[0] == 0
