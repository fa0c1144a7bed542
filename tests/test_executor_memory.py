"""Test that training and scoring limit batch size and worker count regardless of ad length. All ads are synthetic."""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from adscreen.functions.keys import compact_key, compact_keys
from adscreen.model.forest import ForestSettings, TrainingSet
from adscreen.model.space import SCALARS, FeatureSpace
from adscreen.operators.features import with_features
from adscreen.schema import AD_COLUMNS
from adscreen.session import SMALL_BATCHES, small_batches

STUMPS = ForestSettings(trees=10, max_depth=1)
ADS, PHRASES_PER_AD = 1_200, 500
MAX_BATCH_BYTES = 5 * 2**20


@pytest.fixture(autouse=True)
def sparse(monkeypatch):
    monkeypatch.setattr("adscreen.model.forest.MAX_EXPANDED_BYTES", 0)


@pytest.fixture(scope="module")
def long_examples(spark):
    """Return a single-partition DataFrame with about 35 MB of phrases."""
    phrases_expr = f"transform(sequence(1, {PHRASES_PER_AD}), no -> lpad(string(no + id % 10 * 100), 50, 'x'))"
    bag_expr = (
        f"map_from_arrays({phrases_expr}, array_repeat(1, {PHRASES_PER_AD})) AS bag"
    )
    scalar_exprs = [
        f"string(id % {modulus}) AS {name}" for modulus, name in enumerate(SCALARS, 1)
    ]
    id_and_label_exprs = (
        "id ad_id",
        "id % 37 company_id",
        "if(id % 10 = 0, 't', 'f') fraudulent",
    )
    return spark.range(0, ADS, 1, 1).selectExpr(
        *id_and_label_exprs, bag_expr, *scalar_exprs
    )


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Return an accumulator that records the size in bytes of each batch passed to the vector assembler."""
    batch_sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_assembler = FeatureSpace.assembler

    def instrumented_assembler(*args):
        assemble = original_assembler(*args)
        return lambda *columns: batch_sizes.add(
            (sum(column.nbytes for column in columns),)
        ) or assemble(*columns)

    monkeypatch.setattr(FeatureSpace, "assembler", instrumented_assembler)
    return batch_sizes


def make_raw_ads_df(spark, num_rows: int, description_expr: str):
    overrides = {
        "description": description_expr,
        "fraudulent": "if(id % 4 = 0, 't', 'f')",
    }
    columns = [
        f"string({overrides.get(name, 'NULL')}) AS {name}" for name in AD_COLUMNS
    ]
    return spark.range(0, num_rows, 1, 1).selectExpr("id AS ad_id", *columns)


def test_small_batches_applies_until_last_context_exits_and_preserves_user_config(
    spark,
):
    session, (overridden_key, *_) = spark.newSession(), SMALL_BATCHES
    session.conf.set(overridden_key, "12345")
    with ExitStack() as stack:
        with small_batches(session):
            stack.enter_context(small_batches(session))
        assert {
            key: session.conf.get(key) for key in SMALL_BATCHES
        } == SMALL_BATCHES | {overridden_key: "12345"}
    assert [session.conf.get(key, None) for key in SMALL_BATCHES] == [
        "12345",
        None,
        None,
    ]


def test_long_ads_are_packed_from_small_batches_into_full_blocks(
    long_examples, batch_bytes, monkeypatch
):
    training_set = TrainingSet.build(long_examples, STUMPS)
    forest = training_set.fit()
    assert max(batch_bytes.value) < MAX_BATCH_BYTES < sum(batch_bytes.value)
    assert training_set._sparse_trainer._blocks.count() == 1

    monkeypatch.setattr("adscreen.session.SMALL_BATCHES", {})
    np.testing.assert_equal(
        TrainingSet.build(long_examples, STUMPS).fit().trees.trees, forest.trees.trees
    )
    assert max(batch_bytes.value) > MAX_BATCH_BYTES


def test_arrow_compact_keys_match_spark(spark):
    values = ["", "a" * 63, "a" * 64, "b", "é" * 31, "é" * 32, "word " * 100]
    expected = spark.range(1).select(F.transform(F.lit(values), compact_key)).first()[0]
    assert compact_keys(pa.array(values)).to_pylist() == expected
