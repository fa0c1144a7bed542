"""Test that workers build and score vectors in bounded memory, regardless of the number of phrases per batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adscreen.model.space import SCALARS, FeatureSpace

ADS, CELLS_PER_AD = 1_000, 4_000


@pytest.fixture
def worker_functions(monkeypatch):
    """Capture the functions wrapped as Arrow UDFs so that tests can call them directly."""
    captured_funcs = []
    original_arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or original_arrow_udf(return_type)(func),
    )
    return captured_funcs


def make_list_array(values, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, np.int32), values
    )


def measure_peak_memory(func, *columns: pa.Array) -> tuple[pa.Array, int]:
    tracemalloc.start()
    try:
        return func(*columns), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_vector_assembly_uses_bounded_memory_for_long_ads(spark, worker_functions):
    ads_df = spark.range(20).selectExpr(
        "map(string(id % 2), 1) AS bag",
        *[f"string(id % 3) AS {name}" for name in SCALARS],
    )
    FeatureSpace.learn(ads_df.withColumn("fraudulent", F.lit("f")), 20).with_vector(
        ads_df
    )
    scalars = make_list_array(np.arange(float(ADS * len(SCALARS))), len(SCALARS))

    def make_bags(num_phrases: int) -> tuple[pa.ListArray, pa.ListArray]:
        keys = np.tile(np.arange(num_phrases), ADS)
        counts = np.repeat(np.arange(1, ADS + 1, dtype=np.int32), num_phrases)
        return make_list_array(
            pa.array(keys).cast(pa.string()), num_phrases
        ), make_list_array(counts, num_phrases)

    in_vocabulary_vectors = worker_functions[-1](scalars, *make_bags(2))
    vectors, peak_bytes = measure_peak_memory(
        worker_functions[-1], scalars, *make_bags(CELLS_PER_AD)
    )
    assert vectors.to_pylist() == in_vocabulary_vectors.to_pylist()
    assert vectors[-1].as_py()["indices"] == list(range(len(SCALARS) + 2))
    assert peak_bytes < 2 * ADS * CELLS_PER_AD
