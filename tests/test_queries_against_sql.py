"""Compare each query that has an exact result with the reference SQL of the same name in its companion module."""

import os

import pytest

from adscreen.queries import evaluation, ledger, preparation, profiling, text
from tests.support import assert_same_rows, run_sql, running_ahead

# Queries whose plan changes when a table is too large to broadcast or to sort in a single range partition.
SIZE_DEPENDENT_QUERIES = (
    profiling.profiling_table,
    profiling.length_spearman_matrix,
    profiling.length_quantiles_by_class,
    profiling.word_count_histogram,
    text.lemmatize_ads,
    text.remove_stop_words,
    text.tag_parts_of_speech,
    text.dictionary_gaps,
    preparation.rebalance_labelled_ads,
    preparation.encode_new_ads,
    preparation.scaled_feature_vectors,
    evaluation.feature_curve_areas,
    evaluation.score_curve_points,
    ledger.offender_aliases,
    ledger.suppress_offender_ads,
)


def get_query_name(query) -> str:
    return query.__name__


@pytest.fixture(scope="class")
def results(request, spark):
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    cases = [
        case
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    with running_ahead(
        spark,
        [(case["query"], request.getfixturevalue(case["tables"])) for case in cases],
    ) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize(
    "wrong",
    ["SELECT 1001e-3 AS x", "SELECT NULL AS x", "SELECT 1 AS y", "FROM range(2) t(x)"],
)
def test_assert_same_rows_detects_mismatch(spark, empty_dir, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(spark.sql("SELECT 1D AS x"), run_sql(wrong, empty_dir))
