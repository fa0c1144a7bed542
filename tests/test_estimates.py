"""Compare approximate and exact results on inputs large enough to make the sketches lossy."""

import numpy as np
import pandas as pd
import pytest

from adscreen.operators import profile
from adscreen.operators.binning import bin_edges
from adscreen.operators.correlation import estimate_spearman_matrix, spearman_matrix
from adscreen.queries import text, text_sql
from tests.support import assert_same_rows, run_sql

NUM_ROWS = 60_000
VARIABLES = ["smooth", "tied", "nearly_constant", "constant", "label"]


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(3)
    label = rng.random(NUM_ROWS) < 0.05
    continuous = rng.lognormal(label * 1.5, 1)
    columns = [
        continuous,
        np.floor(continuous * rng.random(NUM_ROWS)),
        np.where(continuous > 40, continuous, 0),
        np.ones(NUM_ROWS),
        label,
    ]
    return (
        pd.DataFrame(dict(zip(VARIABLES, columns)))
        .astype(float)
        .assign(fraudulent=np.where(label, "t", "f"))
    )


@pytest.fixture(scope="module")
def rows(spark, numbers):
    return spark.createDataFrame(numbers).repartition(6).cache()


@pytest.mark.parametrize(
    ("correlate", "tolerance"),
    [(spearman_matrix, 1e-9), (estimate_spearman_matrix, 0.01)],
)
def test_spearman_matrix_matches_pandas(rows, numbers, correlate, tolerance):
    expected_matrix = numbers[VARIABLES].rank().corr()
    for row in correlate(rows, VARIABLES).collect():
        expected_rho = (
            1.0 if row.col_a == row.col_b else expected_matrix.loc[row.col_a, row.col_b]
        )
        assert row.rho == (
            None
            if np.isnan(expected_rho)
            else pytest.approx(expected_rho, abs=tolerance)
        )


def test_bin_edges_are_input_values_within_quantile_tolerance(rows, numbers):
    edges = bin_edges(rows, VARIABLES, (5, 20)).collect()
    assert len(edges) == len(VARIABLES) * (4 + 19)
    for feature, num_bins, edge_no, edge in edges:
        values = numbers[feature]
        assert (values == edge).any()
        assert (
            (values < edge).mean() - 0.001
            <= edge_no / num_bins
            <= (values <= edge).mean() + 0.001
        )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS many", "elt(int(id % 3) + 1, NULL, '', ' ') AS few"
    )
    estimates_df = profile.estimate_distinct(df, ["many", "few"])
    actual = {row.column_name: row[1:] for row in estimates_df.collect()}
    assert actual == {"many": (0, pytest.approx(200_000, rel=0.03)), "few": (66_667, 3)}
    assert_same_rows(
        profile.estimate_distinct(df.union(df).repartition(3), ["many"]),
        estimates_df.where("nulls = 0"),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_frequent_phrases_includes_all_frequent_and_excludes_rare(
    spark, data_dir
):
    estimates = {
        row[:2]: row for row in text.approx_frequent_phrases(spark, data_dir).collect()
    }
    for exact in run_sql(text_sql.PHRASE_MATCHES_BY_CLASS, data_dir).to_pylist():
        class_total = int(exact["class_matches"])
        if row := estimates.pop((exact["fraudulent"], exact["phrase"]), None):
            assert row.class_matches == class_total
            assert exact["matches"] >= 0.0005 * class_total
            assert abs(row.matches_estimate - exact["matches"]) <= 0.00025 * class_total
        else:
            assert exact["matches"] < 0.001 * class_total
    assert not estimates
