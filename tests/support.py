"""Result comparison helpers and brute-force reference implementations for logic with no SQL equivalent."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adscreen.schema import TABLE_SCHEMAS


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    schema = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@contextmanager
def running_ahead(
    spark: SparkSession, cases: list[tuple[Callable, str]]
) -> Iterator[Callable[..., pa.Table]]:
    """Submit each (query, data_dir) case to a thread pool and yield a function that blocks on a case's result.

    On small tables, Spark scheduling overhead dominates query time, so running queries concurrently saves minutes.
    """
    pool = ThreadPoolExecutor(4)
    futures = {
        case: pool.submit(
            lambda query, data_dir: query(spark, data_dir).toArrow(), *case
        )
        for case in cases
    }
    try:
        yield lambda *case: futures[case].result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    """Return a null-safe sort key that supports lists and rounds floats to six significant digits."""
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicates, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not _values_equal(actual_row, expected_row):
            assert actual_row == expected_row


def roc_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of (fraud, genuine) pairs where fraud scores higher, counting ties as half."""
    fraud_scores = [score for score, label in zip(scores, labels) if label == 1]
    genuine_scores = [score for score, label in zip(scores, labels) if label == 0]
    u_statistic = sum(
        (fraud > genuine) + (fraud == genuine) / 2
        for fraud in fraud_scores
        for genuine in genuine_scores
    )
    return u_statistic / (len(fraud_scores) * len(genuine_scores))


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan of a fresh copy of `df`, since an executed one prints both initial and final AQE plans."""
    capsys.readouterr()
    df.select("*").explain()
    return capsys.readouterr().out
