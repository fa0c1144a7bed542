"""Spearman's rank correlation, using average ranks for ties.

Only the distinct values of each variable are ranked, using their counts. This avoids skew: a label
or length shared by a third of all rows becomes one row to sort instead of overloading a task.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.operators.binning import bucketize, quantile_edges
from adscreen.operators.distributed import (
    constant_array,
    lookup_join,
    materialize,
    running_totals,
)


def _as_doubles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, materialize them for later passes, and drop rows with missing values."""
    return materialize(
        rows.select(*[F.col(name).cast("double") for name in columns])
    ).dropna()


def _value_counts(df: DataFrame) -> DataFrame:
    return (
        df.unpivot([], df.columns, "variable", "value")
        .groupBy("variable", "value")
        .count()
    )


def _correlate(centered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``ads`` and Pearson's ``rho`` for all column pairs. Columns must have mean 0."""
    indices = range(len(columns))
    pairs = combinations_with_replacement(indices, 2)
    aggs = [f"sum(`{columns[a]}` * `{columns[b]}`) AS s_{a}_{b}" for a, b in pairs]
    structs = [
        f"struct('{columns[a]}' AS col_a, '{columns[b]}' AS col_b, "
        f"s_{min(a, b)}_{max(a, b)} AS joint, s_{a}_{a} * s_{b}_{b} AS apart)"
        for a, b in product(indices, indices)
    ]
    sums = centered_df.selectExpr("count(*) AS ads", *aggs).selectExpr(
        "ads", f"inline(array({', '.join(structs)}))"
    )
    clamped_rho = F.least(
        F.greatest(F.col("joint") / F.sqrt("apart"), F.lit(-1.0)), F.lit(1.0)
    )
    rho = F.when(F.col("col_a") == F.col("col_b"), 1.0).when(
        F.col("apart") > 0, clamped_rho
    )
    return sums.select("col_a", "col_b", "ads", rho.alias("rho"))


def spearman_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``rho`` for every ordered pair ``col_a``, ``col_b``, excluding rows with nulls.

    ``rho`` is 1 on the diagonal. Off the diagonal, it is null if either variable is constant.
    """
    df = _as_doubles(rows, columns)
    totals_df = running_totals(
        _value_counts(df), [F.asc("value")], ["count"], by=["variable"]
    )
    centered_rank = (
        2 * F.col("count_so_far") - F.col("count") - F.col("count_total")
    ) / F.col("count_total")
    ranks_df = materialize(
        totals_df.select("variable", "value", "count", centered_rank.alias("rank"))
    )
    distinct_counts = dict(ranks_df.groupBy("variable").count().collect())
    for name in columns:
        lookup_df = ranks_df.filter(F.col("variable") == name).select(
            F.col("value").alias(name), "rank", "count"
        )
        ranked_df = lookup_join(
            df,
            lookup_df.drop("count"),
            name,
            distinct_counts.get(name, 0),
            counts=lookup_df,
        )
        df = ranked_df.drop(name).withColumnRenamed("rank", name)
    return _correlate(df, columns).drop("ads")


def estimate_spearman_matrix(
    rows: DataFrame, columns: Sequence[str], quantiles: int = 256
) -> DataFrame:
    """Approximate :func:`spearman_matrix` by ranking quantile buckets, and include the row count as ``ads``.

    Each rank is off by at most one quantile interval, so the error in ``rho`` is at most about
    ``2 / quantiles``. No sort or join is needed.
    """
    df = _as_doubles(rows, columns)
    buckets_df = bucketize(df, quantile_edges(df, columns, quantiles))
    bucket_counts = {name: np.zeros(2 * quantiles + 1) for name in columns}
    for name, bucket, count in _value_counts(buckets_df).collect():
        bucket_counts[name][int(bucket)] = count
    rank_cols = {}
    for name, counts in bucket_counts.items():
        centered_ranks = (2 * counts.cumsum() - counts - counts.sum()) / max(
            counts.sum(), 1
        )
        rank_cols[name] = constant_array(centered_ranks.tolist(), "double")[
            F.col(name).cast("int")
        ]
    return _correlate(buckets_df.withColumns(rank_cols), columns)
