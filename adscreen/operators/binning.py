"""Equal-frequency binning with approximate quantiles, which avoids a full sort."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from adscreen.schema import DOUBLE, INT, STRING
from adscreen.sources.tables import create_small_df

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0002


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_quantiles: int
) -> dict[str, list[float]]:
    """Return each column's distinct values at ``n_quantiles`` evenly spaced quantiles, including min and max."""
    probabilities = [i / (n_quantiles - 1) for i in range(n_quantiles)]
    quantiles = df.approxQuantile(list(columns), probabilities, RANK_ERROR)
    return {name: sorted(set(values)) for name, values in zip(columns, quantiles)}


def _bucket_bounds(edges: Sequence[float]) -> list[float]:
    upper_bounds = [math.nextafter(edge, math.inf) for edge in edges]
    return sorted({-math.inf, *edges, *upper_bounds, math.inf})


def bucketize(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``edges`` with its bucket index, preserving the ordering of values.

    Each edge gets its own bucket, as does each interval between edges. A frequent value is always
    an edge, so it never shares a bucket with rarer neighbouring values.
    """
    splits = [_bucket_bounds(values or [0.0]) for values in edges.values()]
    rename_map = {f"{name}_bucket": name for name in edges}
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(edges), outputCols=list(rename_map)
    )
    return bucketizer.transform(df).drop(*edges).withColumnsRenamed(rename_map)


def bin_edges(
    df: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Compute the inner edges that split each ``feature`` into ``max_bins`` equal-frequency bins, in one pass."""
    cuts = [(n_bins, edge_no) for n_bins in bin_counts for edge_no in range(1, n_bins)]
    quantiles = df.approxQuantile(
        list(columns), [edge_no / n_bins for n_bins, edge_no in cuts], RANK_ERROR
    )
    edges = [
        (name, *cut, edge)
        for name, values in zip(columns, quantiles)
        for cut, edge in zip(cuts, values)
    ]
    return create_small_df(
        df.sparkSession, edges, feature=STRING, max_bins=INT, edge_no=INT, edge=DOUBLE
    )
