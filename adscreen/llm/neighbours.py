"""Approximate nearest neighbour search by cosine similarity using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to a 64-bit sign signature and keeps the signatures sorted, so vectors that
share a prefix of any length form a contiguous range. A query descends to its longest prefix match in every
tree. All trees then ascend synchronously, one bit at a time, until enough candidates are in range.

Rows are hash-partitioned by id into shards of bounded size, which avoids skew from duplicate vectors. Each
shard builds its own forest and processes the queries in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscreen.llm.words import segment_positions
from adscreen.operators.distributed import materialize_columns

HASH_BITS = 64
_QUERIES_PER_BATCH = 2_048
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each query is scored against at least ``candidates`` rows per shard of about ``shard_rows``.

    The defaults keep recall above 0.9 even on unclustered vectors, the worst case for an index.
    Real embeddings need far fewer candidates; use :func:`measure_recall` to tune the number.
    """

    trees: int = 192
    candidates: int = 4_096
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 42


class PrefixForest:
    """LSH Forest index over vectors of the same dimension, stored as sorted signatures per tree."""

    def __init__(self, vectors: np.ndarray, config: SearchConfig):
        self._seeds = [(config.seed, tree) for tree in range(config.trees)]
        signatures = self.hash_strings(vectors)
        self._rows = np.argsort(signatures, axis=1).astype(np.int32)
        self._strings = np.take_along_axis(signatures, self._rows, axis=1)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a signature for each tree and vector, with one sign bit per random hyperplane."""
        vectors, shape = vectors.astype(np.float32), (vectors.shape[1], HASH_BITS)
        planes = (
            np.random.default_rng(seed).standard_normal(shape, np.float32)
            for seed in self._seeds
        )
        return np.stack(
            [
                np.packbits(vectors @ plane > 0).view(">u8").astype(np.uint64)
                for plane in planes
            ]
        )

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's insertion point and longest common prefix length in each tree.

        The longest match is always with a row adjacent to the insertion point.
        """
        leaves, depths = np.empty((2, *queries.shape), np.int64)
        for tree, signatures in enumerate(self._strings):
            leaves[tree] = insert_idx = np.searchsorted(signatures, queries[tree])
            diff_bits = np.minimum(
                *(
                    signatures.take(idx, mode="clip") ^ queries[tree]
                    for idx in (insert_idx - 1, insert_idx)
                )
            )
            depths[tree] = HASH_BITS - np.searchsorted(
                1 << np.arange(HASH_BITS, dtype=np.uint64), diff_bits, "right"
            )
        return leaves, depths

    def candidates(self, queries: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a candidate mask for query signatures from :meth:`hash_strings`.

        Each query gets at least ``min_candidates`` rows, or all rows if there are fewer.
        """
        n_trees, n_rows = self._strings.shape
        min_candidates, (leaves, depths) = min(min_candidates, n_rows), self._descend(
            queries
        )
        # Bounds of the range matching the current prefix, and of the subrange already in the mask.
        low, high, seen_low, seen_high = (leaves.copy() for _ in range(4))
        mask = np.zeros((queries.shape[1], n_rows), bool)
        pending = np.ones(queries.shape[1], bool)
        for depth in range(int(depths.max()), -1, -1):
            suffix_mask = np.uint64((1 << HASH_BITS - depth) - 1)
            active = pending & (depths >= depth)
            for tree in np.flatnonzero(active.any(axis=1)):
                active_idx = np.flatnonzero(active[tree])
                low[tree, active_idx] = self._strings[tree].searchsorted(
                    queries[tree, active_idx] & ~suffix_mask
                )
                high[tree, active_idx] = self._strings[tree].searchsorted(
                    queries[tree, active_idx] | suffix_mask, "right"
                )
            # A row can match in several trees, so the summed range sizes are only an upper bound on the count.
            for query in np.flatnonzero(
                pending & ((high - low).sum(axis=0) >= min_candidates)
            ):
                starts = np.stack([low[:, query], seen_high[:, query]])
                sizes = (
                    np.stack([seen_low[:, query], high[:, query]]) - starts
                ).ravel()
                new_positions = np.repeat(
                    starts + n_rows * np.arange(n_trees), sizes
                ) + segment_positions(sizes)
                mask[query, self._rows.take(new_positions)] = True
                seen_low[:, query], seen_high[:, query] = low[:, query], high[:, query]
                pending[query] = np.count_nonzero(mask[query]) < min_candidates
        return mask


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its sorted ids and their vectors.

    Vectors are scaled by powers of two to avoid overflow and underflow when squaring.
    """
    table = table.sort_by("vec_id")
    vectors = table["embedding"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        matrix = (
            vectors.filter(dims == dim)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        groups[dim] = table["vec_id"].to_numpy()[dims == dim], scaled
    return groups


def _candidate_rows(
    vectors: np.ndarray, queries: np.ndarray, min_candidates: int, config: SearchConfig
) -> Iterator[np.ndarray]:
    forest = PrefixForest(vectors, config)
    signatures = forest.hash_strings(queries)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        yield from map(
            np.flatnonzero,
            forest.candidates(
                signatures[:, start : start + _QUERIES_PER_BATCH], min_candidates
            ),
        )


def _shortlist_top_k(
    unit_vectors: np.ndarray, query: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the candidates that could be in the top ``k``, using float32 scores with a rounding tolerance."""
    if len(candidates) <= k:
        return candidates
    approx_scores = unit_vectors.take(candidates, axis=0) @ (
        query / np.linalg.norm(query)
    ).astype(np.float32)
    return candidates[
        approx_scores
        >= np.partition(approx_scores, -k)[-k]
        - 2 * (len(query) + 2) * np.finfo(np.float32).eps
    ]


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    vectors_by_dim, queries_by_dim = (
        _group_by_dimension(table) if len(table) else {} for table in (shard, queries)
    )
    for dim in vectors_by_dim.keys() & queries_by_dim.keys():
        (ids, vectors), (query_ids, query_vectors) = (
            vectors_by_dim[dim],
            queries_by_dim[dim],
        )
        unit_vectors = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).astype(np.float32)
        candidates_per_query = _candidate_rows(
            unit_vectors, query_vectors, max(config.candidates, k + 1), config
        )
        neighbours = []
        for query_id, query, candidates in zip(
            query_ids, query_vectors, candidates_per_query
        ):
            candidates = _shortlist_top_k(
                unit_vectors, query, candidates[ids[candidates] != query_id], k
            )
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            norms = np.linalg.norm(vectors[candidates], axis=1) * np.linalg.norm(query)
            scores = (vectors[candidates] * query).sum(axis=1) / norms
            top_idx = np.argsort(-scores, kind="stable")[:k]
            neighbours.append(
                (
                    np.full(len(top_idx), query_id),
                    ids[candidates[top_idx]],
                    scores[top_idx],
                )
            )
        results.append(
            pa.table(
                [np.concatenate(column) for column in zip(*neighbours)],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return materialize_columns(
        by_id.agg(F.min("embedding").alias("embedding")), vectors.count()
    )


def _hash_partition_id(n_partitions: int, salt: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have the schema ``(vec_id, embedding)``. The score is the exact cosine similarity in
    double precision, and ties go to the smaller id. A query never matches its own id or vectors of a
    different dimension. Rows are dropped if the id is null, or if the vector is null, empty, all zeros
    or contains null or non-finite values. Rows are deduplicated by id, keeping the minimum vector.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    n_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / config.block_queries), 1)
    shards = vectors.select(
        "*",
        _hash_partition_id(n_shards, "shard").alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    blocks = queries.select(
        "*",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks, "block").alias("block"),
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, config)

    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> float:
    """Return recall@k for ``config``, using brute-force search as the ground truth."""
    exact = nearest_neighbours(
        vectors, queries, k, replace(config, trees=1, candidates=2**62)
    )
    approx = nearest_neighbours(vectors, queries, k, config).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    hits, total = (
        exact.join(approx, ["query_id", "vec_id"], "left")
        .agg(F.count("found"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0
