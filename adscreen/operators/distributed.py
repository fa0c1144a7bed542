"""Utilities for handling skewed keys and global ordering without single-task bottlenecks."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscreen.session import SHUFFLE_PARTITIONS_KEY
from adscreen.sources import storage
from adscreen.sources.tables import write_dataset

# Broadcast join threshold. Lookup tables hold only numbers and compact keys, so this is at most about 100 MB.
BROADCAST_ROWS = 1_000_000
# Larger tables use a salted join, where a key gets one salt per this many rows.
HOT_KEY_ROWS = 1_000
# The nth most frequent key has at most 1/n of the rows, so checking this many top keys per
# shuffle partition finds every key that would fill more than a quarter of a partition.
_KEYS_PER_TASK = 4
ROWS_PER_FILE = 1_000_000

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

T = TypeVar("T")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, so it survives executor loss."""
    storage.shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, expected_rows: float = math.inf) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which halves the size and allows column pruning.

    A job's shuffle partition count is sized for its largest table. If ``expected_rows`` needs far
    fewer files, the result is repartitioned so that later passes do not read many small files.
    """
    spark = rows.sparkSession
    n_files = max(expected_rows / ROWS_PER_FILE, spark.sparkContext.defaultParallelism)
    if 10 * n_files < int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        rows = rows.repartition(math.ceil(n_files))
    return write_dataset(rows, storage.make_scratch_path(spark, "rows"))


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent sequences of Spark jobs in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    at_most: float = math.inf,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow table with few rows per key, by broadcast if small or else with :func:`salted_lookup_join`.

    ``at_most`` is a known upper bound on the table's row count. If it exceeds the broadcast threshold,
    the table is counted. ``counts`` can supply a precomputed ``count`` of ``rows`` per join key.
    """
    if at_most <= BROADCAST_ROWS or table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    return salted_lookup_join(
        rows,
        table,
        key,
        how,
        None if counts is None else compute_salt_counts(counts, key),
    )


def compute_salt_counts(counts: DataFrame, key: str) -> dict[int, int]:
    """Map each hot key's hash to its number of salts, given the row ``count`` per key."""
    n_partitions = int(counts.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    hot_keys_df = (
        counts.filter(F.col("count") > HOT_KEY_ROWS)
        .select(F.xxhash64(key), "count")
        .orderBy(F.desc("count"))
    )
    return {
        key_hash: min(n_partitions, math.ceil(count / HOT_KEY_ROWS))
        for key_hash, count in hot_keys_df.take(_KEYS_PER_TASK * n_partitions)
    }


def _salt_count_for_key(key: str, salts: dict[int, int]) -> Column:
    """Return each row's salt count, rounded up to a power of two so that only a few set lookups are needed."""
    tiers = defaultdict(list)
    for key_hash, count in salts.items():
        tiers[1 << (count - 1).bit_length()].append(f"{key_hash}L")
    cases = [
        f"WHEN xxhash64(`{key}`) IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in tiers.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    salts: dict[int, int] | None = None,
) -> DataFrame:
    """Join a lookup table of any size with few rows per key, salting the join key to handle skew in ``rows``.

    Each hot key, including null, is spread across partitions according to its row count, and its lookup
    rows are replicated for each salt. ``how`` must be a join type that emits no unmatched lookup rows.
    Unless ``salts`` from :func:`compute_salt_counts` is given, computing it takes an extra pass over ``rows``.
    """
    if salts is None:
        salts = compute_salt_counts(rows.groupBy(key).count(), key)
    if not salts:
        return rows.join(table, key, how)
    n_salts = _salt_count_for_key(key, salts)
    # Salt by input partition ID, which also spreads identical rows and is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def constant_array(values: list, element_type: str) -> Column:
    """Build an array column from one JSON literal, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def with_row_key(rows: DataFrame, output_col: str, *sort_cols: str) -> DataFrame:
    """Add a unique long key without a shuffle. Sorting partitions by ``sort_cols`` keeps keys stable on retry."""
    return rows.sortWithinPartitions(*sort_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number, and return the DataFrame with its row count.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected, to compute each partition's offset.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = constant_array(list(offsets), "bigint")[partition_id]
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col) % 2**_ROW_OFFSET_BITS
    ), sum(sizes.values())


def small_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    amounts: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` with a plain window, for groups that are known to be small."""
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "*",
        *[
            F.sum(amount).over(running_window).alias(f"{amount}_so_far")
            for amount in amounts
        ],
        *[
            F.sum(amount).over(group_window).alias(f"{amount}_total")
            for amount in amounts
        ],
    )


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    amounts: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``<amount>_so_far`` and the group total ``<amount>_total``.

    Groups may be of any size, but their ``by`` columns must not be null, and ``order_by`` must be
    unique within a group. Rows are range-partitioned, and each partition's cumulative sum is offset
    by the total of the preceding partitions, which requires one subtotal per group and partition.
    """
    partitioned_df = rows.repartitionByRange(*by, *order_by)
    checkpoint_df = materialize(
        partitioned_df.withColumns({"_range": F.spark_partition_id(), "_all": F.lit(0)})
    )
    group_cols = list(by) or ["_all"]
    keys = [*group_cols, "_range"]
    subtotals_df = checkpoint_df.groupBy(*keys).agg(
        *[F.sum(amount).alias(amount) for amount in amounts]
    )
    offsets_df = small_running_totals(
        subtotals_df, [F.col("_range")], amounts, group_cols
    ).select(
        *keys,
        *[
            (F.col(f"{amount}_so_far") - F.col(amount)).alias(f"_before_{amount}")
            for amount in amounts
        ],
        *[f"{amount}_total" for amount in amounts],
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return checkpoint_df.join(offsets_df, keys).select(
        *rows.columns,
        *[
            (F.col(f"_before_{amount}") + F.sum(amount).over(window)).alias(
                f"{amount}_so_far"
            )
            for amount in amounts
        ],
        *[f"{amount}_total" for amount in amounts],
    )


def merge_group() -> Column:
    """Return a grouping key for merging per-partition sketches in two stages, so no task receives them all."""
    return F.spark_partition_id() % 1024
