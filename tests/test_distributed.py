from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from adscreen.operators.distributed import (
    run_concurrently,
    compute_salt_counts,
    lookup_join,
    number_rows,
    running_totals,
    salted_lookup_join,
)
from tests.support import assert_same_rows, physical_plan, sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7, a third have a null key, and the rest have distinct keys."""
    return spark.range(0, 6000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("id AS key", "-id AS value")


def test_small_lookup_table_is_broadcast(skewed, table, capsys):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(skewed, table, "key"), capsys
    )


def test_large_lookup_join_spreads_hot_keys_across_partitions(
    skewed, table, cluster_plans, capsys
):
    joined_df = lookup_join(skewed, table, "key")
    assert "Broadcast" not in physical_plan(joined_df, capsys)
    assert_same_rows(joined_df, skewed.join(table, "key", "left"))
    partition_key_counts = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_key_counts.agg(F.max("count")).first()[0] <= 1000


def test_salt_count_scales_with_hot_key_frequency(spark):
    counts = spark.createDataFrame(
        [(1, 900), (2, 2_500), (3, 10**9)], "key long, count long"
    )
    assert sorted(compute_salt_counts(counts, "key").values()) == [3, 8]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, cluster_plans, how):
    assert_same_rows(
        salted_lookup_join(skewed, table, "key", how), skewed.join(table, "key", how)
    )


def test_rows_are_numbered_across_range_partitions(spark, cluster_plans):
    df = spark.range(500).selectExpr("id * 37 % 500 AS value")
    numbered_df, count = number_rows(df, [F.desc("value")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert count == 500
    assert sorted_rows(numbered_df) == [(value, 499 - value) for value in range(500)]


def test_running_totals_accumulate_across_range_partitions(spark, cluster_plans):
    group_sizes = {"a": 3, "huge": 300, "z": 1}
    rows = [
        (group, i, i % 5) for group, size in group_sizes.items() for i in range(size)
    ]
    totals = running_totals(
        spark.createDataFrame(rows, "g string, place int, n long"),
        [F.asc("place")],
        ["n"],
        ["g"],
    )
    expected = []
    for group, size in group_sizes.items():
        prefix_sums = list(accumulate(i % 5 for i in range(size)))
        expected += [
            (group, i, i % 5, running_total, prefix_sums[-1])
            for i, running_total in enumerate(prefix_sums)
        ]
    assert sorted_rows(totals) == expected


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
