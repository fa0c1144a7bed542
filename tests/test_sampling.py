import math

import pytest
from pyspark.sql import functions as F

from adscreen.operators import sampling
from adscreen.operators.sampling import ClassCounts
from tests.support import assert_same_rows

NUM_ADS = 20_000


@pytest.fixture
def ads(spark):
    return spark.range(NUM_ADS).selectExpr(
        "id * 3 AS ad_id", "if(id % 20 = 0, 't', 'f') AS fraudulent"
    )


def test_split_is_disjoint_complete_and_independent_of_partitioning(ads):
    train_df, test_df = sampling.train_test_split(ads)
    assert_same_rows(train_df.union(test_df), ads)
    assert_same_rows(sampling.train_test_split(ads.repartition(7))[0], train_df)
    assert abs(train_df.count() / NUM_ADS - 0.7) < 2 / math.sqrt(NUM_ADS)


def test_folds_are_evenly_sized_in_both_splits(ads):
    for split_df in sampling.train_test_split(ads):
        num_rows = split_df.count()
        for train_counts, validation_counts in sampling.count_classes_by_fold(split_df):
            assert train_counts.labelled + validation_counts.labelled == num_rows
            assert abs(validation_counts.labelled / num_rows - 0.2) < 2 / math.sqrt(
                num_rows
            )


def test_each_company_is_in_one_split_but_null_company_ids_span_both(ads):
    company_ads_df = ads.withColumn(
        "company_id", F.nullif(F.col("ad_id") % 50, F.lit(0))
    )
    split_counts_df = company_ads_df.groupBy("company_id").agg(
        F.count_distinct(sampling.assign_split(sampling.company_group_key()))
    )
    assert dict(split_counts_df.collect()) == {
        None: 2,
        **dict.fromkeys(range(1, 50), 1),
    }


@pytest.mark.parametrize(
    ("fraud", "genuine", "ratio"),
    [(3, 20, 6), (5, 2, 1), (0, 9, 1), (9, 0, 1), (0, 0, 1)],
)
def test_oversampling_ratio_is_positive_integer(fraud, genuine, ratio):
    assert ClassCounts(fraud, genuine).ratio == ratio


def test_high_ratio_oversampling_spreads_copies_across_partitions(spark):
    copies = (
        sampling.oversample(spark.range(1), 4321)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.copy_no for row in copies) == list(range(1, 4322))
    assert len({row.task for row in copies}) > 1
