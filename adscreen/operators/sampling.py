"""Train/test splits, cross-validation folds and oversampling. Assignments hash the row key, so they are deterministic."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions.keys import random_fraction
from adscreen.functions.labels import (
    class_count_aggregates,
    is_fraud,
    is_genuine,
    is_labelled,
)
from adscreen.session import SHUFFLE_PARTITIONS_KEY

SEED = 42
TRAIN_SHARE = 0.7
FOLDS = 5

# Maximum copies of an ad generated by one task; the remaining copies are distributed to other tasks.
COPIES_PER_TASK = 1_000


class ClassCounts(NamedTuple):
    """The number of ads labelled fraudulent and genuine in a dataset."""

    fraud: int
    genuine: int

    @property
    def labelled(self) -> int:
        return self.fraud + self.genuine

    @property
    def ratio(self) -> int:
        """The oversampling factor: genuine ads per fraudulent ad, rounded down and at least 1."""
        return max(self.genuine // self.fraud, 1) if self.fraud else 1


def count_classes(ads: DataFrame) -> ClassCounts:
    return ClassCounts(
        *ads.agg(F.count_if(is_fraud()), F.count_if(is_genuine())).first()
    )


def class_balance(ads: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``ads``, ``fraud_ads``, ``genuine_ads`` and ``ratio`` (see :class:`ClassCounts`) per group."""
    counts = ads.groupBy(*by).agg(*class_count_aggregates())
    return counts.withColumn(
        "ratio", F.expr("greatest(genuine_ads div nullif(fraud_ads, 0), 1)")
    )


def assign_split(
    key: Column, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test' pseudo-randomly, without stratification. Rows with the same key get the same split."""
    return F.when(random_fraction(key, "split", seed) < train_share, "train").otherwise(
        "test"
    )


def company_group_key() -> Column:
    """Return a key for :func:`assign_split` that groups ads by company, falling back to ``ad_id`` if there is none."""
    return F.coalesce(
        F.concat(F.lit("company "), "company_id"), F.concat(F.lit("ad "), "ad_id")
    )


def train_test_split(
    ads: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split all ads into disjoint training and test sets."""
    split = assign_split(F.col("ad_id"), train_share, seed)
    return ads.filter(split == "train"), ads.filter(split == "test")


def copies(ratio: Column | int) -> Column:
    """Return a labelled ad's copy count after rebalancing: ``ratio`` if it is fraudulent, otherwise 1."""
    return F.when(is_fraud(), ratio).otherwise(1).cast("long")


def oversample(df: DataFrame, num_copies: int) -> DataFrame:
    """Replicate each row to ``num_copies`` rows in total, numbered by a 1-based ``copy_no``."""
    block_starts = F.sequence(
        F.lit(1).cast("long"), F.lit(num_copies), F.lit(COPIES_PER_TASK)
    )
    blocks = df.withColumn("_first", F.explode(block_starts))
    if num_copies > COPIES_PER_TASK:
        blocks = blocks.repartition(
            int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        )
    block_end = F.least(F.col("_first") + (COPIES_PER_TASK - 1), F.lit(num_copies))
    return blocks.withColumn(
        "copy_no", F.explode(F.sequence("_first", block_end))
    ).drop("_first")


def rebalance(ads: DataFrame, ratio: int) -> DataFrame:
    """Return genuine ads once and fraudulent ads ``ratio`` times, with ``copy_no``. Other ads are dropped."""
    return oversample(ads.filter(is_genuine()), 1).unionByName(
        oversample(ads.filter(is_fraud()), ratio)
    )


def assign_validation_fold(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign each ad a validation fold, independently of its train/test split."""
    return F.floor(random_fraction(F.col("ad_id"), "fold", seed) * num_folds).cast(
        "int"
    )


def count_classes_by_fold(
    ads: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> list[tuple[ClassCounts, ClassCounts]]:
    """Return the training and validation class counts for each fold."""
    per_fold = ads.groupBy(assign_validation_fold(num_folds, seed)).agg(
        F.count_if(is_fraud()), F.count_if(is_genuine())
    )
    counts_by_fold = {
        fold: ClassCounts(fraud, genuine) for fold, fraud, genuine in per_fold.collect()
    }
    validation_counts = [
        counts_by_fold.get(fold, ClassCounts(0, 0)) for fold in range(num_folds)
    ]
    fraud, genuine = map(sum, zip(*validation_counts))
    return [
        (ClassCounts(fraud - valid.fraud, genuine - valid.genuine), valid)
        for valid in validation_counts
    ]


def build_fold_assignments(
    ads: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return one row per labelled ad and ``fold``, with its split (``side``) and number of ``copies``.

    Only training splits are oversampled, so copies of an ad never leak between training and validation.
    """
    ratios = F.lit(
        [train.ratio for train, _ in count_classes_by_fold(ads, num_folds, seed)]
    )
    assigned = ads.filter(is_labelled()).select(
        "ad_id", "fraudulent", assign_validation_fold(num_folds, seed).alias("own_fold")
    )
    is_validation = F.col("fold") == F.col("own_fold")
    return assigned.select("*", F.posexplode(ratios).alias("fold", "ratio")).select(
        "ad_id",
        "fold",
        "fraudulent",
        F.when(is_validation, "valid").otherwise("train").alias("side"),
        copies(F.when(is_validation, 1).otherwise(F.col("ratio"))).alias("copies"),
    )
