"""Queries that prepare model training data from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.labels import encode_label
from adscreen.functions.text import no_html_lists, or_empty
from adscreen.model.forest import with_model_inputs
from adscreen.model.space import SCALARS, FeatureSpace
from adscreen.operators import sampling
from adscreen.operators.distributed import materialize_columns
from adscreen.operators.features import ad_features
from adscreen.operators.indexing import TableIndex, learn_index
from adscreen.operators.words import Dictionaries
from adscreen.plans.prepare import prepare_sets, store_features
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import read_ads, read_patterns, read_table, write_dataset


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: concatenated text, length flags, ratios, spam flag, HTML list flag and company ID."""
    return store_features(
        read_ads(spark, data_dir),
        read_patterns(spark, data_dir),
        make_scratch_path(spark, "features"),
    )


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return each ad with its ``split`` and number of ``copies`` in the rebalanced set."""
    datasets = prepare_sets(
        read_ads(spark, data_dir),
        read_patterns(spark, data_dir),
        make_scratch_path(spark, "sets"),
    )
    splits_df = datasets.train.withColumn("split", F.lit("train")).unionByName(
        datasets.test.withColumn("split", F.lit("test"))
    )
    copy_counts_df = datasets.rebalanced.groupBy("ad_id").agg(
        F.count("*").alias("copies")
    )
    joined_df = splits_df.join(copy_counts_df, "ad_id", "left").fillna(
        0, subset=["copies"]
    )
    return joined_df.select(
        "ad_id", "split", "copies", *SCALARS, "company_id", "fraudulent"
    )


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts and oversampling ``ratio`` for the train and test splits.

    Only IDs and labels are read, so this is a cheap way to find the size of the prepared datasets in advance.
    """
    splits_df = read_table(spark, data_dir, "job_ads").withColumn(
        "split", sampling.assign_split(F.col("ad_id"))
    )
    return sampling.class_balance(splits_df, by=["split"])


def rebalance_labelled_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample fraudulent ads to roughly balance the classes, writing one row per copy of each labelled ad."""
    ads_df = read_table(spark, data_dir, "job_ads")
    ratio = sampling.count_classes(ads_df).ratio
    rebalanced_df = write_dataset(
        sampling.rebalance(ads_df, ratio), make_scratch_path(spark, "rebalanced")
    )
    return rebalanced_df.select(
        "ad_id", "copy_no", "fraudulent", F.lit(ratio).cast("long").alias("ratio")
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/validation assignment and copy count of every labelled ad in each of five folds."""
    return sampling.build_fold_assignments(read_table(spark, data_dir, "job_ads"))


def encode_new_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each new ad's company and flags by their frequency in the archive, and encode its label as 1 or 0."""
    archive_df = read_table(spark, data_dir, "job_ads")
    encoded_df = read_table(spark, data_dir, "new_ads")
    profile_col = or_empty("company_profile")
    logo_col = F.col("has_company_logo")
    no_lists_col = no_html_lists()
    encoded_df = TableIndex.learn(archive_df, profile_col).apply(
        encoded_df, profile_col, "company_index"
    )
    encoded_df = learn_index(archive_df, logo_col).apply(
        encoded_df, logo_col, "logo_index"
    )
    encoded_df = learn_index(archive_df, no_lists_col).apply(
        encoded_df, no_lists_col, "nohtml_index"
    )
    flag_cols = [F.col(name).cast("int") for name in ("logo_index", "nohtml_index")]
    return encoded_df.select(
        "ad_id",
        "delivery_no",
        "company_index",
        *flag_cols,
        encode_label().cast("double").alias("label")
    )


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to unit standard deviation and return one row per nonzero entry of each ad's feature vector."""
    features_df = ad_features(read_ads(spark, data_dir), read_patterns(spark, data_dir))
    inputs_df = with_model_inputs(features_df, Dictionaries.read(spark, data_dir))
    inputs_df = materialize_columns(
        inputs_df.select("ad_id", "fraudulent", *SCALARS, "bag")
    )
    return FeatureSpace.learn(
        inputs_df, read_table(spark, data_dir, "job_ads").count()
    ).cells(inputs_df)
