"""Profiling queries for the job ad archive, including comparisons of fraudulent and genuine ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.labels import encode_label, is_fraud, is_labelled
from adscreen.model.space import SCALARS
from adscreen.model.tuning import BINS
from adscreen.operators import features, profile
from adscreen.operators.binning import bin_edges
from adscreen.operators.correlation import estimate_spearman_matrix, spearman_matrix
from adscreen.plans.profile import profile_files
from adscreen.queries.inputs import unpack_ad_files
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import read_ads, read_patterns, read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_ads")


def _labelled_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.labelled_lengths(
        features.with_field_lengths(_read_archive(spark, data_dir))
    )


def profile_ads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uploaded files: shape, class counts, column statistics, contingency tables and correlations."""
    return profile_files(
        spark, unpack_ad_files(spark, data_dir), make_scratch_path(spark, "report")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads per label value, including null and invalid values that are treated as unlabelled."""
    return profile.class_counts(_read_archive(spark, data_dir))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null text and category values with '' and drop the unused ``in_balanced_dataset`` flag."""
    return features.fill_missing_text(_read_archive(spark, data_dir)).drop(
        "in_balanced_dataset"
    )


def column_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts per column for all, fraudulent and genuine ads."""
    return profile.column_profile(_read_archive(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts per column, without shuffling the values."""
    return profile.estimate_distinct(_read_archive(spark, data_dir))


def flag_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables with row proportions: label vs. each flag, and logo vs. questions."""
    return profile.crosstabs(_read_archive(spark, data_dir))


def profiling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a narrow exploration table with a company index and ten fields concatenated into one text column."""
    return profile.build_exploration_table(_read_archive(spark, data_dir))


def field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lengths of each ad's title, four long text fields and concatenated text."""
    return features.with_field_lengths(_read_archive(spark, data_dir)).select(
        "ad_id", "fraudulent", *features.LENGTH_COLUMNS
    )


def text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word, character, uppercase and bracket counts used to derive each ad's length flags and ratios."""
    return features.text_measures(read_ads(spark, data_dir))


def length_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Spearman correlations among the six lengths and the label, for labelled ads with a title."""
    return spearman_matrix(
        _labelled_lengths(spark, data_dir), profile.LENGTHS_AND_LABEL
    )


def approx_length_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`length_spearman_matrix` to within 0.01 using bucketed lengths."""
    matrix = estimate_spearman_matrix(
        _labelled_lengths(spark, data_dir), profile.LENGTHS_AND_LABEL
    )
    return matrix.withColumnRenamed("rho", "rho_estimate")


def feature_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Spearman correlations among the model's scalar features and the label to detect redundancy."""
    labelled_df = features.with_features(
        read_ads(spark, data_dir).filter(is_labelled()), read_patterns(spark, data_dir)
    )
    encoded_columns = {
        "upper_ratio_letters": F.coalesce("upper_ratio_letters", F.lit(0.0)),
        "has_company_logo": F.col("has_company_logo").eqNullSafe("t"),
        "nohtml_benefits": F.col("nohtml_benefits") == "true",
        "label": encode_label(),
    }
    return spearman_matrix(
        labelled_df.withColumns(encoded_columns), (*SCALARS, "label")
    )


def fraud_description_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untruncated descriptions of the 20 fraudulent ads with the lowest IDs."""
    return profile.preview(
        features.fill_missing_text(_read_archive(spark, data_dir)),
        ["description"],
        is_fraud(),
    )


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, spam phrase, logo, uppercase and markup features for fraudulent and genuine ads."""
    return profile.feature_summary(
        features.with_features(
            read_ads(spark, data_dir), read_patterns(spark, data_dir)
        )
    )


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each value of department, industry and the other categorical columns."""
    return profile.category_rates(_read_archive(spark, data_dir))


def location_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud counts and rates by country, state and city."""
    return profile.location_rates(_read_archive(spark, data_dir))


def label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V between the label and each flag or categorical column."""
    return profile.label_association(_read_archive(spark, data_dir))


def length_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, 99th percentile, min, max and mean of each length column by class."""
    return profile.length_quantiles(_read_archive(spark, data_dir))


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads by class in 50-word buckets to evaluate the thresholds of the two length flags."""
    return profile.word_count_histogram(_read_archive(spark, data_dir))


def company_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad counts, distinct title and location counts, and fraud statistics per company."""
    return profile.company_stats(_read_archive(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges of the model's continuous features for each bin count in the tuning grid."""
    features_df = read_ads(spark, data_dir).withColumns(features.numeric_features())
    return bin_edges(
        features_df, ("upper_ratio_letters", "tags_ratio", "upper_wc"), BINS
    )
