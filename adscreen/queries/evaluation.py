"""Queries that evaluate rules and individual features as fraud detection baselines."""

from pyspark.sql import DataFrame, SparkSession

from adscreen.functions.labels import share
from adscreen.functions.text import or_empty
from adscreen.operators import metrics, spam_evidence
from adscreen.operators.features import numeric_features, with_rule_score
from adscreen.schema import STRING
from adscreen.sources.tables import read_ads, read_patterns, create_small_df


def _rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_score(read_ads(spark, data_dir), read_patterns(spark, data_dir))


def _fill_missing_features(
    metrics_df: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Return one row per numeric feature, even if there are no labelled ads."""
    feature_names_df = create_small_df(
        metrics_df.sparkSession, zip(numeric_features()), feature=STRING
    )
    return (
        feature_names_df.join(metrics_df, "feature", "left")
        .fillna(0, subset=count_columns)
        .select("feature", *count_columns, *metrics.AREAS)
    )


def spam_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first matched text for each ad and matching spam pattern."""
    return spam_evidence.pattern_hits(
        read_ads(spark, data_dir), read_patterns(spark, data_dir)
    )


def spam_pattern_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spam pattern's precision and recall, and count the ads matched only by that pattern."""
    return spam_evidence.pattern_precision(
        read_ads(spark, data_dir), read_patterns(spark, data_dir)
    )


def rule_scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and AUCs of the rule-based score, the baseline that a model must beat."""
    return metrics.evaluate(_rule_scores(spark, data_dir), "score").drop("thresholds")


def rule_errors_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based score by industry, including false positive and false negative rates."""
    scored_df = _rule_scores(spark, data_dir).withColumn(
        "industry", or_empty("industry")
    )
    metrics_df = metrics.evaluate(
        scored_df, "score", by=["industry"], few_scores=True
    ).drop("thresholds")
    return metrics_df.withColumns(
        {"false_alarm_rate": share("fp", "tn"), "miss_rate": share("fn", "tp")}
    )


def feature_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC and precision-recall AUCs of each numeric feature used alone as a fraud score."""
    return _fill_missing_features(
        metrics.evaluate_features(read_ads(spark, data_dir), numeric_features()),
        ["thresholds"],
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUCs from :func:`feature_curve_areas` using at most 1,000 thresholds per feature."""
    metrics_df = metrics.estimate_feature_areas(
        read_ads(spark, data_dir), numeric_features()
    )
    return _fill_missing_features(metrics_df, ["ads", "thresholds"])


def score_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC and precision-recall points for the uppercase ratio as a fraud score, for threshold tuning."""
    scored_df = read_ads(spark, data_dir).withColumn(
        "score", numeric_features()["upper_ratio_letters"]
    )
    return metrics.curve_points(scored_df, "score")
