"""Spam pattern matches per ad, and each pattern's precision and recall against the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.functions.labels import (
    class_count_aggregates,
    fraud_rate,
    is_fraud,
    is_genuine,
)
from adscreen.functions.spam import SpamPattern, matching_patterns, pattern_matches
from adscreen.functions.text import full_description
from adscreen.schema import LONG
from adscreen.sources.tables import create_small_df


def pattern_hits(ads: DataFrame, patterns: Sequence[SpamPattern]) -> DataFrame:
    """Return one row per ad and matching pattern, with its number of ``matches`` and the ``first_match``."""
    texts = ads.select("ad_id", full_description().alias("text"))
    hits = texts.select("ad_id", pattern_matches(F.col("text"), patterns).alias("hits"))
    # inline_outer keeps Spark from searching every text twice, once just to test for an empty array.
    return (
        hits.select("ad_id", F.inline_outer("hits"))
        .filter(F.col("pattern_no").isNotNull())
        .select(
            "ad_id",
            "pattern_no",
            F.size("found").alias("matches"),
            F.col("found")[0].alias("first_match"),
        )
    )


def pattern_precision(ads: DataFrame, patterns: Sequence[SpamPattern]) -> DataFrame:
    """Compute each pattern's precision, recall and per-class counts of matched and exclusively matched ads."""
    texts = ads.select("fraudulent", full_description().alias("text"))
    matched = texts.select(
        "fraudulent", matching_patterns(F.col("text"), patterns).alias("numbers")
    )
    is_exclusive_match = F.size("numbers") == 1
    counts = (
        matched.withColumn("pattern_no", F.explode_outer("numbers"))
        .groupBy("pattern_no")
        .agg(
            *class_count_aggregates(),
            F.count_if(is_exclusive_match & is_fraud()).alias("sole_fraud_ads"),
            F.count_if(is_exclusive_match & is_genuine()).alias("sole_genuine_ads"),
        )
    )
    pattern_numbers = create_small_df(
        ads.sparkSession,
        [(pattern.pattern_no,) for pattern in patterns],
        pattern_no=LONG,
    )
    fraud_total = ads.agg(F.count_if(is_fraud())).scalar()
    rates = {
        "hit_precision": fraud_rate(),
        "hit_recall": F.try_divide("fraud_ads", fraud_total),
    }
    return (
        pattern_numbers.join(counts, "pattern_no", "left").fillna(0).withColumns(rates)
    )
