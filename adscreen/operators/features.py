"""Per-ad features. These are plain projections, so they work on both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions import text
from adscreen.functions.keys import company_key
from adscreen.functions.labels import predict
from adscreen.functions.spam import DEFAULT_PATTERNS, SpamPattern, rule_score, spam_flag
from adscreen.schema import (
    CATEGORY_COLUMNS,
    FEATURE_SCHEMA,
    FILLED_COLUMNS,
    LONG_TEXT_COLUMNS,
)

LENGTH_COLUMNS = (
    "title_len",
    *[f"{name}_len" for name in LONG_TEXT_COLUMNS],
    "full_description_len",
)


def fill_missing_text(
    ads: DataFrame, columns: Sequence[str] = FILLED_COLUMNS
) -> DataFrame:
    """Replace nulls with '' in the free-text and category columns. Title, salary and flags are left as is."""
    return ads.fillna("", subset=list(columns))


@lru_cache(maxsize=8)
def _feature_columns(
    _context: SparkContext, patterns: tuple[SpamPattern, ...]
) -> dict[str, Column]:
    """Build the feature expressions.

    They are cached because they are slow to build and every micro-batch needs them. The cache is keyed
    by SparkContext because the expressions are bound to its JVM.
    """
    full_text = F.col("full_description")
    is_short, is_ultra_short = text.short_flags(text.word_count(full_text))
    return {
        "short_description": is_short,
        "ultra_short_description": is_ultra_short,
        "upper_ratio_letters": text.uppercase_ratio(full_text),
        "tags_ratio": text.tag_ratio(full_text),
        "spamwords": spam_flag(full_text, patterns),
        "upper_wc": text.uppercase_word_count(full_text),
        "nohtml_benefits": text.no_html_lists(),
        "company_id": company_key(),
    }


def with_features(
    ads: DataFrame, patterns: Sequence[SpamPattern] = DEFAULT_PATTERNS
) -> DataFrame:
    """Add ``full_description``, its text features, the HTML list flag and the company ID to raw ads."""
    feature_cols = _feature_columns(ads.sparkSession.sparkContext, tuple(patterns))
    return ads.withColumn("full_description", text.full_description()).withColumns(
        feature_cols
    )


def ad_features(
    ads: DataFrame, patterns: Sequence[SpamPattern] = DEFAULT_PATTERNS
) -> DataFrame:
    """Build the feature table with the columns of ``FEATURE_SCHEMA``. The input must have an ``ad_id``."""
    return with_features(ads, patterns).select(*FEATURE_SCHEMA.names)


def text_measures(ads: DataFrame) -> DataFrame:
    """Return ``ad_id`` and the counts used to derive the length flags and the uppercase and tag ratios."""
    metrics = (
        text.word_count,
        text.nonspace_length,
        text.uppercase_length,
        text.tag_char_count,
    )
    return ads.select(
        "ad_id",
        *[metric(text.full_description()).alias(metric.__name__) for metric in metrics],
    )


def with_rule_score(
    ads: DataFrame, patterns: Sequence[SpamPattern] = DEFAULT_PATTERNS
) -> DataFrame:
    """Add the scalar features and the rule-based baseline ``score`` and 0/1 ``prediction``. Needs no training."""
    features = with_features(ads, patterns).drop("full_description")
    return features.withColumns(
        {"score": rule_score(), "prediction": predict(rule_score())}
    )


def with_field_lengths(ads: DataFrame) -> DataFrame:
    """Add :data:`LENGTH_COLUMNS`, in code points. A null title has a null length; other nulls have length 0.

    The length of the profiling text is summed from its parts to avoid building the full string.
    """
    text_lengths = {
        f"{name}_len": F.length(text.or_empty(name)) for name in LONG_TEXT_COLUMNS
    }
    other_fields_length = F.length(
        text.full_description(("department", *CATEGORY_COLUMNS))
    )
    total_length = sum(
        text_lengths.values(), other_fields_length + len(LONG_TEXT_COLUMNS)
    )
    return ads.withColumns(
        {
            "title_len": F.length("title"),
            **text_lengths,
            "full_description_len": total_length,
        }
    )


def numeric_features() -> dict[str, Column]:
    """Return expressions that compute the high-cardinality features from raw ads as non-null doubles."""
    full_text = text.full_description()
    return {
        "word_count": text.word_count(full_text).cast("double"),
        "upper_ratio_letters": F.coalesce(text.uppercase_ratio(full_text), F.lit(0.0)),
        "tags_ratio": text.tag_ratio(full_text),
        "upper_wc": text.uppercase_word_count(full_text).cast("double"),
    }
