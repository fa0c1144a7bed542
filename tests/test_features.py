import re

import pytest
from pyspark.sql import functions as F

from adscreen.functions import text
from adscreen.functions.keys import compact_key, content_digest
from adscreen.functions.spam import SpamPattern, spam_flag
from adscreen.operators.features import ad_features, text_measures
from adscreen.schema import FEATURE_SCHEMA, LONG_TEXT_COLUMNS
from tests.made_up import company_id
from tests.support import make_input_df


def make_single_ad_df(spark, *texts):
    return make_input_df(
        spark, "job_ads", [{"ad_id": 1, **dict(zip(LONG_TEXT_COLUMNS, texts))}]
    )


@pytest.mark.parametrize(
    ("texts", "measures", "features"),
    [
        (
            ("ACME", "Click here", "<li>SQL</li>", None),
            (5, 25, 8, 4),
            (0.32, 0.8, 1, 3, "false"),
        ),
        ((None, None, None, None), (4, 0, 0, 0), (None, 0.0, 0, 0, "true")),
        ((None, "right now", "<ul>", "<li>"), (5, 16, 0, 4), (0.0, 0.8, 0, 0, "true")),
        (("ÉÉ", "RIGHT NOW", None, None), (5, 10, 8, 0), (0.8, 0.0, 1, 2, "true")),
        (("", "aB\tC d\nE", "", "<UL>"), (5, 11, 5, 2), (5 / 11, 0.4, 0, 3, "true")),
    ],
)
def test_ad_features_match_hand_computed_values(spark, texts, measures, features):
    ads_df = make_single_ad_df(spark, *texts)
    assert text_measures(ads_df).first()[1:] == measures
    feature_columns = (
        "upper_ratio_letters",
        "tags_ratio",
        "spamwords",
        "upper_wc",
        "nohtml_benefits",
    )
    assert tuple(ad_features(ads_df).select(*feature_columns).first()) == features


def test_ad_features_match_declared_schema(spark):
    assert (
        ad_features(make_single_ad_df(spark)).schema.simpleString()
        == FEATURE_SCHEMA.simpleString()
    )


def test_length_flag_thresholds_are_100_and_300_words(spark):
    word_counts_df = spark.createDataFrame([(99,), (100,), (299,), (300,)], "words int")
    flags = word_counts_df.select(*text.short_flags(F.col("words"))).collect()
    assert list(map(tuple, flags)) == [(1, 1), (1, 0), (1, 0), (0, 0)]


def test_legacy_uppercase_word_count_is_one(spark):
    assert (
        spark.range(1)
        .select(text.uppercase_word_count(F.lit("A B c"), legacy=True))
        .first()[0]
        == 1
    )


@pytest.mark.parametrize("profile", ["Acme", "Acme ", "\t", "🚀"])
def test_company_id_is_null_only_for_blank_profile(spark, profile):
    assert ad_features(
        make_single_ad_df(spark, profile)
    ).first().company_id == company_id(profile)
    assert (
        ad_features(make_single_ad_df(spark, " " * (len(profile) - 1)))
        .first()
        .company_id
        is None
    )


@pytest.mark.parametrize(
    "regex", ["ab", r"a\s*\w*\s*b", r"\w*ab\s*", "a.b", "^b|c$", r"a\d+", "[ac]{2}"]
)
def test_spam_flag_matches_python_regex_search(spark, regex):
    texts = ["", "AB", "a b", "a x b", "a x y b", "b a", "a1", "ca", "a\vxyz\n\nb"]
    flag = spam_flag(F.col("text"), [SpamPattern(1, regex)])
    rows = spark.createDataFrame(zip(texts), "text string").select(flag).collect()
    assert [row[0] for row in rows] == [
        int(bool(re.search(regex, value.lower()))) for value in texts
    ]


def test_compact_keys_are_unique_and_bounded_in_length(spark):
    values_df = spark.createDataFrame(
        zip(["", "a", "a" * 63, "a" * 64, "a" * 5000, "a" * 5000 + "b"]), "value string"
    )
    with_digests_df = values_df.union(values_df.select(F.sha2("value", 256)))
    keys = [
        key for (key,) in with_digests_df.select(compact_key(F.col("value"))).collect()
    ]
    assert len(set(keys)) == 12
    assert max(map(len, keys)) == 64


def test_content_digest_distinguishes_field_boundaries_and_null_from_empty(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        ("-", "ab"),
        ("1:a", "b"),
    ]
    digests_df = spark.createDataFrame(pairs, "a string, b string").select(
        content_digest([F.col("a"), F.col("b")])
    )
    assert digests_df.distinct().count() == len(pairs)
