"""Tests for URL filtering. All hostnames are fictitious."""

import math
import random
from itertools import pairwise, product

import pytest

from adscreen.llm.production import URL_RULES
from adscreen.llm.segmentation import viterbi
from adscreen.llm.url_filter import classify_urls
from tests.llm.made_up import with_colliding_columns


def make_pages_df(spark, urls):
    return with_colliding_columns(
        spark.createDataFrame(
            list(enumerate(urls)), "page_id long, url string"
        ).coalesce(2)
    )


def make_corpus_df(spark, *texts):
    return spark.createDataFrame(list(zip(texts)), "text string").coalesce(1)


def test_viterbi_finds_optimal_segmentation():
    rng, unknown_log_prob = random.Random(0), -9.0
    log_probs = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.uniform(-9, -1)
        for _ in range(12)
    }

    def score(segments: list[str]) -> float:
        return sum(
            max(
                log_probs.get(segment, -math.inf),
                unknown_log_prob - (len(segment) - 1) * math.log(10),
            )
            for segment in segments
        )

    for name in ("".join(rng.choices("abcd", k=8)) for _ in range(50)):
        all_boundaries = (
            [0, *(i for i, is_boundary in enumerate(flags, 1) if is_boundary), 8]
            for flags in product((0, 1), repeat=7)
        )
        best_score = max(
            score([name[start:end] for start, end in pairwise(boundaries)])
            for boundaries in all_boundaries
        )
        segments = viterbi(name, log_probs, unknown_log_prob)
        assert ("".join(segments), score(segments)) == (name, pytest.approx(best_score))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, cluster_plans):
    cases = {
        "https://A.Example.COM/en/x?q=/fr/#top": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://garden.test/{'tools' * 5000}": (
            "garden.test",
            f"/{'tools' * 5000}",
            None,
            "allow",
        ),
        "http://luckyspinbonus.test/": ("luckyspinbonus.test", "/", None, "block"),
        "http://gardenroads.test/": ("gardenroads.test", "/", None, "allow"),
    }
    training_urls = [
        f"http://{name}{n}.test/"
        for name in (
            "luckyspincasino",
            "pokerbonus",
            "gardentools",
            "citynews",
            "cityroads",
        )
        for n in range(9)
    ]
    corpus = make_corpus_df(spark, "Lucky spin, bonus! City garden tools.", None, "")
    actual = (
        classify_urls(
            make_pages_df(spark, [*cases, *training_urls, *cases]), corpus, URL_RULES
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in actual[: len(cases)] + actual[-len(cases) :]] == list(
        cases.values()
    ) * 2
    assert [row.host_words for row in actual[-2:]] == [
        "lucky spin bonus test",
        "garden roads test",
    ]


def test_block_probability_matches_hand_computed_value(spark):
    reviews = [
        ("x://red.red/", True),
        ("x://blue/red", False),
        ("x://bluered/", False),
        ("x://green/", None),
    ]
    reviewed_df = spark.createDataFrame(reviews, "url string, blocked boolean")
    classified_df = classify_urls(
        make_pages_df(spark, ["x://redredblue.green/"]),
        make_corpus_df(spark, "red blue green"),
        reviewed=reviewed_df,
    )
    odds = 2 / 3 * (2 / 4) / (2 / 7) * (1 / 4) / (3 / 7)
    assert classified_df.first().block_probability == pytest.approx(odds / (1 + odds))


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_corpus_df(spark)).collect() == []
    )
