import re
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, StandardScaler
from pyspark.sql import functions as F

from adscreen.functions.batches import WordBatch, WordLookups
from adscreen.functions.text import full_description, split_words
from adscreen.operators import distributed, sampling
from adscreen.operators.context_tagger import OPEN_TAGS, ContextTagger
from adscreen.operators.perceptron_tagger import FEATURES
from adscreen.operators.phrases import annotate_text, with_phrase_bag
from adscreen.operators.vocabulary import Vocabulary
from adscreen.operators.words import Dictionaries
from adscreen.queries import text
from adscreen.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows

EXPECTED_POS_PATTERNS = {1: "J+N", 2: "N+N", 3: "V+N", 4: "N", 5: "V+N+J+N", 6: "V+J+N"}


def test_extracts_expected_phrases_from_sentence():
    sentence = "manage large teams and build product new design good health plan"
    batch = WordBatch.from_texts(
        pa.array([sentence, "", " \t"]),
        WordLookups(made_up.LEMMAS, made_up.TAGS, set()),
    )
    expected_in_rule_order = [
        *("large team", "new design", "good health"),
        "health plan",
        "build product",
        *("team", "product", "design", "health", "plan"),
        "build product new design",
        "manage large team",
    ]
    assert batch.phrases().to_pylist() == [expected_in_rule_order, [], []]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("NNJVx", max_size=25), max_size=6))
def test_run_based_chunking_matches_regex_scan(tag_sequences):
    lookups = WordLookups({}, {"n": "NN", "j": "JJ", "v": "VB", "x": "NNS"}, set())
    batch = WordBatch.from_texts(
        pa.array([" ".join(tags).lower() for tags in tag_sequences], pa.string()),
        lookups,
    )
    expected = [
        [
            {
                "rule_no": rule_no,
                "start_pos": match.start(),
                "phrase": " ".join(match[0].lower()),
            }
            for rule_no, pattern in EXPECTED_POS_PATTERNS.items()
            for match in re.finditer(pattern, tags)
        ]
        for tags in tag_sequences
    ]
    assert batch.chunks().to_pylist() == expected
    assert list(map(dict, batch.bag().to_pylist())) == [
        Counter(m["phrase"] for m in matches) for matches in expected
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_tokenization_matches_split_words_with_and_without_broadcast(
    spark, empty_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("adscreen.operators.words.BROADCAST_BYTES", broadcast_bytes)
    code_points = [
        *range(0x250),
        *range(0x370, 0x530),
        *range(0x2000, 0x2070),
        *range(0x3040, 0x3100),
        0x1D49C,
        0x1F680,
    ]
    code_points += [0xA7C1, 0x2EBF0, 0x31350]
    texts = [f"A{chr(code_point)}b {chr(code_point)}" for code_point in code_points] + [
        "ΟΔΟΣ ΣΟΦΟΣ, Σ ΑΣ\vΑ",
        "İI",
        None,
    ]
    texts_df = spark.createDataFrame(zip(texts), "text string")
    annotated_df = annotate_text(
        texts_df, F.col("text"), Dictionaries.read(spark, empty_dir), "lemmas"
    )
    for row in annotated_df.withColumn("words", split_words(F.col("text"))).collect():
        assert row.lemmas == (row.words or []), repr(row.text)


@pytest.fixture(scope="module")
def bags(spark, awkward_dir):
    return with_phrase_bag(
        read_table(spark, awkward_dir, "job_ads"), Dictionaries.read(spark, awkward_dir)
    ).cache()


def test_capped_vocabulary_keeps_top_phrases_and_counts_others_as_unknown(bags):
    bags_by_ad = {row.ad_id: row.bag for row in bags.collect()}
    occurrences = sum(map(Counter, bags_by_ad.values()), Counter())
    expected = sorted(occurrences, key=lambda phrase: (-occurrences[phrase], phrase))[
        :150
    ]
    vocabulary = Vocabulary.learn(bags, len(bags_by_ad), max_size=150)
    assert [
        row.phrase for row in vocabulary.table.orderBy("slot").collect()
    ] == expected
    for row in vocabulary.with_weights(bags).collect():
        assert row.slots == [
            slot
            for slot, phrase in enumerate(expected)
            if phrase in bags_by_ad[row.ad_id]
        ]
        assert row.unknown_matches == sum(
            n for phrase, n in bags_by_ad[row.ad_id].items() if phrase not in expected
        )


def test_phrases_below_cutoff_are_not_sorted_or_materialized(bags, monkeypatch):
    materialize_spy = Mock(wraps=distributed.materialize)
    monkeypatch.setattr(distributed, "materialize", materialize_spy)
    cutoff = (
        Vocabulary.learn(bags, bags.count(), max_size=150)
        .table.agg(F.min("occurrences"))
        .first()[0]
    )
    materialized_counts = [
        row.occurrences for row in materialize_spy.call_args.args[0].collect()
    ]
    assert min(materialized_counts) == cutoff > 1
    assert len(materialized_counts) > 150


def test_weighted_statistics_match_mllib_on_oversampled_rows(bags):
    labelled_df = bags.where("fraudulent IN ('t', 'f')")
    oversampled_df = sampling.rebalance(labelled_df, 4)
    vocabulary = Vocabulary.learn(
        labelled_df, oversampled_df.count(), sampling.copies(4)
    )
    assert_same_rows(
        vocabulary.table, Vocabulary.learn(oversampled_df, oversampled_df.count()).table
    )

    vocabulary_pdf = vocabulary.table.orderBy("slot").toPandas()
    terms_df = oversampled_df.selectExpr(
        "flatten(transform(map_entries(bag), e -> array_repeat(e.key, e.value))) AS terms"
    )
    stages = [
        CountVectorizerModel.from_vocabulary(
            list(vocabulary_pdf.phrase), "terms", "counts"
        ),
        IDF(minDocFreq=5, inputCol="counts", outputCol="weights"),
        StandardScaler(inputCol="weights", outputCol="scaled"),
    ]
    _, idf, scaler = Pipeline(stages=stages).fit(terms_df).stages
    np.testing.assert_allclose(vocabulary_pdf.idf, idf.idf.toArray(), atol=1e-12)
    np.testing.assert_allclose(
        vocabulary_pdf.deviation, scaler.std.toArray(), atol=1e-12
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_pretrained_tagger_matches_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feature_weights = defaultdict(Counter)
    for row in read_table(spark, data_dir, "tagger_weights").collect():
        feature_weights[row.feature, row.value][row.tag] += row.weight
    all_tags = sorted({tag for weights in feature_weights.values() for tag in weights})
    tagged_table = text.contextual_pos_tagging(spark, data_dir).toArrow()
    assert_same_rows(
        tagged_table.drop("tags"), text.lemmatize_ads(spark, data_dir).drop("changed")
    )
    for row in tagged_table.to_pylist():
        lemmas, tags = row["lemmas"], ["", ""]
        for prev_lemma, lemma, next_lemma in zip(
            ["", *lemmas], lemmas, [*lemmas[1:], ""]
        ):
            scores = dict.fromkeys(all_tags, 0)
            for feature in zip(
                FEATURES,
                ("", lemma, lemma[-3:], prev_lemma, next_lemma, tags[-1], tags[-2]),
            ):
                for tag, weight in feature_weights.get(feature, {}).items():
                    scores[tag] += weight
            tags.append(max(scores, key=scores.get))
        assert row["tags"] == tags[2:]


def test_self_trained_tagger_counts_tags_that_differ_from_lexicon(spark, sample_dir):
    lexicon_tags_df = text.tag_parts_of_speech(spark, sample_dir).select(
        "ad_id", F.col("tags").alias("listed")
    )
    rows = (
        text.self_trained_pos_tagging(spark, sample_dir)
        .join(lexicon_tags_df, "ad_id", "full")
        .collect()
    )
    assert all(len(row.lemmas) == len(row.tags) == len(row.listed) for row in rows)
    assert (
        0 < sum(row.retagged for row in rows) < 0.2 * sum(len(row.tags) for row in rows)
    )


def test_context_tagger_disambiguates_nouns_and_verbs(spark, sample_dir, tmp_path):
    dictionaries = Dictionaries.read(spark, sample_dir)
    tagger = ContextTagger.train(
        read_table(spark, sample_dir, "job_ads"), full_description(), dictionaries
    )
    tagger.save(spark, f"{tmp_path}/tagger")
    texts = [
        "You will support the team",
        "With the support of our team",
        "You will team the project",
        "",
    ]
    texts_df = spark.createDataFrame(zip(texts), "text string")
    tagged_rows = (
        ContextTagger.load(spark, f"{tmp_path}/tagger")
        .tag(texts_df, F.col("text"), dictionaries)
        .collect()
    )
    assert [row.tags[2:3] for row in tagged_rows] == [["VB"], ["NN"], ["VB"], []]
    assert [row.retagged for row in tagged_rows] == [0, 1, 1, 0]


def test_context_tagger_recovers_tags_held_out_of_lexicon(spark, sample_dir):
    full_dictionaries = Dictionaries.read(spark, sample_dir)
    is_held_out = F.col("tag").isin(*OPEN_TAGS) & (F.crc32("lemma") % 10 == 0)
    expected_tags = dict(full_dictionaries.pos_lexicon.where(is_held_out).collect())
    partial_dictionaries = replace(
        full_dictionaries, pos_lexicon=full_dictionaries.pos_lexicon.where(~is_held_out)
    )
    train_df, test_df = sampling.train_test_split(
        read_table(spark, sample_dir, "job_ads")
    )

    def compute_accuracy(tagged_df) -> float:
        pairs = [
            pair
            for row in tagged_df.select("lemmas", "tags").collect()
            for pair in zip(*row)
        ]
        return np.mean(
            [
                expected_tags[lemma] == tag
                for lemma, tag in pairs
                if lemma in expected_tags
            ]
        )

    suffix_accuracy = compute_accuracy(
        annotate_text(
            test_df, full_description(), partial_dictionaries, "lemmas", "tags"
        )
    )
    tagger = ContextTagger.train(train_df, full_description(), partial_dictionaries)
    context_accuracy = compute_accuracy(
        tagger.tag(test_df, full_description(), partial_dictionaries)
    )
    assert context_accuracy > max(suffix_accuracy + 0.05, 0.85)
