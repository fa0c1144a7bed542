import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adscreen.llm import words
from adscreen.llm.sums import sum_over_texts

TEXTS_STRATEGY = st.lists(
    st.text("aAb1 \t\n\v\0é\u00a0’🚀.", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_whitespace_tokens_match_python_split_and_map_one_to_one_to_hashes(texts):
    tokens = words.tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    expected_flat = [word.decode() for text_words in expected for word in text_words]
    assert (tokens.counts.tolist(), tokens.strings().to_pylist()) == (
        list(map(len, expected)),
        expected_flat,
    )
    assert (
        len(set(tokens.hashes()))
        == len(set(expected_flat))
        == len(set(zip(expected_flat, tokens.hashes())))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation(texts):
    expected = [word for text in texts for word in re.findall(r"[\w🚀]+", text.lower())]
    assert (
        words.tokenize_alphanumeric(pa.array(texts)).strings().to_pylist() == expected
    )


def test_long_words_are_hashed_without_truncation():
    assert (
        len(
            set(
                words.tokenize_whitespace(
                    pa.array([f"{'a' * 999}b {'a' * 999}c {'a' * 999}"])
                ).hashes()
            )
        )
        == 3
    )


def test_batches_cover_every_text_exactly_once():
    texts = pa.array(["x" * 400_000, None, "y" * 900_000, "", "z"])
    batches = list(words.steps(texts))
    assert len(batches) > 1
    assert pa.concat_arrays(batches) == texts.fill_null("")


def test_arrays_are_summed_across_partitions(spark):
    def accumulate_lengths(acc, texts):
        np.add.at(acc, (0, [len(text) for text in texts.to_pylist()]), 1)

    docs = spark.range(0, 2000, 1, 3).selectExpr("repeat('x', int(id % 1000)) AS text")
    assert sum_over_texts(docs, (2, 1000), accumulate_lengths).tolist() == [
        [2] * 1000,
        [0] * 1000,
    ]
