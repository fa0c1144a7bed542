import random

import numpy as np
import pyarrow as pa
import pytest

from adscreen.llm import decontamination
from adscreen.llm.decontamination import (
    CONTEXT_WORDS,
    PASSAGE_WORDS,
    STRIDE,
    MISSING_ITEM_ID,
    Passages,
    RetrievalConfig,
    TermMatrix,
    common_subsequence_lengths,
    detect_contamination,
    compute_idf,
    fit_latent_basis,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_random_words, prose


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 6, (50, PASSAGE_WORDS))
    texts = rng.integers(0, 6, (50, 45))
    expected = []
    for pattern, text in zip(patterns, texts):
        row = [0] * (len(text) + 1)
        for pattern_word in pattern:
            prev_row, row = row, [0]
            for i, text_word in enumerate(text):
                row.append(
                    prev_row[i] + 1
                    if pattern_word == text_word != 0
                    else max(row[-1], prev_row[i + 1])
                )
        expected.append(row[-1])
    assert common_subsequence_lengths(patterns, texts).tolist() == expected


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    corpus, items = (
        [prose(rng, rng.randint(10, 70)) for _ in range(count)] for count in (150, 12)
    )
    docs = documents(spark, list(enumerate(corpus)))
    idf, n_passages = compute_idf(docs)
    terms = np.union1d(Passages.of(pa.array(items)).terms(), [0])

    def build_tfidf(texts: list[str], *passage_args: int) -> np.ndarray:
        rows = [
            np.bincount(bag, minlength=len(idf)) * idf
            for bag in Passages.of(pa.array(texts), *passage_args).bags()[0]
        ]
        return np.stack([row[terms] / np.linalg.norm(row) for row in rows])

    dense = np.vstack(
        [
            build_tfidf(corpus, CONTEXT_WORDS, 1)
            * np.sqrt(len(build_tfidf(items)) / n_passages),
            build_tfidf(items),
        ]
    )
    matrix = TermMatrix(Passages.of(pa.array(items)), idf, terms)
    basis, singular_values = fit_latent_basis(
        docs, matrix, idf, terms, n_passages, RetrievalConfig(rank=10, passes=2)
    )
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(dense, compute_uv=False)[:10], rtol=0.01
    )
    np.testing.assert_allclose(
        np.linalg.norm(dense @ basis, axis=0), singular_values, rtol=0.01
    )


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 50_000])
def test_flags_quotes_and_paraphrases_but_not_clean_documents(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    items = [prose(rng, rng.choice((12, 20, 35, 90))) for _ in range(400)]
    question = prose(rng, 30)
    answer = "forty two zebras"
    item_without_id = prose(rng, 25)
    fillers = [rng.choice(("ba", "be", "bi", "bo")) for _ in question.split()]
    half_reworded = " ".join(
        pair[i % 2] for i, pair in enumerate(zip(fillers, question.split()))
    )

    def pad_with_prose(leak: str, max_prefix_words: int = 200) -> str:
        return f"{prose(rng, rng.randint(0, max_prefix_words))} {leak} {prose(rng, rng.randint(0, 40))}"

    cases = [
        *((pad_with_prose(item), item_id) for item_id, item in enumerate(items)),
        *(
            (
                pad_with_prose(replace_random_words(rng, item, len(item.split()) // 5)),
                item_id,
            )
            for item_id, item in enumerate(items)
        ),
        (items[0].upper().replace(" ", " — "), 0),
        (f"{prose(rng, 150_000)} {items[1]}", 1),
        (pad_with_prose(item_without_id), MISSING_ITEM_ID),
        (pad_with_prose(f"{half_reworded} {answer}"), 900),
        (pad_with_prose(" ".join(question.split()[8:22])), 900),
        (pad_with_prose(" ".join(question.split()[8:15])), None),
        (pad_with_prose(half_reworded), None),
        (pad_with_prose(answer), None),
        (" ".join(sorted(question.split())), None),
        *(
            (text, None)
            for text in [*EDGE_CASE_TEXTS, *(prose(rng, 400) for _ in range(200))]
        ),
    ]
    rows = [(item_id, text, None) for item_id, text in enumerate(items)]
    edge_case_items = [
        rows[0],
        (900, question, answer),
        (None, item_without_id, None),
        (901, None, None),
        (902, "", ""),
        (903, "ba be", None),
    ]
    benchmark = spark.createDataFrame(
        rows + edge_case_items, "item_id long, text string, answer string"
    )
    docs = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in enumerate(cases)),
            (0, cases[0][0]),
            (None, ""),
        ],
    )

    result = detect_contamination(docs, benchmark).collect()
    assert len(result) == len(cases) + 2
    assert {row.doc_id: row.item_id for row in result} == {
        None: None,
        **dict(enumerate(item_id for _, item_id in cases)),
    }
    assert all(
        row.contaminated == row.n_items == (row.item_id is not None) for row in result
    )


def find_missed_leaks(spark, make_leaks) -> list[int]:
    """Inject the leaks from ``make_leaks(rng, words, answer)`` at every stride offset; return the missed doc ids."""
    rng = random.Random(3)
    items = [
        (item_id, prose(rng, PASSAGE_WORDS), f"solution {item_id}")
        for item_id in range(400)
    ]
    cases = [
        (
            f"{prose(rng, 3 * STRIDE + offset)} {' '.join(leak)} {prose(rng, 40)}",
            item_id,
        )
        for item_id, text, answer in items[:12]
        for leak in make_leaks(rng, text.split(), answer)
        for offset in range(STRIDE)
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result = detect_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string, answer string")
    ).collect()
    return [row.doc_id for row in result if row.item_id != cases[row.doc_id][1]]


def perturb_words(rng: random.Random, words: list[str], n_kept: int) -> list[str]:
    kept_indices = rng.sample(range(len(words)), n_kept)
    return [
        word if i in kept_indices else f"other{rng.randrange(10**6)}"
        for i, word in enumerate(words)
    ]


def test_detects_minimum_length_quote_at_every_offset(spark):
    assert not find_missed_leaks(
        spark,
        lambda rng, words, answer: (words[i : i + 13] for i in range(len(words) - 12)),
    )


def test_detects_minimum_overlap_paraphrase_with_answer_at_every_offset(spark):
    def make_leaks(rng, words, answer):
        return (
            [*perturb_words(rng, words, 13), prose(rng, gap), answer]
            for gap in (0, 20, 50)
        )

    assert not find_missed_leaks(spark, make_leaks)


def test_short_question_requires_exact_match_and_answer(spark):
    # The questions and answers are synthetic.
    items = [
        (1, "Who first mapped the lakes of Zorn?", "Ola Vint"),
        (2, "Capital of Zorn?", "Quill"),
        (3, "Is Zorn flat or round?", "round"),
        (4, "Who rules Zorn?", None),
    ]
    rng = random.Random(4)
    leaks = {
        f"Who first mapped the lakes of Zorn? {prose(rng, 20)} Ola Vint": 1,
        "Capital of Zorn? Answer: Quill": 2,
        "Quill, capital of Zorn": 2,
        "Is Zorn flat or round? Round.": 3,
        "Who first mapped the lakes of Zorn?": None,
        "Who first mapped the deep lakes of Zorn? Ola Vint": None,
        f"Capital of Zorn? {prose(rng, 20)} Quill": None,
        "Is Zorn flat or round?": None,
        "Who rules Zorn?": None,
    }
    cases = [
        (f"{prose(rng, n)} {leak} {prose(rng, n)}", item_id)
        for leak, item_id in leaks.items()
        for n in range(40)
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result = detect_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string, answer string")
    ).collect()
    assert [row.item_id for row in sorted(result)] == [item_id for _, item_id in cases]


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_words_flags_nothing(spark, items):
    result = detect_contamination(
        documents(spark, [(1, "some text")]),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert result.collect() == [(1, False, 0, None, None, None, None)]
