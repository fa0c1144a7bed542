import os
import random
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adscreen.llm import token_tree
from adscreen.llm.token_counts import Tokenizer, apply_edits, index_tokens
from adscreen.llm.token_tree import TokenTree
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose
from tests.support import physical_plan

# Synthetic test vocabulary: every single byte, plus all byte pairs over a small alphabet.
_TOKENS = [bytes([byte]) for byte in range(256)] + [
    bytes(pair) for pair in product(b"al1 '\n", repeat=2)
]
SMALL_TOKENIZER = Tokenizer({token: rank for rank, token in enumerate(_TOKENS)})
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"al1  '\n.é🚀", "'ll", " a" * 30]), max_size=60
).map("".join)


def make_reference_counter(tokenizer: Tokenizer):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def small_counters():
    return SMALL_TOKENIZER.open(), make_reference_counter(SMALL_TOKENIZER)


@settings(deadline=None, max_examples=400, database=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 80), EDGE_CASE_TEXT_STRATEGY),
        max_size=8,
    ),
    st.sampled_from([1, 2, 32]),
)
def test_incremental_counts_match_full_reencoding(
    small_counters, text, edits, leaf_pieces
):
    encoder, count_tokens = small_counters
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_tree, "LEAF_PIECES", leaf_pieces)
        tree = TokenTree.build(text, *encoder)
        for start_fraction, length, replacement in edits:
            start = round(start_fraction * len(text))
            removed_chars = min(length, len(text) - start)
            text = text[:start] + replacement + text[start + removed_chars :]
            tree = TokenTree.from_bytes(tree.to_bytes())
            tree.update(text, start, removed_chars, *encoder)
            assert (tree.n_tokens, tree.chars[1]) == (count_tokens(text), len(text))


def test_edit_to_long_text_reencodes_only_a_small_span():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    tokenizer = Tokenizer.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    encoder = tokenizer.open()
    text = prose(random.Random(0), 100_000)
    tree = TokenTree.build(text, *encoder)
    text = f"{text[:200_000]}<|endoftext|>{text[200_003:]}"
    assert tree.update(text, 200_000, 3, *encoder) < 500
    assert tree.n_tokens == make_reference_counter(tokenizer)(text)


def test_applies_edge_case_edits_to_stored_index_without_shuffle(
    spark, tmp_path, capsys
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "all a'll")]
    index_tokens(documents(spark, rows), SMALL_TOKENIZER).write.parquet(
        f"{tmp_path}/index"
    )
    edits = "array(struct(-5, 6, 'al'), NULL, struct(NULL, 1, 'lost'), struct(99999, NULL, ' 1'), struct(1, 1, NULL))"
    index_df = spark.read.parquet(f"{tmp_path}/index").drop("edits")
    updated_df = apply_edits(
        index_df.selectExpr(
            "*", "text AS old", "n_tokens AS old_tokens", f"{edits} AS edits"
        ),
        SMALL_TOKENIZER,
    )
    assert "Exchange" not in physical_plan(updated_df, capsys)
    count_tokens = make_reference_counter(SMALL_TOKENIZER)
    updated_rows = updated_df.collect()
    assert len(updated_rows) == len(rows)
    for row in updated_rows:
        assert row.text == f"a{(row.old or '')[1:]} 1"
        assert (row.old_tokens, row.n_tokens) == (
            count_tokens(row.old),
            count_tokens(row.text),
        )
    unedited_df = apply_edits(
        index_df.filter("text IS NULL").selectExpr("*", "NULL AS edits"),
        SMALL_TOKENIZER,
    )
    assert unedited_df.select("text", "n_tokens", "reencoded_chars").collect() == [
        (None, 0, 0)
    ]
    assert index_tokens(documents(spark, []), SMALL_TOKENIZER).collect() == []
