"""Test that workers process text in size-limited sub-batches, regardless of text length and input batch size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adscreen.operators import phrases
from adscreen.operators.words import Dictionaries
from adscreen.sources.tables import create_stub_table


@pytest.fixture(scope="module")
def dictionaries(spark):
    tables = {
        "lemma_forms": [("plans", "plan")],
        "pos_lexicon": [("the", "DT")],
        "stop_words": [("the",)],
    }
    return Dictionaries(
        *(create_stub_table(spark, name, rows) for name, rows in tables.items())
    )


def test_long_texts_are_processed_in_small_sub_batches(spark, dictionaries):
    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        "repeat('the plans ', 20000 + int(id)) AS text"
    )
    outputs = {
        "beside": (
            "int",
            lambda batch: pa.array([batch.row_count] * batch.row_count, pa.int32()),
        ),
        "changed": ("int", lambda batch: batch.changed()),
    }
    rows = (
        phrases.map_words(texts_df, F.col("text"), dictionaries, outputs)
        .drop("text")
        .collect()
    )
    assert [row.changed for row in rows] == list(range(20_000, 20_040))
    assert max(row.beside for row in rows) <= 6


def test_results_align_with_input_rows_across_sub_batches(
    spark, dictionaries, monkeypatch
):
    monkeypatch.setattr(phrases, "BYTES_PER_STEP", 25)
    texts_df = spark.range(0, 30, 1, 1).selectExpr(
        "id % 5 AS n", "nullif(repeat('the plans ', int(id % 5)), '') AS text"
    )
    rows = phrases.annotate_text(
        texts_df, F.col("text"), dictionaries, "kept", "removed"
    ).collect()
    assert [(row.n, row.kept, row.removed) for row in rows] == [
        (n, ["plan"] * n, n) for n in range(5)
    ] * 6


def test_phrase_exceeding_sub_batch_size_is_not_split(spark, dictionaries, monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_PER_STEP", 25)
    texts_df = spark.range(20, 23, 1, 1).selectExpr("repeat('plans ', int(id)) AS text")
    rows = phrases.annotate_text(
        texts_df, F.col("text"), dictionaries, "chunks"
    ).collect()
    assert [tuple(row.chunks[0]) for row in rows] == [
        (2, 0, " ".join(["plan"] * n)) for n in range(20, 23)
    ]
