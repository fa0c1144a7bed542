"""Synthetic test corpora. All text, addresses and credentials are fictitious."""

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
VOCABULARY = [first + second for first in ["", *_SYLLABLES] for second in _SYLLABLES]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "two words",
    "İstanbul\u00a0Straße 🚀 チーム",
    "\0",
    "x" * 50_000,
)
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "count",
    "digest",
    "edits",
    "epoch",
    "group",
    "host",
    "kept",
    "leaks",
    "node",
    "profile",
    "queue",
    "rank",
    "row",
    "score",
    "shard",
    "size",
    "spans",
    "target",
    "template",
    "weight",
    "words",
    "wrapper",
    "_salt",
)


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies, as in natural language."""
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random vocabulary words."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in COLLIDING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame coalesced to three partitions, with ``COLLIDING_COLUMNS`` added."""
    return with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )
