"""Word segmentation of concatenated names such as ``cheappills``, using Viterbi decoding over a unigram model.

The model is a DataFrame of any size. The substrings of each name are looked up with a join, so the
vocabulary never needs to be truncated.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.llm import words
from adscreen.operators.distributed import (
    constant_array,
    lookup_join,
    materialize_columns,
    with_row_key,
)

MAX_WORD_LENGTH = 24
# Probability floor for caller-supplied words, regardless of their corpus frequency.
KNOWN_WORD_PROBABILITY = 1e-3
# Floor on the corpus size for scoring out-of-vocabulary (OOV) words. Their probability starts at
# 1 / corpus size and is divided by 10 for each additional character.
_MIN_CORPUS_SIZE = 10**6


def viterbi(name: str, log_probs: dict[str, float], oov_log_prob: float) -> list[str]:
    """Return the most probable segmentation of a name.

    ``log_probs`` maps words to log probabilities; ``oov_log_prob`` applies to a one-character OOV word.
    """
    best = [(0.0, 0)]
    best_oov = (0.0, 0)
    for end in range(1, len(name) + 1):
        # Either extend the current OOV word or start a new one at this character.
        best_oov = max(
            (best_oov[0] - math.log(10) if end > 1 else -math.inf, best_oov[1]),
            (best[-1][0] + oov_log_prob, end - 1),
        )
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        splits = [
            (best[start][0] + log_probs[name[start:end]], start)
            for start in starts
            if name[start:end] in log_probs
        ]
        best.append(max([best_oov, *splits]))
    segments, end = [], len(name)
    while end:
        segments.append(name[best[end][1] : end])
        end = best[end][1]
    return segments[::-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.chunked_array(
            [
                words.tokenize_alphanumeric(texts).strings()
                for texts in words.steps(batch["text"])
            ]
        )
        yield pa.RecordBatch.from_arrays(
            pc.value_counts(tokens).flatten(), ["word", "count"]
        )


@dataclass(frozen=True)
class Unigrams:
    """Unigram model stored as ``table(word, log_probability)``.

    ``unknown`` is the log probability of a one-character OOV word.
    """

    table: DataFrame
    unknown: float

    @classmethod
    def learn(cls, corpus: DataFrame, known_words: Sequence[str] = ()) -> "Unigrams":
        """Fit the model from word counts in the corpus's ``text`` column. Null texts contribute no words."""
        partial_counts = corpus.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        counts = materialize_columns(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            corpus.count(),
        )
        total = counts.agg(F.sum("count")).first()[0] or 1
        known_word_probs = corpus.sparkSession.range(1, numPartitions=1).select(
            F.explode(constant_array(list(known_words), "string")),
            F.lit(KNOWN_WORD_PROBABILITY),
        )
        table = (
            counts.select("word", (F.col("count") / total).alias("probability"))
            .union(known_word_probs)
            .filter(F.length("word") <= MAX_WORD_LENGTH)
            .select("word", F.log("probability").alias("log_probability"))
        )
        return cls(table, -math.log(max(total, _MIN_CORPUS_SIZE)))

    def segment(self, names: DataFrame, expected_rows: float = math.inf) -> DataFrame:
        """Segment each distinct non-null, non-empty ``name`` and return ``(name, words)``."""
        oov_log_prob = self.unknown

        @F.arrow_udf("array<string>")
        def segment_names(names: pa.Array, entries: pa.Array) -> pa.Array:
            log_probs = (
                {entry["word"]: entry["log_probability"] for entry in row}
                for row in entries.to_pylist()
            )
            return pa.array(
                [
                    viterbi(*pair, oov_log_prob)
                    for pair in zip(names.to_pylist(), log_probs)
                ],
                pa.list_(pa.string()),
            )

        distinct_names = names.select("name").filter(F.length("name") > 0).distinct()
        keyed_names = materialize_columns(
            with_row_key(distinct_names, "name_no", "name"), expected_rows
        )
        char_windows = F.regexp_extract_all(
            "name", F.lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))")
        )
        substrings = (
            keyed_names.select(
                "name_no", F.explode(F.array_distinct(char_windows)).alias("tail")
            )
            .select(
                "name_no",
                "tail",
                F.explode(F.sequence(F.lit(1), F.length("tail"))).alias("length"),
            )
            .select("name_no", F.left("tail", "length").alias("word"))
        )
        # Sort ascending so that a word in both the corpus and known_words keeps its higher probability.
        entries = F.sort_array(F.collect_set(F.struct("log_probability", "word")))
        vocab_matches = (
            lookup_join(substrings, self.table, "word", how="inner")
            .groupBy("name_no")
            .agg(entries.alias("entries"))
        )
        joined = keyed_names.join(vocab_matches, "name_no", "left")
        segmented = joined.select(
            "name",
            segment_names("name", F.coalesce("entries", F.array())).alias("words"),
        )
        return materialize_columns(segmented, expected_rows)
