"""The phrase vocabulary and TF-IDF weights.

MLlib's ``CountVectorizer`` breaks ties nondeterministically, has no row weights and holds full terms
in memory. Here the vocabulary is a deterministically ordered table, rows can be weighted by a copy count,
and the broadcast size is bounded: ``size`` compact keys with a few numbers each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions.batches import SparseRows, get_parent_indices
from adscreen.functions.keys import compact_key
from adscreen.operators.distributed import cached, lookup_join, number_rows
from adscreen.operators.phrases import term_counts
from adscreen.schema import DOUBLE, INT, LONG, STRING, build_schema

VOCABULARY_SIZE = 2**18
MIN_ADS = 5

VOCABULARY_SCHEMA = build_schema(
    phrase=STRING, slot=INT, occurrences=LONG, ads=LONG, idf=DOUBLE, deviation=DOUBLE
)


def bag_terms() -> tuple[Column, Column]:
    """Return the ``bag`` column as two arrays: the compact keys of its phrases, and their counts."""
    return F.transform(F.map_keys("bag"), compact_key), F.map_values("bag")


def _cutoff(counts: DataFrame, max_size: int) -> int:
    """Return the minimum occurrences needed to enter the vocabulary. Rarer phrases are never sorted or stored."""
    num_phrases = 0
    for occurrences, num_tied in (
        counts.groupBy("occurrences")
        .count()
        .orderBy(F.desc("occurrences"))
        .take(max_size)
    ):
        num_phrases += num_tied
        if num_phrases >= max_size:
            return occurrences
    return 0


@dataclass(frozen=True)
class Vocabulary:
    """A table with :data:`VOCABULARY_SCHEMA` and its row count.

    ``slot`` is the 0-based phrase index by descending ``occurrences``, with ties in code point order.
    ``deviation`` is the sample standard deviation of the phrase's weight over all ads.
    """

    table: DataFrame
    size: int

    @classmethod
    def learn(
        cls,
        bags: DataFrame,
        ads: int,
        copies: Column | None = None,
        max_size: int = VOCABULARY_SIZE,
        min_ads: int = MIN_ADS,
    ) -> "Vocabulary":
        """Fit a vocabulary of the ``max_size`` most frequent phrases in the ``bag`` column.

        Each row is weighted by ``copies``, and ``ads`` is the weighted row count. A phrase in fewer than
        ``min_ads`` ads, counting copies, keeps its slot but gets an IDF of zero.
        """
        copies = F.lit(1) if copies is None else copies
        counts = (
            term_counts(bags.select(copies.alias("copies"), "bag"))
            .groupBy("phrase")
            .agg(
                F.expr("sum(copies * tf) AS occurrences"),
                F.expr("sum(copies) AS ads"),
                F.expr("sum(double(copies) * tf * tf) AS squares"),
            )
        )
        # The long tail of phrases grows with the input, so cache it on disk rather than on the heap.
        with cached(counts, StorageLevel.DISK_ONLY):
            frequent = counts.filter(F.col("occurrences") >= _cutoff(counts, max_size))
            ranked, num_phrases = number_rows(
                frequent, [F.desc("occurrences"), F.asc("phrase")], "slot"
            )
        idf = F.when(
            F.col("ads") >= min_ads, F.log((ads + 1) / (F.col("ads") + 1))
        ).otherwise(0.0)
        tf_variance = (F.col("squares") - F.pow("occurrences", 2) / max(ads, 1)) / max(
            ads - 1, 1
        )
        table = ranked.filter(F.col("slot") < max_size).withColumns(
            {
                "slot": F.col("slot").cast("int"),
                "idf": idf,
                "deviation": idf * F.sqrt(F.greatest(tf_variance, F.lit(0.0))),
            }
        )
        return cls(table.select(*VOCABULARY_SCHEMA.names), min(num_phrases, max_size))

    def tf_idf(self, bags: DataFrame) -> DataFrame:
        """Explode ``bag`` into one row per in-vocabulary phrase: ``phrase``, ``tf``, ``slot``, ``tf_idf``, ``deviation``."""
        join_key = compact_key(F.col("phrase")).alias("_key")
        lookup = self.table.select(join_key, "slot", "idf", "deviation")
        matched = lookup_join(
            term_counts(bags).select("*", join_key), lookup, "_key", self.size
        ).filter(F.col("slot").isNotNull())
        return matched.withColumn("tf_idf", F.col("tf") * F.col("idf")).drop(
            "_key", "idf"
        )

    def terms(
        self, weight: Column, condition: Column | None = None
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Collect the slots, compact keys and weights of the selected phrases, sorted by slot, for use in tasks."""
        selected = self.table if condition is None else self.table.filter(condition)
        arrow_table = selected.select(
            "slot", compact_key(F.col("phrase")).alias("key"), weight.alias("weight")
        ).toArrow()
        slots, keys, weights = (
            column.combine_chunks() for column in arrow_table.sort_by("slot").columns
        )
        return slots.to_numpy(), keys, weights.to_numpy()

    def with_weights(self, bags: DataFrame) -> DataFrame:
        """Replace ``bag`` with ascending ``slots``, their TF-IDF ``weights`` and ``unknown_matches``.

        Rows are neither exploded nor regrouped, so they need no key and nothing is shuffled.
        """
        broadcast_terms = bags.sparkSession.sparkContext.broadcast(
            self.terms(F.col("idf"))
        )

        @F.arrow_udf("slots array<int>, weights array<double>, unknown_matches bigint")
        def compute_weights(terms: pa.Array, counts: pa.Array) -> pa.Array:
            _, keys, idf = broadcast_terms.value
            known_counts = SparseRows.of_terms(terms, counts, keys)
            total_matches = np.bincount(
                get_parent_indices(counts), counts.flatten().to_numpy(), len(terms)
            )
            unknown_matches = (
                total_matches
                - np.bincount(known_counts.rows, known_counts.values, len(terms))
            ).astype(np.int64)
            fields = [*known_counts.scaled(idf).as_lists(len(terms)), unknown_matches]
            return pa.StructArray.from_arrays(
                fields, ["slots", "weights", "unknown_matches"]
            )

        return (
            bags.withColumn("bag", compute_weights(*bag_terms()))
            .select("*", "bag.*")
            .drop("bag")
        )
