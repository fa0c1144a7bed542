"""The model's feature space: eight scalar features followed by one TF-IDF weight per vocabulary phrase.

Each feature is scaled by its sample standard deviation over the training ads. Features are not
mean-centered, so vectors stay sparse. Constant features are set to 0.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.batches import (
    SparseRows,
    WordBatch,
    WordLookups,
    apply_in_chunks,
    iter_text_chunks,
)
from adscreen.functions.keys import compact_keys
from adscreen.functions.labels import is_fraud
from adscreen.functions.text import normalize_letters
from adscreen.operators import sampling
from adscreen.operators.distributed import run_concurrently
from adscreen.operators.indexing import FrequencyIndex, learn_index, load_index
from adscreen.operators.phrases import BYTES_PER_STEP, TEXTS_PER_STEP, annotate_text
from adscreen.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary, bag_terms
from adscreen.operators.words import Dictionaries

MEASURES = (
    "short_description",
    "ultra_short_description",
    "upper_ratio_letters",
    "tags_ratio",
    "spamwords",
    "upper_wc",
)
INDEXED_FLAGS = ("has_company_logo", "nohtml_benefits")
SCALARS = (*MEASURES, *INDEXED_FLAGS)


def _with_raw_scalars(
    features: DataFrame, flag_indexes: dict[str, FrequencyIndex]
) -> DataFrame:
    """Add ``scalars``, an array of the eight unscaled scalar features."""
    for name, index in flag_indexes.items():
        features = index.apply(features, F.col(name), f"{name}_index")
    index_cols = [f"{name}_index" for name in INDEXED_FLAGS]
    values_sql = ", ".join(
        f"double(coalesce({name}, 0))" for name in (*MEASURES, *index_cols)
    )
    return features.withColumn("scalars", F.expr(f"array({values_sql})")).drop(
        *index_cols
    )


def _fit_scalar_features(
    features: DataFrame, ratio: int
) -> tuple[dict[str, FrequencyIndex], tuple[float, ...]]:
    """Fit the flag indexes and compute the scale factor of each scalar feature."""
    fit_tasks = [
        partial(learn_index, features, F.col(name), sampling.copies(ratio))
        for name in INDEXED_FLAGS
    ]
    flag_indexes = dict(
        zip(INDEXED_FLAGS, run_concurrently(features.sparkSession, fit_tasks))
    )
    df = _with_raw_scalars(features, flag_indexes).select("fraudulent", "scalars")
    if ratio > 1:
        df = df.unionByName(
            sampling.oversample(df.filter(is_fraud()), ratio - 1).drop("copy_no")
        )
    stddevs = df.selectExpr(
        *[f"stddev_samp(scalars[{slot}])" for slot in range(len(SCALARS))]
    ).first()
    return flag_indexes, tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)


@dataclass(frozen=True)
class FeatureSpace:
    """Vectorizes scalar features and a ``bag`` of phrases. Without a vocabulary, only scalars are used."""

    flags: dict[str, FrequencyIndex]
    factors: tuple[float, ...]
    vocabulary: Vocabulary | None

    @classmethod
    def learn(cls, features: DataFrame, n_ads: int, ratio: int = 1) -> "FeatureSpace":
        """Fit the feature space, weighting fraudulent ads by ``ratio``. ``n_ads`` is the weighted row count.

        A vocabulary is also fitted if the input has a ``bag`` column.
        """

        def fit_vocabulary() -> Vocabulary | None:
            return (
                Vocabulary.learn(features, n_ads, sampling.copies(ratio))
                if "bag" in features.columns
                else None
            )

        fit_tasks = [partial(_fit_scalar_features, features, ratio), fit_vocabulary]
        (flag_indexes, factors), vocabulary = run_concurrently(
            features.sparkSession, fit_tasks
        )
        return cls(flag_indexes, factors, vocabulary)

    def scalars_only(self) -> "FeatureSpace":
        return replace(self, vocabulary=None)

    def phrases_only(self) -> "FeatureSpace":
        return replace(self, factors=(0.0,) * len(SCALARS))

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return each ``slot`` (feature index) with its ``feature``, either a column name or a phrase."""
        names_df = spark.range(1).select(
            F.posexplode(F.lit(list(SCALARS))).alias("slot", "feature")
        )
        if self.vocabulary is None:
            return names_df
        return names_df.union(
            self.vocabulary.table.select(F.col("slot") + len(SCALARS), "phrase")
        )

    def cells(self, features: DataFrame) -> DataFrame:
        """Return the nonzero vector entries in long format: ``ad_id``, ``slot``, ``feature`` and ``value``."""
        raw_df = _with_raw_scalars(features, self.flags).select(
            "ad_id", F.posexplode("scalars").alias("slot", "raw")
        )
        entries_df = raw_df.select(
            "ad_id",
            "slot",
            F.get(F.lit(list(SCALARS)), "slot").alias("feature"),
            (F.col("raw") * F.get(F.lit(list(self.factors)), "slot")).alias("value"),
        )
        if self.vocabulary is not None:
            weights_df = self.vocabulary.tf_idf(features.select("ad_id", "bag"))
            scaled = F.try_divide("tf_idf", "deviation")
            entries_df = entries_df.union(
                weights_df.select(
                    "ad_id", F.col("slot") + len(SCALARS), "phrase", scaled
                )
            )
        return entries_df.filter(F.col("value") != 0)

    @cached_property
    def _varying_terms(self) -> Broadcast:
        """A broadcast of the slots, keys and per-occurrence weights of phrases with nonzero variance."""
        terms = self.vocabulary.terms(
            F.col("idf") / F.col("deviation"), F.col("deviation") > 0
        )
        return self.vocabulary.table.sparkSession.sparkContext.broadcast(terms)

    @cached_property
    def varying_slots(self) -> list[int]:
        """The non-constant slots in ascending order. The others are always 0 and are omitted from vectors."""
        phrase_slots = (
            []
            if self.vocabulary is None
            else (self._varying_terms.value[0] + len(SCALARS)).tolist()
        )
        return np.flatnonzero(self.factors).tolist() + phrase_slots

    @property
    def slots_per_node(self) -> int:
        """The expected number of non-constant slots per tree node under sqrt sampling of all features."""
        n_features = len(SCALARS) + (
            0 if self.vocabulary is None else self.vocabulary.size
        )
        return math.ceil(
            len(self.varying_slots) * math.ceil(math.sqrt(n_features)) / n_features
        )

    def vector_parts(self, features: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the DataFrame with ``scalars`` added, and the input columns for :meth:`assembler`."""
        bag_cols = () if self.vocabulary is None else bag_terms()
        return _with_raw_scalars(features, self.flags), [F.col("scalars"), *bag_cols]

    def assembler(
        self, subset: Collection[int] | None = None
    ) -> Callable[..., pa.Array]:
        """Return an executor-side function that converts a batch of :meth:`vector_parts` to sparse vectors."""
        factors = np.array(self.factors)
        vector_size = len(self.varying_slots)
        terms_bc = None if self.vocabulary is None else self._varying_terms
        n_scalars = np.count_nonzero(factors)
        term_indices = (
            None
            if subset is None
            else np.array([i - n_scalars for i in subset if i >= n_scalars], np.int32)
        )

        def assemble_chunk(scalars: pa.Array, *bag: pa.Array) -> pa.Array:
            scaled = (scalars.flatten().to_numpy().reshape(-1, len(factors)) * factors)[
                :, factors != 0
            ]
            matrix = SparseRows.of_matrix(scaled)
            if terms_bc is not None:
                _, keys, weights = terms_bc.value
                matrix = matrix.beside(
                    SparseRows.of_terms(*bag, keys, term_indices).scaled(weights),
                    n_scalars,
                )
            return matrix.as_vectors(len(scalars), vector_size)

        def assemble(*columns: pa.Array) -> pa.Array:
            return apply_in_chunks(assemble_chunk, columns)

        return assemble

    def with_vector(
        self, features: DataFrame, subset: Collection[int] | None = None
    ) -> DataFrame:
        """Add ``vector``, a sparse MLlib vector of the :attr:`varying_slots`, without a shuffle.

        If ``subset`` lists the vector indices that will be read, phrase weights at other indices are left at 0.
        """
        df, inputs = self.vector_parts(features)
        return df.withColumn(
            "vector", F.arrow_udf(VectorUDT())(self.assembler(subset))(*inputs)
        ).drop("scalars")

    def with_text_vector(
        self,
        features: DataFrame,
        dictionaries: Dictionaries | None,
        subset: Collection[int] | None = None,
    ) -> DataFrame:
        """Like :meth:`with_vector`, but for input with a ``full_description`` column instead of a ``bag``.

        With small dictionaries, a single UDF extracts the phrases and builds the vectors. This avoids a
        second Python worker per task, and the buffers needed to pass every phrase to it through the JVM.
        """
        text = F.col("full_description")
        if dictionaries is None:
            return self.with_vector(features, subset)
        if not dictionaries.are_small:
            return self.with_vector(
                annotate_text(features, text, dictionaries, "bag"), subset
            ).drop("bag")
        assemble = self.assembler(subset)
        lookups_bc = dictionaries.broadcast

        @F.arrow_udf(VectorUDT())
        def build_vectors(scalars: pa.Array, texts: pa.Array) -> pa.Array:
            vectors, offset = [], 0
            for chunk in iter_text_chunks(texts, TEXTS_PER_STEP, BYTES_PER_STEP):
                bag = WordBatch.from_texts(chunk, WordLookups(*lookups_bc.value)).bag()
                terms = (
                    pa.ListArray.from_arrays(bag.offsets, array)
                    for array in (compact_keys(bag.keys), bag.items)
                )
                vectors.append(assemble(scalars.slice(offset, len(chunk)), *terms))
                offset += len(chunk)
            return pa.concat_arrays(vectors)

        df = _with_raw_scalars(features, self.flags)
        return df.withColumn(
            "vector", build_vectors("scalars", normalize_letters(text))
        ).drop("scalars")

    def save(self, path: str) -> dict:
        """Write the tables under ``path`` and return the remaining state as metadata for :meth:`load`."""
        if self.vocabulary is not None:
            self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        return {
            "flags": {
                name: index.save(f"{path}/{name}") for name, index in self.flags.items()
            },
            "factors": self.factors,
            "phrases": None if self.vocabulary is None else self.vocabulary.size,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "FeatureSpace":
        flag_indexes = {
            name: load_index(spark, f"{path}/{name}", index)
            for name, index in metadata["flags"].items()
        }
        vocabulary = None
        if metadata["phrases"] is not None:
            vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
                f"{path}/vocabulary"
            )
            vocabulary = Vocabulary(vocabulary_df, metadata["phrases"])
        return cls(flag_indexes, tuple(metadata["factors"]), vocabulary)
