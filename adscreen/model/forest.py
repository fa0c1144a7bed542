"""Random forest training and scoring.

An example is a labelled row of the feature table with a unique ``ad_id`` and, for a model that uses
phrases, a ``bag``. Indexes, vocabulary and scaling weight each fraud example by its oversampling count,
which is exactly equivalent to duplicating it. The forest's bootstrap samples each copy independently.

Training sets that fit in memory in dense form are trained with MLlib. Larger ones stay sparse
and use :mod:`adscreen.model.sparse_forest`, which trains the same kind of forest.
"""

import math
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.labels import encode_label, is_labelled, predict
from adscreen.model.space import SCALARS, FeatureSpace
from adscreen.model.sparse_forest import (
    ColumnDraw,
    SparseForest,
    SparseTrainer,
    VectorSource,
)
from adscreen.operators import sampling
from adscreen.operators.distributed import lookup_join, materialize, materialize_columns
from adscreen.operators.phrases import annotate_text
from adscreen.operators.sampling import ClassCounts
from adscreen.operators.words import Dictionaries
from adscreen.schema import DOUBLE, INT
from adscreen.session import small_batches
from adscreen.sources.tables import create_small_df

# Use the sparse trainer when MLlib's dense representation of the training set would exceed this size.
MAX_EXPANDED_BYTES = 256 * 2**20
RAW_SCORE_COLUMNS = ("raw_genuine", "raw_fraud")

# MLlib stores every training row densely at this many bytes per feature slot, regardless of sparsity.
_BYTES_PER_SLOT = 4
# Traversing all trees for one row costs about as much as densifying this many slots.
_TREE_WORK = 10_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _Model(RandomForestClassificationModel):
    """A model with lazy ``trees``. PySpark's cached version makes each new model wrap all its trees,
    which takes about 6,000 JVM calls. A plain property defers that cost until it is accessed.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _Classifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _Model:
        return _Model(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest with Gini impurity, bootstrap sampling and square-root feature subsets.

    The forest is fitted on the full rebalanced set, unless ``max_rows`` limits it to a hash-based sample
    for a trial run. Indexes, vocabulary and scaling are always learned from all training ads.
    """

    trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    max_rows: int | None = None
    seed: int = sampling.SEED


DEFAULT_FOREST = ForestSettings()


def with_model_inputs(
    features: DataFrame, dictionaries: Dictionaries | None
) -> DataFrame:
    """Add the ``bag`` of phrases, unless ``dictionaries`` is None and the model uses only scalar features."""
    return (
        features
        if dictionaries is None
        else annotate_text(features, F.col("full_description"), dictionaries, "bag")
    )


def labelled_examples(
    features: DataFrame, dictionaries: Dictionaries | None = None
) -> DataFrame:
    """Materialize the labelled examples of a feature table. Phrase extraction is stateless, so all fits reuse it."""
    inputs = with_model_inputs(features.filter(is_labelled()), dictionaries)
    bag_columns = [] if dictionaries is None else ["bag"]
    with small_batches(features.sparkSession):
        return materialize_columns(
            inputs.select("ad_id", "company_id", "fraudulent", *SCALARS, *bag_columns)
        )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its feature space.

    If the training set has a single class or only constant features, ``trees`` is None and every
    ad's probability is the training set's ``fraud_share``.
    """

    space: FeatureSpace
    settings: ForestSettings
    trees: RandomForestClassificationModel | SparseForest | None
    fraud_share: float
    trained_on: int

    def score(self, examples: DataFrame) -> DataFrame:
        """Add :data:`RAW_SCORE_COLUMNS`, the fraud ``probability`` and the 0/1 ``prediction``. No label is needed.

        A class's raw score is its proportion in the leaf that the ad reaches, summed over all trees.
        """
        return self.score_vectors(
            self.space.with_vector(examples, self.used_columns)
        ).drop("vector")

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Score rows that already have a ``vector`` in this feature space. See :meth:`score`."""
        n_trees = self.settings.trees
        if self.trees is None:
            scored = vectors.withColumn(
                "votes",
                F.lit([n_trees * (1 - self.fraud_share), n_trees * self.fraud_share]),
            )
        elif isinstance(self.trees, SparseForest):
            scored = vectors.withColumn("votes", self.trees.votes("vector"))
        else:
            scored = self.trees.transform(vectors).withColumn(
                "votes", vector_to_array("votes")
            )
        raw_scores = {
            name: F.col("votes")[label] for label, name in enumerate(RAW_SCORE_COLUMNS)
        }
        probability = raw_scores["raw_fraud"] / n_trees
        return scored.withColumns(
            {
                **raw_scores,
                "probability": probability,
                "prediction": predict(probability),
            }
        ).drop("votes")

    @cached_property
    def used_columns(self) -> dict[int, float]:
        """Feature importances by vector index, for the features used in at least one split."""
        if isinstance(self.trees, SparseForest):
            return self.trees.importances()
        importances = (
            []
            if self.trees is None
            else self.trees.featureImportances.toArray().tolist()
        )
        return {
            index: importance
            for index, importance in enumerate(importances)
            if importance > 0
        }

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return every ``slot`` and ``feature`` with its ``importance``, the normalized gain averaged over trees."""
        rows = [
            (self.space.varying_slots[index], importance)
            for index, importance in self.used_columns.items()
        ]
        importance_df = create_small_df(spark, rows, slot=INT, importance=DOUBLE)
        return lookup_join(
            self.space.slot_names(spark), importance_df, "slot", len(rows)
        ).fillna(0.0, subset=["importance"])


@dataclass(frozen=True)
class TrainingSet:
    """Training examples and the feature space learned from them, reusable across fits."""

    examples: DataFrame
    classes: ClassCounts
    ratio: int
    space: FeatureSpace
    settings: ForestSettings
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def build(
        cls,
        examples: DataFrame,
        settings: ForestSettings,
        class_counts: ClassCounts | None = None,
        oversample: bool = True,
    ) -> "TrainingSet":
        class_counts = class_counts or sampling.count_classes(examples)
        ratio = class_counts.ratio if oversample else 1
        with small_batches(examples.sparkSession):
            space = FeatureSpace.learn(
                examples, class_counts.genuine + ratio * class_counts.fraud, ratio
            )
        return cls(examples, class_counts, ratio, space, settings)

    @property
    def rows(self) -> int:
        """The row count after oversampling."""
        return self.classes.genuine + self.ratio * self.classes.fraud

    @property
    def fitted_rows(self) -> int:
        return (
            self.rows
            if self.settings.max_rows is None
            else min(self.rows, self.settings.max_rows)
        )

    @property
    def fit_bytes(self) -> int:
        """Estimated cluster-wide memory for one MLlib fit: each row's feature slots and bootstrap weights."""
        return (
            _BYTES_PER_SLOT
            * self.fitted_rows
            * (len(self.space.varying_slots) + self.settings.trees)
        )

    def _with_copies(self) -> DataFrame:
        """Return the examples selected for training, with their oversampling count in ``copies``."""
        if self.fitted_rows == self.rows:
            return self.examples.withColumn("copies", sampling.copies(self.ratio))
        rebalanced = sampling.rebalance(
            self.examples.select("ad_id", "fraudulent"), self.ratio
        )
        sampled = rebalanced.orderBy(
            F.xxhash64("ad_id", "copy_no", F.lit(self.settings.seed))
        ).limit(self.fitted_rows)
        copy_counts = sampled.groupBy("ad_id").agg(F.count("*").alias("copies"))
        return lookup_join(
            self.examples, copy_counts, "ad_id", self.fitted_rows
        ).filter(F.col("copies").isNotNull())

    @cached_property
    def vectors(self) -> DataFrame:
        """The ``vector`` and ``label`` of every oversampled row, deterministically partitioned and sorted.

        MLlib's bootstrap sampling depends on partition and row position, so this makes training
        reproducible, even after task retries. Every partition sends a histogram per tree level, so the
        partition count grows only with the square root of the estimated cost.
        """
        estimated_cost = self.fitted_rows * (len(self.space.varying_slots) + _TREE_WORK)
        n_partitions = math.ceil(max(math.sqrt(estimated_cost) / 4_000, 1))
        row_key = ["ad_id", "copy_no"]
        vectors = self.space.with_vector(self._with_copies()).select(
            "ad_id",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"),
            "vector",
            encode_label()
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        return materialize(
            vectors.repartition(n_partitions, *row_key)
            .sortWithinPartitions(*row_key)
            .drop(*row_key)
        )

    @cached_property
    def _sparse_trainer(self) -> SparseTrainer:
        train_df, vector_parts = self.space.vector_parts(
            self._with_copies().withColumn("label", encode_label())
        )
        source = VectorSource(vector_parts, self.space.assembler())
        feature_sampler = ColumnDraw(
            len(self.space.varying_slots), self.space.slots_per_node, self.settings.seed
        )
        return SparseTrainer(
            train_df,
            self.classes.labelled,
            self.fitted_rows,
            self.settings.trees,
            feature_sampler,
            source,
        )

    def _fit_trees(
        self, settings: ForestSettings
    ) -> RandomForestClassificationModel | SparseForest:
        if self.fit_bytes > MAX_EXPANDED_BYTES:
            with self._lock:
                trainer = self._sparse_trainer
            return trainer.fit(settings.max_depth, settings.max_bins)
        return _Classifier(
            featuresCol="vector",
            rawPredictionCol="votes",
            probabilityCol="",
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(self.space.slots_per_node),
            seed=settings.seed,
        ).fit(self.vectors)

    def fit(self, **overrides: int) -> Forest:
        """Fit a forest with this training set's settings, optionally overriding ``max_depth`` or ``max_bins``."""
        settings = replace(self.settings, **overrides)
        trees = None
        if self.classes.fraud and self.classes.genuine and self.space.varying_slots:
            trees = self._fit_trees(settings)
        fraud_share = self.ratio * self.classes.fraud / max(self.rows, 1)
        return Forest(self.space, settings, trees, fraud_share, self.classes.labelled)


def fit_forest(examples: DataFrame, settings: ForestSettings) -> Forest:
    """Rebalance the examples, then fit the indexes, vocabulary, scaling and forest on those examples only."""
    return TrainingSet.build(examples, settings).fit()
