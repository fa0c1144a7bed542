"""Part-of-speech tagging with a pretrained perceptron and greedy left-to-right decoding.

The model is a weight table ``(feature, value, tag, weight)``. A word's features are a constant
``bias``, its ``lemma``, that lemma's ``suffix``, ``prev_lemma``, ``next_lemma``, and the two previous
predicted tags, ``prev_tag`` and ``prev2_tag``. Positions outside the text have the value ''.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions.batches import WordBatch, group_values_by_row
from adscreen.operators.phrases import ANNOTATIONS, map_words
from adscreen.operators.words import Dictionaries

FEATURES = (
    "bias",
    "lemma",
    "suffix",
    "prev_lemma",
    "next_lemma",
    "prev_tag",
    "prev2_tag",
)
SUFFIX_LENGTH = 3
# Each task holds the model in memory, with one weight per feature value and tag. This caps it at 200 MB.
MAX_WEIGHTS = 25_000_000


@dataclass(frozen=True)
class PerceptronTagger:
    """A pretrained perceptron whose ``tags`` are sorted in code point order.

    ``votes`` maps each feature to its values and weight matrix, which ends in a zero row for unseen values.
    """

    tags: pa.Array
    votes: dict[str, tuple[pa.Array, np.ndarray]]

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "PerceptronTagger":
        """Load a model, summing duplicate rows. Raises ``ValueError`` if it exceeds :data:`MAX_WEIGHTS`."""
        n_values, n_tags = weights_df.agg(
            F.count_distinct("feature", "value"), F.count_distinct("tag")
        ).first()
        if n_values * n_tags > MAX_WEIGHTS:
            raise ValueError(
                f"a tagger of {n_values} feature values and {n_tags} tags is too large"
            )
        table = (
            weights_df.dropna()
            .groupBy("feature", "value", "tag")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        tags = table["tag"].unique().sort()
        feature_weights = {}
        for feature in FEATURES:
            rows = table.filter(pc.field("feature") == feature)
            values = rows["value"].unique()
            matrix = np.zeros((len(values) + 1, len(tags)), np.int64)
            matrix[
                _lookup_indices(rows["value"], values),
                _lookup_indices(rows["tag"], tags),
            ] = rows["weight"].to_numpy()
            feature_weights[feature] = values, matrix
        return cls(tags, feature_weights)

    def _scores(self, feature: str, values: pa.Array) -> np.ndarray:
        known_values, matrix = self.votes[feature]
        return matrix[_lookup_indices(values, known_values)]

    def _tag_batch(self, batch: WordBatch) -> pa.ListArray:
        """Tag one word position at a time, vectorized across texts, since each tag depends on the previous ones."""
        encoded = batch.entries.field("lemma").dictionary_encode()
        lemmas, tags = (
            pa.concat_arrays([values, pa.array([""])])
            for values in (encoded.dictionary, self.tags)
        )
        suffixes = pc.utf8_slice_codeunits(lemmas, -SUFFIX_LENGTH)
        base = (
            self._scores("bias", lemmas[-1:])
            + self._scores("lemma", lemmas)
            + self._scores("suffix", suffixes)
        )
        prev_lemma_scores = self._scores("prev_lemma", lemmas)
        next_lemma_scores = self._scores("next_lemma", lemmas)
        prev_tag_scores = self._scores("prev_tag", tags)
        prev2_tag_scores = self._scores("prev2_tag", tags)

        # Each text is preceded by two padding entries of -1, which index the '' row at the end of the score tables.
        positions = np.arange(len(batch.ids)) + 2 * (batch.rows + 1)
        lemma_ids, tag_ids = np.full((2, len(positions) + 2 * batch.row_count + 2), -1)
        lemma_ids[positions] = encoded.indices.to_numpy()[batch.ids]
        cursors = positions[np.diff(batch.rows, prepend=-1) != 0]
        while len(cursors):
            context_scores = (
                prev_lemma_scores[lemma_ids[cursors - 1]]
                + next_lemma_scores[lemma_ids[cursors + 1]]
            )
            history_scores = (
                prev_tag_scores[tag_ids[cursors - 1]]
                + prev2_tag_scores[tag_ids[cursors - 2]]
            )
            tag_ids[cursors] = (
                base[lemma_ids[cursors]] + context_scores + history_scores
            ).argmax(axis=1)
            cursors = cursors[lemma_ids[cursors + 1] >= 0] + 1
        return group_values_by_row(
            self.tags.take(tag_ids[positions]), batch.rows, batch.row_count
        )

    def tag(self, df: DataFrame, text: Column, dictionaries: Dictionaries) -> DataFrame:
        """Add the ``lemmas`` of a text and their ``tags``. Ties resolve to the first tag in sort order."""
        outputs = {
            "lemmas": (ANNOTATIONS["lemmas"], WordBatch.lemmas),
            "tags": (ANNOTATIONS["tags"], self._tag_batch),
        }
        return map_words(df, text, dictionaries, outputs)


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, known_values: pa.Array
) -> np.ndarray:
    """Return each value's index in ``known_values``, or ``len(known_values)`` if it is not found."""
    return pc.index_in(values, known_values).fill_null(len(known_values)).to_numpy()
