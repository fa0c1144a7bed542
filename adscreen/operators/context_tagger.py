"""A statistical part-of-speech tagger that can tag the same lemma differently depending on context.

Training needs no annotated corpus. Most words in the ads have the correct tag in the lexicon, so
their counts estimate each tag's context distribution. Each frequent out-of-vocabulary (OOV) word then
gets the tag that best fits all its occurrences. An individual token gets the tag t that maximizes
P(the neighbours' dictionary tags | t) * P(t | the word's own dictionary tag).
"""

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.batches import NOUN, SUFFIX_TAGS, WordBatch, group_values_by_row
from adscreen.operators.distributed import constant_array, materialize
from adscreen.operators.phrases import ANNOTATIONS, map_words
from adscreen.operators.words import Dictionaries, guess_tag
from adscreen.sources import storage
from adscreen.sources.tables import read_table

# Open-class tags, which can be reassigned. A lexicon word of any other class, such as "the", keeps its tag.
OPEN_TAGS = (NOUN, "VB", "JJ")
# Prior probabilities that a tag is correct when taken from the lexicon or guessed from the suffix.
LISTED_TAG_CONFIDENCE = 0.95
GUESSED_TAG_CONFIDENCE = 0.3

MIN_OCCURRENCES = 5
MAX_TAGS = 100


def _dictionary_tags(
    batch: WordBatch, tags: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's previous, next and own tag as indices into ``tags``; ``len(tags)`` marks a text boundary."""
    current_tags = batch.tag_codes(tags)
    prev_tags = np.where(
        np.diff(batch.rows, prepend=-1) == 0, np.roll(current_tags, 1), len(tags)
    )
    next_tags = np.where(
        np.diff(batch.rows, append=-1) == 0, np.roll(current_tags, -1), len(tags)
    )
    return prev_tags, next_tags, current_tags


def _context_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Estimate P(prev_tag, next_tag | tag), interpolating with the product of marginals to smooth unseen pairs."""
    joint = (counts + 0.01) / (counts + 0.01).sum(axis=(0, 1))
    return (
        joint + joint.sum(axis=0, keepdims=True) * joint.sum(axis=1, keepdims=True)
    ) / 2


def _infer_word_tags(
    oov_df: DataFrame, tags: tuple[str, ...], counts: np.ndarray
) -> DataFrame:
    """Infer the maximum-likelihood open-class ``tag`` of each frequent OOV ``lemma`` from its contexts.

    A word whose contexts are more likely under a mixture of tags is ambiguous. It is left out so
    that each occurrence is tagged individually.
    """
    open_indices = [tags.index(tag) for tag in OPEN_TAGS]
    tag_likelihoods = _context_likelihoods(counts).reshape(-1, len(tags))[
        :, open_indices
    ]
    mixture = np.average(
        tag_likelihoods, axis=1, weights=counts.sum(axis=(0, 1))[open_indices] + 1
    )
    context_index = F.floor(F.col("cell") / len(tags))

    def score_tag(tag: str | None, likelihoods: np.ndarray) -> Column:
        log_likelihood = constant_array(np.log(likelihoods).tolist(), "double")[
            context_index
        ]
        return F.struct(
            F.sum(F.col("count") * log_likelihood).alias("evidence"),
            F.lit(tag).alias("tag"),
        )

    best_tag = F.greatest(
        *map(score_tag, OPEN_TAGS, tag_likelihoods.T), score_tag(None, mixture)
    )["tag"]
    return (
        oov_df.filter(guess_tag(F.col("lemma")).isin(*OPEN_TAGS))
        .groupBy("lemma")
        .agg(F.when(F.sum("count") >= MIN_OCCURRENCES, best_tag).alias("tag"))
        .dropna()
    )


@dataclass(frozen=True)
class ContextTagger:
    """Tags words by context. ``counts[prev_tag, next_tag, tag]`` holds the tag trigram counts of
    lexicon words, and ``learned_words(lemma, tag)`` extends the lexicon."""

    tags: tuple[str, ...]
    counts: np.ndarray
    learned_words: DataFrame

    @classmethod
    def train(
        cls, df: DataFrame, text: Column, dictionaries: Dictionaries
    ) -> "ContextTagger":
        lexicon_tags = [
            tag
            for (tag,) in dictionaries.pos_lexicon.select("tag")
            .distinct()
            .take(MAX_TAGS + 1)
        ]
        if len(lexicon_tags) > MAX_TAGS:
            raise ValueError(f"the lexicon has more than {MAX_TAGS} different tags")
        tags = tuple(sorted({*lexicon_tags, *OPEN_TAGS, *SUFFIX_TAGS}))
        shape = (len(tags) + 1, len(tags) + 1, len(tags))

        def get_contexts(batch: WordBatch) -> pa.Array:
            """Return each word's flat index into the counts array, and its lemma if it is OOV."""
            oov_lemmas = pc.if_else(
                batch.entries.field("guessed"), batch.entries.field("lemma"), None
            ).take(batch.ids)
            flat_indices = np.ravel_multi_index(_dictionary_tags(batch, tags), shape)
            pairs = pa.StructArray.from_arrays(
                [oov_lemmas, flat_indices], ["lemma", "cell"]
            )
            return group_values_by_row(pairs, batch.rows, batch.row_count)

        ctx = map_words(
            df,
            text,
            dictionaries,
            {"seen": ("array<struct<lemma: string, cell: bigint>>", get_contexts)},
        )
        counts_df = materialize(
            ctx.select(F.inline_outer("seen"))
            .dropna("all")
            .groupBy("lemma", "cell")
            .count()
        )
        counts = np.zeros(shape, np.int64)
        for _, flat_index, count in counts_df.filter(F.col("lemma").isNull()).collect():
            counts.flat[flat_index] = count
        return cls(tags, counts, _infer_word_tags(counts_df.dropna(), tags, counts))

    def tag(self, df: DataFrame, text: Column, dictionaries: Dictionaries) -> DataFrame:
        """Add ``lemmas``, their ``tags``, and ``retagged``, the number of tags changed by context.

        ``dictionaries`` must be the ones the tagger was trained with.
        """
        tags = self.tags
        decision_table = self._decisions()

        def predict_codes(batch: WordBatch) -> np.ndarray:
            return decision_table[
                (batch.flags("guessed").astype(np.int8), *_dictionary_tags(batch, tags))
            ]

        def predict_tags(batch: WordBatch) -> pa.Array:
            return group_values_by_row(
                pa.array(tags).take(predict_codes(batch)), batch.rows, batch.row_count
            )

        def count_retagged(batch: WordBatch) -> pa.Array:
            return batch.count_per_text(predict_codes(batch) != batch.tag_codes(tags))

        outputs = {
            "lemmas": (ANNOTATIONS["lemmas"], WordBatch.lemmas),
            "tags": (ANNOTATIONS["tags"], predict_tags),
            "retagged": ("int", count_retagged),
        }
        extended_dicts = replace(
            dictionaries,
            pos_lexicon=dictionaries.pos_lexicon.unionByName(self.learned_words),
        )
        return map_words(df, text, extended_dicts, outputs)

    def _decisions(self) -> np.ndarray:
        """Build a lookup table of the most probable tag, indexed by ``[is_guessed, prev_tag, next_tag, tag]``."""
        likelihoods = _context_likelihoods(self.counts)
        is_open = np.isin(self.tags, OPEN_TAGS)
        open_counts = is_open * (self.counts.sum(axis=(0, 1)) + 1)
        decision_table = np.empty((2, *self.counts.shape), np.int8)
        for is_guessed, tag_code in np.ndindex(2, len(self.tags)):
            confidence = (
                GUESSED_TAG_CONFIDENCE
                if is_guessed
                else LISTED_TAG_CONFIDENCE if is_open[tag_code] else 1.0
            )
            prior = (1 - confidence) * open_counts / open_counts.sum()
            prior[tag_code] += confidence
            decision_table[is_guessed, :, :, tag_code] = (likelihoods * prior).argmax(
                axis=2
            )
        return decision_table

    def save(self, spark: SparkSession, path: str) -> None:
        with storage.publishing(spark, path) as staging_path:
            self.learned_words.write.parquet(f"{staging_path}/pos_lexicon.parquet")
            storage.write_text(
                spark,
                f"{staging_path}/tagger.json",
                json.dumps([self.tags, self.counts.tolist()]),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContextTagger":
        tags, counts = json.loads(storage.read_text(spark, f"{path}/tagger.json"))
        return cls(
            tuple(tags),
            np.array(counts, np.int64),
            read_table(spark, path, "pos_lexicon"),
        )
