"""Dictionaries, and text processing on a table with one row per word.

These operators use joins, so they support dictionaries of any size. :mod:`adscreen.operators.phrases`
falls back to them when the dictionaries are too large to broadcast.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.batches import NOUN, SUFFIX_TAGS
from adscreen.functions.text import split_words
from adscreen.operators.distributed import salted_lookup_join
from adscreen.sources.tables import read_table, create_stub_table

# Dictionaries are broadcast up to this size, counting each entry's text plus ENTRY_OVERHEAD_BYTES.
BROADCAST_BYTES = 128 * 2**20
ENTRY_OVERHEAD_BYTES = 150


@dataclass(frozen=True)
class Dictionaries:
    """The lookup tables ``lemma_forms(form, lemma)`` and ``pos_lexicon(lemma, tag)``, keyed by their
    first column, and ``stop_words(word)``."""

    lemma_forms: DataFrame
    pos_lexicon: DataFrame
    stop_words: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: tuple[str, ...] = ("lemma_forms", "pos_lexicon"),
    ) -> "Dictionaries":
        """Read the named tables, leaving the others empty. The default omits stop words, which the model does not remove."""
        all_names = ("lemma_forms", "pos_lexicon", "stop_words")
        return cls(
            *(
                (
                    read_table(spark, data_dir, n)
                    if n in names
                    else create_stub_table(spark, n)
                )
                for n in all_names
            )
        )

    def write(self, output_dir: str) -> None:
        """Write the two tables needed for phrase extraction, in the layout that :meth:`read` expects."""
        self.lemma_forms.write.parquet(f"{output_dir}/lemma_forms.parquet")
        self.pos_lexicon.write.parquet(f"{output_dir}/pos_lexicon.parquet")

    def _entries(self) -> DataFrame:
        tables = (
            self.lemma_forms,
            self.pos_lexicon,
            self.stop_words.select(F.lower("word"), F.lit("")),
        )
        indexed = [
            table.toDF("key", "value").withColumn("table", F.lit(index))
            for index, table in enumerate(tables)
        ]
        return reduce(DataFrame.union, indexed)

    @cached_property
    def are_small(self) -> bool:
        size_df = self._entries().agg(
            F.sum(
                F.octet_length("key") + F.octet_length("value") + ENTRY_OVERHEAD_BYTES
            )
        )
        return (size_df.first()[0] or 0) <= BROADCAST_BYTES

    @cached_property
    def broadcast(self) -> Broadcast:
        """The three tables, broadcast as Python dicts. Use only when :attr:`are_small` is true."""
        lookups = ({}, {}, {})
        for key, value, table_index in zip(
            *self._entries().toArrow().to_pydict().values()
        ):
            lookups[table_index][key] = value
        return self.lemma_forms.sparkSession.sparkContext.broadcast(lookups)

    def join(self, words: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Left-join one of the lookup tables. Common words are hot keys, so a shuffle join is salted."""
        return (
            words.join(F.broadcast(table), key, "left")
            if self.are_small
            else salted_lookup_join(words, table, key)
        )


def explode_words(df: DataFrame, key: str, text: Column) -> DataFrame:
    """Explode each text into one row per normalized word: the key, 0-based ``pos`` and ``word``."""
    return df.select(key, F.posexplode(split_words(text)).alias("pos", "word"))


def lemmatize(words: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``lemma``: the word's base form, or the word itself if it is not in the dictionary."""
    forms = dictionaries.lemma_forms.withColumnRenamed("form", "word")
    return dictionaries.join(words, forms, "word").withColumn(
        "lemma", F.coalesce("lemma", "word")
    )


def guess_tag(lemma: Column) -> Column:
    """Infer a lemma's POS tag from its suffix, defaulting to noun."""
    suffix_cases = [
        F.when(lemma.endswith(suffix), tag)
        for tag, suffixes in SUFFIX_TAGS.items()
        for suffix in suffixes
    ]
    return F.coalesce(*suffix_cases, F.lit(NOUN))


def tag_lemmas(lemmas: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``tag`` from the lexicon. Missing lemmas are tagged by suffix and flagged as ``guessed``."""
    joined = dictionaries.join(lemmas, dictionaries.pos_lexicon, "lemma")
    return joined.withColumns(
        {
            "guessed": F.col("tag").isNull(),
            "tag": F.coalesce("tag", guess_tag(F.col("lemma"))),
        }
    )


def mark_stop_words(lemmas: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``stop``: whether the lemma is a stop word, compared case-insensitively."""
    stop_words = dictionaries.stop_words.select(
        F.lower("word").alias("lowered"), F.lit(True).alias("stop")
    ).distinct()
    marked = dictionaries.join(
        lemmas.withColumn("lowered", F.lower("lemma")), stop_words, "lowered"
    )
    return marked.drop("lowered").fillna(False, subset=["stop"])
