"""Lemmatization, POS tagging and phrase extraction for ad text, plus phrase statistics by class.

A phrase is a match of one of six POS tag rules, where + means one or more: 1 ``JJ+ NN``,
2 ``NN+ NN``, 3 ``VB+ NN``, 4 ``NN``, 5 ``VB+ NN+ JJ+ NN`` and 6 ``VB+ JJ+ NN``. Each rule is matched
independently, leftmost and greedy, so the matches of different rules may overlap.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions.batches import WordBatch, WordLookups, iter_text_chunks
from adscreen.functions.keys import company_key
from adscreen.functions.labels import is_fraud, is_labelled
from adscreen.functions.text import full_description, normalize_letters
from adscreen.operators import words
from adscreen.operators.distributed import materialize, merge_group
from adscreen.operators.sampling import count_classes
from adscreen.operators.words import Dictionaries

# Columns that `annotate_text` can add, with their Spark SQL types.
ANNOTATIONS = {
    "lemmas": "array<string>",
    "changed": "int",
    "kept": "array<string>",
    "removed": "int",
    "tags": "array<string>",
    "guessed": "int",
    "gaps": "map<string, int>",
    "chunks": "array<struct<rule_no: int, start_pos: int, phrase: string>>",
    "phrases": "array<string>",
    "bag": "map<string, int>",
}

# Maximum text count and approximate size per chunk. A Python worker holds one chunk's words and results at a time.
TEXTS_PER_STEP = 2_500
BYTES_PER_STEP = 2**20

# An output column's type, and the function that computes it for a batch of texts.
WordOutput = tuple[str, Callable[[WordBatch], pa.Array]]


def _with_joined_entries(
    df: DataFrame, text: Column, dictionaries: Dictionaries
) -> DataFrame:
    """Add ``_words``, each row's dictionary entries in text order, by joining on the exploded words."""
    keyed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    lemmas = words.lemmatize(words.explode_words(keyed, "_row", text), dictionaries)
    tagged = words.mark_stop_words(words.tag_lemmas(lemmas, dictionaries), dictionaries)
    entry = F.struct(
        "pos",
        "lemma",
        "tag",
        (F.col("lemma") != F.col("word")).alias("changed"),
        "guessed",
        "stop",
    )
    sorted_entries = tagged.groupBy("_row").agg(
        F.sort_array(F.collect_list(entry)).alias("_words")
    )
    return keyed.join(sorted_entries, "_row", "left").drop("_row")


def map_words(
    df: DataFrame,
    text: Column,
    dictionaries: Dictionaries,
    outputs: Mapping[str, WordOutput],
) -> DataFrame:
    """Add columns computed from dictionary lookups of each row's words. Small dictionaries need no shuffle."""
    if dictionaries.are_small:
        lookups = dictionaries.broadcast
        df = df.withColumn("_words", normalize_letters(text))

        def read_batch(texts: pa.Array) -> WordBatch:
            return WordBatch.from_texts(texts, WordLookups(*lookups.value))

    else:
        df = _with_joined_entries(df, text, dictionaries)
        read_batch = WordBatch.from_entries

    def process_chunk(chunk: pa.Array) -> pa.Array:
        batch = read_batch(chunk)
        return pa.StructArray.from_arrays(
            [function(batch) for _, function in outputs.values()], list(outputs)
        )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, (data_type, _) in outputs.items())
    )
    def compute_outputs(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            yield from map(
                process_chunk,
                iter_text_chunks(arrow_batch, TEXTS_PER_STEP, BYTES_PER_STEP),
            )
            # Arrow's allocator retains freed pages, so worker memory would otherwise grow with task length.
            pa.default_memory_pool().release_unused()

    return (
        df.withColumn("_words", compute_outputs("_words"))
        .select("*", "_words.*")
        .drop("_words")
    )


def annotate_text(
    df: DataFrame, text: Column, dictionaries: Dictionaries, *names: str
) -> DataFrame:
    """Add the named :data:`ANNOTATIONS` of a text column. Arrays are in text order, and empty rather than null.

    - ``lemmas`` holds the lemma of every word, and ``changed`` counts the words that differ from their lemma.
    - ``kept`` holds the lemmas that are not stop words, and ``removed`` counts the stop words.
    - ``tags`` holds the POS tag of every lemma, and ``guessed`` counts the lemmas missing from the lexicon.
      ``gaps`` maps each missing lemma to its number of occurrences.
    - ``chunks`` holds every match of a phrase rule, ordered by rule and then position; ``phrases`` holds only
      the matched text, and ``bag`` maps each distinct phrase to its number of matches.
    """
    outputs = {name: (ANNOTATIONS[name], getattr(WordBatch, name)) for name in names}
    return map_words(df, text, dictionaries, outputs)


def with_phrase_bag(ads: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``bag``, the phrase counts of each raw ad's long text fields."""
    return annotate_text(ads, full_description(), dictionaries, "bag")


def term_counts(bags: DataFrame) -> DataFrame:
    """Explode ``bag`` into one row per distinct ``phrase``, with its term frequency ``tf``."""
    # An outer explode keeps Spark from computing each bag twice, once just to test it for emptiness.
    exploded = bags.select("*", F.explode_outer("bag").alias("phrase", "tf")).drop(
        "bag"
    )
    return exploded.filter(F.col("phrase").isNotNull()).withColumn(
        "tf", F.col("tf").cast("long")
    )


def find_missing_lemmas(ads: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the lemmas missing from the lexicon, with their ``guessed_tag``, ``occurrences`` and number of ``ads``."""
    per_ad = annotate_text(ads, full_description(), dictionaries, "gaps").select(
        F.explode_outer("gaps").alias("lemma", "n")
    )
    counts = (
        per_ad.dropna()
        .groupBy("lemma")
        .agg(F.sum("n").alias("occurrences"), F.count("*").alias("ads"))
    )
    return counts.select(
        "lemma",
        words.guess_tag(F.col("lemma")).alias("guessed_tag"),
        "occurrences",
        "ads",
    )


def phrase_odds_ratios(
    ads: DataFrame, dictionaries: Dictionaries, min_ads: int = 5
) -> DataFrame:
    """Compute the fraud odds ratio of each phrase that appears in at least ``min_ads`` labelled ads.

    ``odds_ratio`` adds 0.5 to each contingency table cell, so it is always finite. ``fraud_companies``
    distinguishes phrases common across fraudulent companies from those repeated by one high-volume company.
    """
    class_counts = count_classes(ads)
    bags = with_phrase_bag(ads.filter(is_labelled()), dictionaries)
    fraud_company_key = F.when(is_fraud(), company_key())
    ad_phrases = term_counts(
        bags.select(
            is_fraud().alias("fraud"), fraud_company_key.alias("culprit"), "bag"
        )
    )
    counts = (
        ad_phrases.groupBy("phrase")
        .agg(
            F.count_if("fraud").alias("fraud_ads"),
            F.count_if(~F.col("fraud")).alias("genuine_ads"),
            F.count_distinct("culprit").alias("fraud_companies"),
        )
        .filter(F.col("fraud_ads") + F.col("genuine_ads") >= min_ads)
    )

    def smoothed_odds(count_column: str, total: int) -> Column:
        return (F.col(count_column) + 0.5) / (total - F.col(count_column) + 0.5)

    odds_ratio = smoothed_odds("fraud_ads", class_counts.fraud) / smoothed_odds(
        "genuine_ads", class_counts.genuine
    )
    return counts.select(
        "phrase",
        "fraud_ads",
        "genuine_ads",
        odds_ratio.alias("odds_ratio"),
        "fraud_companies",
    )


def frequent_phrases(
    ads: DataFrame, dictionaries: Dictionaries, support: float = 0.001
) -> DataFrame:
    """Estimate which phrases account for at least the fraction ``support`` of each class's matches.

    Tasks shuffle one frequent-items sketch per class instead of their long tail of phrases. The error of a
    sketch that tracks n items is less than 3.5/n of all matches, here under a quarter of ``support``.
    So no phrase that reaches ``support`` is missed, and none below half of it is reported.
    """
    max_items_tracked = int(16 / support)
    top_k = int(2 / support)
    labelled = annotate_text(
        ads.filter(is_labelled()), full_description(), dictionaries, "phrases"
    )
    matches = labelled.select(
        "fraudulent",
        merge_group().alias("part"),
        F.explode_outer("phrases").alias("phrase"),
    )
    sketches = (
        matches.filter(F.col("phrase").isNotNull())
        .groupBy("fraudulent", "part")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            F.count("*").alias("matches"),
        )
        .groupBy("fraudulent")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("matches").alias("class_matches"),
        )
    )
    top_phrases = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "phrase", "matches_estimate"
    )
    return (
        sketches.select("fraudulent", "class_matches", top_phrases)
        .filter(F.col("matches_estimate") >= 0.75 * support * F.col("class_matches"))
        .select("fraudulent", "phrase", "class_matches", "matches_estimate")
    )
