"""Text processing queries: tokenization, lemmatization, POS tagging, phrase chunking and TF-IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.text import full_description, split_tokens, split_words
from adscreen.operators import phrases
from adscreen.operators.context_tagger import ContextTagger
from adscreen.operators.distributed import materialize_columns
from adscreen.operators.perceptron_tagger import PerceptronTagger
from adscreen.operators.vocabulary import Vocabulary
from adscreen.operators.words import Dictionaries
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import read_ads, read_table, write_dataset


def _annotate_archive(
    spark: SparkSession, data_dir: str, dictionaries: Dictionaries, *output_columns: str
) -> DataFrame:
    return phrases.annotate_text(
        read_ads(spark, data_dir), full_description(), dictionaries, *output_columns
    )


def _fit_archive_vocabulary(
    spark: SparkSession, data_dir: str, dictionaries: Dictionaries
) -> Vocabulary:
    ad_count = read_table(spark, data_dir, "job_ads").count()
    return Vocabulary.learn(
        phrases.with_phrase_bag(read_ads(spark, data_dir), dictionaries), ad_count
    )


def tokenize_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ad into raw ``tokens`` and normalized ``words`` (lowercased, letters only)."""
    ads_df = read_ads(spark, data_dir)
    text = full_description()
    return ads_df.select(
        "ad_id", split_tokens(text).alias("tokens"), split_words(text).alias("words")
    )


def lemmatize_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each ad's words; ``changed`` counts the words that differ from their lemma."""
    dictionaries = Dictionaries.read(spark, data_dir, ("lemma_forms",))
    return _annotate_archive(spark, data_dir, dictionaries, "lemmas", "changed").select(
        "ad_id", "lemmas", "changed"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stop words out of each ad's lemmas and count how many were ``removed``."""
    dictionaries = Dictionaries.read(spark, data_dir, ("lemma_forms", "stop_words"))
    return _annotate_archive(spark, data_dir, dictionaries, "kept", "removed").select(
        "ad_id", "kept", "removed"
    )


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign POS tags to each ad's lemmas; ``guessed`` counts the tags inferred from suffixes."""
    dictionaries = Dictionaries.read(spark, data_dir)
    return _annotate_archive(spark, data_dir, dictionaries, "tags", "guessed").select(
        "ad_id", "tags", "guessed"
    )


def contextual_pos_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contextual POS tags to each ad's lemmas using the pretrained ``tagger_weights``."""
    tagger = PerceptronTagger.from_table(read_table(spark, data_dir, "tagger_weights"))
    dictionaries = Dictionaries.read(spark, data_dir, ("lemma_forms",))
    return tagger.tag(
        read_ads(spark, data_dir), full_description(), dictionaries
    ).select("ad_id", "lemmas", "tags")


def self_trained_pos_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag lemmas like :func:`contextual_pos_tagging`, but first train the model on the ads and the lexicon."""
    ads_df = read_ads(spark, data_dir)
    text = full_description()
    dictionaries = Dictionaries.read(spark, data_dir)
    model_path = make_scratch_path(spark, "tagger")
    ContextTagger.train(ads_df, text, dictionaries).save(spark, model_path)
    return (
        ContextTagger.load(spark, model_path)
        .tag(ads_df, text, dictionaries)
        .select("ad_id", "lemmas", "tags", "retagged")
    )


def chunk_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match of the six chunking rules in each ad, with its rule number and position."""
    chunked_df = _annotate_archive(
        spark, data_dir, Dictionaries.read(spark, data_dir), "chunks"
    )
    return chunked_df.select("ad_id", F.inline_outer("chunks")).filter(
        F.col("rule_no").isNotNull()
    )


def ad_phrase_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one phrase array per ad, for use in term counting."""
    phrases_df = _annotate_archive(
        spark, data_dir, Dictionaries.read(spark, data_dir), "phrases"
    )
    distinct_count = F.size(F.array_distinct("phrases")).alias("distinct_phrases")
    return write_dataset(
        phrases_df.select("ad_id", "fraudulent", "phrases", distinct_count),
        make_scratch_path(spark, "phrases"),
    )


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemmas missing from the lexicon and their frequencies, to guide lexicon maintenance."""
    return phrases.find_missing_lemmas(
        read_ads(spark, data_dir), Dictionaries.read(spark, data_dir)
    )


def fraud_phrase_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phrase's odds ratio in fraudulent vs. genuine ads to find candidate spam patterns."""
    return phrases.phrase_odds_ratios(
        read_ads(spark, data_dir), Dictionaries.read(spark, data_dir)
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases that account for at least 0.1% of a class's matches, with approximate counts."""
    return phrases.frequent_phrases(
        read_ads(spark, data_dir), Dictionaries.read(spark, data_dir)
    )


def phrase_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archive's vocabulary: each phrase's feature index, counts and IDF."""
    vocabulary = _fit_archive_vocabulary(
        spark, data_dir, Dictionaries.read(spark, data_dir)
    )
    return write_dataset(vocabulary.table, make_scratch_path(spark, "vocabulary")).drop(
        "deviation"
    )


def phrase_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency and TF-IDF for each vocabulary phrase in each archived ad that contains it."""
    bags_df = _annotate_archive(
        spark, data_dir, Dictionaries.read(spark, data_dir), "bag"
    )
    bags_df = materialize_columns(bags_df.select("ad_id", "bag"))
    vocabulary = Vocabulary.learn(
        bags_df, read_table(spark, data_dir, "job_ads").count()
    )
    return vocabulary.tf_idf(bags_df).select("ad_id", "phrase", "tf", "tf_idf")


def new_ads_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new ad's TF-IDF weights using the archive's vocabulary and count out-of-vocabulary matches."""
    dictionaries = Dictionaries.read(spark, data_dir)
    bags_df = phrases.with_phrase_bag(
        read_ads(spark, data_dir, "new_ads"), dictionaries
    ).select("ad_id", "delivery_no", "bag")
    return _fit_archive_vocabulary(spark, data_dir, dictionaries).with_weights(bags_df)
