"""Predefined queries that run the operators with production settings on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``, reads its input tables in full and returns a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.llm.decontamination import detect_contamination
from adscreen.llm.html_extraction import extract_main_text
from adscreen.llm.license_notices import common_notices
from adscreen.llm.licenses import license_report
from adscreen.llm.near_duplicates import MinMaxHash, find_near_duplicates
from adscreen.llm.neighbours import nearest_neighbours
from adscreen.llm.production import (
    MIN_QUALITY,
    URL_RULES,
    load_trusted_documents,
    is_held_out,
    plan_mix,
    read_table,
    trusted_documents,
)
from adscreen.llm.quality import quality_scores
from adscreen.llm.secret_scan import BASE_KINDS, KINDS, find_secrets
from adscreen.llm.url_filter import classify_urls
from adscreen.sources.tables import repartition_if_needed


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes or paraphrases a ``benchmark`` item, with the strongest evidence."""
    return detect_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. Hostnames are segmented using the pages' own vocabulary."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        pages.select(F.regexp_replace("html", "<[^<>]*+>", " ").alias("text")),
        URL_RULES,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking those that share 80% of their four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licence notices in each document."""
    return license_report(
        read_table(spark, data_dir, "documents"), common_notices(spark)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score, predicted label and holdout flag for each document."""
    scores = quality_scores(
        _read_documents(spark, data_dir), trusted_documents(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_spans(spans: Column) -> Column:
    """Format full matches as comma-separated ``kind:start:end`` entries, sorted by start and then kind."""

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        formatted = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"], kind_rank, span["end"], formatted.alias("listed")
        )

    return F.concat_ws(
        ",", F.sort_array(F.transform(spans, to_sortable_entry))["listed"]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base pattern, a SHA-256 digest of those match spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = _read_documents(spark, data_dir)
    return find_secrets(docs, load_trusted_documents(docs)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(_format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents")).ledger()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    articles = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)
