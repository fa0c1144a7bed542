"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the directory with the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last
preserve their input columns. Every stage accepts empty input; for null and duplicate row handling,
see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.llm.decontamination import drop_contaminated
from adscreen.llm.near_duplicates import drop_near_duplicates
from adscreen.llm.production import (
    MIN_QUALITY,
    load_trusted_documents,
    plan_mix,
    read_table,
    trusted_documents,
)
from adscreen.llm.quality import drop_low_quality
from adscreen.llm.secret_scan import redact_secrets
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import repartition_if_needed, write_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the input and the trusted labels."""
    return drop_low_quality(
        repartition_if_needed(docs), trusted_documents(spark, sf_dir), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(repartition_if_needed(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(
        repartition_if_needed(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``. No document is dropped."""
    docs = repartition_if_needed(docs)
    return redact_secrets(docs, load_trusted_documents(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, resampled by the mix plan, with ``epoch`` and ``word_offset``."""
    return plan_mix(docs).documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``, writing each stage's output as Parquet under ``spark.checkpoint.dir``."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_dataset(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
