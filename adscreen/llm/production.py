"""Input tables and settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.llm.character_network import Classifier
from adscreen.llm.mixing import Mix, MixConfig, cyclic_weights
from adscreen.llm.secret_examples import bootstrap_findings
from adscreen.llm.secret_scan import SecretScanner
from adscreen.llm.url_filter import ALLOW, BLOCK, Rule

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RECIPE = MixConfig(budget=1.5, epochs=2)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any extra columns.

    ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
    ``benchmark(item_id, text)``, ``pages(page_id, url, html)``, ``embeddings(vec_id, embedding)``.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return true for ids in the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def load_trusted_documents(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on bootstrapped examples, since the input tables contain no reviewed findings."""
    return SecretScanner(Classifier.fit(bootstrap_findings(docs)))


def plan_mix(docs: DataFrame) -> Mix:
    return Mix.plan(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RECIPE)
