"""Input helpers shared by several query groups."""

from pyspark.sql import DataFrame, SparkSession

from adscreen.ledger.table import Ledger
from adscreen.model.fraud_model import FraudModel
from adscreen.operators.features import ad_features
from adscreen.operators.words import Dictionaries
from adscreen.sources.csv_files import unpack_uploads
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import (
    read_ads,
    read_patterns,
    read_table,
    repartition_if_needed,
)


def unpack_ad_files(spark: SparkSession, data_dir: str) -> str:
    """Restore each ``ad_files`` row as a CSV file in a new directory and return the directory path."""
    upload_dir = make_scratch_path(spark, "uploads")
    unpack_uploads(
        repartition_if_needed(read_table(spark, data_dir, "ad_files")), upload_dir
    )
    return upload_dir


def starting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_ledger")


def exempt_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exempt_companies")


def create_seeded_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Create a persisted ledger seeded from ``company_ledger``."""
    return Ledger(spark, make_scratch_path(spark, "ledger")).reset(
        starting_counts(spark, data_dir)
    )


def fit_archive_model(spark: SparkSession, data_dir: str) -> FraudModel:
    """Fit the full model on all labelled ads in the archive."""
    patterns = read_patterns(spark, data_dir)
    features_df = ad_features(read_ads(spark, data_dir), patterns)
    return FraudModel.fit(features_df, patterns, Dictionaries.read(spark, data_dir))
