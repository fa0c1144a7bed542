"""Queries that ingest and validate advertiser uploads."""

from pyspark.sql import DataFrame, SparkSession

from adscreen.plans import ingest
from adscreen.queries.inputs import unpack_ad_files
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import read_table


def ingest_ad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded files into a table with ``file_name`` and the 18 ad columns."""
    return ingest.ingest_files(
        spark, unpack_ad_files(spark, data_dir), make_scratch_path(spark, "ads")
    )


def validate_ad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity, malformed record counts and acceptance status for each uploaded file."""
    file_names_df = read_table(spark, data_dir, "ad_files").select("file_name")
    return ingest.validate_files(
        spark,
        unpack_ad_files(spark, data_dir),
        make_scratch_path(spark, "validation"),
        file_names_df,
    )


def assign_ad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique, deterministic IDs to the uploaded ads so that other tables can reference them."""
    return ingest.ingest_with_ids(
        spark, unpack_ad_files(spark, data_dir), make_scratch_path(spark, "ads")
    )


def invalid_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flag and label values other than 't', 'f' or null in the archive and the feed."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("job_ads", "new_ads")
    }
    return ingest.quarantine_invalid_flags(
        sources, make_scratch_path(spark, "quarantine")
    )
