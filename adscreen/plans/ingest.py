"""Ingest uploaded CSV files into tables and quarantine malformed records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.operators import quality
from adscreen.sources import storage
from adscreen.sources.csv_files import list_uploads, read_ads_csv, read_records
from adscreen.sources.tables import write_dataset


def ingest_files(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Write the ads from a directory of CSV files to a Parquet table, and return the table."""
    storage.require_outside(spark, table_path, input_dir)
    return write_dataset(read_ads_csv(spark, input_dir), table_path)


def ingest_with_ids(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Like :func:`ingest_files`, but add ``ad_id`` and ``copy_no``. Nothing is published if two IDs collide."""
    storage.require_outside(spark, table_path, input_dir)
    ads_with_ids = quality.assign_ad_ids(read_ads_csv(spark, input_dir))
    return write_dataset(
        ads_with_ids, table_path, check=lambda df: quality.require_unique(df, "ad_id")
    )


def validate_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: DataFrame | None = None,
) -> DataFrame:
    """Write a per-file ``report`` and a ``quarantine`` of malformed records, and return the report.

    Empty files produce no records, so the file list comes from ``file_names``, such as
    an upload log, or otherwise from a directory listing.
    """
    storage.require_outside(spark, output_dir, input_dir)
    if file_names is None:
        file_names = list_uploads(spark, input_dir)
    report, malformed = quality.check_files(
        read_records(spark.read, input_dir), file_names
    )
    write_dataset(malformed, f"{output_dir}/quarantine")
    return write_dataset(report, f"{output_dir}/report")


def quarantine_invalid_flags(
    sources: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Quarantine the ads that have an invalid flag, and return the invalid value counts per source."""
    invalid_dfs = [
        quality.with_invalid_flags(ads).withColumn("source", F.lit(name))
        for name, ads in sources.items()
    ]
    invalid_ads = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        invalid_dfs,
    )
    return quality.invalid_value_counts(
        write_dataset(invalid_ads, quarantine_path), by=["source"]
    )
