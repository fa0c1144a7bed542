"""Parquet readers and writers for input tables and job outputs."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from adscreen.functions.spam import SpamPattern
from adscreen.schema import FEATURE_SCHEMA, TABLE_SCHEMAS, build_schema
from adscreen.sources import storage

# Patterns are compiled into the query, so their table is configuration and has to be small.
MAX_PATTERNS = 10_000


def repartition_if_needed(df: DataFrame, partitions_per_core: int = 1) -> DataFrame:
    """Repartition a file scan evenly if it has too few partitions; otherwise return it unchanged.

    Text processing costs far more than reading, so a small input is worth one shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(max(n_cores, n_partitions))
        if n_partitions < partitions_per_core * n_cores
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ads(spark: SparkSession, data_dir: str, name: str = "job_ads") -> DataFrame:
    """Read an ads table, repartitioning it for text processing if needed."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def read_patterns(spark: SparkSession, data_dir: str) -> tuple[SpamPattern, ...]:
    """Collect the ``spam_patterns`` table, sorted by pattern number."""
    rows = read_table(spark, data_dir, "spam_patterns").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"spam_patterns has more than {MAX_PATTERNS} rows")
    return tuple(SpamPattern(*row) for row in sorted(rows))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table with its declared schema."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], **types: DataType
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or metrics. Uses Arrow to avoid a Python job."""
    schema = build_schema(**types)
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_stub_table(
    spark: SparkSession, name: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame with the schema of the named input table."""
    return create_small_df(
        spark, rows, **{field.name: field.dataType for field in TABLE_SCHEMAS[name]}
    )


def write_dataset(
    df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet atomically and return a DataFrame that reads the written files.

    Raises ``FileExistsError`` if the path exists. ``check`` validates the staged data before it is
    published, and can abort the write by raising.
    """
    spark = df.sparkSession
    storage.require_absent(spark, path)
    with storage.publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
        if check is not None:
            check(spark.read.schema(df.schema).parquet(staging_path))
    return spark.read.schema(df.schema).parquet(path)


def replace_dataset(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as the next version in a directory and read it back."""
    return write_dataset(df, storage.next_version(df.sparkSession, folder))
