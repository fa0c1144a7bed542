"""The profiling job: read CSV files and write a report with one row per metric."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.keys import compact_key
from adscreen.functions.labels import FRAUD, GENUINE, is_fraud, is_genuine
from adscreen.operators import profile
from adscreen.operators.correlation import spearman_matrix
from adscreen.operators.distributed import materialize
from adscreen.operators.features import with_field_lengths
from adscreen.schema import AD_COLUMNS, LONG_TEXT_COLUMNS
from adscreen.sources import storage
from adscreen.sources.csv_files import read_ads_csv
from adscreen.sources.tables import write_dataset


def _select_metrics(
    df: DataFrame, section: Column | str, item: str, detail: str | None = None
) -> DataFrame:
    return df.select(section, item, detail or F.lit(""), F.col("value").cast("double"))


def compute_report_metrics(ads: DataFrame) -> DataFrame:
    """Compute every report metric as a row of ``section``, ``item``, ``detail`` and ``value``.

    The sections are 'shape', 'class', 'distinct' and 'nulls' by column, the four columns of the
    contingency tables by pair and row value, and 'spearman' by pair of variables.
    """
    # Materialize so the input is parsed once. The metrics need only the lengths and hashes of the long texts.
    compact = materialize(
        with_field_lengths(ads).withColumns(
            {name: compact_key(F.col(name)) for name in LONG_TEXT_COLUMNS}
        )
    )

    shape = profile.table_shape(compact.select(*AD_COLUMNS))
    class_counts = compact.agg(
        F.count_if(is_fraud()).alias(FRAUD), F.count_if(is_genuine()).alias(GENUINE)
    )
    column_stats = (
        profile.column_profile(compact)
        .filter("ad_class = 'all'")
        .withColumnRenamed("distinct_values", "distinct")
    )
    contingency = profile.crosstabs(compact).unpivot(
        ["pair", "row_value"], None, "section", "value"
    )
    correlations = spearman_matrix(
        profile.labelled_lengths(compact), profile.LENGTHS_AND_LABEL
    )
    sections = [
        _select_metrics(
            shape.unpivot([], None, "item", "value"), F.lit("shape"), "item"
        ),
        _select_metrics(
            class_counts.unpivot([], None, "item", "value"), F.lit("class"), "item"
        ),
        _select_metrics(
            column_stats.unpivot(
                "column_name", ["distinct", "nulls"], "section", "value"
            ),
            "section",
            "column_name",
        ),
        _select_metrics(contingency, "section", "pair", "row_value"),
        _select_metrics(
            correlations.withColumnRenamed("rho", "value"),
            F.lit("spearman"),
            "col_a",
            "col_b",
        ),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "detail", "value")


def profile_files(spark: SparkSession, input_dir: str, report_path: str) -> DataFrame:
    """Profile a directory of CSV files, then write and return the report."""
    storage.require_outside(spark, report_path, input_dir)
    storage.require_absent(spark, report_path)
    return write_dataset(
        compute_report_metrics(read_ads_csv(spark, input_dir).drop("file_name")),
        report_path,
    )
