"""Frequency indexes, which map a column's values to zero-based indices by descending frequency.

Ties are broken in code point order. Nulls and unseen values map to the number of fitted values.
Unlike MLlib's ``StringIndexer``, an index with many or long values stays distributed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.keys import compact_key
from adscreen.operators.distributed import lookup_join, number_rows
from adscreen.schema import LONG, STRING, build_schema

# An index of up to this many values is applied as an expression instead of a join.
MAX_INLINE_VALUES = 256


def _value_frequencies(
    rows: DataFrame, value: Column, copies: Column | None
) -> tuple[DataFrame, list[Column]]:
    """Return the counts of distinct non-null values and the sort order used to index them."""
    weight = F.lit(1) if copies is None else copies
    counts_df = (
        rows.filter(value.isNotNull())
        .groupBy(value.alias("value"))
        .agg(F.sum(weight).alias("count"))
    )
    return counts_df, [F.desc("count"), F.asc("value")]


@dataclass(frozen=True)
class TableIndex:
    """An index of any size, backed by a lookup table that maps compact keys to indices."""

    table: DataFrame
    size: int

    @classmethod
    def learn(
        cls, rows: DataFrame, value: Column, copies: Column | None = None
    ) -> "TableIndex":
        indexed_df, size = number_rows(
            *_value_frequencies(rows, value, copies), "_number"
        )
        return cls(
            indexed_df.select(compact_key(F.col("value")).alias("_key"), "_number"),
            size,
        )

    def apply(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the index of ``value`` as ``output_col``."""
        joined_df = lookup_join(
            rows.withColumn("_key", compact_key(value)), self.table, "_key", self.size
        )
        return joined_df.withColumn(
            output_col, F.coalesce("_number", F.lit(self.size))
        ).drop("_key", "_number")

    def save(self, path: str) -> dict:
        """Write the index to ``path`` and return the metadata for :func:`load_index`."""
        self.table.write.parquet(path)
        return {"size": self.size}


@dataclass(frozen=True)
class InlineIndex:
    """A low-cardinality index, stored as an ordered tuple of compact keys."""

    keys: tuple[str, ...]

    def apply(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the index of ``value`` as ``output_col``."""
        position = F.array_position(
            F.lit(list(self.keys)).cast("array<string>"), compact_key(value)
        )
        return rows.withColumn(
            output_col, F.when(position > 0, position - 1).otherwise(len(self.keys))
        )

    def save(self, path: str) -> dict:
        """Return the metadata for :func:`load_index`. Nothing is written to ``path``."""
        return {"keys": self.keys}


FrequencyIndex = TableIndex | InlineIndex


def learn_index(
    rows: DataFrame, value: Column, copies: Column | None = None
) -> FrequencyIndex:
    """Fit an inline index for a low-cardinality column such as a flag, falling back to a table index if needed."""
    counts_df, order_by = _value_frequencies(rows, value, copies)
    top_keys = (
        counts_df.orderBy(*order_by)
        .limit(MAX_INLINE_VALUES + 1)
        .select(compact_key(F.col("value")))
        .collect()
    )
    if len(top_keys) > MAX_INLINE_VALUES:
        return TableIndex.learn(rows, value, copies)
    return InlineIndex(tuple(key for (key,) in top_keys))


def load_index(spark: SparkSession, path: str, metadata: dict) -> FrequencyIndex:
    if "keys" in metadata:
        return InlineIndex(tuple(metadata["keys"]))
    return TableIndex(
        spark.read.schema(build_schema(_key=STRING, _number=LONG)).parquet(path),
        metadata["size"],
    )
