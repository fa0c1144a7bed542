"""CSV ingestion for ads, with the same parsing for batch and streaming reads.

Each file has a header followed by one record per ad. Records end in LF or CRLF, empty lines are skipped,
and double-quoted fields may contain commas, line breaks and doubled quotes. Empty fields are read as null,
short records are padded with nulls and extra fields are dropped. Multiline records make files
non-splittable, so each file is read by a single task and parallelism depends on the number of files.
"""

import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from adscreen.schema import AD_COLUMNS, AD_SCHEMA, STRING, build_schema
from adscreen.sources import storage

# Spark's CSV parser preallocates this many fields and fails on records that exceed the limit.
MAX_FIELDS = 2**18
NAMES_PER_BATCH = 10_000

# If unset, charToEscapeQuoteEscaping defaults to NUL, which strips NUL characters from quoted text.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# With line ending auto-detection, Spark normalizes CRLF to LF inside quoted text, which would change the
# derived company ID. Set lineSep to LF explicitly and strip the trailing CR of a CRLF after parsing.
_READ_OPTIONS = {
    "multiLine": True,
    **_QUOTE_ESCAPE_OPTIONS,
    "lineSep": "\n",
    "maxColumns": MAX_FIELDS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_record",
}
WRITE_OPTIONS = {
    "header": True,
    **_QUOTE_ESCAPE_OPTIONS,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'
_PLAIN_FILE_NAME = re.compile(r"[^\W_][\w.-]*")


def _clean_last_field(value: Column) -> Column:
    """Strip end-of-record parsing artifacts from a record's last field.

    Removes the CR of a CRLF after an unquoted field, or a lone opening quote at the end of a truncated file.
    """
    is_truncated_at_quote = (value == '"') & ~F.col("raw_record").endswith('""')
    cleaned = F.when(F.col("ends_quoted"), F.when(~is_truncated_at_quote, value))
    return F.nullif(cleaned.otherwise(F.regexp_replace(value, r"\r\z", "")), F.lit(""))


def _to_csv_record(columns: list[str]) -> Column:
    def escape_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike('[",\n]'), quoted).otherwise(
            F.coalesce(value, F.lit(""))
        )

    return F.concat_ws(",", F.transform(F.array(*columns), escape_field))


def _drop_header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first record of each file. Relies on each task reading its files sequentially and in full."""
    last_path = ""
    for batch in batches:
        paths = batch["file_path"]
        shifted_paths = pa.concat_arrays([pa.array([last_path], paths.type), paths])
        last_path = shifted_paths[-1].as_py()
        yield batch.filter(pc.equal(paths, shifted_paths[:-1]))


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType = AD_SCHEMA,
    header: bool = False,
) -> DataFrame:
    """Read CSV files into ``file_path``, ``file_name``, the schema's string columns, ``fields`` and ``raw_record``.

    ``fields`` is the field count before padding or truncation, and ``raw_record`` is the record's
    text. ``header`` skips the first line; set it only if the files are known to start with the header,
    and use :func:`drop_headers` otherwise.
    """
    # Spark only keeps the raw text of records that don't match the schema, so add a spare column to force a
    # mismatch. Records with exactly one extra field do match, and their text is rebuilt from the parsed fields.
    columns = schema.names
    read_schema = StructType([*schema, *build_schema(_spare=STRING, raw_record=STRING)])
    parsed_df = (
        reader.schema(read_schema).options(header=header, **_READ_OPTIONS).csv(path)
    )
    masked_record = F.regexp_replace("raw_record", _QUOTED_FIELD, '"')
    field_count = F.coalesce(
        F.regexp_count(masked_record, F.lit(",")) + 1, F.lit(len(columns) + 1)
    )
    may_need_cleanup = F.expr(
        " OR ".join(
            f"""endswith(`{name}`, '\\r') OR `{name}` = '"'""" for name in columns
        )
    )
    records_df = (
        parsed_df.select(
            "_metadata.file_path",
            "_metadata.file_name",
            "*",
            F.when(may_need_cleanup, field_count).alias("last"),
        )
        .withColumn(
            "ends_quoted",
            F.when(F.col("last") <= len(columns), masked_record.rlike(r'(^|,)"\z')),
        )
        .withColumn(
            "last_field", F.when(F.col("last") <= len(columns), F.elt("last", *columns))
        )
        .withColumn("last_field", _clean_last_field(F.col("last_field")))
    )
    is_empty_line = F.coalesce(
        (F.col(columns[0]) == "\r") & ~F.col("raw_record").contains('"'), F.lit(False)
    )
    cleaned_columns = [
        F.expr(f"if(last = {position}, last_field, `{name}`) AS `{name}`")
        for position, name in enumerate(columns, 1)
    ]
    raw_record = F.coalesce("raw_record", _to_csv_record([*columns, "_spare"]))
    return records_df.filter(~is_empty_line).select(
        "file_path",
        "file_name",
        *cleaned_columns,
        field_count.alias("fields"),
        raw_record.alias("raw_record"),
    )


def drop_headers(records_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the output of :func:`read_records` and drop each file's first record.

    Spark's ``header`` option would mistake a leading empty CRLF line for the header.
    """
    selected_df = records_df.select("file_path", *columns)
    return selected_df.mapInArrow(_drop_header_rows, selected_df.schema).drop(
        "file_path"
    )


def read_ads_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ads from a CSV file or folder, returning ``file_name`` and the 18 ad columns."""
    return drop_headers(read_records(spark.read, path), "file_name", *AD_COLUMNS)


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", storage.qualify_path(spark, folder)).removeprefix(
        "file:"
    )


def _iter_file_names(folder_uri: str) -> Iterator[str]:
    """Yield a folder's file names. Local folders are scanned lazily; elsewhere Arrow only offers a full listing."""
    file_system, path = arrow_fs.FileSystem.from_uri(folder_uri)
    if isinstance(file_system, arrow_fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        yield from (
            info.base_name
            for info in file_system.get_file_info(arrow_fs.FileSelector(path))
            if info.is_file
        )


def _iter_file_name_batches(
    folder_uri: str, _batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_names = _iter_file_names(folder_uri)
    while batch_names := list(islice(file_names, NAMES_PER_BATCH)):
        yield pa.record_batch({"file_name": pa.array(batch_names, pa.string())})


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-hidden ``file_name`` in a folder on an executor, including empty files that Spark scans skip."""
    list_files = partial(_iter_file_name_batches, _arrow_uri(spark, folder))
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_files, "file_name string")
        .filter("file_name NOT RLIKE '^[_.]'")
    )


def _write_files(folder_uri: str, files: Iterator[Row]) -> None:
    """Write one partition's files. Each write is atomic, so a retried task can safely skip existing files."""
    file_system, folder = arrow_fs.FileSystem.from_uri(folder_uri)
    for name, modified_micros, content in files:
        if not _PLAIN_FILE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain file name")
        path = f"{folder}/{name}"
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        if file_system.get_file_info(path).is_file:
            continue
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(content)
        if isinstance(file_system, arrow_fs.LocalFileSystem):
            os.utime(temp_path, ns=(1000 * modified_micros,) * 2)
        file_system.move(temp_path, path)


def unpack_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each ``(file_name, modified_at, content)`` row to a file from the executors, byte for byte.

    Spark's built-in writers can neither set the file name nor omit the trailing newline.
    """
    spark = uploads_df.sparkSession
    storage.make_folder(spark, folder)
    files_df = uploads_df.select(
        "file_name", F.unix_micros("modified_at"), F.col("content").cast("binary")
    )
    files_df.foreachPartition(partial(_write_files, _arrow_uri(spark, folder)))
