"""Tests for CSV upload ingestion. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from adscreen.plans import ingest
from adscreen.queries import ingestion, ingestion_sql
from adscreen.schema import STRING, build_schema
from adscreen.sources.csv_files import (
    drop_headers,
    list_uploads,
    read_records,
    unpack_uploads,
)
from tests.made_up import HEADER, START, ad, csv_record
from tests.support import assert_same_rows, run_sql, sorted_rows, make_input_df


def write_files(directory, contents: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def random_file(rng: random.Random) -> str:
    def random_field():
        characters = ["a", " ", ",", '"', "\n", "\r\n", "\\", "#", "\t", "é", "\0"]
        return "".join(rng.choices(characters, k=rng.randint(0, 4)))

    def random_record():
        return csv_record(
            [random_field() for _ in range(rng.randint(1, 5))],
            always_quote=rng.random() < 0.2,
        )

    content = "".join(
        random_record() + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        for _ in range(rng.randint(0, 4))
    )
    return (
        content[: rng.randint(0, len(content))].rstrip("\r")
        if rng.random() < 0.5
        else content
    )


def parse_csv_with_stdlib(content: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def test_parsing_matches_stdlib_on_random_and_truncated_files(spark, tmp_path):
    rng = random.Random(1)
    contents = {f"f{i}.csv": random_file(rng) for i in range(1500)}
    actual = {name: [] for name in contents}
    schema = build_schema(a=STRING, b=STRING, c=STRING)
    records = read_records(spark.read, write_files(tmp_path, contents), schema)
    for row in drop_headers(records, "file_name", "a", "b", "c", "fields").collect():
        actual[row.file_name].append((row.a, row.b, row.c, row.fields))
    for name, content in contents.items():
        records = parse_csv_with_stdlib(content)
        expected = [
            (*[field or None for field in [*record, "", ""][:3]], len(record))
            for record in records[1:]
        ]
        assert actual[name] == expected, repr(content)


def test_very_long_and_very_wide_records_are_not_truncated(spark, tmp_path):
    long_text = 'say "hello",\r\n' * 200_000
    content = f"{HEADER}\n{csv_record(['long', long_text])}\nwide{',x' * 50_000}\n"
    _, long_row, wide_row = read_records(
        spark.read, write_files(tmp_path, {"a.csv": content})
    ).collect()
    assert (long_row.location == long_text, long_row.fields) == (True, 2)
    assert (wide_row.in_balanced_dataset, wide_row.fields) == ("x", 50_001)


def test_validation_lists_empty_files_and_quarantines_malformed_records(
    spark, tmp_path
):
    valid_record = csv_record(ad(title="whole").values())
    input_dir = write_files(
        tmp_path / "in",
        {
            "empty.csv": "",
            "mixed.csv": f'a,b\n{valid_record}\nshort,"1,2"\n{valid_record},extra\n',
        },
    )
    report = ingest.validate_files(spark, input_dir, f"{tmp_path}/out")
    assert sorted_rows(report) == [
        ("empty.csv", False, 0, 0, 0, False),
        ("mixed.csv", False, 3, 1, 1, False),
    ]
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("mixed.csv", 2, 2, 'short,"1,2"'),
        ("mixed.csv", 3, 19, f"{valid_record},extra"),
    ]


def test_ad_with_multiple_invalid_flags_is_quarantined_once(spark, tmp_path):
    rows = [
        {"ad_id": 1, "telecommuting": "T", "fraudulent": ""},
        {"ad_id": 2, "fraudulent": "t"},
    ]
    ads = make_input_df(spark, "job_ads", rows)
    ingest.quarantine_invalid_flags({"archive": ads}, f"{tmp_path}/aside")
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside").select(
        "source", "ad_id", "invalid_columns"
    )
    assert sorted_rows(quarantined_df) == [
        ("archive", 1, ["telecommuting", "fraudulent"])
    ]


def test_rejects_output_path_inside_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="inside the input folder"):
        ingest.ingest_files(spark, str(tmp_path), f"{tmp_path}/ads")


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    uploads = make_input_df(
        spark,
        "ad_files",
        [{"file_name": "../escaped.csv", "modified_at": START, "content": ""}],
    )
    with pytest.raises(Exception, match="not a plain file name"):
        unpack_uploads(uploads, f"{tmp_path}/in")
    assert not (tmp_path / "escaped.csv").exists()


def test_duplicates_are_numbered_across_files_and_range_partitions(
    spark, awkward_dir, cluster_plans
):
    ads_with_ids = ingestion.assign_ad_ids(spark, awkward_dir)
    assert_same_rows(
        ads_with_ids.drop("ad_id"), run_sql(ingestion_sql.NUMBERED_COPIES, awkward_dir)
    )
    assert ads_with_ids.select("ad_id").distinct().count() == ads_with_ids.count()


def test_large_directory_is_fully_listed_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    names = [f"upload_{i:05}.csv" for i in range(10_001)]
    for name in (*names, "_hidden"):
        (tmp_path / name).touch()
    (tmp_path / "inner").mkdir()
    assert (
        sorted(row.file_name for row in list_uploads(spark, str(tmp_path)).collect())
        == names
    )

    batch_sizes = []

    def fake_map_in_arrow(_df, func, schema):
        batch_sizes.extend(map(len, func(iter(()))))
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", fake_map_in_arrow)
    list_uploads(spark, str(tmp_path))
    assert max(batch_sizes) <= 10_000
