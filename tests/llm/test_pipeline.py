"""Tests for the corpus pipeline and predefined queries. The password in this file is fake."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adscreen.llm import queries
from adscreen.llm.production import read_table
from adscreen.llm.secret_scan import BASE_KINDS, base_matches
from adscreen.sources.tables import write_dataset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark,
    data_dir,
    texts: list[tuple],
    trusted_ids: list[int],
    benchmark_items: list[str],
) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            ("a", "b", None)[(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_colliding_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        ),
        "labels": spark.createDataFrame(
            [(doc_id, 1) for doc_id in trusted_ids], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(8)
    benchmark_item = prose(rng, 25)
    clean = {doc_id: prose(rng, rng.randint(100, 200)) for doc_id in range(300)}
    low_quality = {
        doc_id: "!! ".join(prose(rng, 80).upper().split()) for doc_id in range(300, 360)
    }
    duplicates = {400: clean[0], 401: replace_random_words(rng, clean[1], 1)}
    leaks = {
        500: f"{prose(rng, 90)} {benchmark_item}",
        600: f"{prose(rng, 150)} password=0a1b2c3d4e5f6a7b",
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:], 700))
    texts = [
        *(clean | low_quality | duplicates | leaks | edge_cases).items(),
        (2, clean[2]),
        (None, prose(rng, 120)),
    ]
    data_dir = write_tables(
        spark, tmp_path, texts, [*clean, *edge_cases], [benchmark_item]
    )

    docs = read_table(spark, data_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        if 0 < len(results) < 4:
            docs = docs.union(
                read_table(spark, data_dir, "documents")
                .where("doc_id >= 700")
                .subtract(docs)
            )
        input_dtypes = docs.dtypes
        docs = write_dataset(stage(spark, docs, data_dir), f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes or name == "source_mixing"
        results.append(docs.collect())

    filtered, deduplicated, decontaminated, redacted, mixed = (
        [row.doc_id for row in rows] for rows in results
    )
    assert set(filtered) - set(edge_cases) == {*clean, *duplicates, *leaks, None}
    assert len(deduplicated) == len(set(deduplicated)) and set(deduplicated) == {
        *clean,
        *leaks,
        *edge_cases,
        None,
    }
    assert set(redacted) == set(decontaminated) == set(deduplicated) - {500}
    redacted_row = next(row for row in results[3] if row.doc_id == 600)
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert set(mixed) <= set(redacted) and len(mixed) == pytest.approx(
        1.5 * len(redacted), rel=0.05
    )


def test_pipeline_and_reports_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], [], ["an item " * 9])
    reports = (
        queries.benchmark_leaks,
        queries.document_quality,
        queries.secret_findings,
        queries.source_mix,
    )
    for query in (corpus_pipeline.run, *reports):
        assert query(spark, data_dir).collect() == []


def test_quality_model_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scores = (
        queries.document_quality(spark, sample_dir).join(labels, "doc_id").toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == scores.quality)[scores.held_out].mean() > 0.97


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake keys for testing.
    cases = {
        f'🚀 Token = "{"0a" * 10}"': "assign:2:31,hex:11:31",
        f"{'f' * 16}api_key:AKIA{'X' * 14}": "hex:0:17,assign:16:42,access:24:42",
        "secret=short": "",
        None: "",
    }
    data_dir = write_tables(spark, tmp_path, list(enumerate(cases)), [], [])
    rows = queries.secret_findings(spark, data_dir).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == list(cases.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in cases.values()
    ]
    assert [row[1:4] for row in rows] == [(1, 0, 1), (1, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_secret_digests_are_computed_from_sorted_base_spans(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = (
        queries.secret_findings(spark, sample_dir)
        .join(docs, "doc_id", "full")
        .collect()
    )
    for row in rows:
        spans = sorted(base_matches(row.text), key=lambda span: span[3])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, _, end, start in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == list(
            map(serialized_spans.count, BASE_KINDS)
        )
    assert any(row.n_assign for row in rows)


def test_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    normalized_text = F.trim(
        F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
    ).alias("letters")
    benchmark_items = [
        row.letters
        for row in read_table(spark, sample_dir, "benchmark")
        .select(normalized_text)
        .collect()
    ]
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", normalized_text)
        .collect()
    )
    expected = {
        doc_id: any(item in text for item in benchmark_items) for doc_id, text in docs
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
