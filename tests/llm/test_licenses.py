import random
import re
from itertools import pairwise
from unittest.mock import Mock

import pytest

from adscreen.llm import licenses
from adscreen.llm.license_notices import NOTICES, common_notices
from adscreen.llm.licenses import (
    BAND_ROWS,
    MIN_SIMILARITY,
    LicenseScanConfig,
    find_licenses,
    license_report,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from tests.support import physical_plan


def word_pairs(text: str | None) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", (text or "").lower())))


def test_lsh_bands_meet_target_miss_rate():
    config = LicenseScanConfig()
    assert (1 - MIN_SIMILARITY**BAND_ROWS) ** config.bands <= config.miss_rate


@pytest.mark.parametrize("block_rows", [licenses.INDEX_BLOCK_ROWS, 5_000])
def test_find_licenses_matches_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(licenses, "INDEX_BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    texts = [
        *(
            f"{prose(rng, n_before)} {text} {prose(rng, n_after)}"
            for _, text in NOTICES
            for n_before, n_after in [(0, 0), (1, 0), (6, 9), (7, 9)]
        ),
        *(
            f"{prose(rng, 20)} {replace_random_words(rng, text, 1)}"
            for _, text in NOTICES
        ),
        NOTICES[2][1].upper().replace(" ", "\n * "),
        f"{prose(rng, 30_000)} All rights reserved",
        "The rights of all are reserved under the law.",
        *EDGE_CASE_TEXTS,
    ]
    expected = {}
    for doc_id, doc_bigrams in enumerate(map(word_pairs, texts)):
        for name, notice_bigrams in (
            (name, word_pairs(text)) for name, text in NOTICES
        ):
            if (
                containment := len(notice_bigrams & doc_bigrams) / len(notice_bigrams)
            ) >= LicenseScanConfig().containment:
                expected[doc_id, name] = max(
                    containment, expected.get((doc_id, name), 0)
                )

    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    edge_case_notices = spark.createDataFrame(
        [(None, texts[0]), ("short", "two words"), ("none", None), NOTICES[0]],
        "license string, text string",
    )
    result = find_licenses(
        docs, common_notices(spark).union(edge_case_notices)
    ).collect()
    assert sorted(result) == sorted(
        (*key, containment) for key, containment in expected.items()
    )


def test_report_keeps_all_rows_and_avoids_python_udfs(spark, monkeypatch, capsys):
    materialize_spy = Mock(wraps=licenses.materialize_columns)
    monkeypatch.setattr(licenses, "materialize_columns", materialize_spy)
    docs = documents(
        spark,
        [
            (1, "Under the MIT license. All rights reserved."),
            (2, None),
            (None, "All rights reserved"),
        ],
    )
    report = license_report(docs, common_notices(spark))
    assert set(report.collect()) == {
        (1, "LicenseRef-Proprietary", 1.0, "LicenseRef-Proprietary,MIT"),
        (2, None, None, ""),
        (None, None, None, ""),
    }
    plans = "".join(
        physical_plan(df, capsys)
        for df in [report, *(call.args[0] for call in materialize_spy.call_args_list)]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)


def test_empty_inputs_return_empty_report(spark):
    assert (
        license_report(documents(spark, []), common_notices(spark).limit(0)).collect()
        == []
    )
