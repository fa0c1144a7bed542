"""Test streaming queries under failures, restarts and different batching of input files. All ads are synthetic."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adscreen.functions.spam import DEFAULT_PATTERNS
from adscreen.ledger import rules
from adscreen.ledger.table import Ledger
from adscreen.sources.tables import read_table
from adscreen.streaming.screening import AdScreener, read_verdicts
from tests.made_up import START, company_id
from tests.support import make_input_df


def set_mtimes_in_reverse_name_order(directory: Path) -> None:
    """Set modification times so that the files sorting last by name are the oldest."""
    for offset_seconds, path in enumerate(sorted(directory.rglob("*"))):
        os.utime(path, (START.timestamp() - offset_seconds,) * 2)


@pytest.fixture
def screen(spark, awkward_dir, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger").reset(
        read_table(spark, awkward_dir, "company_ledger")
    )
    exempt_df = read_table(spark, awkward_dir, "exempt_companies")
    return AdScreener(
        rules.spam_scorer(DEFAULT_PATTERNS), ledger, exempt_df, f"{tmp_path}/verdicts"
    )


def test_micro_batches_update_ledger_and_replay_is_idempotent(spark, screen):
    def process_batch(batch_id: int, ad_specs: str) -> dict[str, int]:
        """Screen a batch and return ledger counts. Each spec is a company letter (- for none), plus ! for spam."""
        rows = [
            {
                "ad_id": ad_id,
                "company_profile": spec[0].strip("-"),
                "description": "click here" * ("!" in spec),
            }
            for ad_id, spec in enumerate(ad_specs.split())
        ]
        screen.handle(
            make_input_df(spark, "new_ads", rows).withColumn(
                "file_name", F.lit("a.csv")
            ),
            batch_id,
        )
        ledger_counts = dict(screen.ledger.read().drop("batch_no").collect())
        return {
            name: ledger_counts[company_id(name)]
            for name in "ABCDZ"
            if company_id(name) in ledger_counts
        }

    initial_rows = [
        {"company_id": company_id(name), "fake_ads": n}
        for name, n in {"A": 2, "B": 1, "Z": 5}.items()
    ]
    screen.ledger.reset(make_input_df(spark, "company_ledger", initial_rows))
    assert process_batch(0, "A! A B! C! C! D -!") == {"A": 3, "B": 2, "C": 2, "Z": 5}
    assert process_batch(1, "B D! -!") == {"A": 3, "B": 3, "C": 2, "D": 1, "Z": 5}
    assert process_batch(1, "B D! -!") == {"A": 3, "B": 3, "C": 2, "D": 1, "Z": 5}
    assert process_batch(2, "") == {"A": 3, "B": 3, "C": 2, "D": 1, "Z": 5}
    status_counts_df = read_verdicts(spark, screen.output).groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"blocked": 3, "fake": 6, "genuine": 1}
