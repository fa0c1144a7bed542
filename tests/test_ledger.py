from datetime import timedelta

import pytest

from adscreen.ledger import rules
from adscreen.ledger.table import Ledger
from adscreen.plans.backfill import backfill_ledger
from adscreen.queries import streams_sql
from adscreen.sources import storage
from adscreen.sources.tables import read_patterns, read_table
from tests.made_up import START
from tests.support import assert_same_rows, physical_plan, run_sql, make_input_df


def counts(ledger: Ledger, **read_kwargs) -> dict[int, int]:
    return dict(ledger.read(**read_kwargs).drop("batch_no").collect())


def totals(spark, counts_by_company: dict):
    return make_input_df(
        spark,
        "company_ledger",
        [{"company_id": key, "fake_ads": n} for key, n in counts_by_company.items()],
    )


@pytest.fixture
def ledger(spark, tmp_path):
    seeded_ledger = Ledger(spark, f"{tmp_path}/ledger").reset(
        totals(spark, {1: 5, 2: None})
    )
    seeded_ledger.upsert(totals(spark, {1: 3, 3: 1}), batch_no=0)
    seeded_ledger.upsert(totals(spark, {3: 2}), batch_no=1)
    return seeded_ledger


def test_uninitialized_ledger_is_empty(spark, tmp_path):
    assert counts(Ledger(spark, f"{tmp_path}/nowhere")) == {}


def test_upsert_replaces_counts_and_preserves_history(spark, ledger):
    assert counts(ledger) == {1: 3, 2: 0, 3: 2}
    assert counts(ledger, before_batch=1) == {1: 3, 2: 0, 3: 1}
    assert counts(ledger, before_batch=0) == {1: 5, 2: 0}
    assert counts(ledger, among=totals(spark, {3: None, 4: None})) == {3: 2}


def test_duplicate_and_late_writes_do_not_change_counts(spark, ledger):
    ledger.upsert(totals(spark, {3: 2}), batch_no=1)
    late_write = {
        "company_id": 3,
        "fake_ads": 99,
        "batch_no": 0,
        "written_at": START + timedelta(days=100_000),
    }
    ledger.merge(make_input_df(spark, "ledger_writes", [late_write]))
    assert counts(ledger) == {1: 3, 2: 0, 3: 2}


def test_compaction_shrinks_log_and_preserves_counts(ledger):
    ledger.compact(cutoff=1)
    assert ledger.writes().selectExpr("count(*)", "sum(writes)").first() == (4, 5)
    assert counts(ledger) == {1: 3, 2: 0, 3: 2}
    assert counts(ledger, before_batch=1) == {1: 3, 2: 0, 3: 1}


def test_interrupted_compaction_leaves_ledger_unchanged(ledger, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(storage, "move", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        ledger.compact(cutoff=9)
    assert ledger.writes().count() == 5
    assert counts(ledger) == {1: 3, 2: 0, 3: 2}


def test_reset_discards_previous_state(spark, ledger):
    assert counts(ledger.reset(totals(spark, {3: 0}))) == {3: 0}


def test_backfill_is_idempotent_and_matches_streaming_ledger(
    spark, awkward_dir, tmp_path
):
    ads_df, initial_df, exempt_df = (
        read_table(spark, awkward_dir, name)
        for name in ("new_ads", "company_ledger", "exempt_companies")
    )
    scorer = rules.spam_scorer(read_patterns(spark, awkward_dir))
    runs = [
        backfill_ledger(
            ads_df,
            scorer,
            initial_df,
            exempt_df,
            f"{tmp_path}/history",
            f"{tmp_path}/ledger",
        )
        for _ in range(2)
    ]
    assert_same_rows(*runs)
    backfilled_df = Ledger(spark, f"{tmp_path}/ledger").read().drop("batch_no")
    assert_same_rows(
        backfilled_df, run_sql(streams_sql.SCREEN_STREAM_LEDGER, awkward_dir)
    )


def test_read_before_compaction_cutoff_raises(spark, ledger):
    ledger.compact(1)
    ledger.compact(0)
    assert counts(ledger, before_batch=1) == {1: 3, 2: 0, 3: 1}
    with pytest.raises(ValueError, match="compacted up to batch 1"):
        ledger.read(before_batch=0)
    assert counts(ledger.reset(totals(spark, {1: 7})), before_batch=0) == {1: 7}


def test_exempt_companies_are_joined_by_key_without_broadcast(
    spark, cluster_plans, capsys
):
    ads = [
        (1, None, "fake"),
        (1, None, "fake"),
        (2, 1, "fake"),
        (3, 4, "blocked"),
        (None, None, "fake"),
    ]
    verdicts_df = spark.createDataFrame(
        ads, "company_id long, fake_ads long, status string"
    )
    exempt_df = make_input_df(
        spark, "exempt_companies", [{"company_id": key} for key in (2, 2, 3, None)]
    )
    updated_df = rules.compute_updated_counts(verdicts_df, exempt_df)
    assert updated_df.count() == 4 and dict(updated_df.collect()) == {
        1: 2,
        2: 1,
        3: 5,
        None: None,
    }
    assert "Broadcast" not in physical_plan(updated_df, capsys)
