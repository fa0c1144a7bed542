"""Test physical plan properties that determine performance at scale but are not visible in query results."""

from unittest.mock import Mock

import pytest

from adscreen.functions.spam import DEFAULT_PATTERNS
from adscreen.operators import distributed, phrases, spam_evidence
from adscreen.operators.features import ad_features
from adscreen.operators.words import Dictionaries
from adscreen.queries import evaluation, ledger, profiling
from adscreen.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def ads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "job_ads")


def test_ad_features_plan_has_no_shuffle_or_python_udf(ads, capsys):
    plan = physical_plan(ad_features(ads), capsys)
    assert "Exchange" not in plan and "Python" not in plan


def test_explode_does_not_recompute_text_expressions(spark, awkward_dir, ads, capsys):
    term_counts_df = phrases.term_counts(
        phrases.with_phrase_bag(ads, Dictionaries.read(spark, awkward_dir))
    )
    assert physical_plan(term_counts_df, capsys).count("ArrowEvalPython") == 1
    assert (
        physical_plan(spam_evidence.pattern_hits(ads, DEFAULT_PATTERNS), capsys).count(
            "Contains(text"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.rule_scorer_evaluation,
        evaluation.spam_pattern_precision,
        ledger.block_threshold_sweep,
    ],
)
def test_spam_patterns_are_evaluated_once(
    spark, awkward_dir, capsys, monkeypatch, query
):
    materialize_spy = Mock(wraps=distributed.materialize)
    monkeypatch.setattr(distributed, "materialize", materialize_spy)
    dfs = [
        query(spark, awkward_dir),
        *(call.args[0] for call in materialize_spy.call_args_list),
    ]
    plan = "".join(physical_plan(df, capsys) for df in dfs)
    assert plan.count("six figure salary") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_preview_uses_top_k_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, capsys
):
    plan = physical_plan(
        profiling.fraud_description_preview(spark, awkward_dir), capsys
    )
    assert "TakeOrderedAndProject" in plan and "EqualTo(fraudulent,t)" in plan
    assert (
        "ReadSchema: struct<ad_id:bigint,description:string,fraudulent:string>" in plan
    )
