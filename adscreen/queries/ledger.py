"""Batch queries that read, maintain and rebuild the company ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.ledger import aliases, log, rules
from adscreen.ledger.table import Ledger
from adscreen.operators.distributed import materialize
from adscreen.plans.backfill import backfill_ledger
from adscreen.queries.inputs import (
    exempt_companies,
    create_seeded_ledger,
    starting_counts,
)
from adscreen.sources.storage import make_scratch_path
from adscreen.sources.tables import read_ads, read_patterns, read_table, write_dataset

AS_OF_BATCH = 24
COMPACTION_CUTOFF = 40
SWEEP_THRESHOLDS = (0, 1, 2, 5, 10)


def _spam_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.spam_scorer(read_patterns(spark, data_dir))(
        rules.with_company_id(read_ads(spark, data_dir, "new_ads"))
    )


def read_ledger_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current count and its count before batch 24 from the write log."""
    return log.get_current_and_previous_counts(
        read_table(spark, data_dir, "ledger_writes"), AS_OF_BATCH
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest writes into the ledger and return each company's old count, new count and ``action``."""
    ledger = create_seeded_ledger(spark, data_dir)
    ledger.merge(log.get_latest_writes(read_table(spark, data_dir, "ledger_writes")))
    old_counts_df = starting_counts(spark, data_dir).select(
        "company_id", log.total().alias("old_fake_ads")
    )
    action = (
        F.when(F.isnull("old_fake_ads"), "inserted")
        .when(F.isnull("batch_no"), "kept")
        .otherwise("replaced")
    )
    merged_df = ledger.read().join(old_counts_df, "company_id", "left")
    return merged_df.select(
        "company_id", "old_fake_ads", "fake_ads", action.alias("action")
    )


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the batches before 40 into one ``snapshot`` row per company and return the write log."""
    ledger = Ledger(spark, make_scratch_path(spark, "ledger"))
    ledger.merge(read_table(spark, data_dir, "ledger_writes"))
    ledger.compact(COMPACTION_CUTOFF)
    is_snapshot = log.is_before_batch(COMPACTION_CUTOFF).alias("snapshot")
    return ledger.writes().select(
        "company_id", "batch_no", "fake_ads", is_snapshot, "writes"
    )


def ledger_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replayed, conflicting, late and lost updates in the write log."""
    return log.audit_writes(read_table(spark, data_dir, "ledger_writes"))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the new ads as one batch and return its blocked companies, each with its count incremented by one."""
    ads_df = rules.with_company_id(read_table(spark, data_dir, "new_ads"))
    return rules.find_repeat_offenders(ads_df, starting_counts(spark, data_dir))


def offender_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies in the archive and feed that share a normalized profile, and flag aliases that evade a block."""
    archive_df, feed_df = (
        read_ads(spark, data_dir, name).select("company_profile")
        for name in ("job_ads", "new_ads")
    )
    return aliases.find_company_aliases(
        archive_df.union(feed_df), starting_counts(spark, data_dir)
    )


def suppress_offender_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archived ads, excluding those from blocked companies."""
    ads_df = rules.with_company_id(read_table(spark, data_dir, "job_ads"))
    allowed_df = write_dataset(
        rules.drop_blocked_ads(ads_df, starting_counts(spark, data_dir)),
        make_scratch_path(spark, "kept"),
    )
    return allowed_df.select("ad_id", "company_id", "title", "fake_ads")


def merge_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the counts of spam-flagged new ads to the ledger and return it. No companies are blocked."""
    ledger = create_seeded_ledger(spark, data_dir)
    flagged_df = materialize(
        rules.flagged_counts(
            _spam_scored_feed(spark, data_dir), exempt_companies(spark, data_dir)
        )
    )
    ledger.upsert(
        rules.merge_fraud_counts(
            ledger.read(before_batch=0, among=flagged_df), flagged_df
        ),
        batch_no=0,
    )
    return (
        ledger.read()
        .join(flagged_df, "company_id", "left")
        .fillna(0)
        .select("company_id", "flagged_ads", "fake_ads")
    )


def ledger_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the archive's confirmed fraud labels and reconcile it with the existing one."""
    ads_df = rules.with_company_id(read_table(spark, data_dir, "job_ads"))
    confirmed_df = rules.confirmed_counts(ads_df, exempt_companies(spark, data_dir))
    ledger = Ledger(spark, make_scratch_path(spark, "ledger")).reset(confirmed_df)
    return rules.reconcile(ledger.read(), starting_counts(spark, data_dir))


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ledger from all stored deliveries using the spam rules and return the history of increments."""
    output_dir = make_scratch_path(spark, "backfill")
    return backfill_ledger(
        read_ads(spark, data_dir, "new_ads"),
        rules.spam_scorer(read_patterns(spark, data_dir)),
        starting_counts(spark, data_dir),
        exempt_companies(spark, data_dir),
        f"{output_dir}/history",
        f"{output_dir}/ledger",
    )


def block_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many fraudulent and genuine ads screening would block at each of five thresholds."""
    scored_df = _spam_scored_feed(spark, data_dir)
    exempt_df = exempt_companies(spark, data_dir)
    return rules.threshold_sweep(
        scored_df, starting_counts(spark, data_dir), exempt_df, SWEEP_THRESHOLDS
    )
