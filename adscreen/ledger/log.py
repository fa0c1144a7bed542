"""Queries over the ledger's write log: ``(company_id, fake_ads, batch_no, written_at)``.

Each write records a company's new total, with null meaning 0. Conflicts are resolved by highest
batch number, then latest timestamp, then largest total. This is a max aggregation, so it tolerates
duplicate, late and out-of-order writes and allows partial aggregation before the shuffle. An
initial count has no batch number and is superseded by any other write.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total() -> Column:
    """Return ``fake_ads`` with nulls replaced by 0."""
    return F.coalesce("fake_ads", F.lit(0)).alias("fake_ads")


def _ledger_write_struct() -> Column:
    return F.struct("batch_no", "written_at", total())


def is_before_batch(batch_no: int) -> Column:
    """Return whether a write is an initial count or belongs to a batch before ``batch_no``."""
    return F.col("batch_no").isNull() | (F.col("batch_no") < batch_no)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each company."""
    latest = writes.groupBy("company_id").agg(
        F.max(_ledger_write_struct()).alias("winner")
    )
    return latest.select(
        "company_id", "winner.fake_ads", "winner.batch_no", "winner.written_at"
    )


def get_current_and_previous_counts(writes: DataFrame, batch_no: int) -> DataFrame:
    """Return each company's current total and batch, and any total before ``batch_no`` as ``fake_ads_before``."""
    latest = writes.groupBy("company_id").agg(
        F.max(_ledger_write_struct()).alias("now"),
        F.max(F.when(is_before_batch(batch_no), _ledger_write_struct())).alias(
            "before"
        ),
    )
    previous_count = F.col("before.fake_ads").alias("fake_ads_before")
    return latest.select("company_id", "now.fake_ads", "now.batch_no", previous_count)


def compact(writes: DataFrame, cutoff: int) -> DataFrame:
    """Keep the latest write per company before batch ``cutoff``, and per company and batch from ``cutoff`` onward.

    The ``writes`` column holds the number of original writes that each row represents.
    """
    batch_key = F.when(~is_before_batch(cutoff), F.col("batch_no"))
    latest = writes.groupBy("company_id", batch_key).agg(
        F.max(_ledger_write_struct()).alias("winner"), F.sum("writes").alias("writes")
    )
    return latest.select(
        "company_id",
        "winner.fake_ads",
        "winner.batch_no",
        "winner.written_at",
        "writes",
    )


def audit_writes(writes: DataFrame) -> DataFrame:
    """Return the (company, batch) pairs with multiple writes, a decreased count or a late write.

    ``conflicting`` marks different totals within one batch, ``fell`` a total below the previous batch's,
    and ``late`` a write that arrived after one from a newer batch. Writes are first aggregated to one
    row per company and batch, so each window partition is bounded by the number of batches.
    """
    batches = writes.groupBy("company_id", "batch_no").agg(
        F.count("*").alias("writes"),
        F.max(_ledger_write_struct())["fake_ads"].alias("fake_ads"),
        (F.min(total()) != F.max(total())).alias("conflicting"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    newest_first = Window.partitionBy("company_id").orderBy(F.desc("batch_no"))
    previous_count = F.lead("fake_ads").over(newest_first)
    first_newer_write = F.min("first_written").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = batches.select(
        "company_id",
        "batch_no",
        "writes",
        "fake_ads",
        previous_count.alias("previous_fake_ads"),
        "conflicting",
        F.coalesce(F.col("fake_ads") < previous_count, F.lit(False)).alias("fell"),
        F.coalesce(F.col("last_written") > first_newer_write, F.lit(False)).alias(
            "late"
        ),
    )
    return findings.filter((F.col("writes") > 1) | F.col("fell") | F.col("late"))
