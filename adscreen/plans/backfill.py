"""Backfill the ledger from stored deliveries after a lost checkpoint or a rule change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.ledger import log, rules
from adscreen.ledger.table import Ledger
from adscreen.sources.tables import replace_dataset


def backfill_ledger(
    ads: DataFrame,
    scorer: rules.Scorer,
    starting_counts: DataFrame,
    exempt: DataFrame,
    history_dir: str,
    ledger_path: str,
    block_threshold: int = rules.DEFAULT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Write the ledger and its update history as if the ads had been screened, and return the history.

    The job is idempotent: both outputs depend only on the arguments and replace earlier versions.
    """
    scored = scorer(rules.with_company_id(ads))
    history = replace_dataset(
        rules.build_ledger_history(scored, starting_counts, exempt, block_threshold),
        history_dir,
    )
    updates = history.select(
        "company_id", "fake_ads", F.col("delivery_no").alias("batch_no")
    )
    writes = updates.unionByName(
        starting_counts.select("company_id", "fake_ads"), allowMissingColumns=True
    )
    Ledger(ads.sparkSession, ledger_path).reset(
        log.get_latest_writes(writes.withColumn("written_at", F.now()))
    )
    return history
