"""Streaming jobs that screen ads against the company ledger and keep a ledger replica in sync."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adscreen.ledger import log, rules
from adscreen.ledger.table import Ledger
from adscreen.operators.distributed import cached, lookup_join, materialize
from adscreen.operators.quality import assign_ad_ids
from adscreen.schema import AD_COLUMNS, LONG_TEXT_COLUMNS, VERDICT_SCHEMA
from adscreen.session import small_batches
from adscreen.sources.feed import Feed
from adscreen.streaming import runner

_MAX_BATCH_NO = 2**31 - 1
_NON_VERDICT_COLUMNS = [name for name in AD_COLUMNS if name not in VERDICT_SCHEMA.names]


@dataclass(frozen=True)
class AdScreener:
    """Blocks repeat offenders, scores the remaining ads and updates fake ad counts for each delivery.

    Processing is idempotent: a delivery is evaluated against the ledger snapshot from before its micro-batch,
    so a retry gives the same verdicts and totals. ``on_stored`` is called with the batch id after both
    are written and before the batch is committed, for example to raise alerts. The scorer receives only
    the ad columns that are in the verdict schema or in ``scored_columns``.
    """

    scorer: rules.Scorer
    ledger: Ledger
    exempt: DataFrame
    output: str
    block_above: int = rules.DEFAULT_BLOCK_THRESHOLD
    on_stored: Callable[[int], None] | None = None
    scored_columns: Sequence[str] = (*LONG_TEXT_COLUMNS, "has_company_logo")

    def start(
        self,
        feed: Feed,
        checkpoint: str,
        trigger_seconds: float | None = runner.SCREEN_SECONDS,
    ) -> StreamingQuery:
        """Start screening a feed, one delivery per micro-batch.

        If the feed has no ``ad_id``, it is derived from the ad content and ``delivery_no`` is set to the batch id.
        """
        spark = self.ledger.spark
        runner.open_output(spark, self.output, checkpoint)
        if not runner.is_resuming(spark, checkpoint) and self.ledger.writes().filter(
            "batch_no IS NOT NULL"
        ).take(1):
            raise ValueError(
                f"{self.ledger.path} holds another stream's batches; reset it to its current counts first"
            )
        return runner.for_each_delivery(
            spark, feed, self.handle, checkpoint, trigger_seconds
        )

    def handle(self, delivery: DataFrame, batch_id: int) -> None:
        """Write one delivery's verdicts, then upsert the totals from the written verdicts into the ledger."""
        if "ad_id" not in delivery.columns:
            delivery = assign_ad_ids(delivery).withColumn(
                "delivery_no", F.lit(batch_id)
            )
        unused_cols = [
            name for name in _NON_VERDICT_COLUMNS if name not in self.scored_columns
        ]
        with small_batches(delivery.sparkSession), cached(
            rules.with_company_id(delivery).drop(*unused_cols)
        ) as ads:
            verdicts = self._store_verdicts(ads, batch_id)

        flagged = verdicts.filter(
            (F.col("status") != "genuine") & F.col("fake_ads_after").isNotNull()
        )
        self.ledger.upsert(
            flagged.select(
                "company_id", F.col("fake_ads_after").alias("fake_ads")
            ).distinct(),
            batch_id,
        )
        self.ledger.compact_if_due(cutoff=batch_id)
        if self.on_stored is not None:
            self.on_stored(batch_id)

    def _store_verdicts(self, ads: DataFrame, batch_id: int) -> DataFrame:
        """Compute and write the verdicts for one delivery.

        The ledger is filtered to the delivery's companies first, so the ads rarely have to be shuffled.
        Screened ads are checkpointed without their text columns, so executor loss never triggers rescoring.
        """
        n_ads = ads.count()
        company_ids = ads.select("company_id").distinct()
        prior_counts = self.ledger.read(before_batch=batch_id, among=company_ids).drop(
            "batch_no"
        )
        with_status = rules.assign_ad_status(
            lookup_join(ads, prior_counts, "company_id", n_ads),
            self.scorer,
            self.block_above,
        )
        screened = materialize(with_status.drop(*_NON_VERDICT_COLUMNS))
        verdicts = lookup_join(
            screened,
            rules.compute_updated_counts(screened, self.exempt),
            "company_id",
            n_ads,
        )
        return runner.store_batch(
            verdicts.select(*VERDICT_SCHEMA.names), self.output, batch_id
        )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read all verdicts written by an :class:`AdScreener`, with ``VERDICT_SCHEMA``."""
    return runner.read_batches(spark, output, VERDICT_SCHEMA).drop("batch_id")


def upsert_ledger_stream(
    writes: DataFrame,
    ledger: Ledger,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Upsert a stream of ledger writes. Late or duplicate writes never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.merge(log.get_latest_writes(batch_df))
        ledger.compact_if_due(cutoff=_MAX_BATCH_NO)

    return runner.for_each_batch(writes, process_batch, checkpoint, trigger_seconds)
