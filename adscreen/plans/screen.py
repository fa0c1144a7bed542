"""Streaming job that screens ads from an input directory using the saved model and persisted ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adscreen.ledger.rules import DEFAULT_BLOCK_THRESHOLD
from adscreen.ledger.table import Ledger
from adscreen.model.fraud_model import FraudModel
from adscreen.sources import storage
from adscreen.sources.feed import Feed
from adscreen.streaming.runner import SCREEN_SECONDS
from adscreen.streaming.screening import AdScreener


def start_screening(
    spark: SparkSession,
    feed: Feed,
    model_path: str,
    ledger_path: str,
    output_path: str,
    checkpoint_path: str,
    exempt_df: DataFrame,
    trigger_seconds: float | None = SCREEN_SECONDS,
    block_threshold: int = DEFAULT_BLOCK_THRESHOLD,
) -> StreamingQuery:
    """Start the screening query, or resume it from the checkpoint. A missing ledger starts empty."""
    for path in (ledger_path, output_path, checkpoint_path):
        storage.require_outside(spark, path, feed.folder)
    model = FraudModel.load(spark, model_path)
    screener = AdScreener(
        model.score, Ledger(spark, ledger_path), exempt_df, output_path, block_threshold
    )
    return screener.start(feed, checkpoint_path, trigger_seconds)
