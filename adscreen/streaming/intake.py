"""Stateless streams that transform each incoming ad independently and append it to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adscreen.functions.text import truncate_for_display
from adscreen.schema import AD_COLUMNS
from adscreen.sources.feed import Feed
from adscreen.streaming import runner

MONITOR_TRIGGER_SECONDS = 5


def ingest_stream(
    spark: SparkSession,
    feed: Feed,
    table: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Append ads from raw CSV files to a table as the files land, including their ``file_name``."""
    return runner.append_to_table(feed.ads(spark), table, checkpoint, trigger_seconds)


def monitor_stream(
    ads: DataFrame,
    table: str | None,
    checkpoint: str,
    trigger_seconds: float | None = MONITOR_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Truncate long values and append each ad to ``table``, or to the console if ``table`` is None."""
    truncated = ads.withColumns(
        {name: truncate_for_display(F.col(name)) for name in AD_COLUMNS}
    )
    if table is None:
        return runner.start(
            ads.sparkSession,
            truncated.writeStream.format("console"),
            checkpoint,
            trigger_seconds,
        )
    return runner.append_to_table(truncated, table, checkpoint, trigger_seconds)


def score_stream(
    ads: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Write the columns that a scorer, such as a model's ``score``, adds to each ad. No blocking is applied."""
    return runner.append_to_table(
        scorer(ads).drop(*AD_COLUMNS), table, checkpoint, trigger_seconds
    )
