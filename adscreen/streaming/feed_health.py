"""Streams that monitor feed health: running totals, drift from the archive and re-sent ads.

None of them sets a watermark, because the feed has no event time and late ads are always accepted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from adscreen.functions.keys import content_digest
from adscreen.functions.labels import is_fraud, is_genuine
from adscreen.functions.spam import SpamPattern
from adscreen.functions.text import or_empty
from adscreen.operators.distributed import cached
from adscreen.operators.features import with_features
from adscreen.schema import AD_COLUMNS, BINARY, DOUBLE, INT, LONG, STRING, build_schema
from adscreen.sources.feed import Feed
from adscreen.sources.tables import create_small_df
from adscreen.streaming import runner

# Maps each running total column to the per-delivery count that it accumulates.
_CUMULATIVE_COLUMNS = {
    "total_ads": "ads",
    "total_companies": "new_companies",
    "tp": "tp",
    "tn": "tn",
    "fp": "fp",
    "fn": "fn",
}
_TOTALS_TYPES = {
    "delivery_no": INT,
    "ads": LONG,
    "new_companies": LONG,
    **dict.fromkeys(_CUMULATIVE_COLUMNS, LONG),
}

_DRIFT_SCHEMA = build_schema(
    delivery_no=INT,
    feature=STRING,
    ads=LONG,
    share=DOUBLE,
    base_share=DOUBLE,
    psi=DOUBLE,
)
_OCCURRENCE_SCHEMA = build_schema(
    ad_id=LONG,
    version=BINARY,
    copies=LONG,
    first_delivery=INT,
    last_delivery=INT,
    flagged_copies=LONG,
)


def totals_stream(
    spark: SparkSession,
    feed: Feed,
    patterns: Sequence[SpamPattern],
    output: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Write the ad count, new company count and running totals for each delivery of a numbered feed.

    Known companies are tracked in a separate table, because streaming state would be tied to the
    stream's initial partition count. Each delivery is pre-aggregated to one row per company.
    """
    totals_folder = f"{output}/totals"
    companies_folder = f"{output}/companies"
    for folder in (totals_folder, companies_folder):
        runner.open_output(spark, folder, checkpoint)
    fraud = is_fraud()
    genuine = is_genuine()
    spam = F.col("spamwords") == 1
    conditions = {
        "ads": F.lit(True),
        "tp": fraud & spam,
        "tn": genuine & ~spam,
        "fp": genuine & spam,
        "fn": fraud & ~spam,
    }

    def process_batch(ads: DataFrame, batch_id: int) -> None:
        def read_prior_batches(folder: str, **types: DataType) -> DataFrame:
            return runner.read_batches(spark, folder, build_schema(**types)).filter(
                F.col("batch_id") < batch_id
            )

        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        per_company = (
            with_features(ads, patterns)
            .groupBy("delivery_no", "company_id")
            .agg(*counts)
        )
        is_new = F.col("company_id").isNotNull() & F.col("batch_id").isNull()
        with cached(
            per_company.join(
                read_prior_batches(companies_folder, company_id=LONG),
                "company_id",
                "left",
            )
        ) as joined:
            sums = [
                F.count_if(is_new).alias("new_companies"),
                *[F.sum(name).alias(name) for name in conditions],
            ]
            metrics = joined.groupBy("delivery_no").agg(*sums).first()
            runner.store_batch(
                joined.filter(is_new).select("company_id"), companies_folder, batch_id
            )
        if metrics is not None:
            previous = (
                read_prior_batches(totals_folder, **_TOTALS_TYPES)
                .orderBy(F.desc("batch_id"))
                .first()
            )
            totals = [
                metrics[count_col] + (previous[name] if previous else 0)
                for name, count_col in _CUMULATIVE_COLUMNS.items()
            ]
            row = (metrics.delivery_no, metrics.ads, metrics.new_companies, *totals)
            runner.store_batch(
                create_small_df(spark, [row], **_TOTALS_TYPES), totals_folder, batch_id
            )

    return runner.for_each_delivery(
        spark, feed, process_batch, checkpoint, trigger_seconds
    )


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the running totals written by :func:`totals_stream`."""
    return runner.read_batches(
        spark, f"{output}/totals", build_schema(**_TOTALS_TYPES)
    ).drop("batch_id")


def _drift_conditions() -> dict[str, Column]:
    return {
        "short_description": F.col("short_description") == 1,
        "ultra_short_description": F.col("ultra_short_description") == 1,
        "spamwords": F.col("spamwords") == 1,
        "nohtml_benefits": F.col("nohtml_benefits") == "true",
        "has_company_logo": F.col("has_company_logo") == "t",
        "company_id": F.col("company_id").isNotNull(),
    }


def drift_stream(
    ads: DataFrame,
    archive: DataFrame,
    patterns: Sequence[SpamPattern],
    output: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Compare each delivery's ``share`` of six binary features with their ``base_share`` in the archive.

    ``psi``, the population stability index, is 0 for equal shares and null if either share is 0 or 1.
    Per-delivery counts are kept in streaming state, so a delivery may span any number of micro-batches.
    """
    runner.open_output(ads.sparkSession, output, checkpoint)
    conditions = _drift_conditions()
    shares = [
        F.try_divide(F.count_if(condition), F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    baseline = with_features(archive, patterns).agg(*shares).first()
    per_delivery = (
        with_features(ads, patterns)
        .groupBy("delivery_no")
        .agg(F.count("*").alias("ads"), *shares)
    )

    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("share"),
            F.lit(baseline[name]).cast("double").alias("base_share"),
        )
        for name in conditions
    ]
    p, q = F.col("share"), F.col("base_share")
    psi = F.when(
        (p > 0) & (p < 1) & (q > 0) & (q < 1),
        F.abs((p - q) * F.log(p * (1 - q) / (q * (1 - p)))),
    )
    drift = per_delivery.select(
        "delivery_no", "ads", F.inline(F.array(*feature_structs))
    ).withColumn("psi", psi)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        runner.store_batch(updates.select(*_DRIFT_SCHEMA.names), output, batch_id)

    return runner.for_each_batch(drift, process_batch, checkpoint, trigger_seconds)


def read_drift(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics written by :func:`drift_stream` for each delivery and feature."""
    keys = _DRIFT_SCHEMA.names[:2]
    latest = F.max_by(F.struct(*_DRIFT_SCHEMA.names[2:]), "batch_id").alias("latest")
    return (
        runner.read_batches(spark, output, _DRIFT_SCHEMA)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def occurrences_stream(
    ads: DataFrame,
    patterns: Sequence[SpamPattern],
    output: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.SCREEN_SECONDS,
) -> StreamingQuery:
    """Write occurrence counts for each micro-batch, with one row per ``ad_id`` and content version.

    An ad can be re-sent at any time, so state store entries could never be evicted. Writing partial
    aggregates to a table instead keeps the cost of a micro-batch constant however long the feed runs.
    """
    runner.open_output(ads.sparkSession, output, checkpoint)
    version = content_digest(map(or_empty, AD_COLUMNS)).alias("version")
    versioned_ads = with_features(ads, patterns).select(
        "ad_id", version, "delivery_no", "spamwords"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = batch_df.groupBy("ad_id", "version").agg(
            F.count("*").alias("copies"),
            F.min("delivery_no").alias("first_delivery"),
            F.max("delivery_no").alias("last_delivery"),
            F.sum("spamwords").alias("flagged_copies"),
        )
        runner.store_batch(occurrences, output, batch_id)

    return runner.for_each_batch(
        versioned_ads, process_batch, checkpoint, trigger_seconds
    )


def read_resent_ads(spark: SparkSession, output: str) -> DataFrame:
    """Return the ads that :func:`occurrences_stream` recorded more than once. Null and '' count as equal content."""
    per_ad = (
        runner.read_batches(spark, output, _OCCURRENCE_SCHEMA)
        .groupBy("ad_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
            F.count_distinct("version").alias("versions"),
            F.sum("flagged_copies").alias("flagged_copies"),
        )
    )
    return per_ad.filter(F.col("copies") > 1)
