"""Screening rules, implemented as transformations on ads that have a ``company_id``.

A company whose count exceeds the threshold is blocked: its ads are not scored, and its count
increases by 1 for each delivery it appears in. Any other company's count increases by 1 per ad
classified as fake, unless the company is exempt. Increments affect blocking only from the next
delivery onward. Ads without a company are always scored and never counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscreen.functions.keys import company_key
from adscreen.functions.labels import class_count_aggregates, is_fraud
from adscreen.functions.spam import SpamPattern
from adscreen.ledger.log import total
from adscreen.operators.distributed import lookup_join
from adscreen.operators.features import with_features
from adscreen.schema import INT
from adscreen.sources.tables import create_small_df

DEFAULT_BLOCK_THRESHOLD = 1

# Adds the columns `probability` and `prediction` to raw ads.
Scorer = Callable[[DataFrame], DataFrame]


def spam_scorer(patterns: Sequence[SpamPattern]) -> Scorer:
    """Return a scorer that classifies an ad as fake if and only if it matches a spam pattern."""

    def score(ads: DataFrame) -> DataFrame:
        flag = F.col("spamwords")
        score_cols = [
            flag.cast("double").alias("probability"),
            flag.alias("prediction"),
        ]
        return with_features(ads, patterns).select(*ads.columns, *score_cols)

    return score


def with_company_id(ads: DataFrame) -> DataFrame:
    return ads.withColumn("company_id", company_key())


def is_blocked(count: Column, threshold: int = DEFAULT_BLOCK_THRESHOLD) -> Column:
    """Return whether a ledger count exceeds the block threshold. A null count yields false."""
    return F.coalesce(count > threshold, F.lit(False))


def _filter_non_exempt(company_stats: DataFrame, exempt: DataFrame) -> DataFrame:
    """Drop exempt companies and null company ids. Joining after aggregation avoids skew from hot keys."""
    return company_stats.filter(F.col("company_id").isNotNull()).join(
        exempt, "company_id", "left_anti"
    )


def find_repeat_offenders(
    ads: DataFrame, ledger: DataFrame, threshold: int = DEFAULT_BLOCK_THRESHOLD
) -> DataFrame:
    """Return the blocked companies in a batch, with their number of ``ads`` and ledger counts before and after."""
    ad_counts = ads.groupBy("company_id").agg(F.count("*").alias("ads"))
    offenders = ad_counts.join(
        ledger.filter(F.col("fake_ads") > threshold), "company_id"
    )
    before = F.col("fake_ads")
    return offenders.select(
        "company_id",
        "ads",
        before.alias("fake_ads_before"),
        (before + 1).alias("fake_ads_after"),
    )


def drop_blocked_ads(
    ads: DataFrame, ledger: DataFrame, threshold: int = DEFAULT_BLOCK_THRESHOLD
) -> DataFrame:
    """Drop ads from blocked companies and add the ledger count ``fake_ads`` (null if there is no entry)."""
    joined = lookup_join(ads, ledger.select("company_id", total()), "company_id")
    return joined.filter(~is_blocked(F.col("fake_ads"), threshold))


def flagged_counts(scored: DataFrame, exempt: DataFrame) -> DataFrame:
    """Count ads with ``prediction`` 1 as ``flagged_ads`` for each non-exempt company that has any."""
    counts = scored.groupBy("company_id").agg(
        F.count_if(F.col("prediction") == 1).alias("flagged_ads")
    )
    return _filter_non_exempt(counts.filter(F.col("flagged_ads") > 0), exempt)


def merge_fraud_counts(ledger: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add ``flagged_ads`` to ``fake_ads`` and return both columns for every company in either table."""
    existing = ledger.select("company_id", F.lit(0).alias("flagged_ads"), total())
    combined = existing.unionByName(
        flagged.withColumn("fake_ads", F.col("flagged_ads"))
    )
    return combined.groupBy("company_id").agg(
        *[F.sum(name).alias(name) for name in ("flagged_ads", "fake_ads")]
    )


def confirmed_counts(ads: DataFrame, exempt: DataFrame) -> DataFrame:
    """Build a ledger from the labels: ``fake_ads`` for each non-exempt company with a fraudulent ad."""
    return _filter_non_exempt(
        ads.filter(is_fraud())
        .groupBy("company_id")
        .agg(F.count("*").alias("fake_ads")),
        exempt,
    )


def reconcile(
    confirmed: DataFrame, ledger: DataFrame, threshold: int = DEFAULT_BLOCK_THRESHOLD
) -> DataFrame:
    """Compare confirmed and stored counts per company. ``blocked_by`` is 'both', 'labels', 'ledger' or 'neither'."""
    joined = confirmed.join(
        ledger.select("company_id", total().alias("stored_fake_ads")),
        "company_id",
        "full",
    )
    by_labels = is_blocked(F.col("fake_ads"), threshold)
    by_ledger = is_blocked(F.col("stored_fake_ads"), threshold)
    source = (
        F.when(by_labels & by_ledger, "both")
        .when(by_labels, "labels")
        .when(by_ledger, "ledger")
    )
    return joined.select(
        "company_id",
        total(),
        "stored_fake_ads",
        source.otherwise("neither").alias("blocked_by"),
    )


def _with_counted_flag(company_stats: DataFrame, exempt: DataFrame) -> DataFrame:
    exempt_flags = exempt.select("company_id", F.lit(False).alias("counted")).distinct()
    is_counted = F.coalesce("counted", F.col("company_id").isNotNull())
    return company_stats.join(exempt_flags, "company_id", "left").withColumn(
        "counted", is_counted
    )


def with_ledger_counts(
    company_stats: DataFrame, ledger: DataFrame, exempt: DataFrame
) -> DataFrame:
    """Add ``fake_ads`` and ``counted`` (false for exempt or null companies) to per-company aggregates."""
    return _with_counted_flag(
        company_stats.join(
            ledger.select("company_id", "fake_ads"), "company_id", "left"
        ),
        exempt,
    )


def assign_ad_status(
    ads: DataFrame, scorer: Scorer, threshold: int = DEFAULT_BLOCK_THRESHOLD
) -> DataFrame:
    """Add a ``status`` to one delivery's ads, which must include their company's ``fake_ads`` count.

    Ads marked 'blocked' are not scored. The rest get a ``probability`` and the status 'fake' or 'genuine'.
    """
    blocked = is_blocked(F.col("fake_ads"), threshold)
    status = F.when(F.col("prediction") == 1, "fake").otherwise("genuine")
    scored = (
        scorer(ads.filter(~blocked)).withColumn("status", status).drop("prediction")
    )
    return scored.unionByName(
        ads.filter(blocked).withColumn("status", F.lit("blocked")),
        allowMissingColumns=True,
    )


def compute_updated_counts(screened_ads: DataFrame, exempt: DataFrame) -> DataFrame:
    """Compute ``fake_ads_after`` for each company in a screened delivery; null if it still has no ledger entry."""
    company_stats = screened_ads.groupBy("company_id", "fake_ads").agg(
        F.count_if(F.col("status") == "fake").alias("flagged"),
        F.bool_or(F.col("status") == "blocked").alias("blocked"),
    )
    increment = F.when(F.col("blocked"), 1).when(
        F.col("counted") & (F.col("flagged") > 0), F.col("flagged")
    )
    updated_count = F.coalesce(total() + increment, "fake_ads").alias("fake_ads_after")
    return _with_counted_flag(company_stats, exempt).select("company_id", updated_count)


def replay_screening(
    scored: DataFrame, ledger: DataFrame, exempt: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Simulate screening all deliveries in order, returning one row per ``threshold``, company and delivery.

    ``scored`` must have a ``prediction`` for every ad. Each row has the class counts, ``judged_fake``,
    the ``blocked`` flag, the count increment ``gain`` and the updated ``fake_ads`` count.

    Running totals avoid a loop over deliveries. Until a company is first blocked, its count is its
    initial count plus its cumulative flagged ads. Counts never decrease, so it is blocked if and only if
    that sum exceeds the threshold. Window partitions hold one row per delivery, regardless of ad volume.
    """
    delivery_stats = scored.groupBy("company_id", "delivery_no").agg(
        *class_count_aggregates(),
        F.count_if(F.col("prediction") == 1).alias("judged_fake"),
    )
    delivery_window = Window.partitionBy("company_id", "threshold").orderBy(
        "delivery_no"
    )
    prior_flagged_total = (
        total() + F.sum("flagged_ads").over(delivery_window) - F.col("flagged_ads")
    )
    return (
        with_ledger_counts(delivery_stats, ledger, exempt)
        .withColumn(
            "flagged_ads", F.when(F.col("counted"), F.col("judged_fake")).otherwise(0)
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .withColumn(
            "blocked",
            F.col("company_id").isNotNull()
            & (prior_flagged_total > F.col("threshold")),
        )
        .withColumn("gain", F.when(F.col("blocked"), 1).otherwise(F.col("flagged_ads")))
        .withColumn("fake_ads", total() + F.sum("gain").over(delivery_window))
    )


def build_ledger_history(
    scored: DataFrame,
    ledger: DataFrame,
    exempt: DataFrame,
    threshold: int = DEFAULT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return one row per delivery and company whose count increased, with ``reason`` 'blocked' or 'flagged'."""
    reason = F.when(F.col("blocked"), "blocked").otherwise("flagged").alias("reason")
    increments = replay_screening(scored, ledger, exempt, [threshold]).filter(
        F.col("gain") > 0
    )
    return increments.select(
        "delivery_no", "company_id", reason, "ads", "gain", "fake_ads"
    )


def threshold_sweep(
    scored: DataFrame, ledger: DataFrame, exempt: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the number of blocked companies and ads, and the final ledger total, for each block threshold."""
    blocked = F.col("blocked")
    metrics = (
        replay_screening(scored, ledger, exempt, thresholds)
        .groupBy("threshold")
        .agg(
            F.count_distinct(F.when(blocked, F.col("company_id"))).alias(
                "blocked_companies"
            ),
            *[
                F.sum(F.when(blocked, F.col(n))).alias(f"blocked_{n}")
                for n in ("ads", "fraud_ads", "genuine_ads")
            ],
            F.sum(F.when(~blocked, F.col("judged_fake"))).alias("judged_fake"),
            F.sum("gain").alias("gain"),
        )
    )
    initial_total = ledger.agg(F.coalesce(F.sum("fake_ads"), F.lit(0))).scalar()
    results = create_small_df(scored.sparkSession, zip(thresholds), threshold=INT).join(
        metrics, "threshold", "left"
    )
    return (
        results.fillna(0)
        .withColumn("ledger_total", initial_total + F.col("gain"))
        .drop("gain")
    )
