"""Detect advertisers that have multiple company ids because their profile text varies in whitespace or case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.functions.keys import company_key, compact_key
from adscreen.ledger.log import total
from adscreen.ledger.rules import DEFAULT_BLOCK_THRESHOLD, is_blocked
from adscreen.operators.distributed import lookup_join, materialize

_WHITESPACE = " \t\n\r\u00a0"


def find_company_aliases(
    ads: DataFrame, ledger: DataFrame, threshold: int = DEFAULT_BLOCK_THRESHOLD
) -> DataFrame:
    """Return companies whose profile matches another company's, ignoring whitespace and case.

    Matching companies form a family, whose smallest id is the ``family_id``. Each row has the company's
    number of ``ads``, its own ledger count and the family total. ``escapes`` is true if the family total
    exceeds the block threshold but the company's own count does not. Profiles are reduced to keys and
    ad counts are pre-aggregated map-side, before any shuffle.
    """
    family_key = compact_key(
        F.lower(F.regexp_replace("company_profile", f"[{_WHITESPACE}]+", ""))
    )
    ad_counts = ads.groupBy(
        company_key().alias("company_id"), family_key.alias("family")
    ).agg(F.count("*").alias("ads"))
    joined = ad_counts.dropna(subset="company_id").join(ledger, "company_id", "left")
    companies = materialize(joined.withColumn("fake_ads", total()))
    families = companies.groupBy("family").agg(
        F.count("*").alias("members"),
        F.min("company_id").alias("family_id"),
        F.sum("fake_ads").alias("family_fake_ads"),
    )
    evades_block = is_blocked(F.col("family_fake_ads"), threshold) & ~is_blocked(
        F.col("fake_ads"), threshold
    )
    return (
        lookup_join(companies, families.filter(F.col("members") > 1), "family")
        .dropna(subset="family_id")
        .select(
            "company_id",
            "family_id",
            "ads",
            "fake_ads",
            "family_fake_ads",
            evades_block.alias("escapes"),
        )
    )
