"""Descriptive statistics for a table of raw ads.

Each statistic uses partial aggregation before the shuffle, so even a heavily skewed value
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.functions import text
from adscreen.functions.keys import compact_key, company_key
from adscreen.functions.labels import (
    FRAUD,
    GENUINE,
    class_count_aggregates,
    encode_label,
    fraud_rate,
    is_labelled,
)
from adscreen.operators.distributed import merge_group, running_totals
from adscreen.operators.features import LENGTH_COLUMNS, with_field_lengths
from adscreen.operators.indexing import TableIndex
from adscreen.operators.sampling import count_classes
from adscreen.schema import CATEGORY_COLUMNS, FLAG_COLUMNS, PROFILED_COLUMNS, STRING
from adscreen.sources.tables import create_small_df

FLAG_PAIRS = (
    *[("fraudulent", flag) for flag in FLAG_COLUMNS],
    ("has_company_logo", "has_questions"),
)
LENGTHS_AND_LABEL = (*LENGTH_COLUMNS, "label")


def _class_counts_by_column(
    ads: DataFrame, columns: Sequence[str], transform
) -> DataFrame:
    """Apply ``transform`` to each column and compute :func:`class_count_aggregates` per ``column_name`` and ``value``."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"), transform(F.col(name)).alias("value")
        )
        for name in columns
    ]
    return (
        ads.select("fraudulent", F.inline(F.array(*pairs)))
        .groupBy("column_name", "value")
        .agg(*class_count_aggregates())
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the number of ``rows`` and ``columns``."""
    return df.agg(
        F.count("*").alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns")
    )


def class_counts(ads: DataFrame) -> DataFrame:
    """Count the ``ads`` for each value of ``fraudulent``, including null and invalid values."""
    return ads.groupBy("fraudulent").agg(F.count("*").alias("ads"))


def column_profile(
    ads: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Count ``ads``, ``nulls`` and exact ``distinct_values`` per ``ad_class`` ('all', 't', 'f') and column.

    Null counts as a distinct value. All columns and classes share one scan and one shuffle, and long
    texts are hashed before the shuffle.
    """
    count_cols = {"all": "ads", FRAUD: "fraud_ads", GENUINE: "genuine_ads"}
    per_class = _class_counts_by_column(ads, columns, compact_key).unpivot(
        ["column_name", "value"],
        [F.col(count_col).alias(name) for name, count_col in count_cols.items()],
        "ad_class",
        "holders",
    )
    # A row of zeros for each class and column keeps the report complete when there are no ads.
    keys = [(name, column) for name in count_cols for column in columns]
    zeros = create_small_df(
        ads.sparkSession, keys, ad_class=STRING, column_name=STRING
    ).withColumn("holders", F.lit(0))
    return (
        per_class.unionByName(zeros, allowMissingColumns=True)
        .groupBy("ad_class", "column_name")
        .agg(
            F.sum("holders").alias("ads"),
            F.sum(F.when(F.col("value").isNull(), F.col("holders"))).alias("nulls"),
            F.count_if(F.col("holders") > 0).alias("distinct_values"),
        )
    )


def estimate_distinct(
    ads: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, log2_entries: int = 14
) -> DataFrame:
    """Return exact ``nulls`` and a ``distinct_estimate`` per column, counting null as a distinct value.

    A theta sketch keeps the smallest hashes, so it is exact up to its capacity, within about 1% beyond that,
    and independent of row order and duplicates. Values are pre-hashed because it would skip null and ''.
    """
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.xxhash64(name).alias("hash"),
            F.isnull(name).alias("missing"),
        )
        for name in columns
    ]
    estimates = (
        ads.select(merge_group().alias("part"), F.inline(F.array(*column_structs)))
        .groupBy("column_name", "part")
        .agg(
            F.count_if("missing").alias("nulls"),
            F.theta_sketch_agg("hash", log2_entries).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("nulls").alias("nulls"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_entries)).alias(
                "distinct_estimate"
            ),
        )
    )
    column_names = create_small_df(ads.sparkSession, zip(columns), column_name=STRING)
    return column_names.join(estimates, "column_name", "left").fillna(0)


def crosstabs(
    ads: DataFrame, pairs: Sequence[tuple[str, str]] = FLAG_PAIRS
) -> DataFrame:
    """Cross-tabulate each column pair, counting ``f`` and ``t`` in the second column per value of the first.

    ``f_rp`` and ``t_rp`` are the row proportions, rounded half up to two decimals. Rounding uses
    integer arithmetic because the double nearest to an exact midpoint can fall just below it.
    """
    pair_structs = [
        F.struct(
            F.lit(f"{first}/{second}").alias("pair"),
            F.coalesce(first, F.lit("null")).alias("row_value"),
            F.col(second).alias("second"),
        )
        for first, second in pairs
    ]
    counts = (
        ads.select(F.inline(F.array(*pair_structs)))
        .groupBy("pair", "row_value")
        .agg(*[F.count_if(F.col("second") == flag).alias(flag) for flag in "ft"])
    )
    proportions = [
        f"if(f + t > 0, ((200 * {flag} + f + t) div (2 * (f + t))) / 100, NULL) AS {flag}_rp"
        for flag in "ft"
    ]
    return counts.selectExpr("*", *proportions)


def build_exploration_table(ads: DataFrame) -> DataFrame:
    """Build a narrow table of title, flags, label, frequency-ranked ``company_index`` and concatenated text."""
    company_profile = text.or_empty("company_profile")
    indexed = TableIndex.learn(ads, company_profile).apply(
        ads, company_profile, "company_index"
    )
    full_text = text.profiling_text().alias("full_description")
    return indexed.select(
        "ad_id", "title", *FLAG_COLUMNS, "fraudulent", "company_index", full_text
    )


def labelled_lengths(ads_with_lengths: DataFrame) -> DataFrame:
    """Select :data:`LENGTHS_AND_LABEL` for labelled ads. The input must already have the length columns."""
    return ads_with_lengths.filter(is_labelled()).select(
        *LENGTH_COLUMNS, encode_label().alias("label")
    )


def preview(
    ads: DataFrame,
    columns: Sequence[str],
    condition: Column | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return ``ad_id`` and the given columns for the first ``limit`` matching ads, ordered by ID."""
    return (
        (ads if condition is None else ads.filter(condition))
        .select("ad_id", *columns)
        .orderBy("ad_id")
        .limit(limit)
    )


def feature_summary(features: DataFrame) -> DataFrame:
    """Return per-class counts of short, spam, no-logo and no-list ads, and the mean uppercase and tag ratios."""
    return (
        features.filter(is_labelled())
        .groupBy("fraudulent")
        .agg(
            F.count("*").alias("ads"),
            F.sum("short_description").alias("short_ads"),
            F.sum("ultra_short_description").alias("ultra_short_ads"),
            F.sum("spamwords").alias("spam_ads"),
            F.count_if(F.col("has_company_logo") == "f").alias("no_logo_ads"),
            F.count_if(F.col("nohtml_benefits") == "true").alias("no_list_ads"),
            F.avg("upper_ratio_letters").alias("mean_upper_ratio"),
            F.avg("tags_ratio").alias("mean_tags_ratio"),
        )
    )


def category_rates(
    ads: DataFrame, columns: Sequence[str] = ("department", *CATEGORY_COLUMNS)
) -> DataFrame:
    """Compute class counts, ``fraud_rate`` and ``lift`` over the overall rate for each value of each column."""
    overall_rate = ads.agg(*class_count_aggregates()).select(fraud_rate()).scalar()
    rates = _class_counts_by_column(ads, columns, text.or_empty).withColumn(
        "fraud_rate", fraud_rate()
    )
    return rates.withColumn("lift", F.try_divide("fraud_rate", overall_rate))


def location_rates(ads: DataFrame) -> DataFrame:
    """Compute class counts and ``fraud_rate`` by country (``level`` 1), state (2) and city (3).

    Locations are split on the first two commas. Missing and rolled-up components are ''.
    """
    levels = ("country", "state", "city")
    parts = F.split("location", ",", len(levels))
    parsed = ads.withColumns(
        {
            name: text.or_empty(F.trim(F.get(parts, index)))
            for index, name in enumerate(levels)
        }
    )
    level = len(levels) - F.bit_count(F.grouping_id())
    counts = parsed.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        level.alias("level"), *class_count_aggregates()
    )
    rates = counts.select(
        "level",
        *levels,
        "ads",
        "fraud_ads",
        "genuine_ads",
        fraud_rate().alias("fraud_rate"),
    )
    return rates.fillna("", subset=list(levels))


def label_association(
    ads: DataFrame, columns: Sequence[str] = (*FLAG_COLUMNS, *CATEGORY_COLUMNS)
) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` between each column and the label.

    With class sizes T and G, a value that occurs in t fraudulent and g genuine ads contributes
    ``(t*G - g*T)^2 / ((t + g) * T * G)``, which covers both of its cells even if one is empty.
    """
    class_totals = count_classes(ads)
    fraud_total = float(class_totals.fraud)
    genuine_total = float(class_totals.genuine)
    deviation = F.pow(
        F.col("fraud_ads") * genuine_total - F.col("genuine_ads") * fraud_total, 2
    ) / F.col("ads")
    chi_square = F.when(
        F.count("*") > 1,
        F.try_divide(F.sum(deviation), F.lit(fraud_total * genuine_total)),
    )
    statistics = (
        _class_counts_by_column(ads.filter(is_labelled()), columns, text.or_empty)
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_values"), chi_square.alias("chi_square"))
        .withColumn(
            "cramers_v",
            F.sqrt(F.try_divide("chi_square", F.lit(class_totals.labelled))),
        )
    )
    column_names = create_small_df(ads.sparkSession, zip(columns), column_name=STRING)
    return column_names.join(statistics, "column_name", "left").fillna(
        0, subset=["distinct_values"]
    )


def length_quantiles(
    ads: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles of each length column by class, using the nearest-rank method."""
    group_cols = ["fraudulent", "measure"]
    lengths = with_field_lengths(ads.filter(is_labelled())).unpivot(
        "fraudulent", list(LENGTH_COLUMNS), "measure", "length"
    )
    counts = (
        lengths.groupBy(*group_cols, "length")
        .agg(F.count("length").alias("ads"))
        .filter(F.col("ads") > 0)
    )
    quantiles = [
        F.min(
            F.when(
                100 * F.col("ads_so_far") >= percentile * F.col("ads_total"),
                F.col("length"),
            )
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return (
        running_totals(counts, [F.asc("length")], ["ads"], by=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("ads").alias("ads"),
            F.min("length").alias("min_len"),
            *quantiles,
            F.max("length").alias("max_len"),
            (F.sum(F.col("ads") * F.col("length")) / F.sum("ads")).alias("mean_len"),
        )
    )


def word_count_histogram(ads: DataFrame, bucket_width: int = 50) -> DataFrame:
    """Count labelled ads per class in buckets of ``bucket_width`` words, with each class's cumulative share."""
    bucket_start = (
        F.floor(text.word_count(text.full_description()) / bucket_width) * bucket_width
    ).cast("int")
    counts = (
        ads.filter(is_labelled())
        .groupBy(bucket_start.alias("words_from"))
        .agg(*class_count_aggregates())
    )
    return running_totals(
        counts, [F.asc("words_from")], ["fraud_ads", "genuine_ads"]
    ).select(
        "words_from",
        "fraud_ads",
        "genuine_ads",
        F.try_divide("fraud_ads_so_far", "fraud_ads_total").alias("fraud_share_up_to"),
        F.try_divide("genuine_ads_so_far", "genuine_ads_total").alias(
            "genuine_share_up_to"
        ),
    )


def company_stats(ads: DataFrame) -> DataFrame:
    """Compute class counts, distinct ``titles`` and ``locations``, and ``fraud_rate`` per company.

    Spark shuffles distinct counts by company and value, so a high-volume company is spread across tasks.
    """
    distinct_counts = [
        F.count_distinct(name).alias(f"{name}s") for name in ("title", "location")
    ]
    keyed = ads.filter(F.trim("company_profile") != "").withColumn(
        "company_id", company_key()
    )
    return (
        keyed.groupBy("company_id")
        .agg(*class_count_aggregates(), *distinct_counts)
        .withColumn("fraud_rate", fraud_rate())
    )
