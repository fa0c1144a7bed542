"""DuckDB reference queries for :mod:`adscreen.queries.preparation`."""

from adscreen.model.space import SCALARS
from adscreen.queries.common_sql import (
    CLASS_COUNT_AGGS,
    FRAUD_COUNT,
    GENUINE_COUNT,
    IS_LABELLED,
    NO_HTML_LISTS,
    VOCABULARY,
    features_sql,
    frequency_index_sql,
    measured,
    unpivot_sql,
)
from adscreen.schema import FEATURE_SCHEMA

_OVERSAMPLING_RATIO = f"greatest({GENUINE_COUNT} // nullif({FRAUD_COUNT}, 0), 1)"
_LOGO_INDEX = frequency_index_sql("has_company_logo", "ad.has_company_logo")
_LIST_INDEX = frequency_index_sql(NO_HTML_LISTS, "ad.nohtml_benefits")


def _uniform_hash_sql(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || ad_id)[:8])::BIGINT / 16 ** 8"


BUILD_FEATURE_TABLE = (
    f"SELECT {', '.join(FEATURE_SCHEMA.names)} FROM ({features_sql('job_ads')})"
)

PREPARE_TRAINING_SETS = f"""
WITH sides AS (SELECT *, if({_uniform_hash_sql("split")} < 0.7, 'train', 'test') AS split FROM ({BUILD_FEATURE_TABLE}))
SELECT ad_id, split,
    CASE WHEN split = 'train' AND fraudulent = 't' THEN (SELECT {_OVERSAMPLING_RATIO} FROM sides WHERE split = 'train')
         WHEN split = 'train' AND fraudulent = 'f' THEN 1 ELSE 0 END AS copies,
    {", ".join(SCALARS)}, company_id, fraudulent
FROM sides"""

IMBALANCE_RATIO = f"""
SELECT if({_uniform_hash_sql("split")} < 0.7, 'train', 'test') AS split, {CLASS_COUNT_AGGS}, {_OVERSAMPLING_RATIO} AS ratio
FROM job_ads GROUP BY split"""

REBALANCE_LABELLED_ADS = f"""
SELECT ad_id, unnest(generate_series(1, if(fraudulent = 't', ratio, 1))) AS copy_no, fraudulent, ratio
FROM (SELECT *, (SELECT {_OVERSAMPLING_RATIO} FROM job_ads) AS ratio FROM job_ads WHERE {IS_LABELLED})"""

CROSS_VALIDATION_FOLDS = f"""
WITH sides AS (
    SELECT ad_id, fold, fraudulent, if(fold = floor({_uniform_hash_sql("fold")} * 5), 'valid', 'train') AS side
    FROM (SELECT ad_id, fraudulent, unnest([0, 1, 2, 3, 4]) AS fold FROM job_ads WHERE {IS_LABELLED})),
ratios AS (SELECT fold, side, {_OVERSAMPLING_RATIO} AS ratio FROM sides GROUP BY ALL)
SELECT ad_id, fold, fraudulent, side, if(side = 'train' AND fraudulent = 't', ratio, 1) AS copies
FROM sides JOIN ratios USING (fold, side)"""

ENCODE_NEW_ADS = f"""
SELECT ad_id, delivery_no,
    {frequency_index_sql("coalesce(company_profile, '')", "coalesce(ad.company_profile, '')")} AS company_index,
    {_LOGO_INDEX}::INT AS logo_index, {_LIST_INDEX}::INT AS nohtml_index,
    CASE fraudulent WHEN 't' THEN 1 WHEN 'f' THEN 0 END::DOUBLE AS label
FROM ({measured("new_ads")}) ad"""

SCALED_FEATURE_VECTORS = f"""
WITH {VOCABULARY},
scalars AS MATERIALIZED (
    SELECT * REPLACE (coalesce(upper_ratio_letters, 0) AS upper_ratio_letters,
        {_LOGO_INDEX} AS has_company_logo, {_LIST_INDEX} AS nohtml_benefits)
    FROM ({BUILD_FEATURE_TABLE}) ad),
cells AS (
    SELECT ad_id, list_position({list(SCALARS)}, column_name) - 1 AS slot, column_name AS feature, value
    FROM ({unpivot_sql("scalars", SCALARS, "ad_id")})
    UNION ALL SELECT ad_id, slot + 8, phrase, tf * idf FROM term_counts JOIN vocabulary USING (phrase)),
centred AS (
    SELECT *, sum(value) OVER (PARTITION BY slot) / n AS mean
    FROM (SELECT *, (SELECT count(*) FROM job_ads) AS n FROM cells)),
deviations AS (
    SELECT slot, sqrt((sum((value - mean) ** 2) + (n - count(*)) * max(mean) ** 2) / (n - 1)) AS deviation
    FROM centred GROUP BY slot, n HAVING count(*) < n OR min(value) < max(value))
SELECT ad_id, slot, feature, value / deviation AS value
FROM cells JOIN deviations USING (slot) WHERE cells.value <> 0"""
