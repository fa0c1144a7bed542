"""DuckDB SQL equivalents of the queries in :mod:`adscreen.queries.profiling`."""

from adscreen.model.space import SCALARS
from adscreen.operators.features import LENGTH_COLUMNS
from adscreen.operators.profile import FLAG_PAIRS
from adscreen.queries.common_sql import (
    CLASS_COUNT_AGGS,
    COMPANY_ID,
    CSV_RECORDS,
    FRAUD_RATE,
    FRAUD_COUNT,
    GENUINE_COUNT,
    IS_LABELLED,
    PROFILING_TEXT,
    features_sql,
    frequency_index_sql,
    field_lengths_sql,
    measured,
    spearman,
    unpivot_sql,
)
from adscreen.schema import (
    CATEGORY_COLUMNS,
    FILLED_COLUMNS,
    FLAG_COLUMNS,
    PROFILED_COLUMNS,
)

_NULL_COUNT = "count(*) FILTER (value IS NULL)"
_DISTINCT_COUNT = f"count(DISTINCT value) + least({_NULL_COUNT}, 1)"


def _crosstabs_sql(table: str) -> str:
    pairs_sql = " UNION ALL ".join(
        f"SELECT '{row_flag}/{col_flag}' AS pair, coalesce({row_flag}, 'null') AS row_value, {col_flag} AS other FROM {table}"
        for row_flag, col_flag in FLAG_PAIRS
    )
    return f"""
    SELECT pair, row_value, count(*) FILTER (other = 'f') AS f, count(*) FILTER (other = 't') AS t,
        ((200 * f + f + t) // nullif(2 * (f + t), 0)) / 100 AS f_rp,
        ((200 * t + f + t) // nullif(2 * (f + t), 0)) / 100 AS t_rp
    FROM ({pairs_sql}) GROUP BY pair, row_value"""


def _length_correlations_sql(table: str) -> str:
    labelled_sql = f"(SELECT *, fraudulent = 't' AS label FROM ({field_lengths_sql(table)}) WHERE title IS NOT NULL AND {IS_LABELLED})"
    return spearman(labelled_sql, (*LENGTH_COLUMNS, "label"))


PROFILE_ADS_REPORT = f"""
WITH {CSV_RECORDS},
cells AS ({unpivot_sql("uploaded_ads", PROFILED_COLUMNS)}),
per_column AS (
    SELECT name, (SELECT {_DISTINCT_COUNT} FROM cells WHERE column_name = name) AS distinct_values,
        (SELECT {_NULL_COUNT} FROM cells WHERE column_name = name) AS null_values
    FROM unnest({list(PROFILED_COLUMNS)}) columns(name)),
contingency AS ({_crosstabs_sql("uploaded_ads")})
SELECT 'shape' AS section, 'rows' AS item, '' AS detail, count(*)::DOUBLE AS value FROM uploaded_ads
UNION ALL SELECT 'shape', 'columns', '', 18
UNION ALL SELECT 'class', 't', '', {FRAUD_COUNT} FROM uploaded_ads
UNION ALL SELECT 'class', 'f', '', {GENUINE_COUNT} FROM uploaded_ads
UNION ALL SELECT 'distinct', name, '', distinct_values FROM per_column
UNION ALL SELECT 'nulls', name, '', null_values FROM per_column
UNION ALL SELECT column_name, pair, row_value, value
    FROM ({unpivot_sql("contingency", ("f", "t", "f_rp", "t_rp"), "pair, row_value")})
UNION ALL SELECT 'spearman', * FROM ({_length_correlations_sql("uploaded_ads")})"""

CLASS_COUNTS = "SELECT fraudulent, count(*) AS ads FROM job_ads GROUP BY fraudulent"

_COALESCED_COLUMNS = ", ".join(
    f"""coalesce("{name}", '') AS "{name}" """ for name in FILLED_COLUMNS
)
FILL_MISSING_TEXT = f"SELECT * EXCLUDE (in_balanced_dataset) REPLACE ({_COALESCED_COLUMNS}) FROM job_ads"

COLUMN_PROFILE_BY_CLASS = " UNION ALL ".join(
    f"""SELECT '{ad_class}' AS ad_class, '{name}' AS column_name, count(*) AS ads, {_NULL_COUNT} AS "nulls",
        {_DISTINCT_COUNT} AS distinct_values
    FROM (SELECT "{name}" AS value FROM job_ads WHERE '{ad_class}' IN ('all', fraudulent))"""
    for ad_class in ("all", "t", "f")
    for name in PROFILED_COLUMNS
)

FLAG_CROSSTABS = _crosstabs_sql("job_ads")

PROFILING_TABLE = f"""
SELECT ad_id, title, telecommuting, has_company_logo, has_questions, fraudulent,
    {frequency_index_sql("coalesce(company_profile, '')", "coalesce(ad.company_profile, '')")} AS company_index,
    {PROFILING_TEXT} AS full_description
FROM job_ads ad"""

FIELD_LENGTHS = f"SELECT ad_id, fraudulent, {', '.join(LENGTH_COLUMNS)} FROM ({field_lengths_sql('job_ads')})"

TEXT_MEASURES = f"""
SELECT ad_id, word_count, nonspace_length, uppercase_length, tag_char_count FROM ({measured("job_ads")})"""

LENGTH_SPEARMAN_MATRIX = _length_correlations_sql("job_ads")

FEATURE_SPEARMAN_MATRIX = spearman(
    f"""(SELECT * REPLACE (
            coalesce(upper_ratio_letters, 0) AS upper_ratio_letters,
            has_company_logo IS NOT DISTINCT FROM 't' AS has_company_logo,
            nohtml_benefits = 'true' AS nohtml_benefits),
        fraudulent = 't' AS label
    FROM ({features_sql("job_ads")}) WHERE {IS_LABELLED})""",
    (*SCALARS, "label"),
)

FRAUD_DESCRIPTION_PREVIEW = """
SELECT ad_id, coalesce(description, '') AS description FROM job_ads WHERE fraudulent = 't' ORDER BY ad_id LIMIT 20"""

FEATURE_SUMMARY_BY_CLASS = f"""
SELECT fraudulent, count(*) AS ads,
    count(*) FILTER (word_count < 300) AS short_ads,
    count(*) FILTER (word_count < 100) AS ultra_short_ads,
    count(*) FILTER (spamwords = 1) AS spam_ads,
    count(*) FILTER (has_company_logo = 'f') AS no_logo_ads,
    count(*) FILTER (nohtml_benefits = 'true') AS no_list_ads,
    avg(upper_ratio_letters) AS mean_upper_ratio, avg(tags_ratio) AS mean_tags_ratio
FROM ({features_sql("job_ads")}) WHERE {IS_LABELLED} GROUP BY fraudulent"""

CATEGORY_FRAUD_RATES = f"""
SELECT *, {FRAUD_RATE} AS fraud_rate,
    {FRAUD_RATE} / (SELECT nullif({FRAUD_RATE}, 0) FROM (SELECT {CLASS_COUNT_AGGS} FROM job_ads)) AS lift
FROM (SELECT column_name, coalesce(value, '') AS value, {CLASS_COUNT_AGGS}
      FROM ({unpivot_sql("job_ads", ("department", *CATEGORY_COLUMNS))}) GROUP BY 1, 2)"""

LOCATION_FRAUD_RATES = f"""
WITH pieces AS (SELECT fraudulent, string_split(coalesce(location, ''), ',') AS piece FROM job_ads),
places AS (
    SELECT fraudulent, unnest([1, 2, 3]) AS level,
        [trim(coalesce(name, ''), ' ') FOR name IN [piece[1], piece[2], array_to_string(piece[3:], ',')]] AS place
    FROM pieces)
SELECT level, place[1] AS country, if(level > 1, place[2], '') AS state, if(level > 2, place[3], '') AS city,
    {CLASS_COUNT_AGGS}, {FRAUD_RATE} AS fraud_rate
FROM places GROUP BY 1, 2, 3, 4"""

LABEL_ASSOCIATION = f"""
WITH observed AS (
    SELECT column_name, coalesce(value, ''), {CLASS_COUNT_AGGS}
    FROM ({unpivot_sql("job_ads", (*FLAG_COLUMNS, *CATEGORY_COLUMNS))}) WHERE {IS_LABELLED} GROUP BY 1, 2),
expected AS (
    SELECT *, nullif(ads * sum(fraud_ads) OVER whole / sum(ads) OVER whole, 0) AS frauds,
        nullif(ads * sum(genuine_ads) OVER whole / sum(ads) OVER whole, 0) AS genuine
    FROM observed WINDOW whole AS (PARTITION BY column_name))
SELECT column_name, count(ads) AS distinct_values,
    if(distinct_values > 1, sum((fraud_ads - frauds) ** 2 / frauds + (genuine_ads - genuine) ** 2 / genuine), NULL)
        AS chi_square,
    sqrt(chi_square / sum(ads)) AS cramers_v
FROM unnest({[*FLAG_COLUMNS, *CATEGORY_COLUMNS]}) columns(column_name) LEFT JOIN expected USING (column_name) GROUP BY column_name"""

LENGTH_QUANTILES_BY_CLASS = f"""
WITH measured AS ({field_lengths_sql("job_ads")}),
sorted AS (
    SELECT fraudulent, column_name AS measure, count(*) AS ads, list(value ORDER BY value) AS lengths
    FROM ({unpivot_sql("measured", LENGTH_COLUMNS)}) WHERE {IS_LABELLED} AND value IS NOT NULL GROUP BY ALL)
SELECT fraudulent, measure, ads, lengths[1] AS min_len,
    {", ".join(f"lengths[({percentile} * ads + 99) // 100] AS p{percentile}" for percentile in (25, 50, 75, 99))},
    lengths[ads] AS max_len, list_avg(lengths) AS mean_len
FROM sorted"""

WORD_COUNT_HISTOGRAM = f"""
SELECT *,
    sum(fraud_ads) OVER (ORDER BY words_from) / nullif(sum(fraud_ads) OVER (), 0) AS fraud_share_up_to,
    sum(genuine_ads) OVER (ORDER BY words_from) / nullif(sum(genuine_ads) OVER (), 0) AS genuine_share_up_to
FROM (SELECT (word_count // 50 * 50)::INT AS words_from, {FRAUD_COUNT} AS fraud_ads, {GENUINE_COUNT} AS genuine_ads
      FROM ({measured("job_ads")}) WHERE {IS_LABELLED} GROUP BY 1)"""

COMPANY_FRAUD_PROFILE = f"""
SELECT company_id, {CLASS_COUNT_AGGS}, count(DISTINCT title) AS titles, count(DISTINCT location) AS locations,
    {FRAUD_RATE} AS fraud_rate
FROM (SELECT *, {COMPANY_ID} AS company_id FROM job_ads) WHERE company_id IS NOT NULL GROUP BY company_id"""
