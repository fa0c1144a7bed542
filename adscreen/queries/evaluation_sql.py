"""DuckDB reference queries for :mod:`adscreen.queries.evaluation`."""

from adscreen.queries.common_sql import (
    FRAUD_RATE,
    FRAUD_COUNT,
    GENUINE_COUNT,
    IS_LABELLED,
    TEXT,
    features_sql,
    measured,
    unpivot_sql,
)

_NUMERIC_FEATURES = ("word_count", "upper_ratio_letters", "tags_ratio", "upper_wc")

_CONFUSION = """
    count(*) FILTER (fraudulent = 't' AND score > 0.5) AS tp,
    count(*) FILTER (fraudulent = 'f' AND score <= 0.5) AS tn,
    count(*) FILTER (fraudulent = 'f' AND score > 0.5) AS fp,
    count(*) FILTER (fraudulent = 't' AND score <= 0.5) AS fn"""

# CTEs that compute the curve `points` and AUCs (`areas`) per `part` from `scored(part, score, fraudulent)`.
_CURVES = f"""
points AS (
    SELECT part, row_number() OVER down AS point_no, score AS threshold,
        (sum(frauds) OVER down)::BIGINT AS tp, (sum(genuine) OVER down)::BIGINT AS fp,
        tp / nullif(sum(frauds) OVER (PARTITION BY part), 0) AS true_positive_rate,
        fp / nullif(sum(genuine) OVER (PARTITION BY part), 0) AS false_positive_rate,
        tp / (tp + fp) AS fake_precision
    FROM (SELECT part, score, {FRAUD_COUNT} AS frauds, {GENUINE_COUNT} AS genuine FROM scored GROUP BY ALL)
    WINDOW down AS (PARTITION BY part ORDER BY score DESC)),
trapezoids AS (
    SELECT part,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
            * (true_positive_rate + lag(true_positive_rate, 1, 0) OVER along) / 2 AS roc,
        (true_positive_rate - lag(true_positive_rate, 1, 0) OVER along)
            * (fake_precision + lag(fake_precision, 1, fake_precision) OVER along) / 2 AS pr
    FROM points WINDOW along AS (PARTITION BY part ORDER BY point_no)),
areas AS (
    SELECT part, count(*) AS thresholds, sum(roc) AS area_roc, sum(pr) FILTER (roc IS NOT NULL) AS area_pr
    FROM trapezoids GROUP BY part)"""

SPAM_PATTERN_HITS = f"""
SELECT ad_id, pattern_no, len(found)::INT AS matches, found[1] AS first_match
FROM (
    SELECT ad_id, pattern_no, regexp_extract_all(if(keep_case, text, lowered), regex) AS found
    FROM (SELECT ad_id, {TEXT} AS text, lower(text) AS lowered FROM job_ads)
    JOIN spam_patterns ON regexp_matches(if(keep_case, text, lowered), regex))"""

SPAM_PATTERN_PRECISION = f"""
WITH hits AS (
    SELECT pattern_no, ad_id, fraudulent, count(*) OVER (PARTITION BY ad_id) = 1 AS sole
    FROM ({SPAM_PATTERN_HITS}) JOIN job_ads USING (ad_id))
SELECT *, {FRAUD_RATE} AS hit_precision, fraud_ads / (SELECT nullif({FRAUD_COUNT}, 0) FROM job_ads) AS hit_recall
FROM (
    SELECT pattern_no, count(ad_id) AS ads, {FRAUD_COUNT} AS fraud_ads, {GENUINE_COUNT} AS genuine_ads,
        count(*) FILTER (sole AND fraudulent = 't') AS sole_fraud_ads,
        count(*) FILTER (sole AND fraudulent = 'f') AS sole_genuine_ads
    FROM spam_patterns LEFT JOIN hits USING (pattern_no) GROUP BY pattern_no)"""

RULE_SCORER_EVALUATION = f"""
WITH scored AS (SELECT '' AS part, score, fraudulent FROM ({features_sql("job_ads")}) WHERE {IS_LABELLED}), {_CURVES}
SELECT {_CONFUSION}, (SELECT area_roc FROM areas) AS area_roc, (SELECT area_pr FROM areas) AS area_pr FROM scored"""

RULE_ERRORS_BY_INDUSTRY = f"""
WITH scored AS (
    SELECT coalesce(industry, '') AS part, score, fraudulent FROM ({features_sql("job_ads")}) WHERE {IS_LABELLED}),
{_CURVES}
SELECT part AS industry, tp, tn, fp, fn, area_roc, area_pr,
    fp / nullif(fp + tn, 0) AS false_alarm_rate, fn / nullif(tp + fn, 0) AS miss_rate
FROM (SELECT part, {_CONFUSION} FROM scored GROUP BY part) JOIN areas USING (part)"""

FEATURE_CURVE_AREAS = f"""
WITH measured AS ({measured("job_ads")}),
scored AS (
    SELECT column_name AS part, coalesce(value, 0) AS score, fraudulent
    FROM ({unpivot_sql("measured", _NUMERIC_FEATURES)}) WHERE {IS_LABELLED}),
{_CURVES}
SELECT part AS feature, coalesce(thresholds, 0) AS thresholds, area_roc, area_pr
FROM unnest({list(_NUMERIC_FEATURES)}) features(part) LEFT JOIN areas USING (part)"""

SCORE_CURVE_POINTS = f"""
WITH scored AS (
    SELECT '' AS part, coalesce(upper_ratio_letters, 0) AS score, fraudulent
    FROM ({measured("job_ads")}) WHERE {IS_LABELLED}),
{_CURVES}
SELECT * EXCLUDE (part) FROM points"""
