"""DuckDB SQL queries that reproduce the final results of :mod:`adscreen.queries.streams`."""

from adscreen.queries.common_sql import (
    CLASS_COUNT_AGGS,
    CSV_RECORDS,
    STARTING_COUNTS,
    LATEST_WRITES,
    features_sql,
    screening_ctes,
    unpivot_sql,
)
from adscreen.schema import AD_COLUMNS, RULE_SCORE_SCHEMA

_TRUNCATED_COLUMNS = ", ".join(
    f"""if(length("{name}") > 20, "{name}"[:17] || '...', nullif("{name}", '')) AS "{name}" """
    for name in AD_COLUMNS
)
_CONTENT_COLUMNS = ", ".join(f"""coalesce("{name}", '')""" for name in AD_COLUMNS)
_DRIFT_FEATURES = (
    "short_description",
    "ultra_short_description",
    "spamwords",
    "nohtml_benefits",
    "has_company_logo",
    "company_id",
)


def _drift_indicators_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE ((nohtml_benefits = 'true')::INT AS nohtml_benefits,
        (has_company_logo IS NOT DISTINCT FROM 't')::INT AS has_company_logo,
        (company_id IS NOT NULL)::INT AS company_id)
    FROM ({features_sql(table)})"""


MONITOR_AD_STREAM = f"SELECT ad_id, delivery_no, {_TRUNCATED_COLUMNS} FROM new_ads"

STREAM_SCORE_ADS = f"""
SELECT {", ".join(RULE_SCORE_SCHEMA.names)}
FROM (SELECT *, (score > 0.5)::INT AS prediction FROM ({features_sql("new_ads")}))"""

STREAM_INGEST_AD_FILES = f"""
WITH {CSV_RECORDS}
SELECT file_name, {CLASS_COUNT_AGGS}, coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM uploaded_ads GROUP BY file_name"""

SCREEN_STREAM_LEDGER = f"""
WITH RECURSIVE {screening_ctes()}
SELECT company_id, arg_max(fake_ads, step) AS fake_ads FROM steps WHERE fake_ads IS NOT NULL GROUP BY company_id"""

_VERDICTS = """
    company_id, CASE WHEN blocked THEN 'blocked' WHEN spamwords = 1 THEN 'fake' ELSE 'genuine' END AS status,
    fake_ads AS fake_ads_after
FROM feed LEFT JOIN steps USING (company_id, delivery_no)"""

SCREEN_STREAM_RESTART = (
    f"WITH RECURSIVE {screening_ctes()} SELECT ad_id, delivery_no, {_VERDICTS}"
)

UPLOAD_VERDICTS_WITHOUT_IDS = f"""
WITH RECURSIVE {CSV_RECORDS},
deliveries AS (
    SELECT file_name, dense_rank() OVER (ORDER BY floor(epoch(modified_at) / (14 * 24 * 3600))) - 1 AS delivery_no
    FROM ad_files),
{screening_ctes(table="uploaded_ads JOIN deliveries USING (file_name)")}
SELECT delivery_no, file_name, title, {_VERDICTS}"""

STREAM_LEDGER_UPSERTS = f"""
SELECT *, fake_ads > 1 AS blocked
FROM (SELECT company_id, coalesce(winner.fake_ads, stored.fake_ads) AS fake_ads, batch_no
      FROM ({STARTING_COUNTS}) stored FULL JOIN ({LATEST_WRITES}) winner USING (company_id))"""

STREAM_RUNNING_TOTALS = f"""
WITH feed AS (SELECT *, min(delivery_no) OVER (PARTITION BY company_id) AS first_seen FROM ({features_sql("new_ads")}))
SELECT upto AS delivery_no, count(*) FILTER (feed.delivery_no = upto) AS ads,
    count(DISTINCT company_id) FILTER (first_seen = upto) AS new_companies,
    count(*) AS total_ads, count(DISTINCT company_id) AS total_companies,
    count(*) FILTER (fraudulent = 't' AND spamwords = 1) AS tp,
    count(*) FILTER (fraudulent = 'f' AND spamwords = 0) AS tn,
    count(*) FILTER (fraudulent = 'f' AND spamwords = 1) AS fp,
    count(*) FILTER (fraudulent = 't' AND spamwords = 0) AS fn
FROM (SELECT DISTINCT delivery_no AS upto FROM new_ads) JOIN feed ON feed.delivery_no <= upto GROUP BY upto"""

STREAM_FEATURE_DRIFT = f"""
WITH feed AS ({_drift_indicators_sql("new_ads")}), archive AS ({_drift_indicators_sql("job_ads")}),
shares AS (
    SELECT delivery_no, column_name, count(*) AS ads, avg(value) AS p
    FROM ({unpivot_sql("feed", _DRIFT_FEATURES, "delivery_no")}) GROUP BY ALL),
base AS (SELECT column_name, avg(value) AS q FROM ({unpivot_sql("archive", _DRIFT_FEATURES)}) GROUP BY ALL)
SELECT delivery_no, column_name AS feature, ads, p AS share, q AS base_share,
    CASE WHEN p NOT IN (0, 1) AND q NOT IN (0, 1) THEN (p - q) * ln(p * (1 - q) / (q * (1 - p))) END AS psi
FROM shares LEFT JOIN base USING (column_name)"""

STREAM_RESENT_ADS = f"""
SELECT ad_id, count(*) AS copies, min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery,
    count(DISTINCT [{_CONTENT_COLUMNS}]) AS versions, count(*) FILTER (spamwords = 1) AS flagged_copies
FROM ({features_sql("new_ads")}) GROUP BY ad_id HAVING copies > 1"""
