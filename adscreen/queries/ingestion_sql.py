"""DuckDB reference queries for :mod:`adscreen.queries.ingestion`."""

from adscreen.queries.common_sql import CSV_RECORDS, quote_columns, unpivot_sql
from adscreen.schema import AD_COLUMNS, BOOLEAN_COLUMNS

INGEST_AD_FILES = f"WITH {CSV_RECORDS} SELECT * FROM uploaded_ads"

VALIDATE_AD_FILES = f"""
WITH {CSV_RECORDS}
SELECT file_name,
    count(*) FILTER (record_no = 1 AND fields = {list(AD_COLUMNS)}) = 1 AS header_ok,
    count(*) FILTER (record_no > 1) AS records,
    count(*) FILTER (record_no > 1 AND len(fields) < 18) AS short_records,
    count(*) FILTER (record_no > 1 AND len(fields) > 18) AS long_records,
    header_ok AND short_records + long_records = 0 AS accepted
FROM ad_files LEFT JOIN records USING (file_name) GROUP BY file_name"""

# Expected output of `assign_ad_ids`, excluding the ID column.
NUMBERED_COPIES = f"""
WITH {CSV_RECORDS}
SELECT file_name, row_number() OVER (PARTITION BY {quote_columns(AD_COLUMNS)} ORDER BY file_name) AS copy_no,
    {quote_columns(AD_COLUMNS)}
FROM uploaded_ads"""

INVALID_FLAG_VALUES = f"""
WITH both_tables AS (
    SELECT 'job_ads' AS source, * FROM job_ads UNION ALL BY NAME SELECT 'new_ads' AS source, * FROM new_ads)
SELECT source, column_name, value, count(*) AS ads, min(ad_id) AS min_ad_id
FROM ({unpivot_sql("both_tables", BOOLEAN_COLUMNS, "source, ad_id")})
WHERE value NOT IN ('t', 'f') GROUP BY ALL"""
