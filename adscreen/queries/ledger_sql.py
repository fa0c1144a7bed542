"""DuckDB reference queries for :mod:`adscreen.queries.ledger`."""

from adscreen.queries.common_sql import (
    COMPANY_ID,
    STARTING_COUNTS,
    LATEST_FIRST,
    LATEST_WRITES,
    WRITES,
    features_sql,
    screening_ctes,
)

_IS_NON_EXEMPT_COMPANY = "company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM exempt_companies)"

READ_LEDGER_AS_OF = f"""
SELECT company_id, first(fake_ads {LATEST_FIRST}) AS fake_ads, max(batch_no) AS batch_no,
    first(fake_ads {LATEST_FIRST}) FILTER (batch_no < 24) AS fake_ads_before
FROM ({WRITES}) GROUP BY company_id"""

LEDGER_UPSERT = f"""
SELECT company_id, stored.fake_ads AS old_fake_ads, coalesce(winner.fake_ads, stored.fake_ads) AS fake_ads,
    CASE WHEN stored.fake_ads IS NULL THEN 'inserted' WHEN winner.fake_ads IS NULL THEN 'kept' ELSE 'replaced' END
        AS action
FROM ({STARTING_COUNTS}) stored FULL JOIN ({LATEST_WRITES}) winner USING (company_id)"""

LEDGER_COMPACTION = f"""
SELECT company_id, max(batch_no) AS batch_no, first(fake_ads {LATEST_FIRST}) AS fake_ads,
    max(batch_no) < 40 AS snapshot, count(*) AS writes
FROM ({WRITES}) log GROUP BY company_id, greatest(log.batch_no, 39)"""

LEDGER_WRITE_AUDIT = f"""
WITH log AS (
    SELECT *, EXISTS (
        FROM ledger_writes newer
        WHERE newer.company_id = this.company_id AND newer.batch_no > this.batch_no
            AND newer.written_at < this.written_at
    ) AS overtaken
    FROM ({WRITES}) this),
batches AS (
    SELECT company_id, batch_no, count(*) AS writes, first(fake_ads {LATEST_FIRST}) AS fake_ads,
        count(DISTINCT fake_ads) > 1 AS conflicting, bool_or(overtaken) AS late
    FROM log GROUP BY ALL)
SELECT company_id, batch_no, writes, fake_ads,
    lag(fake_ads) OVER (PARTITION BY company_id ORDER BY batch_no) AS previous_fake_ads,
    conflicting, coalesce(fake_ads < previous_fake_ads, false) AS fell, late
FROM batches QUALIFY writes > 1 OR fell OR late"""

REPEAT_OFFENDERS = f"""
SELECT company_id, count(*) AS ads, fake_ads AS fake_ads_before, fake_ads + 1 AS fake_ads_after
FROM company_ledger JOIN new_ads ON company_id = {COMPANY_ID} WHERE fake_ads > 1 GROUP BY company_id, fake_ads"""

SUPPRESS_OFFENDER_ADS = f"""
SELECT ad_id, company_id, title, fake_ads
FROM (SELECT *, {COMPANY_ID} AS company_id FROM job_ads) LEFT JOIN ({STARTING_COUNTS}) USING (company_id)
WHERE fake_ads IS NULL OR fake_ads <= 1"""

MERGE_FRAUD_COUNTS = f"""
SELECT company_id, coalesce(flagged, 0) AS flagged_ads, coalesce(fake_ads, 0) + coalesce(flagged, 0) AS fake_ads
FROM company_ledger FULL JOIN (
    SELECT company_id, count(*) AS flagged FROM ({features_sql("new_ads")}) WHERE spamwords = 1 AND {_IS_NON_EXEMPT_COMPANY} GROUP BY 1
) USING (company_id)"""

LEDGER_FROM_LABELS = f"""
SELECT company_id, coalesce(frauds, 0) AS fake_ads, stored.fake_ads AS stored_fake_ads,
    CASE WHEN frauds > 1 AND stored.fake_ads > 1 THEN 'both' WHEN frauds > 1 THEN 'labels'
         WHEN stored.fake_ads > 1 THEN 'ledger' ELSE 'neither' END AS blocked_by
FROM ({STARTING_COUNTS}) stored FULL JOIN (
    SELECT company_id, count(*) AS frauds FROM (SELECT {COMPANY_ID} AS company_id FROM job_ads WHERE fraudulent = 't')
    WHERE {_IS_NON_EXEMPT_COMPANY} GROUP BY 1
) USING (company_id)"""

LEDGER_BACKFILL = f"""
WITH RECURSIVE {screening_ctes()}
SELECT delivery_no, company_id, if(blocked, 'blocked', 'flagged') AS reason, count(*) AS ads, gain, fake_ads
FROM steps JOIN feed USING (company_id, delivery_no) WHERE gain > 0 GROUP BY ALL"""

BLOCK_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {screening_ctes((0, 1, 2, 5, 10))},
verdicts AS (
    SELECT threshold, company_id, fraudulent, spamwords, coalesce(blocked, false) AS blocked
    FROM (SELECT *, unnest([0, 1, 2, 5, 10]) AS threshold FROM feed)
    LEFT JOIN steps USING (threshold, company_id, delivery_no))
SELECT swept.threshold, count(DISTINCT company_id) FILTER (blocked) AS blocked_companies,
    count(*) FILTER (blocked) AS blocked_ads,
    count(*) FILTER (blocked AND fraudulent = 't') AS blocked_fraud_ads,
    count(*) FILTER (blocked AND fraudulent = 'f') AS blocked_genuine_ads,
    count(*) FILTER (NOT blocked AND spamwords = 1) AS judged_fake,
    (SELECT coalesce(sum(last_count), 0)::BIGINT FROM (
        SELECT max(fake_ads) AS last_count FROM steps WHERE steps.threshold = swept.threshold GROUP BY company_id)
    ) AS ledger_total
FROM unnest([0, 1, 2, 5, 10]) swept(threshold) LEFT JOIN verdicts USING (threshold) GROUP BY swept.threshold"""

OFFENDER_ALIASES = f"""
SELECT company_id, min(company_id) OVER same AS family_id, ads, coalesce(stored.fake_ads, 0) AS fake_ads,
    coalesce(sum(stored.fake_ads) OVER same, 0)::BIGINT AS family_fake_ads,
    family_fake_ads > 1 AND coalesce(stored.fake_ads, 0) <= 1 AS escapes
FROM (
    SELECT {COMPANY_ID} AS company_id, count(*) AS ads,
        lower(translate(company_profile, ' ' || chr(9) || chr(10) || chr(13) || chr(160), '')) AS wording
    FROM (SELECT company_profile FROM job_ads UNION ALL SELECT company_profile FROM new_ads) GROUP BY ALL
) LEFT JOIN company_ledger stored USING (company_id)
WHERE company_id IS NOT NULL WINDOW same AS (PARTITION BY wording) QUALIFY count(*) OVER same > 1"""
