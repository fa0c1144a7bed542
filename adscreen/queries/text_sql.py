"""DuckDB SQL equivalents of the queries in :mod:`adscreen.queries.text`."""

from adscreen.queries.common_sql import (
    COMPANY_ID,
    FRAUD_COUNT,
    GENUINE_COUNT,
    IS_LABELLED,
    TOKENS,
    VOCABULARY,
    WORDS,
    chunks,
    tagged_words_sql,
)

_ADS_WITH_WORDS = f"job_ads LEFT JOIN ({tagged_words_sql('job_ads')}) ON id = ad_id"

TOKENIZE_ADS = f"SELECT ad_id, {TOKENS} AS tokens, {WORDS} AS words FROM job_ads"

LEMMATIZE_ADS = f"""
SELECT ad_id, coalesce(list(lemma ORDER BY pos) FILTER (pos IS NOT NULL), []) AS lemmas,
    count(*) FILTER (lemma <> word)::INT AS changed
FROM {_ADS_WITH_WORDS} GROUP BY ad_id"""

REMOVE_STOP_WORDS = f"""
SELECT ad_id, coalesce(list(lemma ORDER BY pos) FILTER (pos IS NOT NULL AND NOT stop), []) AS kept,
    count(*) FILTER (stop)::INT AS removed
FROM (SELECT ad_id, pos, lemma, lower(lemma) IN (SELECT lower(word) FROM stop_words) AS stop FROM {_ADS_WITH_WORDS})
GROUP BY ad_id"""

TAG_PARTS_OF_SPEECH = f"""
SELECT ad_id, coalesce(list(tag ORDER BY pos) FILTER (pos IS NOT NULL), []) AS tags,
    count(*) FILTER (guessed)::INT AS guessed
FROM {_ADS_WITH_WORDS} GROUP BY ad_id"""

CHUNK_PHRASES = (
    f"SELECT id AS ad_id, rule_no, start_pos, phrase FROM ({chunks('job_ads')})"
)

AD_PHRASE_LISTS = f"""
SELECT ad_id, fraudulent,
    coalesce(list(phrase ORDER BY rule_no, start_pos) FILTER (phrase IS NOT NULL), []) AS phrases,
    count(DISTINCT phrase)::INT AS distinct_phrases
FROM job_ads LEFT JOIN ({CHUNK_PHRASES}) USING (ad_id) GROUP BY ad_id, fraudulent"""

DICTIONARY_GAPS = f"""
SELECT lemma, tag AS guessed_tag, count(*) AS occurrences, count(DISTINCT id) AS ads
FROM ({tagged_words_sql("job_ads")}) WHERE guessed GROUP BY ALL"""

FRAUD_PHRASE_CONTRAST = f"""
WITH holders AS (
    SELECT DISTINCT phrase, ad_id, fraudulent, company_id
    FROM (SELECT ad_id, fraudulent, {COMPANY_ID} AS company_id FROM job_ads WHERE {IS_LABELLED})
    JOIN ({CHUNK_PHRASES}) USING (ad_id)),
counts AS (
    SELECT phrase, {FRAUD_COUNT} AS fraud_ads, {GENUINE_COUNT} AS genuine_ads,
        count(DISTINCT company_id) FILTER (fraudulent = 't') AS fraud_companies
    FROM holders GROUP BY phrase HAVING count(*) >= 5)
SELECT phrase, fraud_ads, genuine_ads,
    ((fraud_ads + 0.5) / ((SELECT {FRAUD_COUNT} FROM job_ads) - fraud_ads + 0.5))
        / ((genuine_ads + 0.5) / ((SELECT {GENUINE_COUNT} FROM job_ads) - genuine_ads + 0.5)) AS odds_ratio,
    fraud_companies
FROM counts"""

# The exact counts that `approx_frequent_phrases` estimates.
PHRASE_MATCHES_BY_CLASS = f"""
SELECT fraudulent, phrase, sum(count(*)) OVER (PARTITION BY fraudulent) AS class_matches, count(*) AS matches
FROM job_ads JOIN ({CHUNK_PHRASES}) USING (ad_id) WHERE {IS_LABELLED} GROUP BY fraudulent, phrase"""

PHRASE_VOCABULARY = f"WITH {VOCABULARY} SELECT * FROM vocabulary"

PHRASE_TF_IDF = f"""
WITH {VOCABULARY} SELECT ad_id, phrase, tf, tf * idf AS tf_idf FROM term_counts JOIN vocabulary USING (phrase)"""

NEW_ADS_TF_IDF = f"""
WITH {VOCABULARY},
arrivals AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM new_ads),
held AS (SELECT id AS row_no, phrase, count(*) AS tf FROM ({chunks("arrivals", "row_no")}) GROUP BY ALL)
SELECT ad_id, delivery_no,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
    coalesce(list(tf * idf ORDER BY slot) FILTER (slot IS NOT NULL), []) AS weights,
    coalesce(sum(tf) FILTER (slot IS NULL), 0)::BIGINT AS unknown_matches
FROM arrivals LEFT JOIN held USING (row_no) LEFT JOIN vocabulary USING (phrase)
GROUP BY row_no, ad_id, delivery_no"""
