"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

The SQL says what each result is in the plainest way, with none of the library's shortcuts, so that
agreement between the two means something.
"""

from adscreen.schema import AD_COLUMNS, CATEGORY_COLUMNS, LONG_TEXT_COLUMNS

IS_LABELLED = "fraudulent IN ('t', 'f')"
FRAUD_COUNT = "count(*) FILTER (fraudulent = 't')"
GENUINE_COUNT = "count(*) FILTER (fraudulent = 'f')"
CLASS_COUNT_AGGS = (
    f"count(*) AS ads, {FRAUD_COUNT} AS fraud_ads, {GENUINE_COUNT} AS genuine_ads"
)
FRAUD_RATE = "fraud_ads / nullif(fraud_ads + genuine_ads, 0)"
COMPANY_ID = "CASE WHEN replace(company_profile, ' ', '') <> '' THEN ('0x' || md5(company_profile)[:15])::BIGINT END"
NO_HTML_LISTS = """(NOT (contains(coalesce(benefits, ''), '<ul>') OR contains(coalesce(requirements, ''), '<ol>')
    OR contains(coalesce(requirements, ''), '<li>')))::VARCHAR"""


def quote_columns(names) -> str:
    return ", ".join(f'"{name}"' for name in names)


def joined(names) -> str:
    return " || ' ' || ".join(f"coalesce(\"{name}\", '')" for name in names)


def unpivot_sql(table: str, names, kept: str = "fraudulent") -> str:
    """One row per row of the table and named column: ``column_name`` and ``value``, nulls included."""
    selects = [
        f"""SELECT {kept}, '{name}' AS column_name, "{name}" AS value FROM {table}"""
        for name in names
    ]
    return " UNION ALL ".join(selects)


TEXT = joined(LONG_TEXT_COLUMNS)
PROFILING_TEXT = joined(("department", *LONG_TEXT_COLUMNS, *CATEGORY_COLUMNS))


def measured(table: str) -> str:
    """The ads of a table with their text and every feature that needs no pattern."""
    return f"""
    SELECT *, {TEXT} AS full_description,
        len(string_split(full_description, ' ')) AS word_count,
        (word_count < 300)::INT AS short_description,
        (word_count < 100)::INT AS ultra_short_description,
        length(regexp_replace(full_description, '[^A-Z]', '', 'g')) AS uppercase_length,
        length(replace(full_description, ' ', '')) AS nonspace_length,
        uppercase_length / nullif(nonspace_length, 0) AS upper_ratio_letters,
        length(regexp_replace(full_description, '[^<>]', '', 'g')) AS tag_char_count,
        tag_char_count / word_count AS tags_ratio,
        len([word FOR word IN string_split(full_description, ' ') IF regexp_matches(word, '[A-Z]')])::INT AS upper_wc,
        {NO_HTML_LISTS} AS nohtml_benefits,
        {COMPANY_ID} AS company_id
    FROM {table}"""


def features_sql(table: str) -> str:
    """:func:`measured` with ``spamwords`` and the rule-based ``score``."""
    return f"""
    SELECT *, (4 * spamwords + 2 * ultra_short_description + short_description) / 7 AS score
    FROM (
        SELECT *, EXISTS (
            FROM spam_patterns WHERE regexp_matches(if(keep_case, full_description, lower(full_description)), regex)
        )::INT AS spamwords
        FROM ({measured(table)}))"""


def field_lengths_sql(table: str) -> str:
    long_texts = ", ".join(
        f"length(coalesce({name}, ''))::INT AS {name}_len" for name in LONG_TEXT_COLUMNS
    )
    return f"""
    SELECT *, length(title)::INT AS title_len, {long_texts}, length({PROFILING_TEXT})::INT AS full_description_len
    FROM {table}"""


def spearman(table: str, names) -> str:
    """The rank correlations of the named columns of a table without nulls."""
    numbered = f"SELECT row_number() OVER () AS id, COLUMNS([{', '.join(map(repr, names))}])::DOUBLE FROM {table}"
    return f"""
    WITH numbered AS MATERIALIZED ({numbered}),
    ranks AS (
        SELECT id, column_name, rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mean_rank
        FROM ({unpivot_sql("numbered", names, "id")})),
    pairs AS (
        SELECT a.column_name AS col_a, b.column_name AS col_b, corr(a.mean_rank, b.mean_rank) AS rho
        FROM ranks a JOIN ranks b USING (id) GROUP BY ALL)
    SELECT col_a, col_b, CASE WHEN col_a = col_b THEN 1.0 WHEN isfinite(rho) THEN rho END AS rho
    FROM (SELECT col_a, unnest({list(names)}) AS col_b FROM unnest({list(names)}) a(col_a))
    LEFT JOIN pairs USING (col_a, col_b)"""


_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*(?:"|$))?(?:[^,\r\n]|\r+[^,\r\n])*\r*?'

# `records(file_name, record_no, fields)` with the header as number 1, and `uploaded_ads`.
CSV_RECORDS = rf"""
record_lists AS (
    SELECT file_name, [record FOR record IN
        regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*)(?:\r?\n|$)', 1)
        IF record <> ''] AS found
    FROM ad_files),
records AS (
    SELECT file_name, record_no, [
        nullif(if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*(?:"|$))?[^,]*)', 1)] AS fields
    FROM (SELECT file_name, unnest(found) AS record, generate_subscripts(found, 1) AS record_no FROM record_lists)),
uploaded_ads AS (
    SELECT file_name, {", ".join(f'fields[{place}] AS "{name}"' for place, name in enumerate(AD_COLUMNS, 1))}
    FROM records WHERE record_no > 1)"""

TOKENS = rf"regexp_extract_all({TEXT}, '[^ \t\n\r\f]+')"
WORDS = rf"[word FOR word IN [regexp_replace(lower(token), '\PL', '', 'g') FOR token IN {TOKENS}] IF word <> '']"


def tagged_words_sql(table: str, key: str = "ad_id") -> str:
    """One row per word of a table: ``id``, ``pos`` from 0, ``word``, ``lemma``, ``tag`` and ``guessed``."""
    return f"""
    SELECT id, pos, word, words.lemma, pos_lexicon.tag IS NULL AS guessed, coalesce(pos_lexicon.tag, CASE
        WHEN words.lemma LIKE '%ing' THEN 'VBG' WHEN words.lemma LIKE '%ed' THEN 'VBD'
        WHEN words.lemma LIKE '%ly' THEN 'RB' WHEN regexp_matches(words.lemma, '(ble|ous|ive|ful)$') THEN 'JJ'
        WHEN regexp_matches(words.lemma, '(ize|ify)$') THEN 'VB' ELSE 'NN' END) AS tag
    FROM (
        SELECT id, pos, word, coalesce(lemma, word) AS lemma
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos
              FROM (SELECT {key} AS id, {WORDS} AS words FROM {table}))
        LEFT JOIN lemma_forms ON form = word) words
    LEFT JOIN pos_lexicon ON pos_lexicon.lemma = words.lemma"""


def chunks(table: str, key: str = "ad_id") -> str:
    """One row per phrase match, found by running each rule as a regex over a string such as 'J0 N1 '."""
    rules = (r"(J\d+ )+N\d+ ", r"(N\d+ )+N\d+ ", r"(V\d+ )+N\d+ ", r"N\d+ ")
    rules += (r"(V\d+ )+(N\d+ )+(J\d+ )+N\d+ ", r"(V\d+ )+(J\d+ )+N\d+ ")
    spans = " UNION ALL ".join(
        f"SELECT id, {number} AS rule_no, unnest(regexp_extract_all(code, '{rule}')) AS span FROM coded"
        for number, rule in enumerate(rules, 1)
    )
    return rf"""
    WITH tagged AS MATERIALIZED ({tagged_words_sql(table, key)}),
    coded AS (
        SELECT id, string_agg(if(tag IN ('JJ', 'NN', 'VB'), tag[1], 'x') || pos || ' ', '' ORDER BY pos) AS code
        FROM tagged GROUP BY id),
    covered AS (
        SELECT id, rule_no, regexp_extract(span, '\d+')::INT AS start_pos,
            unnest(regexp_extract_all(span, '\d+'))::INT AS pos
        FROM ({spans}))
    SELECT id, rule_no, start_pos, string_agg(lemma, ' ' ORDER BY pos) AS phrase
    FROM covered JOIN tagged USING (id, pos) GROUP BY ALL"""


# `term_counts(ad_id, phrase, tf)` and `vocabulary` of the archive.
VOCABULARY = f"""
term_counts AS MATERIALIZED (SELECT id AS ad_id, phrase, count(*) AS tf FROM ({chunks("job_ads")}) GROUP BY ALL),
vocabulary AS (
    SELECT phrase, (row_number() OVER (ORDER BY occurrences DESC, phrase) - 1)::INT AS slot, occurrences, ads,
        if(ads >= 5, ln(((SELECT count(*) FROM job_ads) + 1) / (ads + 1)), 0) AS idf
    FROM (SELECT phrase, sum(tf)::BIGINT AS occurrences, count(*) AS ads FROM term_counts GROUP BY phrase)
    QUALIFY slot < 262144)"""


def frequency_index_sql(learned: str, applied: str) -> str:
    """The number that the value ``applied`` has among the values of ``learned`` in the archive."""
    return f"""coalesce(
        (SELECT number FROM (
            SELECT value, row_number() OVER (ORDER BY count(*) DESC, value) - 1 AS number
            FROM (SELECT {learned} AS value FROM job_ads) WHERE value IS NOT NULL GROUP BY value)
         WHERE value = {applied}),
        (SELECT count(DISTINCT {learned}) FROM job_ads))"""


def screening_ctes(thresholds=(1,), table: str = "new_ads") -> str:
    """The screening rules with the spam patterns as scorer, applied one delivery after the other.

    Defines ``feed``, the featured ads, and ``steps``: each company's ``fake_ads`` after each of
    its deliveries (null without an entry), with step 0 for its starting count.
    """
    return f"""
    feed AS MATERIALIZED ({features_sql(table)}),
    activity AS (
        SELECT company_id, delivery_no, row_number() OVER (PARTITION BY company_id ORDER BY delivery_no) AS step,
            if(company_id IN (SELECT company_id FROM exempt_companies), 0, sum(spamwords))::BIGINT AS flagged
        FROM feed WHERE company_id IS NOT NULL GROUP BY company_id, delivery_no),
    steps AS (
        SELECT unnest({list(thresholds)}) AS threshold, company_id, 0::BIGINT AS step, NULL::INT AS delivery_no,
            false AS blocked, 0::BIGINT AS gain, fake_ads
        FROM (SELECT company_id, coalesce(fake_ads, 0) AS fake_ads FROM company_ledger)
        FULL JOIN (SELECT DISTINCT company_id FROM activity) USING (company_id)
        UNION ALL
        SELECT threshold, a.company_id, a.step, a.delivery_no, coalesce(s.fake_ads, 0) > threshold AS stopped,
            if(stopped, 1, flagged) AS gained, if(gained > 0, coalesce(s.fake_ads, 0) + gained, s.fake_ads)
        FROM steps s JOIN activity a ON a.company_id = s.company_id AND a.step = s.step + 1)"""


WRITES = "SELECT * REPLACE (coalesce(fake_ads, 0) AS fake_ads) FROM ledger_writes"
LATEST_FIRST = "ORDER BY batch_no DESC, written_at DESC, fake_ads DESC"
LATEST_WRITES = f"FROM ({WRITES}) QUALIFY row_number() OVER (PARTITION BY company_id {LATEST_FIRST}) = 1"
STARTING_COUNTS = (
    "SELECT company_id, coalesce(fake_ads, 0) AS fake_ads FROM company_ledger"
)
