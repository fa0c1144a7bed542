"""Column names and explicit schemas. Readers in this package never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Ad columns, in CSV field order.
AD_COLUMNS = (
    "title",
    "location",
    "department",
    "salary_range",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
    "fraudulent",
    "in_balanced_dataset",
)
LONG_TEXT_COLUMNS = ("company_profile", "description", "requirements", "benefits")
FLAG_COLUMNS = ("telecommuting", "has_company_logo", "has_questions")
CATEGORY_COLUMNS = (
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
)
BOOLEAN_COLUMNS = (*FLAG_COLUMNS, "fraudulent", "in_balanced_dataset")
PROFILED_COLUMNS = tuple(name for name in AD_COLUMNS if name != "in_balanced_dataset")
FILLED_COLUMNS = ("location", "department", *LONG_TEXT_COLUMNS, *CATEGORY_COLUMNS)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BINARY = BinaryType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_AD_TYPES = dict.fromkeys(AD_COLUMNS, STRING)

AD_SCHEMA = build_schema(**_AD_TYPES)
ARCHIVE_SCHEMA = build_schema(ad_id=LONG, **_AD_TYPES)
UPLOADED_AD_SCHEMA = build_schema(file_name=STRING, **_AD_TYPES)

FEATURE_SCHEMA = build_schema(
    ad_id=LONG,
    full_description=STRING,
    short_description=INT,
    ultra_short_description=INT,
    upper_ratio_letters=DOUBLE,
    tags_ratio=DOUBLE,
    spamwords=INT,
    upper_wc=INT,
    has_company_logo=STRING,
    nohtml_benefits=STRING,
    company_id=LONG,
    fraudulent=STRING,
)
# Parquet readers treat every column as nullable, so these columns are checked for nulls on write.
REQUIRED_FEATURES = (
    "full_description",
    "short_description",
    "ultra_short_description",
    "spamwords",
    "upper_wc",
    "nohtml_benefits",
)

RULE_SCORE_SCHEMA = build_schema(
    ad_id=LONG,
    delivery_no=INT,
    company_id=LONG,
    short_description=INT,
    ultra_short_description=INT,
    upper_ratio_letters=DOUBLE,
    tags_ratio=DOUBLE,
    spamwords=INT,
    upper_wc=INT,
    nohtml_benefits=STRING,
    score=DOUBLE,
    prediction=INT,
)

VERDICT_SCHEMA = build_schema(
    ad_id=LONG,
    delivery_no=INT,
    file_name=STRING,
    title=STRING,
    company_id=LONG,
    status=STRING,
    probability=DOUBLE,
    fake_ads_after=LONG,
)

TABLE_SCHEMAS = {
    "job_ads": ARCHIVE_SCHEMA,
    "new_ads": build_schema(ad_id=LONG, delivery_no=INT, **_AD_TYPES),
    "ad_files": build_schema(file_name=STRING, modified_at=TIMESTAMP, content=STRING),
    "company_ledger": build_schema(company_id=LONG, fake_ads=LONG),
    "ledger_writes": build_schema(
        company_id=LONG, fake_ads=LONG, batch_no=INT, written_at=TIMESTAMP
    ),
    "exempt_companies": build_schema(company_id=LONG),
    "spam_patterns": build_schema(pattern_no=LONG, regex=STRING, keep_case=BOOLEAN),
    "lemma_forms": build_schema(form=STRING, lemma=STRING),
    "pos_lexicon": build_schema(lemma=STRING, tag=STRING),
    "stop_words": build_schema(word=STRING),
    "tagger_weights": build_schema(
        feature=STRING, value=STRING, tag=STRING, weight=INT
    ),
}
