"""Fraud label expressions. Only 't' and 'f' are valid labels; null and any other value mean "unlabelled"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD = "t"
GENUINE = "f"

# Ads with a score or probability above this threshold are classified as fake.
DECISION_THRESHOLD = 0.5


def is_fraud() -> Column:
    return F.col("fraudulent") == FRAUD


def is_genuine() -> Column:
    return F.col("fraudulent") == GENUINE


def is_labelled() -> Column:
    return F.col("fraudulent").isin(FRAUD, GENUINE)


def encode_label() -> Column:
    """Encode fraud as 1, genuine as 0 and anything else as null, regardless of class frequency."""
    return F.when(is_fraud(), 1).when(is_genuine(), 0)


def predict(score: Column) -> Column:
    """Return 1 (fake) if the score exceeds the decision threshold, else 0."""
    return (score > DECISION_THRESHOLD).cast("int")


def class_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for the ``ads``, ``fraud_ads`` and ``genuine_ads`` counts."""
    return [
        F.count("*").alias("ads"),
        F.count_if(is_fraud()).alias("fraud_ads"),
        F.count_if(is_genuine()).alias("genuine_ads"),
    ]


def share(count_col: str, other_col: str) -> Column:
    """Return ``count_col / (count_col + other_col)``, or null if both counts are 0."""
    return F.try_divide(count_col, F.col(count_col) + F.col(other_col))


def fraud_rate() -> Column:
    """Return the fraud rate among labelled ads, using the counts from :func:`class_count_aggregates`."""
    return share("fraud_ads", "genuine_ads")
