"""Manually maintained job configuration tables, with built-in defaults for any that are missing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adscreen.functions.spam import DEFAULT_PATTERNS, SpamPattern
from adscreen.sources import storage
from adscreen.sources.tables import read_patterns, read_table, create_stub_table

# English function words by POS tag. These are enough to detect phrase boundaries; content words
# fall back to suffix-based tagging.
FUNCTION_WORDS = {
    "CC": "and but nor or",
    "DT": "a all an any both each every no some that the these this those",
    "IN": "about across after among as at before between by during for from if in into of on over per since than "
    "through under until with within without",
    "MD": "can could may might must shall should will would",
    "PRP": "he her him i it me she them they us we you",
    "PRP$": "his its my our their your",
    "RB": "also always here just never not now often so then there too very well",
    "TO": "to",
    "VB": "be do have",
    "WP": "how what when where which who why",
}
# Inflected forms of the English auxiliary verbs, by lemma.
AUXILIARY_FORMS = {
    "be": "am are been being is was were",
    "do": "did does doing done",
    "have": "had has having",
}

_DEFAULT_ROWS = {
    "lemma_forms": [
        (form, lemma)
        for lemma, forms in AUXILIARY_FORMS.items()
        for form in forms.split()
    ],
    "pos_lexicon": [
        (word, tag) for tag, words in FUNCTION_WORDS.items() for word in words.split()
    ],
}


@dataclass(frozen=True)
class SettingsFolder:
    """A folder of optional configuration tables: ``spam_patterns``, ``lemma_forms``, ``pos_lexicon``,
    ``exempt_companies`` and ``company_ledger``, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.folder is not None and not storage.exists(self.spark, self.folder):
            raise FileNotFoundError(f"{self.folder} does not exist")

    def _has(self, name: str) -> bool:
        return self.folder is not None and storage.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read the named table, falling back to the matching built-in English dictionary, then to an empty table."""
        if self._has(name):
            return read_table(self.spark, self.folder, name)
        return create_stub_table(self.spark, name, _DEFAULT_ROWS.get(name, ()))

    def patterns(self) -> tuple[SpamPattern, ...]:
        return (
            read_patterns(self.spark, self.folder)
            if self._has("spam_patterns")
            else DEFAULT_PATTERNS
        )
