"""Text feature expressions for ads. "Space" means U+0020 only, and text is never trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adscreen.schema import CATEGORY_COLUMNS, LONG_TEXT_COLUMNS

SHORT_WORDS = 300
ULTRA_SHORT_WORDS = 100

_TOKEN_DELIMITERS = r" \t\n\r\f"


def or_empty(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(""))


def full_description(fields: Sequence[str] = LONG_TEXT_COLUMNS) -> Column:
    """Concatenate the fields with single spaces. A null field is treated as empty and still adds a separator."""
    return F.concat_ws(" ", *map(or_empty, fields))


def profiling_text() -> Column:
    """Concatenate the department, long text and category columns for exploratory profiling."""
    return full_description(("department", *LONG_TEXT_COLUMNS, *CATEGORY_COLUMNS))


def _count_ascii(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII characters. Literal replacement is about twice as fast as a regex."""
    remaining = text
    for character in characters:
        remaining = F.replace(remaining, F.lit(character), F.lit(""))
    return F.octet_length(text) - F.octet_length(remaining)


def word_count(text: Column) -> Column:
    """Count words as the number of spaces plus one, so empty tokens count and line breaks are not delimiters."""
    return _count_ascii(text, " ") + 1


def short_flags(
    num_words: Column,
    short_limit: int = SHORT_WORDS,
    ultra_short_limit: int = ULTRA_SHORT_WORDS,
) -> tuple[Column, Column]:
    """Return two 0/1 flags: whether the word count is below ``short_limit`` and below ``ultra_short_limit``."""
    return (num_words < short_limit).cast("int"), (num_words < ultra_short_limit).cast(
        "int"
    )


def nonspace_length(text: Column) -> Column:
    """Count the code points other than spaces."""
    return F.length(text) - _count_ascii(text, " ")


def _extract_capitalised_suffixes(text: Column) -> Column:
    """Extract each word's suffix from its first uppercase letter. Both uppercase metrics share this regex pass."""
    return F.regexp_extract_all(text, F.lit("[A-Z][^ ]*"), 0)


def uppercase_length(text: Column) -> Column:
    """Count the characters in the range A-Z."""
    return F.regexp_count(
        F.concat_ws("", _extract_capitalised_suffixes(text)), F.lit("[A-Z]")
    )


def uppercase_word_count(text: Column, legacy: bool = False) -> Column:
    """Count the space-separated tokens that contain an uppercase letter.

    With ``legacy``, return the constant 1, for comparison with feature tables that were built by
    removing spaces before counting tokens.
    """
    return F.lit(1) if legacy else F.size(_extract_capitalised_suffixes(text))


def uppercase_ratio(text: Column) -> Column:
    """Return the fraction of non-space characters that are uppercase, or null if the text has only spaces."""
    return F.try_divide(uppercase_length(text), nonspace_length(text))


def tag_char_count(text: Column) -> Column:
    """Count angle brackets. Each HTML tag contributes two."""
    return _count_ascii(text, "<>")


def tag_ratio(text: Column) -> Column:
    """Return the number of angle brackets per word."""
    return tag_char_count(text) / word_count(text)


def no_html_lists(
    benefits: Column | str = "benefits", requirements: Column | str = "requirements"
) -> Column:
    """Return 'false' if benefits contain ``<ul>`` or requirements contain ``<ol>`` or ``<li>``, else 'true'."""
    has_list = or_empty(benefits).contains("<ul>")
    for tag in ("<ol>", "<li>"):
        has_list |= or_empty(requirements).contains(tag)
    return F.when(has_list, "false").otherwise("true")


def split_tokens(text: Column) -> Column:
    """Tokenize on spaces, tabs, line breaks and form feeds, without normalizing the tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{_TOKEN_DELIMITERS}]+"), 0)


def normalize_letters(text: Column) -> Column:
    """Lowercase the text and remove everything except letters and token delimiters."""
    return F.regexp_replace(F.lower(text), rf"[^{_TOKEN_DELIMITERS}\p{{L}}]+", "")


def split_words(text: Column) -> Column:
    """Split the text into lowercase, letter-only tokens. Tokens without letters are dropped."""
    return split_tokens(normalize_letters(text))


def truncate_for_display(value: Column, width: int = 20) -> Column:
    """Truncate a value to ``width`` code points, including the ellipsis. Empty strings become null."""
    truncated = F.concat(F.substring(value, 1, width - 3), F.lit("..."))
    return F.when(F.length(value) > width, truncated).when(value != "", value)
