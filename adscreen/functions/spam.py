"""Spam patterns and the column expressions that match them against ad text."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARD_PATTERN = re.compile(r"\\[sw]\*")
_REGEX_SYNTAX = re.compile(r"[\\^$.|?*+()\[\]{}]")


@dataclass(frozen=True)
class SpamPattern:
    """A regex matched anywhere in the lowercased text, or in the original text if ``keep_case`` is set."""

    pattern_no: int
    regex: str
    keep_case: bool = False

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches ``text``, which must be lowercased unless ``keep_case`` is set.

        A substring search is several times faster than a regex. It is sufficient for literal phrases,
        and for phrases with wildcards it filters out nearly all texts before the regex is evaluated.
        """
        fragments = [
            fragment for fragment in _WILDCARD_PATTERN.split(self.regex) if fragment
        ]
        if any(_REGEX_SYNTAX.search(fragment) for fragment in fragments):
            return text.rlike(self.regex)
        conditions = [text.contains(fragment) for fragment in fragments]
        if fragments != [self.regex]:
            conditions.append(text.rlike(self.regex))
        return reduce(operator.and_, conditions)


# Common phrases in fraudulent ads, used when a job is not given a pattern table.
DEFAULT_PATTERNS = (
    SpamPattern(1, "six figure salary"),
    SpamPattern(2, "adventur"),
    SpamPattern(3, r"get\s*\w*\s*cash"),
    SpamPattern(4, "fantastic income"),
    SpamPattern(5, "RIGHT NOW", keep_case=True),
    SpamPattern(6, "your own boss"),
    SpamPattern(7, "urgently"),
    SpamPattern(8, "quick advancement"),
    SpamPattern(9, "high earnings"),
    SpamPattern(10, "earliest"),
    SpamPattern(11, "img"),
    SpamPattern(12, "bright future"),
    SpamPattern(13, "_" * 40),
    SpamPattern(14, r"no\s*\w*\s*recruiters"),
    SpamPattern(15, r"data\s*\w*\s*entry"),
    SpamPattern(16, "typist"),
    SpamPattern(17, "click here"),
    SpamPattern(18, "work from home"),
    SpamPattern(19, "internet access"),
    SpamPattern(20, "clerk"),
)


def _pair_patterns_with_text(
    text: Column, patterns: Sequence[SpamPattern]
) -> list[tuple[SpamPattern, Column]]:
    """Pair each pattern with the original or lowercased text, depending on ``keep_case``."""
    lowercased = F.lower(text)
    return [
        (pattern, text if pattern.keep_case else lowercased) for pattern in patterns
    ]


def spam_flag(
    text: Column, patterns: Sequence[SpamPattern] = DEFAULT_PATTERNS
) -> Column:
    """Return 1 if any pattern matches, else 0.

    Select or aggregate this column rather than filtering on it: a filter would lowercase the text once
    per pattern, because Spark eliminates common subexpressions only in projections and aggregates.
    """
    matches = [
        pattern.occurs_in(target)
        for pattern, target in _pair_patterns_with_text(text, patterns)
    ]
    return F.array_contains(F.array(F.lit(False), *matches), True).cast("int")


def matching_patterns(text: Column, patterns: Sequence[SpamPattern]) -> Column:
    """Return an array with the ``pattern_no`` of each matching pattern."""
    matches = [
        F.when(pattern.occurs_in(target), pattern.pattern_no)
        for pattern, target in _pair_patterns_with_text(text, patterns)
    ]
    return F.array_except(F.array(*matches).cast("array<bigint>"), F.array(F.lit(None)))


def pattern_matches(text: Column, patterns: Sequence[SpamPattern]) -> Column:
    """Return ``(pattern_no, found)`` for each pattern, or null if unmatched. ``found`` lists the matched substrings."""
    matches = [
        F.when(
            pattern.occurs_in(target),
            F.struct(
                F.lit(pattern.pattern_no),
                F.regexp_extract_all(target, F.lit(pattern.regex), 0),
            ),
        )
        for pattern, target in _pair_patterns_with_text(text, patterns)
    ]
    return F.array(*matches).cast(
        "array<struct<pattern_no: bigint, found: array<string>>>"
    )


def rule_score() -> Column:
    """Return the baseline fraud score in [0, 1]. The spam flag outweighs both length flags combined."""
    return (
        4 * F.col("spamwords")
        + 2 * F.col("ultra_short_description")
        + F.col("short_description")
    ) / 7
