"""Detect credentials in text using regex patterns, plus a character-level neural network for those they miss.

Span offsets are in code points, and end offsets are exclusive.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.llm import words
from adscreen.llm.character_network import CONTEXT_CHARS, Classifier, Finding

BASE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"
KINDS = (*BASE_KINDS, LEARNED_KIND)

_MIN_LENGTH = 12
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each base kind to (pattern, minimum secret length). The last capture group is the secret.
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            rf"""({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        _MIN_LENGTH,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
# A long key-like token is a candidate if it is not an ordinary word, meaning it contains a digit, a
# lowercase-to-uppercase transition or a long uppercase run.
_LONG_TOKEN_PATTERN = re.compile(
    rf"[A-Za-z0-9][A-Za-z0-9+/_.-]{{{_MIN_LENGTH - 2},}}[A-Za-z0-9]={{0,2}}"
)
_NON_WORD_PATTERN = re.compile(f"[0-9]|[a-z][A-Z]|[A-Z]{{{_MIN_LENGTH}}}")
# The value after a cue, up to the closing quote or whitespace, is also a candidate unless it is one short word.
_CUE_KEYWORDS = rf"{_SECRET_KEYWORDS}|passphrase|passcode|pwd|auth|credentials?|(?:\b|_|access|private|secret)key"
_CUE_PATTERN = (
    rf"""(?i:(?:{_CUE_KEYWORDS})(?:["']?[ \t]*[:=]+>?| (?:is|was):? )|bearer )"""
)
_CUED_VALUE_PATTERN = re.compile(
    rf"""{_CUE_PATTERN}[ \t]*+(?:"([^"\n]+)"|'([^'\n]+)'|["']?(\S*[^\s.,;"')\]}}]))""",
    re.A,
)
_SHORT_WORD_PATTERN = re.compile(rf"[^\W\d_]{{0,{_MIN_LENGTH - 1}}}[!?:]?")
# Matches every text that has a base span or a candidate, and is much faster than the full scan.
_PREFILTER_PATTERN = rf"{_NON_WORD_PATTERN.pattern}|[a-f]{{16}}|AKIA|{_CUE_PATTERN}"

_SPAN_STRUCT = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "match_start": pa.int32(),
    }
)


def base_matches(text: str) -> list[tuple[str, int, int, int]]:
    """Return the kind, secret start, secret end and full match start for each base pattern match.

    Matches of the same kind are leftmost and non-overlapping.
    """
    return [
        (kind, *match.span(pattern.groups), match.start())
        for kind, (pattern, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret found by :func:`base_matches`."""
    return [match[:3] for match in base_matches(text)]


def cued_spans(text: str) -> list[tuple[int, int]]:
    spans = (
        match.span(match.lastindex) for match in _CUED_VALUE_PATTERN.finditer(text)
    )
    return [
        span
        for span in spans
        if _NON_WORD_PATTERN.search(text, *span)
        or not _SHORT_WORD_PATTERN.fullmatch(text, *span)
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    token_spans = (
        match.span()
        for match in _LONG_TOKEN_PATTERN.finditer(text)
        if _NON_WORD_PATTERN.search(match[0])
    )
    return sorted({*token_spans, *cued_spans(text)})


def extract_finding(text: str, start: int, end: int) -> Finding:
    return Finding(
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def prefilter_texts(texts: pa.Array) -> dict[int, str]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return dict(zip(indices.to_pylist(), texts.take(indices).to_pylist()))


def build_span_mask(text: str, spans: list[tuple]) -> bytearray:
    """Return a mask with one byte per character: 1 inside a span, 0 otherwise."""
    mask = bytearray(len(text))
    for _, start, end, *_ in spans:
        mask[start:end] = b"\x01" * (end - start)
    return mask


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with the base patterns and classifies all other candidates. Null is treated as empty text."""

    classifier: Classifier

    def _spans(self, texts: dict[int, str]) -> dict[int, list[tuple]]:
        spans, candidates = {idx: [] for idx in texts}, []
        for idx, text in texts.items():
            matches = base_matches(text)
            mask = build_span_mask(text, matches)
            uncovered_spans = [
                span for span in candidate_spans(text) if mask.find(0, *span) >= 0
            ]
            candidates += [(idx, *match) for match in matches]
            candidates += [
                (idx, LEARNED_KIND, start, end, start) for start, end in uncovered_spans
            ]
        findings = [
            extract_finding(texts[idx], start, end)
            for idx, _, start, end, _ in candidates
        ]
        probabilities = self.classifier.probabilities(findings).tolist()
        for (idx, kind, start, end, match_start), probability in zip(
            candidates, probabilities
        ):
            if kind != LEARNED_KIND or probability >= self.classifier.threshold:
                spans[idx].append((kind, start, end, probability, match_start))
        return {
            idx: sorted(text_spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for idx, text_spans in spans.items()
        }

    def spans(self, text: Column | str) -> Column:
        """Return an array of ``(kind, start, end, probability, match_start)``, sorted by start, then :data:`KINDS` order.

        It includes every base span regardless of probability, plus each candidate that meets the
        classifier's threshold and is not fully covered by base spans. ``start`` and ``end`` delimit
        the secret. ``match_start`` is the start of the full match, which for an assignment is its keyword.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans = self._spans(prefilter_texts(texts))
            return pa.array(
                [spans.get(idx, []) for idx in range(len(texts))],
                pa.list_(_SPAN_STRUCT),
            )

        span_schema = "struct<kind: string, start: int, end: int, probability: double, match_start: int>"
        return words.make_text_udf(find_spans, f"array<{span_schema}>")(text)

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace secrets with ``placeholder``, merging adjacent or overlapping spans. Return null if there are none."""

        def redact(texts: pa.Array) -> pa.Array:
            candidate_texts = prefilter_texts(texts)
            redacted_texts = [None] * len(texts)
            for idx, spans in self._spans(candidate_texts).items():
                if spans:
                    merged_matches = re.finditer(
                        b"\x01+", build_span_mask(candidate_texts[idx], spans)
                    )
                    bounds = [
                        0,
                        *(
                            offset
                            for match in merged_matches
                            for offset in match.span()
                        ),
                        None,
                    ]
                    redacted_texts[idx] = placeholder.join(
                        candidate_texts[idx][a:b]
                        for a, b in zip(bounds[::2], bounds[1::2])
                    )
            return pa.array(redacted_texts, pa.string())

        return words.make_text_udf(redact, "string")(text)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs(doc_id, text)``; see :meth:`SecretScanner.spans`."""
    return docs.select("doc_id", scanner.spans("text").alias("spans"))


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact secrets in the ``text`` column, keeping all rows and columns of ``docs``. Null text stays null."""
    return docs.withColumn("text", F.coalesce(scanner.redacted("text"), "text"))
