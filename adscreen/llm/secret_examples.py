"""Bootstrap training examples for the secret scanner when a corpus has no manually reviewed findings."""

import random
import re
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adscreen.llm import words
from adscreen.llm.secret_scan import (
    base_spans,
    candidate_spans,
    build_span_mask,
    cued_spans,
    extract_finding,
    prefilter_texts,
)

_FINDING_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)
# Matches numbers, IP addresses, and words with one short number such as mail7.example.org.
_HARMLESS_PATTERN = re.compile(
    r"[0-9.+/-]+|[A-Za-z][a-z._-]*[0-9]{1,4}(?:[._-][a-z]+)*"
)

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# Publicly documented key formats: (prefix, alphabet, number of random characters).
_KEY_FORMATS = (
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62, 40),
    ("AIza", _BASE62 + "_-", 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase, 16),
    ("eyJ", _BASE62 + "_-.", 70),
    ("", _BASE62 + "+/", 40),
    ("", _BASE62, 32),
    ("", _BASE62, 20),
)
_SECRET_CUES = (
    "Authorization: Bearer ",
    "access_key=",
    "private_key: ",
    "auth=",
    "pwd=",
    "my password is ",
    "key = '",
)
_HARMLESS_CUES = (
    "commit ",
    "sha256: ",
    "checksum ",
    "md5=",
    "request id ",
    "revision ",
    "ETag: ",
)
_PASSWORD_CUES = (
    "pwd=",
    "PWD: ",
    "password=",
    "Password: ",
    'passphrase = "',
    "my password is ",
    "the passphrase is ",
)
_PROSE_CUES = (
    "the key is ",
    "The secret was ",
    "this token is ",
    "your password is ",
    "key: ",
    "the bearer ",
)
_COMMON_BIGRAMS = "TH HE IN ER AN RE ON AT EN ND TI ES OR TE OF ED IS IT AL AR ST TO NG HA OU IO LE CH SH UN".split()
_WORD_SUFFIXES = (
    "able",
    "al",
    "ally",
    "ant",
    "ated",
    "ation",
    "ed",
    "ent",
    "ible",
    "ing",
    "ity",
    "ive",
    "ly",
    "ment",
    "ous",
)


def bootstrap_findings(docs: DataFrame, n_synthetic: int = 4_000) -> DataFrame:
    """Build labelled findings ``(before, value, after, is_secret)`` without manual review.

    Unambiguous cases in ``docs(text)`` are labelled heuristically. Assigned values and access keys are
    positives. Candidates with no letters, words with a short number, and uppercase words in uppercase
    text are negatives. Synthetic keys and hard negatives cover the formats that the patterns miss.
    There are ``n_synthetic`` of these, plus one per corpus finding so that they are not
    underrepresented in a large corpus.
    """

    def label_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.steps(batch["text"]):
                findings = [
                    row
                    for text in prefilter_texts(texts).values()
                    for row in _iter_unambiguous_findings(text)
                ]
                yield _findings_batch(
                    findings
                    + [_generate_finding(random.Random(repr(row))) for row in findings]
                )

    def generate_findings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _findings_batch(
                [
                    _generate_finding(random.Random(seed))
                    for seed in batch["id"].to_pylist()
                ]
            )

    schema = "before string, value string, after string, is_secret boolean"
    seeds = docs.sparkSession.range(n_synthetic, numPartitions=1)
    return (
        docs.select("text")
        .mapInArrow(label_corpus, schema)
        .union(seeds.mapInArrow(generate_findings, schema))
    )


def _findings_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_FINDING_SCHEMA.names, row)) for row in rows], _FINDING_SCHEMA
    )


def _iter_unambiguous_findings(text: str) -> Iterator[tuple[str, str, str, bool]]:
    secrets = [span for span in base_spans(text) if span[0] != "hex"]
    yield from ((*extract_finding(text, start, end), True) for _, start, end in secrets)
    mask = build_span_mask(
        text, [*secrets, *((None, *span) for span in cued_spans(text))]
    )
    for start, end in candidate_spans(text):
        finding = extract_finding(text, start, end)
        if mask.find(1, start, end) < 0 and (
            _HARMLESS_PATTERN.fullmatch(finding.value) or _is_uppercase_prose(*finding)
        ):
            yield *finding, False


def _is_uppercase_prose(before: str, value: str, after: str) -> bool:
    has_key_prefix = any(
        prefix and value.startswith(prefix) for prefix, *_ in _KEY_FORMATS
    )
    return (
        value.isalpha()
        and value.isupper()
        and (before + after).isupper()
        and not has_key_prefix
    )


def _generate_word(rng: random.Random) -> str:
    """Generate a pseudoword of alternating consonants and vowels."""
    return "".join(
        rng.choice("bcdfghlmnprstw") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _generate_harmless_identifier(rng: random.Random) -> str:
    """Generate a long non-secret identifier, such as a hostname, path, timestamp or UUID."""
    parts = [_generate_word(rng) + rng.choice(("", "n", "r", "st")) for _ in range(3)]
    return rng.choice(
        (
            parts[0] + "".join(part.capitalize() for part in parts[1:]),
            rng.choice("_-.").join([*parts, str(rng.randrange(3000))]),
            f"{parts[0]}{rng.randrange(100)}.{parts[1]}.{rng.choice(('com', 'org', 'html', 'png'))}",
            f"{parts[0]}/{parts[1]}/{rng.randrange(10**4)}/{parts[2]}",
            f"{parts[0]}-{rng.randrange(20)}.{rng.randrange(20)}.{rng.randrange(20)}.tar.gz",
            f"{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randrange(24):02}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            str(rng.randrange(10**12, 10**15)),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        )
    )


def _generate_password(rng: random.Random) -> tuple[str, str]:
    """Generate a cue and a realistic password: a passphrase, a leetspeak word or random characters."""
    parts = [
        _generate_word(rng) + rng.choice(("", "", *"dklnrsty", "ct", "st"))
        for _ in range(rng.randint(4, 6))
    ]
    leet_word = (
        parts[0]
        .capitalize()
        .translate(str.maketrans(*rng.choice((("", ""), ("ao", "40"), ("ei", "31")))))
    )
    passwords = (
        rng.choice(("", "", "-")).join(parts),
        f"{leet_word}{rng.choice(('', *'!#$%&*@'))}{rng.randrange(100)}{rng.choice(('', '!', parts[1]))}",
        "".join(rng.choices(_BASE62 + "!#$%&*?@^", k=rng.randint(8, 24))),
    )
    return rng.choice(_PASSWORD_CUES), rng.choice(passwords)


def _generate_harmless_text(rng: random.Random) -> tuple[str, str]:
    """Generate a cue and a hard negative: a long lowercase or uppercase word, a placeholder or a short number."""
    word = rng.choice(("", "un", "in", "con", "ex", "pre", "trans"))
    while len(word) < 10:
        word += _generate_word(rng) + rng.choice(("", "n", "r", "st"))
    word += rng.choice(_WORD_SUFFIXES)
    placeholder = rng.choice(
        (
            f"${{{_generate_word(rng).upper()}}}",
            f"<{_generate_word(rng)}>",
            "*" * rng.randint(3, 12),
        )
    )
    return rng.choice(
        (
            (rng.choice(_PROSE_CUES), word),
            ("", word.upper()),
            ("", "".join(rng.choices(_COMMON_BIGRAMS, k=rng.randint(6, 9)))),
            (rng.choice(_PASSWORD_CUES), placeholder),
            (rng.choice(("key=", "key: ", "the key is ")), str(rng.randrange(1000))),
        )
    )


def _generate_finding(rng: random.Random) -> tuple[str, str, str, bool]:
    """Generate a synthetic finding. Only the preceding cue distinguishes a hex secret from a checksum."""
    is_secret = rng.random() < 0.5
    cue = rng.choice(_SECRET_CUES if is_secret else _HARMLESS_CUES)
    if rng.random() < 0.2:
        value = "".join(
            rng.choices(rng.choice((_HEX, _HEX.upper())), k=rng.choice((32, 40, 64)))
        )
    elif rng.random() < 0.35:
        cue, value = (
            _generate_password(rng) if is_secret else _generate_harmless_text(rng)
        )
    else:
        prefix, alphabet, length = rng.choice(_KEY_FORMATS)
        value = (
            prefix + "".join(rng.choices(alphabet, k=length))
            if is_secret
            else _generate_harmless_identifier(rng)
        )
        cue = rng.choice((cue, ""))
    before, after = (
        " ".join(_generate_word(rng) for _ in range(rng.randrange(7))) for _ in range(2)
    )
    if not cue and rng.random() < 0.25:
        before = before.upper() + rng.choice(("", ".", "!"))
        after = after.upper()
    return (
        f"{before} {cue}".lstrip(),
        value,
        rng.choice((" ", "\n", ". ", "' ")) + after,
        is_secret,
    )
