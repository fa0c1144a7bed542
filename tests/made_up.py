"""Synthetic test tables. All ads, companies and malformed files are fictitious."""

import hashlib
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from adscreen.functions.spam import DEFAULT_PATTERNS
from adscreen.operators.perceptron_tagger import FEATURES
from adscreen.schema import AD_COLUMNS, CATEGORY_COLUMNS, TABLE_SCHEMAS, BOOLEAN_COLUMNS

HEADER = ",".join(AD_COLUMNS)
START = datetime(2024, 3, 4, tzinfo=timezone.utc)

LEMMAS = {
    "teams": "team",
    "is": "be",
    "plans": "plan",
    "built": "builds",
    "builds": "build",
    "sql": "SQL",
    "hr": "h r",
}
TAGS = {
    **dict.fromkeys(("manage", "build", "be"), "VB"),
    **dict.fromkeys(("large", "new", "good"), "JJ"),
    **dict.fromkeys(("team", "plan", "building"), "NN"),
    **{"and": "CC", "the": "DT", "to": "TO", "data": "NNS", "our": "PRP$", "odd": "nn"},
}

_WORDS = (
    *LEMMAS,
    *TAGS,
    *(
        "Manage",
        "LARGE",
        "teams,",
        "<li>SQL</li>",
        "<UL>",
        "<ul>",
        "<ol>",
        "100%",
        "a\vb",
        "\0",
        "ing",
        "quickly",
    ),
    *(
        "verify",
        "İstanbul",
        "Straße",
        "e\u0301clair",
        "🚀",
        "𝒜𝒷",
        "ｚ",
        "チーム",
        "a\u00a0b",
        "\u200b",
    ),
    *("back\\slash", '"quoted"', "a,b"),
    *(
        "RIGHT NOW",
        "right now",
        "Get\teasy  CASH",
        "get very easy cash",
        "norecruiters",
        "<IMG>",
        "_" * 81,
        "x" * 70,
    ),
)
_SEPARATORS = (" ",) * 12 + ("  ", "\n", "\r\n", "\t", "\f", "\r")
_BLANKS = (None, None, "", "   ", "\t", "\r\n")
_PROFILES = (
    "Acme builds large teams",
    "acme builds large teams",
    "Acme  builds large teams",
    "ｚ",
    "𝒜",
    "p" * 200,
)


def company_id(profile: str) -> int:
    return int(hashlib.md5(profile.encode()).hexdigest()[:15], 16)


def ad(**values) -> dict:
    """Build an ad record, defaulting unspecified columns to null."""
    return {**dict.fromkeys(AD_COLUMNS), **values}


def csv_record(values, always_quote: bool = False) -> str:
    def format_field(value):
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or set(text) & set('",\r\n')
            else text
        )

    return ",".join(map(format_field, values))


def _random_ad(rng: random.Random) -> dict:
    def random_text(max_words: int):
        if rng.random() < 0.2:
            return rng.choice(_BLANKS)
        vocabulary = _WORDS if rng.random() < 0.4 else _WORDS[:-8]
        return "".join(
            rng.choice(vocabulary) + rng.choice(_SEPARATORS)
            for _ in range(rng.randint(1, max_words))
        )

    flags = ("t", "f") * 5 + (None, "T", " t", "", "null")
    profile_choices = (*_PROFILES, *_BLANKS, *(f"Company {i}" for i in range(8)))
    return {
        **ad(
            **{
                name: rng.choice((None, "", "Sales", "sales", " Sales"))
                for name in ("department", *CATEGORY_COLUMNS)
            }
        ),
        **{name: rng.choice(flags) for name in BOOLEAN_COLUMNS},
        "title": random_text(5),
        "location": rng.choice(
            (None, "", "XA", "XA, B", " XA ,B, C, D ", ",,C", "xa,\tB,C", "XA,,")
        ),
        "company_profile": (
            _PROFILES[0] if rng.random() < 1 / 3 else rng.choice(profile_choices)
        ),
        "description": random_text(rng.choice((10, 150, 450))),
        "requirements": random_text(15),
        "benefits": random_text(15),
        "fraudulent": rng.choice(("f",) * 12 + ("t",) * 3 + (None, "T", "", "null")),
    }


def _random_files(rng: random.Random) -> list[str]:
    duplicate_ad = _random_ad(rng)

    def random_record(num_fields: int = 18) -> str:
        values = [
            *(duplicate_ad if rng.random() < 1 / 3 else _random_ad(rng)).values(),
            "",
            "surplus",
        ]
        return csv_record(values[:num_fields], always_quote=rng.random() < 0.2)

    headers = (HEADER,) * 4 + (
        "\ufeff" + HEADER,
        "\r\n\n" + HEADER,
        HEADER.upper(),
        HEADER + ",",
        "a,b",
    )
    headers += (csv_record(AD_COLUMNS, always_quote=True),)
    files = [
        "",
        "\n",
        "\ufeff",
        HEADER,
        HEADER + "\r\n",
        f"{HEADER}\n{HEADER}\n",
        f'{HEADER}\nx,"',
        f"{HEADER}\n \n,",
    ]
    files += [
        f'{HEADER}\r\nx,"cut off, ""inside"" a quote\r',
        f'{HEADER}\n#a,b"c,d\\,"e\\"\n',
    ]
    for _ in range(25):
        line_endings = rng.choice(
            (["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"])
        )
        lines = [
            rng.choice(headers),
            *(random_record(rng.choice((18,) * 9 + (2, 17, 19, 20))) for _ in range(4)),
        ]
        content = "".join(line + rng.choice(line_endings) for line in lines)
        files.append(content.rstrip("\r\n") if rng.random() < 0.3 else content)
    return [*files, files[-1]]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with nulls, duplicates, ties, unusual characters and skew (one company has a third of the ads)."""
    rng = random.Random(seed)
    archive = [_random_ad(rng) for _ in range(110)] + [
        ad(),
        ad(fraudulent="t"),
        ad(description="team " * 400),
    ]
    archive += archive[:3] * 4
    feed = [
        {
            "ad_id": rng.randint(1, 90),
            "delivery_no": rng.choice((-2, 3, 10)),
            **_random_ad(rng),
        }
        for _ in range(90)
    ]
    feed += feed[:3] * 2 + [
        {**feed[0], "delivery_no": 10, "in_balanced_dataset": "t\r"}
    ]
    company_ids = [
        company_id(profile)
        for profile in (*_PROFILES[1:], "Company 0", "Company 1", "Company 2")
    ]
    ledger_writes = [
        {
            "company_id": rng.choice([company_ids[0]] * 4 + company_ids[:5] + [11, 12]),
            "fake_ads": rng.choice((None, 0, 1, 2, 3)),
            "batch_no": rng.choice((0, 23, 24, 39, 40, 47)),
            "written_at": START + timedelta(microseconds=rng.randint(0, 9)),
        }
        for _ in range(60)
    ]
    return {
        "job_ads": [{"ad_id": 3 * i - 5, **row} for i, row in enumerate(archive)],
        "new_ads": feed,
        "ad_files": [
            {
                "file_name": f"{'aZ'[i % 2]}_{i}.csv",
                "modified_at": START + timedelta(days=i % 30),
                "content": text,
            }
            for i, text in enumerate(_random_files(rng))
        ],
        "company_ledger": [
            {"company_id": key, "fake_ads": count}
            for key, count in zip(
                [*company_ids, 5], (0, 1, 2, None, 3000, 1, None, 2, 9)
            )
        ],
        "ledger_writes": ledger_writes + ledger_writes[:5],
        "exempt_companies": [
            {"company_id": key}
            for key in (*company_ids[-3:], company_ids[-1], company_id("Company 3"))
        ],
        "spam_patterns": [vars(pattern) for pattern in reversed(DEFAULT_PATTERNS)],
        "lemma_forms": [
            {"form": form, "lemma": lemma} for form, lemma in LEMMAS.items()
        ],
        "pos_lexicon": [{"lemma": lemma, "tag": tag} for lemma, tag in TAGS.items()],
        "stop_words": [
            {"word": word} for word in ("The", "the", "and", "sql", "you'll", " to")
        ],
        "tagger_weights": [
            {
                "feature": feature,
                "value": value,
                "tag": rng.choice(("NN", "VB", "jj")),
                "weight": rng.randint(-2, 2),
            }
            for feature in FEATURES
            for value in (
                "",
                "NN",
                "VB",
                "team",
                "eam",
                "be",
                "SQL",
                "チーム",
                "aße",
                "h r",
            )
            * 2
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
