"""Detect license text in documents with MinHash over sliding windows, using only DataFrame functions.

A license notice is a tiny part of its document, so whole-document signatures cannot find it. Instead,
documents are split into overlapping windows of word bigrams, and templates into windows of the same
length at every offset. A template becomes a candidate when one of its windows shares an LSH band with
a document window. Each candidate is then verified exactly against the shingles of the whole document.

Document windows and bands exist only inside the scan's codegen loop and are never stored or shuffled.
"""

import math
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.operators.distributed import (
    compute_salt_counts,
    lookup_join,
    materialize_columns,
    salted_lookup_join,
    with_row_key,
)

# Approximate rows per broadcast block of the band index (about 50 MB). Each block costs one document scan.
INDEX_BLOCK_ROWS = 500_000

WINDOW, STRIDE = 4, 3
# Of any 4 consecutive shingles, 3 fall in one document window, giving a Jaccard similarity of 3/5 with
# the template window. A template's last 2 shingles also form a window, with a similarity of 2/4.
MIN_SIMILARITY = 0.5
BAND_ROWS = 2
MIN_TEMPLATE_WORDS = 3

_SHINGLE_COLUMNS = [f"shingle_{offset}" for offset in range(WINDOW)]


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. A template matches if the document has at least ``containment`` of its distinct bigrams.

    If the document contains five consecutive words of a template, or its last three, candidate
    retrieval misses that template with a probability of at most ``miss_rate``.
    """

    containment: float = 0.9
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.containment <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(f"settings out of range: {self}")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(MIN_SIMILARITY**BAND_ROWS))
        )


def _with_shingles(df: DataFrame, *kept: str) -> DataFrame:
    """Select the ``kept`` columns and add ``shingles``, the hashed word bigrams of ``text`` in order.

    Words are lowercased runs of letters and digits, so line breaks and comment markers are ignored.
    """
    tokens = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    # Explode a single-element array so Catalyst does not inline and recompute `words` at each use.
    tokenized = df.select(*kept, F.explode(F.array(tokens)).alias("words")).filter(
        F.size("words") >= MIN_TEMPLATE_WORDS
    )
    n_bigrams = F.size("words") - 1
    shingles = F.zip_with(
        F.slice("words", 1, n_bigrams),
        F.slice("words", 2, n_bigrams),
        lambda a, b: F.xxhash64(a, b),
    )
    return tokenized.select(*kept, F.explode(F.array(shingles)).alias("shingles"))


def _banded_windows(
    df: DataFrame, key: str, stride: int, config: LicenseScanConfig
) -> DataFrame:
    """Return the key, shingles and ``band`` per window and band. Short windows are padded with the last shingle."""
    last_index = F.size("shingles") - 1

    def shingle_at(offset: int) -> Column:
        """Return 31 bits of the shingle hash. Non-nullable, so the join does not recompute bands for a null check."""
        return F.coalesce(
            F.shiftrightunsigned(
                F.col("shingles")[F.least(F.col("start") + offset, last_index)], 33
            ),
            F.lit(0),
        )

    starts = df.select(
        key,
        "shingles",
        F.explode(F.sequence(F.lit(0), last_index - 1, F.lit(stride))).alias("start"),
    )
    windows = starts.select(
        key,
        *[
            shingle_at(offset).alias(name)
            for offset, name in enumerate(_SHINGLE_COLUMNS)
        ],
    )
    # Each band packs two odd 32-bit factors. Multiplying by an odd factor modulo 2**32 is a permutation.
    rng = random.Random(config.seed)
    factors = F.lit([rng.getrandbits(63) | 1 << 32 | 1 for _ in range(config.bands)])
    banded = windows.withColumn("factors", F.explode(factors))
    low_32_mask = 2**32 - 1
    first_hash, second_hash = (
        F.least(
            *[
                (F.col(name) * factor).bitwiseAND(low_32_mask)
                for name in _SHINGLE_COLUMNS
            ]
        )
        for factor in (
            F.shiftright("factors", 32),
            F.col("factors").bitwiseAND(low_32_mask),
        )
    )
    return banded.select(
        key,
        *_SHINGLE_COLUMNS,
        F.shiftleft(first_hash, 32).bitwiseOR(second_hash).alias("band"),
    )


def _retrieve_candidate_templates(
    docs: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return ``(doc_id, templates)``, listing the templates with a window similar to one in the document."""
    template_windows = _banded_windows(templates, "template", 1, config)
    index = materialize_columns(
        template_windows.select(
            "template", F.array(*_SHINGLE_COLUMNS).alias("piece"), "band"
        )
    )
    n_blocks = max(math.ceil(index.count() / INDEX_BLOCK_ROWS), 1)
    block_id = F.pmod(F.xxhash64("template", "piece", "band"), F.lit(n_blocks))
    doc_windows = _banded_windows(
        _with_shingles(docs, "doc_id"), "doc_id", STRIDE, config
    )
    window = F.array(*_SHINGLE_COLUMNS)
    is_similar = F.size(F.array_intersect(window, "piece")) >= MIN_SIMILARITY * F.size(
        F.array_union(window, "piece")
    )
    hits = [
        doc_windows.join(F.broadcast(index.filter(block_id == i)), "band")
        .filter(is_similar)
        .select("doc_id", "template")
        for i in range(n_blocks)
    ]
    candidates = (
        reduce(DataFrame.union, hits)
        .groupBy("doc_id")
        .agg(F.collect_set("template").alias("templates"))
    )
    return materialize_columns(candidates, docs.count())


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Find ``templates(license, text)`` in ``docs(doc_id, text)`` and return ``(doc_id, license, containment)``.

    A license may have several templates; ``containment`` is the maximum across them. Texts and templates
    that are null or shorter than three words never match, nor do rows with a null id or license.
    Rows with duplicate ids are checked individually and reported once.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    valid_templates = (
        templates.select("license", "text")
        .filter(F.col("license").isNotNull())
        .distinct()
    )
    shingled = _with_shingles(
        with_row_key(valid_templates, "template", "license", "text"),
        "template",
        "license",
    )
    templates = materialize_columns(shingled, templates.count())
    retrieved = _retrieve_candidate_templates(docs, templates, config)

    candidates = _with_shingles(
        lookup_join(docs, retrieved, "doc_id", how="inner"), "doc_id", "templates"
    ).select("doc_id", "shingles", F.explode("templates").alias("template"))
    template_sets = templates.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    hit_counts = (
        retrieved.select(F.explode("templates").alias("template"))
        .groupBy("template")
        .count()
    )
    containment = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (
        salted_lookup_join(
            candidates,
            template_sets,
            "template",
            "inner",
            compute_salt_counts(hit_counts, "template"),
        )
        .groupBy("doc_id", "license")
        .agg(F.max(containment).alias("containment"))
        .filter(F.col("containment") >= config.containment)
    )


def license_report(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``containment`` and all ``licenses`` for each row of ``docs``.

    ``licenses`` is comma-separated and sorted by descending containment, then by name. If nothing
    matches, it is empty and ``license`` and ``containment`` are null.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("containment")).alias("rank"), "license"))
    )
    matches = (
        find_licenses(docs, templates, config)
        .groupBy("doc_id")
        .agg(ranked.alias("matches"))
    )
    return salted_lookup_join(docs.select("doc_id"), matches, "doc_id").select(
        "doc_id",
        F.col("matches")[0]["license"].alias("license"),
        (-F.col("matches")[0]["rank"]).alias("containment"),
        F.concat_ws(",", F.col("matches")["license"]).alias("licenses"),
    )
