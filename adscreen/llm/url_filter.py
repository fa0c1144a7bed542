"""Rule-based URL classification, with a naive Bayes fallback over the words in the host and path."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.llm.segmentation import Unigrams
from adscreen.operators.distributed import (
    lookup_join,
    materialize_columns,
    salted_lookup_join,
    with_row_key,
)

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug and advertising sites.
BLOCKED_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "malware",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Benign words that may be missing from the corpus but are common in URLs or contain a blocked word.
WEB_WORDS = (
    "best",
    "blog",
    "buy",
    "cheap",
    "com",
    "downloads",
    "example",
    "farm",
    "free",
    "heads",
    "html",
    "index",
    "leads",
    "net",
    "news",
    "online",
    "org",
    "reads",
    "roads",
    "shop",
    "threads",
    "track",
    "uploads",
    "win",
    "www",
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, or null. Block rules take precedence on ties."""
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _letter_runs(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), 0)


def segment_urls(urls: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Segment the letter sequences of each distinct host and path pair into words.

    Returns ``(address_no, host, path, host_words, path_words)``.
    """
    distinct_urls = urls.select("host", "path").distinct()
    n_urls = urls.count()
    keyed_urls = materialize_columns(
        with_row_key(distinct_urls, "address_no", "host", "path"), n_urls
    )
    host_runs, path_runs = (
        keyed_urls.select(
            "address_no",
            F.lit(part).alias("part"),
            F.posexplode(_letter_runs(part)).alias("place", "name"),
        )
        for part in ("host", "path")
    )
    letter_runs = host_runs.union(path_runs)
    segmented_runs = salted_lookup_join(
        letter_runs, unigrams.segment(letter_runs, n_urls), "name"
    )

    def collect_words(part: str) -> Column:
        sorted_runs = F.sort_array(
            F.collect_list(F.when(F.col("part") == part, F.struct("place", "words")))
        )
        return F.flatten(sorted_runs["words"]).alias(f"{part}_words")

    words_by_url = segmented_runs.groupBy("address_no").agg(
        collect_words("host"), collect_words("path")
    )
    urls_with_words = keyed_urls.join(words_by_url, "address_no", "left")
    word_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("host_words", "path_words")
    ]
    return materialize_columns(
        urls_with_words.select("address_no", "host", "path", *word_columns), n_urls
    )


def _tokens() -> Column:
    """Return a URL's tokens, prefixing path words with ``/`` to distinguish them from host words.

    Tokens are deduplicated so that no single URL dominates the counts.
    """
    return F.array_union(
        "host_words", F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial naive Bayes model: the prior log odds of blocking, and ``weights(token, log_odds)``."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> "NaiveBayes":
        """Fit the model on ``examples(host_words, path_words, blocked)``, ignoring rows with a null label."""
        class_aggs = [
            F.count_if("blocked").alias("blocked"),
            F.count_if(~F.col("blocked")).alias("allowed"),
        ]
        labelled = examples.filter(F.col("blocked").isNotNull())
        class_counts = labelled.agg(*class_aggs).first()
        tokens = labelled.select("blocked", F.explode(_tokens()).alias("token"))
        counts = materialize_columns(
            tokens.groupBy("token").agg(*class_aggs), sum(class_counts)
        )
        totals = counts.agg(
            *[
                F.sum(F.col(name) + smoothing).alias(name)
                for name in ("blocked", "allowed")
            ]
        ).first()
        log_p_blocked, log_p_allowed = (
            F.log((F.col(name) + smoothing) / totals[name])
            for name in ("blocked", "allowed")
        )
        prior_odds = (class_counts.blocked + smoothing) / (
            class_counts.allowed + smoothing
        )
        prior = math.log(prior_odds) if class_counts.blocked else -math.inf
        return cls(
            prior,
            counts.select("token", (log_p_blocked - log_p_allowed).alias("log_odds")),
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to the output of :func:`segment_urls`. Out-of-vocabulary tokens are ignored."""
        tokens = urls.select("address_no", F.explode(_tokens()).alias("token"))
        log_odds = (
            lookup_join(tokens, self.weights, "token")
            .groupBy("address_no")
            .agg(F.sum("log_odds").alias("log_odds"))
        )
        probability = 1 / (1 + F.exp(-self.prior - F.coalesce("log_odds", F.lit(0.0))))
        urls_with_log_odds = urls.join(log_odds, "address_no", "left")
        return urls_with_log_odds.withColumn(
            "block_probability", F.round(probability, 9)
        ).drop("log_odds")


def classify_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Sequence[Rule] = (),
    reviewed: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Classify each row of ``pages(page_id, url)`` as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, block_probability, host_words, path_words)``. A matching
    rule determines the verdict; otherwise it is ``block`` if ``block_probability`` exceeds 0.5.

    The segmentation vocabulary is learned from ``corpus(text)``, and the model is trained on
    ``reviewed(url, blocked)``. Without ``reviewed``, it is trained on weak labels: pages whose host
    contains one of ``blocked_words`` count as blocked, so the model also learns co-occurring words. Each
    distinct host and path pair is one example, labelled as blocked if any of its reviews is.

    A URL that is null or has no ``://`` gets an empty host and path, and is scored by the prior alone.
    """
    parsed = materialize_columns(pages.select("page_id", *parse_host_and_path("url")))
    unigrams = Unigrams.learn(corpus, [*blocked_words, *WEB_WORDS])
    if reviewed is None:
        urls = segment_urls(parsed, unigrams)
        examples = urls.withColumn(
            "blocked", F.exists("host_words", lambda word: word.isin(*blocked_words))
        )
    else:
        labels = reviewed.groupBy(*parse_host_and_path("url")).agg(
            F.max("blocked").alias("blocked")
        )
        urls = segment_urls(
            parsed.select("host", "path").union(labels.drop("blocked")), unigrams
        )
        examples = urls.join(labels, ["host", "path"])
    join_key = F.struct("host", "path").alias("address")
    scored = (
        NaiveBayes.fit(examples)
        .score(urls)
        .select(join_key, "host_words", "path_words", "block_probability")
    )
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    return salted_lookup_join(parsed.select("*", join_key), scored, "address").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(
            rule["verdict"],
            F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW),
        ).alias("verdict"),
        "block_probability",
        F.concat_ws(" ", "host_words").alias("host_words"),
        F.concat_ws(" ", "path_words").alias("path_words"),
    )
