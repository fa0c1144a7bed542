"""Near-duplicate detection using min-max hashing (Ji et al., 2013), verified on full shingle sets.

Documents with identical shingle sets are first collapsed into one node. Nodes whose signatures match
on a band share an LSH bucket. A bucket is never expanded into all its pairs, because it may hold a
third of the corpus. Instead:

1. Each node is compared with one hub, the most central node it shares a bucket with. This resolves
   every bucket whose members are all linked to the same hub.
2. For members of the unresolved buckets, prefix filtering (Xiao et al., 2008) finds exactly the
   candidate pairs that could still merge two groups, and these are verified too.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscreen.llm import words
from adscreen.llm.components import connected_components
from adscreen.operators import distributed
from adscreen.operators.distributed import (
    compute_salt_counts,
    lookup_join,
    materialize_columns,
    salted_lookup_join,
)

_DIGEST_TYPE = "struct<high: long, low: long>"


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set."""
    halves = [
        words.segment_sums(values.view(np.int64), offsets)
        for values in (shingles, words.mix64(shingles))
    ]
    return pa.StructArray.from_arrays(halves, ["high", "low"])


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher configured by a similarity threshold and a false negative rate.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. The number of bands, each of ``band_rows`` values, is chosen so
    that a pair exactly at the threshold shares no band with a probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-5
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def permutations(self) -> int:
        """Number of permutations: half the signature length, since each yields a minimum and a maximum."""
        min_bands = math.log(self.miss_rate) / math.log1p(
            -(self.threshold**self.band_rows)
        )
        return math.ceil(min_bands / 2) * self.band_rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = words.tokenize_whitespace(texts)
        return words.shingle_sets(tokens.hashes(), tokens.counts, self.shingle_words)

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return signatures of shape (2, permutations, sets) for the non-empty sets beginning at ``starts``.

        The fraction of matching values is an unbiased estimate of the similarity. A permutation's minimum
        and maximum are drawn without replacement, so the variance is lower than with plain MinHash.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**32, (self.permutations, 2), np.uint32
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_max = np.empty((2, self.permutations, len(starts)), np.uint32)
        for i, (factor, shift) in enumerate(coefficients):
            np.multiply(values, factor | 1, out=permuted)
            permuted += shift
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return min_max

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, digest and LSH buckets. No band uses the same permutation twice."""
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        n_bands = 2 * self.permutations // self.band_rows
        bands = self.signatures(shingles, starts).reshape(
            n_bands, self.band_rows, len(starts)
        )
        buckets = words.mix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.band_rows):
            buckets = words.mix64(buckets + bands[:, row])
        bucket_lists = words.list_array(
            buckets.T.ravel().view(np.int64),
            words.counts_to_offsets(n_bands * (sizes > 0)),
        )
        return pa.StructArray.from_arrays(
            [sizes, _hash_shingle_sets(shingles, offsets), bucket_lists],
            ["size", "digest", "buckets"],
        )

    def full_set(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingles(texts)
        shingle_lists = words.list_array(shingles.view(np.int64), offsets)
        return pa.StructArray.from_arrays(
            [_hash_shingle_sets(shingles, offsets), shingle_lists],
            ["digest", "shingles"],
        )

    def reached_by(self, count: Column, total: Column) -> Column:
        """Check whether ``count / total`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            count.cast("long") * ratio.denominator
            >= total.cast("long") * ratio.numerator
        )

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.reached_by(overlap, size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. ``component_id`` is the smallest
    id in the connected component, and ``kept`` flags the document with that id. A text shorter than
    the shingle length forms one shingle. Null, empty and blank texts have no shingles and never
    match. Rows with duplicate ids are each evaluated on their own text. Rows with a null id never
    match, have a null ``component_id`` and are kept.
    """
    docs = docs.select("doc_id", "text")
    sketch_udf = words.make_text_udf(
        hasher.sketch, f"size long, digest {_DIGEST_TYPE}, buckets array<long>"
    )
    sketches = materialize_columns(
        docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    n_docs = sketches.count()
    unique_sketches = (
        sketches.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = materialize_columns(
        unique_sketches.withColumn("node", F.monotonically_increasing_id()), n_docs
    )
    members = (
        lookup_join(
            nodes.drop("buckets"),
            connected_components(_find_verified_links(docs, nodes, hasher)),
            "node",
            n_docs,
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("digest", "doc_id", F.coalesce("component", "node").alias("component"))
    )
    members = materialize_columns(members, n_docs)
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    id_lookup = lookup_join(
        members, min_ids, "component", n_members := members.count()
    ).select("digest", "smallest")
    labeled = lookup_join(sketches.drop("buckets"), id_lookup, "digest", n_members)
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return labeled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows that share an id but differ in text are kept or
    dropped together. Rows with a null id are all kept.
    """
    is_repeated = F.count("*") > 1
    ids = (
        find_near_duplicates(docs, hasher)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), is_repeated.alias("repeats"))
    )
    flagged_ids = materialize_columns(
        ids.filter(~F.col("kept") | F.col("repeats")), docs.count()
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    remaining = lookup_join(
        keyed_docs, flagged_ids.filter(~F.col("kept")), "doc_id", how="left_anti"
    )
    if not flagged_ids.filter("repeats").isEmpty():
        remaining = remaining.dropDuplicates(["doc_id", "text_hash"])
    return remaining.select("row.*")


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Return enough verified edges ``(node, other)`` to connect every near-duplicate pair that shares a bucket."""
    n_nodes = nodes.count()
    postings = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_counts = materialize_columns(
        postings.groupBy("bucket").count().filter(F.col("count") > 1), n_nodes
    )
    n_buckets = bucket_counts.count()
    # An original document has more bucket collisions than any of its edited copies.
    collisions = lookup_join(
        postings, bucket_counts, "bucket", n_buckets, "inner", counts=bucket_counts
    ).groupBy("node")
    candidates = collisions.agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("buckets")
    )
    candidates = materialize_columns(candidates, n_nodes)
    n_candidates = candidates.count()
    candidate_ids = lookup_join(
        nodes.select("node", "doc_id", "digest"),
        candidates,
        "node",
        n_candidates,
        "left_semi",
    )
    sets = _compute_shingle_sets(docs, candidate_ids, n_candidates, hasher)

    members = candidates.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("hub")
    )
    with_hubs = lookup_join(members, hubs, "bucket", n_buckets, counts=bucket_counts)
    hub_pairs = with_hubs.groupBy("node").agg(F.max("hub")["node"].alias("other"))
    hub_edges = _verify_pairs(
        hub_pairs.filter(F.col("node") != F.col("other")), n_candidates, sets, hasher
    )

    grouped = lookup_join(candidates, hub_edges, "node", n_candidates).select(
        "node",
        F.coalesce("other", "node").alias("group"),
        F.explode("buckets").alias("bucket"),
    )
    unresolved_buckets = (
        grouped.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = lookup_join(
        grouped,
        unresolved_buckets,
        "bucket",
        n_buckets,
        "left_semi",
        counts=bucket_counts,
    )
    unresolved_nodes = materialize_columns(
        unresolved.select("node", "group").distinct(), n_candidates
    )
    unresolved_sets = lookup_join(sets, unresolved_nodes, "node", n_candidates, "inner")
    return hub_edges.union(
        _verify_pairs(
            _find_cross_group_candidates(unresolved_sets, hasher),
            n_candidates,
            sets,
            hasher,
        )
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, n_nodes: int, hasher: MinMaxHash
) -> DataFrame:
    """Recompute ``(node, shingles)`` from the texts, since storing every set would double the corpus size."""
    shingle_udf = words.make_text_udf(
        hasher.full_set, f"digest {_DIGEST_TYPE}, shingles array<long>"
    )
    shingled = lookup_join(docs, nodes, "doc_id", n_nodes, "inner").select(
        "node", "digest", shingle_udf("text").alias("set")
    )
    digest_matches = (F.col("set.digest") == F.col("digest")).alias("is_own")
    sets = materialize_columns(shingled.select("node", "set.shingles", digest_matches))
    if sets.count() > n_nodes:
        # Duplicate doc ids caused the join to fan out.
        sets = materialize_columns(sets.filter("is_own").dropDuplicates(["node"]))
    return sets.drop("is_own")


def _verify_pairs(
    pairs: DataFrame, expected_pairs: int, sets: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Keep the ``(node, other)`` pairs whose exact similarity meets the threshold. Handles skew on either key."""
    pairs = materialize_columns(pairs, expected_pairs)
    if not (n_pairs := pairs.count()):
        return pairs
    salts = compute_salt_counts(
        pairs.select(F.explode(F.array("node", "other")).alias("node"))
        .groupBy("node")
        .count(),
        "node",
    )
    joined = pairs
    for join_key, shingles_col in (("node", "shingles"), ("other", "other_shingles")):
        lookup = sets.toDF(join_key, shingles_col)
        if n_pairs <= distributed.BROADCAST_ROWS:
            lookup = lookup.join(F.broadcast(pairs), join_key, "left_semi")
        joined = salted_lookup_join(joined, lookup, join_key, "inner", salts)
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_similar = hasher.links(overlap, F.size("shingles"), F.size("other_shingles"))
    return materialize_columns(
        joined.filter(is_similar).select("node", "other"), expected_pairs
    )


def _build_prefix_index(sets: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``rest`` counts the set's shingles from that position on and is an upper bound on the overlap. Shingles
    unique to one set come first in rarest-first order and are omitted, which prunes most sets entirely.
    """
    n_shingles = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    shingles = sets.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    doc_freqs = materialize_columns(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1), n_shingles / 2
    )
    freq_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    with_freqs = salted_lookup_join(
        shingles,
        doc_freqs,
        "shingle",
        "inner",
        compute_salt_counts(doc_freqs, "shingle"),
    )
    ranked = with_freqs.withColumn("rest", F.row_number().over(freq_window))
    prefixes = ranked.filter(hasher.reached_by(F.col("rest"), F.col("size"))).drop(
        "count"
    )
    return materialize_columns(prefixes, n_shingles * (1 - hasher.threshold))


def _find_cross_group_candidates(sets: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Return the cross-group pairs from ``sets(node, group, shingles)`` that pass the overlap bounds.

    Each such pair has a member outside the largest group for its shared shingle, so that group,
    which may be huge, never needs a self-join.
    """
    prefixes = _build_prefix_index(sets, hasher)
    n_postings = prefixes.count()
    cross_group_shingles = (
        prefixes.groupBy("shingle", "group")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("members", "group"))["group"].alias("largest"),
            F.min("size").alias("least_size"),
        )
        .filter(F.col("groups") > 1)
    )
    filtered_prefixes = (
        lookup_join(prefixes, cross_group_shingles, "shingle", n_postings / 2, "inner")
        .filter(hasher.links(F.col("rest"), F.col("size"), F.col("least_size")))
        .select(
            "shingle",
            "node",
            "group",
            "size",
            "rest",
            (F.col("group") == F.col("largest")).alias("in_largest"),
        )
    )
    postings = materialize_columns(filtered_prefixes, n_postings)
    other = F.struct("node", "group", "size", "rest").alias("other")
    joined = lookup_join(
        postings,
        postings.filter(~F.col("in_largest")).select("shingle", other),
        "shingle",
        n_postings,
        "inner",
    )
    candidates = joined.filter(
        (F.col("in_largest") | (F.col("group") < F.col("other.group")))
        & hasher.links(
            F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
        )
    )
    endpoints = [
        F.least("node", "other.node").alias("node"),
        F.greatest("node", "other.node").alias("other"),
    ]
    return candidates.select(*endpoints).distinct()
