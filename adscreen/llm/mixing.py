"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in random order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including the document, divided by the source's target.
Ordering by finish time interleaves the queues so that every prefix of the mix has the target proportions.

Only DataFrame functions are used. Running sums are partitioned by range, so they scale to any source
size and any number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscreen.functions.keys import compact_key
from adscreen.operators.distributed import (
    lookup_join,
    materialize_columns,
    running_totals,
    small_running_totals,
)
from adscreen.session import SHUFFLE_PARTITIONS_KEY

# Maximum number of sources to sort in a single task. Larger inputs are range-partitioned.
SOURCES_PER_TASK = 10_000

# Cap on the log finish time. Larger values only arise from near-zero weights and share the last range.
_LAST_LOG_TIME = 30


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``epochs`` caps the copies per document."""

    budget: float = 1.5
    epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.epochs < 1:
            raise ValueError(f"settings out of range: {self}")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _source_key(source_col: str) -> Column:
    """Build a compact, non-null source key so that documents with a null source also get a queue."""
    return F.coalesce(
        F.concat(F.lit("="), compact_key(F.col(source_col).cast("string"))), F.lit("")
    ).alias("queue")


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. The struct makes joins null-safe."""
    return F.struct(
        "doc_id", _source_key("source"), F.xxhash64("text").alias("text_hash")
    ).alias("identity")


def _sums_over_sources(
    sources: DataFrame, order_by: Sequence[Column], value_cols: Sequence[str]
) -> DataFrame:
    totals_fn = (
        small_running_totals if sources.count() <= SOURCES_PER_TASK else running_totals
    )
    return totals_fn(sources, order_by, value_cols, by=())


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize_columns(
        docs.select("source", F.lit(1).alias("sources")).distinct(), docs.count()
    )
    numbered = _sums_over_sources(sources, [F.asc_nulls_last("source")], ["sources"])
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("sources_so_far") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A planned mix. Only ids and sizes are sorted; the texts are fetched by :meth:`documents`."""

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    @classmethod
    def plan(
        cls, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ) -> "Mix":
        """Plan a mix of ``docs(doc_id, text, source)`` using ``weights(source, weight)``.

        The budget is allocated by weight. Each target is capped at ``epochs`` times its source's size,
        and the excess is redistributed by weight. Whole documents are selected until the total is
        closest to the budget. The mix is deterministic for a given input and seed, regardless of partitioning.

        Null is treated as a regular source. Sources without a positive weight are excluded, and a source
        listed twice uses its larger weight. Null and blank texts have size 0 and are never selected.
        Rows with the same id, source and text are selected together or not at all.
        """
        row_sizes = docs.select(_row_identity(), word_count("text").alias("size"))
        n_docs = docs.count()
        sizes = materialize_columns(
            row_sizes.groupBy("identity", "size").agg(F.count("*").alias("rows")),
            n_docs,
        )
        doc_sizes = sizes.select(
            "identity", "identity.queue", (F.col("size") * F.col("rows")).alias("words")
        )
        targets = _allocate_source_targets(doc_sizes, n_docs, weights, config)
        return cls(sizes, targets, _schedule_copies(doc_sizes, n_docs, targets, config))

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, the word counts ``size, source_size, target, taken``, and ``copies`` per input row."""
        copies = self.schedule.groupBy("identity").agg(F.count("*").alias("copies"))
        with_copies = self.sizes.join(copies, "identity", "left").fillna(0, "copies")
        return (
            lookup_join(
                with_copies.withColumn("queue", F.col("identity.queue")),
                self.targets,
                "queue",
            )
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select(
                "identity.doc_id", "size", "source_size", "target", "taken", "copies"
            )
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each selected copy of a row of ``docs`` in mix order, with ``epoch`` and ``word_offset``.

        Existing columns with these names are replaced.
        """
        keyed_docs = docs.drop("epoch", "word_offset").select(
            _row_identity(), F.struct("*").alias("row")
        )
        selected = lookup_join(keyed_docs, self.schedule, "identity", how="inner")
        return selected.select("row.*", "epoch", "word_offset").orderBy("word_offset")


def _allocate_source_targets(
    doc_sizes: DataFrame, n_docs: int, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by water-filling and return ``(queue, source_size, target)``.

    Sources saturate in order of limit / weight. Each source gives a candidate level: the remaining
    budget per unit of remaining weight, assuming all earlier sources are saturated. The highest of
    these levels is the one that meets the budget.
    """
    max_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key("source"))
        .agg(F.max("weight").alias("weight"))
    )
    sizes = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(max_weights, "queue", "left")
    )
    sources = materialize_columns(
        sizes.withColumn("limit", F.col("source_size") * config.epochs), n_docs
    )
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    saturation_order = [F.col("limit") / F.col("weight"), F.col("queue")]
    cumulative = _sums_over_sources(
        sources.filter(F.col("weight").isNotNull()),
        saturation_order,
        ["limit", "weight"],
    )
    remaining_words = budget - F.col("limit_so_far") + F.col("limit")
    remaining_weight = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = F.least(
        F.col("limit").cast("double"),
        level * F.coalesce(F.col("weight").cast("double"), F.lit(0.0)),
    )
    return sources.select("queue", "source_size", target.alias("target"))


def _with_cumulative_words(
    df: DataFrame,
    group_by: Sequence[str],
    range_id: Column,
    n_ranges: float,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of ``words`` per ``group_by`` group. ``range_id`` must be non-decreasing in sort order.

    Each range is sorted and summed independently, then offset by the totals of the preceding ranges.
    Ranges are derived from row values rather than sampled, so they are deterministic across task retries.
    """

    def running_sum(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("words").over(window)

    with_range = df.withColumn("range", F.struct(*group_by, range_id.alias("number")))
    totals = with_range.groupBy("range", *group_by).agg(F.sum("words").alias("words"))
    offsets = totals.select(
        "range",
        (running_sum(group_by, ["range"]) - F.col("words")).alias("range_start"),
    )
    cumulative = F.col("range_start") + running_sum(["range"], order_by)
    return lookup_join(with_range, offsets, "range", n_ranges).select(
        *df.columns, cumulative.alias("words_so_far")
    )


def _schedule_copies(
    doc_sizes: DataFrame, n_docs: int, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return ``(identity, epoch, word_offset)`` for every document copy selected for the mix."""
    n_sources, budget = targets.agg(F.count("*"), F.round(F.sum("target"), 3)).first()
    n_copies = n_docs * config.epochs
    n_ranges = 16 * int(doc_sizes.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    # A copy's position in its queue is its epoch plus a pseudorandom fraction.
    fraction = (
        F.shiftrightunsigned(F.xxhash64("identity", "epoch", F.lit(config.seed)), 24)
        / 2**40
    )
    copies = (
        lookup_join(
            doc_sizes.filter(F.col("words") > 0),
            targets.select("queue", "target"),
            "queue",
            n_sources,
        )
        .filter(F.col("target") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1))))
        .withColumn("place", F.col("epoch") + fraction)
    )
    position_range = F.floor(n_ranges * F.col("place") / config.epochs)
    queued = _with_cumulative_words(
        copies, ["queue"], position_range, n_sources * n_ranges, ["place", "identity"]
    )
    finish_time = (F.col("words_so_far") / F.col("target")).alias("finish")
    with_finish = materialize_columns(
        queued.select("identity", "queue", "epoch", "words", finish_time), n_copies
    )
    # Word density is uniform up to finish time 1 and decays after it, so log-scale ranges stay balanced.
    finish_range = F.floor(n_ranges * F.least(F.log1p("finish"), F.lit(_LAST_LOG_TIME)))
    interleaved = _with_cumulative_words(
        with_finish,
        [],
        finish_range,
        n_ranges * _LAST_LOG_TIME + 1,
        ["finish", "queue"],
    )
    selected = interleaved.filter(
        F.col("words_so_far") - F.col("words") / 2 <= F.lit(budget)
    )
    word_offset = (F.col("words_so_far") - F.col("words")).alias("word_offset")
    return materialize_columns(
        selected.select("identity", "epoch", word_offset), n_copies
    )
