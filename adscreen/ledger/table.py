"""Ledger storage: a write log in versioned Parquet directories, where the latest write is a company's count."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.ledger import log
from adscreen.schema import INT, LONG, TIMESTAMP, build_schema
from adscreen.sources import storage
from adscreen.sources.tables import write_dataset

LOG_SCHEMA = build_schema(
    company_id=LONG, fake_ads=LONG, batch_no=INT, written_at=TIMESTAMP, writes=LONG
)

# A streaming job compacts its ledger once this many upserts have accumulated.
COMPACT_AFTER = 50

_CHANGES_SUFFIX = "_changes"
_COMPACTION_MARKER = "_folded_before_"


@dataclass(frozen=True)
class Ledger:
    """A merge-on-read table keyed by ``company_id``. Supports only one writer at a time.

    An upsert appends a directory with only its own rows, so it is idempotent and its cost scales with
    the size of the change rather than the table. A reset or compaction writes a full snapshot, and
    readers start from the latest snapshot. Directories are committed atomically.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return bool(storage.list_versions(self.spark, self.path))

    def _live_folders(self) -> list[str]:
        versions = storage.list_versions(self.spark, self.path)
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if not version.endswith(_CHANGES_SUFFIX)
        ]
        return versions[max(snapshot_indices, default=0) :]

    def cutoff(self) -> int | None:
        """Return the batch number before which history has been compacted, or None if the history is complete."""
        _, marker, batch_no = (
            next(iter(self._live_folders()), "")
            .removeprefix(self.path)
            .partition(_COMPACTION_MARKER)
        )
        return int(batch_no) if marker else None

    def _add(self, df: DataFrame, suffix: str = "") -> None:
        typed = df.select(
            *[F.col(field.name).cast(field.dataType) for field in LOG_SCHEMA]
        )
        write_dataset(typed, storage.next_version(self.spark, self.path) + suffix)

    def writes(self) -> DataFrame:
        """Read the raw write log with :data:`LOG_SCHEMA`. The result is empty if the ledger was never written."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(*self._live_folders())

    def read(
        self, before_batch: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest ``fake_ads`` for each ``company_id`` and the ``batch_no`` that wrote it.

        ``before_batch`` reads the ledger as it was before that batch. ``among``, a DataFrame with one
        row per company, filters to those companies before aggregation. Raises ``ValueError`` if
        ``before_batch`` is below the :meth:`cutoff`, because compaction has discarded those counts.
        """
        writes = self.writes()
        if before_batch is not None:
            if (cutoff := self.cutoff()) is not None and before_batch < cutoff:
                raise ValueError(
                    f"{self.path} is compacted up to batch {cutoff} and cannot be read as of before that"
                )
            writes = writes.filter(log.is_before_batch(before_batch))
        if among is not None:
            writes = writes.join(among, "company_id", "left_semi")
        return log.get_latest_writes(writes).drop("written_at")

    def reset(self, counts: DataFrame) -> "Ledger":
        """Replace the ledger's contents with the given initial ``(company_id, fake_ads)`` counts."""
        initial_cols = {
            "fake_ads": log.total(),
            "batch_no": F.lit(None),
            "written_at": F.lit(None),
            "writes": F.lit(1),
        }
        self._add(counts.withColumns(initial_cols))
        return self

    def merge(self, writes: DataFrame) -> None:
        """Upsert logged writes. Each takes effect only if it supersedes the company's current write."""
        self._add(
            writes.withColumns({"fake_ads": log.total(), "writes": F.lit(1)}),
            _CHANGES_SUFFIX,
        )

    def upsert(self, totals: DataFrame, batch_no: int) -> None:
        """Insert or replace ``(company_id, fake_ads)`` counts, recording them under ``batch_no``."""
        self.merge(
            totals.withColumns(
                {"batch_no": F.lit(batch_no), "written_at": F.current_timestamp()}
            )
        )

    def compact(self, cutoff: int) -> None:
        """Compact batches before ``cutoff`` into one row per company. Reads from ``cutoff`` onward are unaffected.

        Rows are sorted by ``company_id`` so that lookups can skip files and row groups.
        """
        compacted = log.compact(self.writes(), cutoff).orderBy("company_id")
        self._add(compacted, f"{_COMPACTION_MARKER}{max(cutoff, self.cutoff() or 0)}")

    def compact_if_due(self, cutoff: int) -> None:
        if len(self._live_folders()) > COMPACT_AFTER:
            self.compact(cutoff)
