"""Spark session configuration. SQL settings configured by the cluster or the caller are never overridden."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# If unset, streaming queries use 200 state partitions regardless of cluster size.
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# If unset, streaming queries launch one listing task per file in a micro-batch.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MIN_PARALLELISM = 8
_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

DEFAULT_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Per-company streaming state outgrows the heap, so use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's default batch sizes assume narrow rows. With ad text or phrases in each row, batches reach 64 MB,
# and several copies are held in JVM off-heap memory, plus several more in each Python worker.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Per session: the reference count of active `small_batches` contexts and the config keys set by the first one.
_active_contexts: dict[SparkSession, tuple[int, list[str]]] = {}
_contexts_lock = Lock()


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def build_session() -> SparkSession:
    """Get or create a session for long jobs, with cleanup of unused checkpoints and :data:`DEFAULT_SQL_SETTINGS`."""
    builder = SparkSession.builder.appName("adscreen")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    _set_defaults(spark, DEFAULT_SQL_SETTINGS)
    return spark


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply :data:`SMALL_BATCHES` as defaults. Contexts may overlap, including across threads."""
    with _contexts_lock:
        ref_count, applied_keys = _active_contexts.get(spark) or (
            0,
            _set_defaults(spark, SMALL_BATCHES),
        )
        _active_contexts[spark] = ref_count + 1, applied_keys
    try:
        yield
    finally:
        with _contexts_lock:
            ref_count, applied_keys = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


@contextmanager
def one_task_per_core(spark: SparkSession, setting: str) -> Iterator[None]:
    """If ``setting`` is unset, temporarily set it to the default parallelism (at least ``_MIN_PARALLELISM``)."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(
        setting, max(spark.sparkContext.defaultParallelism, _MIN_PARALLELISM)
    )
    try:
        yield
    finally:
        spark.conf.unset(setting)
