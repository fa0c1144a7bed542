"""Distributed sum of one fixed-size array per task, without collecting every partial result to the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adscreen.llm.words import list_array, steps

_CHUNK_SIZE = 512
_CHUNK_SCHEMA = "piece long, cells array<double>"


def _to_record_batch(chunk_ids: np.ndarray, chunks: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "piece": chunk_ids,
            "cells": list_array(
                chunks.ravel(), _CHUNK_SIZE * np.arange(len(chunks) + 1)
            ),
        }
    )


def _batch_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cells"].flatten().to_numpy().reshape(-1, _CHUNK_SIZE)


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for chunk_id, chunk in zip(batch["piece"].to_pylist(), _batch_to_numpy(batch)):
            totals[chunk_id] = totals.get(chunk_id, 0) + chunk
    if totals:
        yield _to_record_batch(np.array(list(totals)), np.stack(list(totals.values())))


def sum_over_texts(
    docs: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate the ``text`` column of ``docs`` into an array, updated in place by ``accumulate(total, texts)``.

    Each task computes a partial sum for its partition. The partial sums are split into chunks and
    reduced across the cluster, so the driver collects only one array of the given shape.
    """
    size = int(np.prod(shape))
    n_chunks = -(-size // _CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros((n_chunks, _CHUNK_SIZE))
        for batch in batches:
            for texts in steps(batch["text"]):
                accumulate(chunks.ravel()[:size].reshape(shape), texts)
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield _to_record_batch(nonzero_ids, chunks[nonzero_ids])

    partial_sums = docs.select("text").mapInArrow(sum_partition, _CHUNK_SCHEMA)
    total = np.zeros((n_chunks, _CHUNK_SIZE))
    for reduced_batch in (
        partial_sums.repartition("piece")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        total[reduced_batch["piece"].to_numpy()] = _batch_to_numpy(reduced_batch)
    return total.ravel()[:size].reshape(shape)
