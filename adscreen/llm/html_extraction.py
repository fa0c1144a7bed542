"""Extract the main text of web pages using wrappers (site templates) inferred from all pages of each host.

Pages are converted to wrappers map-side, so only the wrappers are shuffled. Each host's pages are
deduplicated by their prose. A host's wrappers are merged in two levels, so no single task
processes an entire large site.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.llm.html_tokens import parse
from adscreen.llm.main_text import main_text, extract_prose_and_article
from adscreen.llm.url_filter import parse_host_and_path
from adscreen.llm.words import iter_row_chunks
from adscreen.llm.wrappers import Node
from adscreen.operators.distributed import (
    compute_salt_counts,
    materialize_columns,
    salted_lookup_join,
)

# Above this size a wrapper's rarest nodes are pruned; those regions fall back to single-page extraction.
MAX_WRAPPER_NODES = 2_000
# Maximum number of tasks per host in the first merge level.
MERGE_GROUPS = 1_024
BROADCAST_BYTES = 32 << 20

_MAX_BUFFERED_CHARS = 4 << 20
_WRAPPER_SCHEMA = "host string, shape long, wrapper string, count long"
_WRAPPER_FIELDS = pa.struct(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "wrapper": pa.string(),
        "count": pa.int64(),
    }
)


def _to_record_batch(wrappers: list[tuple[str, int, Node, int]]) -> pa.RecordBatch:
    rows = [
        (host, shape, wrapper.to_json(), count)
        for host, shape, wrapper, count in wrappers
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, _WRAPPER_FIELDS))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a wrapper and a prose hash for each page."""
    for batch in batches:
        for rows in iter_row_chunks(batch["html"], batch["host"]):
            page_wrappers, digests = [], []
            for html, host in rows:
                page = Node.of_page(parse(html or ""))
                prose, article = extract_prose_and_article(page)
                article_hashes = [zlib.crc32(article.encode())] if article else []
                for node in page.walk():
                    node.blocks, node.articles = [], article_hashes
                page_wrappers.append((host, _digest(json.dumps(page.shape())), page, 1))
                digests.append(_digest(prose))
            yield _to_record_batch(page_wrappers).append_column(
                "prose", pa.array(digests, pa.int64())
            )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by host and prose hash, returning one wrapper and the row ``count`` per group."""
    pages_with_host = pages.select("html", parse_host_and_path("url")[0])
    duplicate_groups = pages_with_host.mapInArrow(
        _build_page_wrappers, f"{_WRAPPER_SCHEMA}, prose long"
    ).groupBy("host", "prose")
    deduplicated = duplicate_groups.agg(
        F.min(F.struct("shape", "wrapper")).alias("first"),
        F.sum("count").alias("count"),
    )
    return deduplicated.select("host", "first.*", "count")


def _merge_by_host_and_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge page wrappers with the same host and shape. The merge is commutative and associative."""
    buffer: dict[tuple[str, int], Node] = {}
    counts, buffered_chars = Counter(), 0
    for batch in batches:
        for rows in iter_row_chunks(
            batch["wrapper"], batch["host"], batch["shape"], batch["count"]
        ):
            for wrapper_json, host, shape, count in rows:
                page = Node.from_json(wrapper_json)
                counts[host, shape] += count
                if (wrapper := buffer.setdefault((host, shape), page)) is page:
                    buffered_chars += len(host) + len(wrapper_json)
                else:
                    wrapper.absorb(page)
            if buffered_chars > _MAX_BUFFERED_CHARS:
                yield _to_record_batch(
                    [(*key, wrapper, counts[key]) for key, wrapper in buffer.items()]
                )
                buffer, counts, buffered_chars = {}, Counter(), 0
    yield _to_record_batch(
        [(*key, wrapper, counts[key]) for key, wrapper in buffer.items()]
    )


def _merge_level(wrappers: DataFrame, n_groups: int) -> DataFrame:
    """Merge each host's wrappers into at most ``n_groups``, in shape order so that the result is deterministic."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_row_chunks(*batch.columns)
            for row in chunk
        )
        buffer = []
        for (host, group), group_rows in groupby(rows, lambda row: row[1:3]):
            wrapper, total = None, 0
            for _, shape_rows in groupby(group_rows, lambda row: row[3]):
                first_json, *_, count = next(shape_rows)
                shape_wrapper = Node.from_json(first_json)
                total += count
                for wrapper_json, *_, count in shape_rows:
                    shape_wrapper.absorb(Node.from_json(wrapper_json))
                    total += count
                if wrapper:
                    wrapper.absorb(shape_wrapper)
                wrapper = wrapper or shape_wrapper
                wrapper.prune(MAX_WRAPPER_NODES)
            buffer.append((host, group, wrapper, total))
            if len(buffer) == 100:
                yield _to_record_batch(buffer)
                buffer = []
        yield _to_record_batch(buffer)

    grouped = wrappers.select(
        "wrapper", "host", (F.col("shape") % n_groups).alias("group"), "shape", "count"
    )
    sorted_wrappers = grouped.repartition("host", "group").sortWithinPartitions(
        "host", "group", "shape"
    )
    return sorted_wrappers.mapInArrow(merge_partition, _WRAPPER_SCHEMA)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper, count)`` from all ``pages(url, html)``. Parse a wrapper with :meth:`Node.from_json`."""
    partial_wrappers = _deduplicate_pages(pages).mapInArrow(
        _merge_by_host_and_shape, _WRAPPER_SCHEMA
    )
    return _merge_level(_merge_level(partial_wrappers, MERGE_GROUPS), 1).drop("shape")


def _extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
    texts = []
    for rows in iter_row_chunks(html, wrapper):
        wrapper_cache: dict[str | None, Node | None] = {None: None}
        chunk_texts = []
        for page_html, wrapper_json in rows:
            if wrapper_json not in wrapper_cache:
                wrapper_cache[wrapper_json] = Node.from_json(wrapper_json)
            chunk_texts.append(
                main_text(
                    Node.of_page(parse(page_html or "")), wrapper_cache[wrapper_json]
                )
            )
        texts.append(pa.array(chunk_texts, pa.string()))
    return pa.concat_arrays(texts)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    The text is the article with boilerplate removed: one block per line in document order, with
    character references decoded and whitespace collapsed. It is empty for null or empty HTML.
    ``wrappers`` is the materialized output of :func:`infer_wrappers`, inferred from ``pages`` by default. Pages without
    a host or wrapper use single-page extraction. Duplicates count once for inference, but each gets an output row.
    """
    pages_with_host = pages.select(
        "page_id", "url", "html", parse_host_and_path("url")[0]
    )
    salts = None
    if wrappers is None:
        wrappers = materialize_columns(infer_wrappers(pages))
        salts = compute_salt_counts(wrappers, "host")
    wrapper_lookup = wrappers.filter(F.col("host") != "").select("host", "wrapper")
    if (
        wrapper_lookup.agg(F.sum(F.octet_length(F.concat("host", "wrapper")))).first()[
            0
        ]
        or 0
    ) <= BROADCAST_BYTES:
        joined = pages_with_host.join(F.broadcast(wrapper_lookup), "host", "left")
    else:
        joined = salted_lookup_join(
            pages_with_host, wrapper_lookup, "host", salts=salts
        )
    return joined.select(
        "page_id",
        "url",
        F.arrow_udf(_extract, "string")("html", "wrapper").alias("text"),
    )
