"""Deterministic content-based keys that are stable across batches, reruns and task retries."""

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 64


def _md5_prefix(text: Column, hex_digits: int) -> Column:
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")


def company_key(profile: Column | str = "company_profile") -> Column:
    """Return the company id: the first 15 hex digits of the unmodified profile's MD5, as an integer.

    A profile that is null, empty or only spaces identifies no company and yields null.
    """
    # `coalesce` marks the hash as non-nullable, so Spark can skip computing it in the null check before a join.
    return F.when(F.trim(profile) != "", F.coalesce(_md5_prefix(profile, 15), F.lit(0)))


def compact_key(value: Column) -> Column:
    """Return a key of at most 64 bytes that preserves string equality.

    Short strings are left unchanged. Longer ones are replaced by their SHA-256 hex digest, which is
    too long to collide with an unhashed string. Grouping and joining on this key keeps long texts out
    of shuffles and makes the size of a lookup table predictable from its row count.
    """
    return F.when(F.octet_length(value) < _DIGEST_BYTES, value).otherwise(
        F.sha2(value, 256)
    )


def compact_keys(values: pa.Array) -> pa.Array:
    """Compute :func:`compact_key` within a task, for an Arrow array of non-null strings."""
    is_long = pc.greater_equal(pc.binary_length(values), _DIGEST_BYTES)
    digests = [
        sha256(value.encode()).hexdigest()
        for value in values.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(values, is_long, pa.array(digests, values.type))
        if digests
        else values
    )


def content_digest(values: Iterable[Column]) -> Column:
    """Return the SHA-256 of several strings. Length prefixes delimit fields and distinguish null from empty."""
    fields = [
        F.coalesce(
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
        )
        for v in values
    ]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def random_fraction(key: Column, salt: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the key, salt and seed.

    Different salts give independent values. Unlike ``rand`` and ``randomSplit``, the result does not
    depend on partitioning or row order, so it is stable when recomputed after executor loss.
    """
    return (
        _md5_prefix(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")), 8) / 16**8
    )
