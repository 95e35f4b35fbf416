"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike ``rand``, a hash gives a row the same value on any cluster and across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 63-bit hash of the key. Different salts produce independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols), 1)


def uniform_int(salt: str, seed: int, key: Column | str, low: int, high: int) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return low + seeded_hash(salt, seed, key) % (high - low + 1)


def percent_bucket(key: Column, seed: int) -> Column:
    """Return a bucket from 0 to 99, using the MD5 of ``seed:key`` so other tools can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def unordered_checksum(text: Column) -> Column:
    """Aggregate strings into an order-independent checksum that includes duplicates and ignores nulls."""
    hashes = F.when(text.isNotNull(), F.xxhash64(text).cast("decimal(28)"))
    return F.concat_ws("_", F.count(text), F.sum(hashes))
