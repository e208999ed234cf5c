"""Portable seeded hashes built on MD5, so that the same numbers come out of
Spark SQL, DuckDB or plain Python, whatever the partitioning."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_interval(text: Column) -> Column:
    """A repeatable number in [0, 1): the first 8 hex digits of md5(text) / 2^32."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def hash60(text: Column) -> Column:
    """The first 15 hex digits of md5(text) read as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def hash60_py(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def seed_for(*parts) -> int:
    """A 32-bit NumPy seed derived from the given parts."""
    return int(hashlib.md5(":".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:8], 16)
