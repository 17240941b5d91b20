"""Hash-based random draws that are deterministic regardless of row order or task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def uniform(seed: int, salt: str, *keys: str) -> Column:
    """Return a uniform value in [0, 1) for each key combination. Different salts give independent draws."""
    bits = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(bits, 11) / float(2**53)


def pick(count: int | Column, seed: int, salt: str, *keys: str) -> Column:
    """Return a uniform integer in ``[0, count)`` for each key combination."""
    return floor(uniform(seed, salt, *keys) * count)
