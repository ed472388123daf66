"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt and the row's key. Unlike ``rand()``, it does not
depend on row order or partitioning, and it is stable across task retries.
"""

import zlib
from collections.abc import Sequence
from fractions import Fraction

from tablewright.functions.expressions import quoted


def lot(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a uniform 64-bit hash per key. Different salts give independent values."""
    return f"xxhash64({int(seed)}L, {zlib.crc32(salt.encode())}L, {', '.join(map(quoted, key_cols))})"


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a uniform double in [0, 1) per key."""
    return f"(shiftrightunsigned({lot(key_cols, seed, salt)}, 11) / {2**53}D)"


def to_exact_fraction(ratio: float | Fraction) -> Fraction:
    """Convert a ratio via its string form to avoid floating-point error, so 10% of 30 rows is exactly 3."""
    return Fraction(str(ratio))
