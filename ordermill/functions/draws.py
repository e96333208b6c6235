"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, the row's key and a label. Unlike `rand(seed)`, it does not
depend on partitioning, so results are reproducible across task retries and clusters.
Values generated with different labels are independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    element_at,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_MANTISSA_BITS = 53
_UUID_GROUP_OFFSETS = (0, 8, 12, 16, 20, 32)


class RowRandomizer:
    """Generates deterministic pseudorandom values for rows identified by `key_cols`."""

    def __init__(self, seed: int, *key_cols: str):
        self._seed = seed
        self._identity = key_cols

    def below(self, label: str, bound: int) -> Column:
        """Return an integer in [0, `bound`)."""
        return pmod(self._hash(label), lit(bound))

    def between(self, label: str, low: int, high: int) -> Column:
        """Return an int from `low` to `high`, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def fraction(self, label: str) -> Column:
        """Return a double in [0, 1)."""
        return (
            shiftrightunsigned(self._hash(label), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )

    def choice(self, label: str, options: Sequence[str]) -> Column:
        return element_at(lit(list(options)), self.between(label, 1, len(options)))

    def uuid(self, label: str) -> Column:
        """Return a 128-bit hash as lowercase hex in UUID format (8-4-4-4-12)."""
        digest = md5(concat_ws(":", self._stream(label), *self._identity))
        groups = (
            digest.substr(start + 1, end - start)
            for start, end in pairwise(_UUID_GROUP_OFFSETS)
        )
        return concat_ws("-", *groups)

    def _hash(self, label: str) -> Column:
        return xxhash64(self._stream(label), *self._identity)

    def _stream(self, label: str) -> Column:
        return lit(f"{self._seed}:{label}")
