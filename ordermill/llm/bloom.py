"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores counts in a few bits per key.

Each count is quantized to a level, 1 + floor(log2(count)), and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of an overestimate falls 16x with each extra level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from ordermill.llm.arrays import mix64, sizes_to_offsets, hash_to_bucket

_HASHES_PER_LEVEL = 4
_MAX_LEVEL = 62

# One odd multiplier per hash function of each level.
_MULTIPLIERS = (
    mix64(np.arange(_MAX_LEVEL * _HASHES_PER_LEVEL, dtype=np.uint64)) | 1
).reshape(_MAX_LEVEL, _HASHES_PER_LEVEL)

# Level n covers counts from 2**(n - 1) to 2**n - 1 and decodes to those bounds' geometric mean.
_TYPICAL_COUNTS = np.sqrt(
    2.0 ** np.arange(-1, _MAX_LEVEL) * (2.0 ** np.arange(_MAX_LEVEL + 1) - 1)
)


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    return _TYPICAL_COUNTS[levels]


class LogFrequencyFilter:
    """A Bloom filter sharded into equal key ranges, each sized for a 50% fill ratio."""

    def __init__(self, shards: Sequence[bytes]):
        shards = [shard or bytes(1) for shard in shards]
        self._bytes = np.frombuffer(b"".join(shards), np.uint8)
        self._bit_offsets = 8 * sizes_to_offsets([len(shard) for shard in shards])

    @staticmethod
    def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
        levels = np.frexp(counts)[1]
        num_bits = 64 * math.ceil(
            int(levels.sum()) * _HASHES_PER_LEVEL / math.log(2) / 64
        )
        bits = np.zeros(num_bits, bool)
        hashes = mix64(keys)
        for level, multipliers in enumerate(_MULTIPLIERS):
            hashes = hashes[levels > level]
            levels = levels[levels > level]
            for multiplier in multipliers:
                bits[hash_to_bucket(hashes * multiplier, num_bits)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def read(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if it is not found."""
        levels = np.zeros(len(keys), np.int64)
        shard = hash_to_bucket(keys, len(self._bit_offsets) - 1)
        starts = self._bit_offsets[shard]
        sizes = np.diff(self._bit_offsets).view(np.uint64)[shard]
        active, hashes = np.arange(len(keys)), mix64(keys)
        for multipliers in _MULTIPLIERS:
            present = np.ones(len(active), np.uint8)
            for multiplier in multipliers:
                bit_indices = starts + hash_to_bucket(hashes * multiplier, sizes)
                present &= self._bytes[bit_indices >> 3] >> (bit_indices & 7).astype(
                    np.uint8
                )
            hits = np.flatnonzero(present)
            if not len(hits):
                break
            active = active[hits]
            hashes = hashes[hits]
            starts = starts[hits]
            sizes = sizes[hits]
            levels[active] += 1
        return levels
