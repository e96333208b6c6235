"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from ordermill.llm.words import split_on_whitespace

_EMPTY_BIN = np.iinfo(np.uint64).max

# A sketch value has the round number in its high bits and a random fraction in this many low bits.
_FRACTION_BITS = 48


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `size`-word shingles. A shorter, non-empty text is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def compute_shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `shingle_set` and the per-text offsets."""
    words = split_on_whitespace(texts)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    offsets = sizes_to_offsets(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for word_idx in (starts + offset for offset in range(size)):
        hashes = mix64(
            hashes ^ words.hashes.take(word_idx, mode="clip") * (word_idx < text_ends)
        )
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_idx = find_run_offsets(offsets_to_segment_ids(offsets), hashes)[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a similarity sketch of `n_bins` values for each set.

    Two sets match in a bin with probability equal to their Jaccard similarity. In each of the
    first `n_bins` rounds, every element is hashed to a bin. Each later round sends all elements to
    one fixed bin, so no bin stays empty. Bins keep their minimum and later rounds produce larger
    values, so a set can stop once all its bins are filled. Long texts typically need one round.
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    pending_sets = np.flatnonzero(sizes)
    completed_rounds = 0
    while len(pending_sets):
        rounds = np.arange(
            completed_rounds,
            min(max(2 * completed_rounds, 1), 2 * n_bins),
            dtype=np.uint64,
        )
        elements = hashes[concat_ranges(offsets[pending_sets], sizes[pending_sets])]
        round_hashes = mix64(elements[:, None] ^ mix64(rounds))
        bin_idx = np.where(
            rounds < n_bins, round_hashes % n_bins, rounds % n_bins
        ).view(np.int64)
        bin_idx += np.repeat(pending_sets * n_bins, sizes[pending_sets])[:, None]
        values = rounds << _FRACTION_BITS | round_hashes >> (64 - _FRACTION_BITS)
        np.minimum.at(sketches.ravel(), bin_idx.ravel(), values.ravel())
        pending_sets = pending_sets[(sketches[pending_sets] == _EMPTY_BIN).any(axis=1)]
        completed_rounds += len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band of each sketch, using a different seed for each band."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)
