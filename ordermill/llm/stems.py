"""Prefix-based word stems. A stem with a trailing space matches only the whole word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def extract_stems(words: pa.Array, lengths: Iterable[int]) -> Iterator[pa.Array]:
    """For each length, yield every word's stem, or null where the word is too short."""
    padded_words = pc.binary_join_element_wise(words, "", " ")
    padded_lengths = pc.utf8_length(padded_words)
    for length in lengths:
        stems = pc.utf8_slice_codeunits(padded_words, 0, length)
        yield pc.if_else(pc.greater_equal(padded_lengths, length), stems, None)


def lookup_stem_indices(words: pa.Array, stems: Sequence[str]) -> Iterator[np.ndarray]:
    """For each distinct stem length, yield the index in `stems` of every word's stem, or -1."""
    known_stems = pa.array(stems, pa.string())
    for word_stems in extract_stems(words, sorted(set(map(len, stems)))):
        yield pc.index_in(word_stems, known_stems).fill_null(-1).to_numpy()


def sum_stem_weights(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Sum the lexicon weights of each word's stems."""
    weights = np.array([*lexicon.values(), 0.0])
    matched_weights = (
        weights[indices] for indices in lookup_stem_indices(words, list(lexicon))
    )
    return sum(matched_weights, np.zeros(len(words)))
