"""Character n-gram extraction and weight lookup backed by sorted hash arrays.

An n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the highest
bits. Symbols are lowercase letters and marks; any run of other characters collapses to one space.
A feature is a (`level`, `value`) pair: an n-gram at level n, or its context (all but the last
symbol) at level -n.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import (
    factorize,
    look_up,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
_PADDING = ORDER - 1

# Code points above 16 bits map onto the 2,048 surrogates, which never occur in valid text.
_SURROGATES, _SURROGATE_COUNT = 0xD800, 0x800


class CharNgrams(NamedTuple):
    """The full-order n-gram ending at each symbol in a batch, and which texts contain a letter."""

    values: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray


def extract_char_ngrams(texts: Sequence[str]) -> CharNgrams:
    padded = "".join(f"{' ' * _PADDING}{text} " for text in texts)
    offsets = sizes_to_offsets([len(text) + ORDER for text in texts])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_map = np.zeros(alphabet[-1] + 1, np.uint16)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    symbol_map[alphabet] = [
        _encode_character(chr(code_point)) for code_point in alphabet
    ]
    is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]

    symbols = symbol_map[code_points]
    is_target = symbols != _SPACE
    is_target[1:] |= is_target[:-1]
    keep_mask = is_target.copy()
    keep_mask[offsets[:-1, None] + np.arange(_PADDING)] = True
    symbols = symbols[keep_mask]
    windows = np.ndarray(
        len(symbols) - _PADDING, "<u8", symbols, strides=(symbols.itemsize,)
    )
    return CharNgrams(
        windows[is_target[keep_mask][_PADDING:]],
        sizes_to_offsets(segment_sum(is_target, offsets)),
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << SYMBOL_BITS
        else _SURROGATES + code_point % _SURROGATE_COUNT
    )


class WeightTable:
    """A lookup table of per-language feature weights, indexed by sorted feature hashes."""

    def __init__(self, levels: np.ndarray, values: np.ndarray, weights: np.ndarray):
        keys = _hash_features(levels, values)
        self._rows = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._rows]
        # Append a row of zero weights for missing features, which map to row -1.
        self._weights = np.pad(weights, [(0, 1), (0, 0)])

    @staticmethod
    def capacity(num_bytes: int, num_languages: int) -> int:
        """Return how many features fit in `num_bytes`; each needs a key, row index and weights."""
        return num_bytes // (8 + 4 + 4 * num_languages)

    def weigh(self, ngrams: CharNgrams) -> np.ndarray:
        """Sum the feature weights, returning one row per text and one column per language."""
        unique_ngrams, ngram_ids = factorize(ngrams.values)
        weights = np.zeros((len(unique_ngrams), self._weights.shape[1]))
        for level, values, value_ids in _iter_features(unique_ngrams):
            weights += self._weights[self._find(level, values)[value_ids]]
        return np.column_stack(
            [
                segment_sum(column[ngram_ids], ngrams.offsets)
                for column in weights.T.copy()
            ]
        )

    def absent(
        self, ngrams: CharNgrams
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level with its missing features' text indices, values and per-text counts."""
        unique_ngrams, ngram_ids = factorize(ngrams.values)
        text_ids = offsets_to_segment_ids(ngrams.offsets)
        for level, values, value_ids in _iter_features(unique_ngrams):
            missing = np.flatnonzero(
                (self._find(level, values) < 0)[value_ids][ngram_ids]
            )
            pairs, counts = np.unique(
                text_ids[missing] << 32 | value_ids[ngram_ids[missing]],
                return_counts=True,
            )
            yield level, pairs >> 32, values[pairs & 0xFFFFFFFF], counts

    def _find(self, level: int, values: np.ndarray) -> np.ndarray:
        return look_up(
            self._keys, self._rows, _hash_features(np.array([level]), values), -1
        )


def _hash_features(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix64(values) + levels.astype(np.uint64)


def _iter_features(ngrams: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each level, its distinct feature values, and each input n-gram's index into them."""
    for order in range(1, ORDER + 1):
        suffixes = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
        yield order, *factorize(suffixes)
        yield -order, *factorize(
            suffixes & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)
        )
