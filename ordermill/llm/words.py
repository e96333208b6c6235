"""Split an Arrow text column into words, stored as flat byte and offset arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    factorize,
    hash_slices,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

SPACE = ord(" ")

# Half-open code point ranges: Thai to Myanmar, Khmer, kana and Han; then full-width punctuation.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3005, 0x3008),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)
_WIDE_PUNCTUATION_RANGES = (
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


def _build_translation_table(delimiters: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + delimiters).encode(),
        (string.ascii_lowercase + " " * len(delimiters)).encode(),
    )


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Words stored as slices of `data`.

    `byte_offsets` holds each text's start in `data`, and `offsets` the index of its first word.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, in_word: np.ndarray, data: np.ndarray, byte_offsets: np.ndarray
    ) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            byte_offsets,
            starts,
            ends - starts,
            np.searchsorted(starts, byte_offsets),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.sizes)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    def dictionary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct terms and each word's term index."""
        unique_hashes, term_indices = factorize(self.hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[term_indices] = np.arange(len(term_indices))
        offsets = sizes_to_offsets(self.sizes[word_indices]).astype(np.int32)
        data = self.data[
            concat_ranges(self.starts[word_indices], self.sizes[word_indices])
        ]
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        return pa.StringArray.from_buffers(len(unique_hashes), *buffers), term_indices

    def between(self, start: int, end: int) -> str:
        """Return the text from word `start` (inclusive) to word `end` (exclusive)."""
        end_byte = self.starts[end - 1] + self.sizes[end - 1]
        return self.data[self.starts[start] : end_byte].tobytes().decode()


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = get_utf8_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(_WHITESPACE_TRANSLATION), np.uint8)
    return Words.where(data != SPACE, data, offsets)


def split_on_whitespace_and_punctuation(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation.

    Punctuation covers ASCII punctuation, Latin-1 symbols (U+0080 to U+00BF) and typographic
    spaces, dashes and quotes (U+2000 to U+203F). It remains in `data`, between the words.
    """
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    in_word = (
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TRANSLATION), np.uint8)
        != SPACE
    )
    latin1_starts = np.flatnonzero(data == 0xC2)
    typographic_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[latin1_starts[:, None] + np.arange(2)] = False
    in_word[typographic_starts[:, None] + np.arange(3)] = False
    return Words.where(in_word, data, offsets)


def split_unspaced_scripts(words: Words) -> Words:
    """Split words further on full-width punctuation, and per character in unspaced scripts.

    Expects the output of `split_on_whitespace_and_punctuation`.
    """
    char_starts = np.flatnonzero(words.data >= 0xE0)
    sizes = 3 + (words.data[char_starts] >= 0xF0)
    characters = words.data[concat_ranges(char_starts, sizes)].tobytes().decode()
    code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
    is_letter, is_punctuation = (
        np.searchsorted(np.ravel(bounds), code_points, side="right") % 2 == 1
        for bounds in (_UNSPACED_SCRIPT_RANGES, _WIDE_PUNCTUATION_RANGES)
    )
    is_boundary = is_letter | is_punctuation
    char_ends = char_starts + sizes
    starts = np.sort(
        np.concatenate([words.starts, char_ends[is_boundary], char_starts[is_letter]])
    )
    ends = np.sort(
        np.concatenate(
            [words.starts + words.sizes, char_starts[is_boundary], char_ends[is_letter]]
        )
    )
    starts, ends = starts[starts < ends], ends[starts < ends]
    offsets = np.searchsorted(starts, words.byte_offsets)
    return Words(words.data, words.byte_offsets, starts, ends - starts, offsets)
