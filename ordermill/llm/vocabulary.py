"""A byte-level BPE vocabulary, loaded from a Hugging Face `tokenizers` JSON file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermill.sinks.files import Folder

# Default split pattern of the byte-level pre-tokenizer, used when the file does not define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# This byte never occurs in valid UTF-8, so a word that starts with it must be a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"

# All characters before U+0221 date from Unicode 3.2 or earlier.
_MAYBE_VERSION_SENSITIVE = regex.compile(r"[^\x00-\u0220]")

# Byte-level alphabet: printable bytes represent themselves; the rest count up from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CHAR_TO_BYTE = {
    chr(
        0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class Vocabulary:
    """Lookup tables for one tokenizer. Unsupported options raise `ValueError`."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require(model["type"] == "BPE", f"model {model['type']}")
        _require_unset(model, "dropout", "continuing_subword_prefix", "ignore_merges")
        for token in added_tokens:
            _require_unset(token, "single_word", "lstrip", "rstrip", "normalized")

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.inner_bytes = np.array([ids[char] for char in _CHAR_TO_BYTE], np.int32)
        self.final_bytes = np.array(
            [ids[char + suffix] for char in _CHAR_TO_BYTE], np.int32
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        keys = pair_keys(merges[:, 0], merges[:, 1])
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]
        self.merged_ids = merges[:, 2].copy()

        special = {token["content"]: token["id"] for token in added_tokens}
        self.special_words = pa.array(
            [_SPECIAL_TOKEN_MARKER + s.encode() for s in special], pa.binary()
        )
        self.special_ids = np.array(list(special.values()), np.int32)
        longest_first = map(regex.escape, sorted(special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizers = [
            _build_normalizer(s) for s in _get_stage_steps(config, "normalizer")
        ]
        self._word_pattern = _word_pattern(_get_stage_steps(config, "pre_tokenizer"))
        empty_model_config = {
            **config,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(empty_model_config | {"added_tokens": []})
        )
        self._library_steps = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.spellings, self.separator = _build_decode_table(
            config["decoder"], ids | special
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, name: str) -> Vocabulary:
        """Load from any file system the session can access. Executors do not need the file."""
        return cls(json.loads(Folder(spark, folder).read_text(name)))

    def split(self, text: str) -> list[str | bytes]:
        """Normalise and pre-tokenize `text`, encoding special tokens as in `special_words`."""
        words: list[str | bytes] = []
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif not part.isascii() and any(
                map(
                    _is_unicode_version_sensitive,
                    set(_MAYBE_VERSION_SENSITIVE.findall(part)),
                )
            ):
                words += self._split_by_library(part)
            else:
                for normalize in self._normalizers:
                    part = normalize(part)
                words += self._word_pattern.findall(part, concurrent=False)
        return words

    def _split_by_library(self, text: str) -> list[bytes]:
        """Split with `tokenizers`, which is several times slower but has its own Unicode tables."""
        normalizer, pre_tokenizer = self._library_steps
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return [
            bytes(map(_CHAR_TO_BYTE.get, word))
            for word, _ in pre_tokenizer.pre_tokenize_str(text)
        ]


@cache
def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether the character's category, case or composition may vary by Unicode version."""
    is_new = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_new and unicodedata.category(character)[0] not in "SP"


def _require(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"unsupported in a tokenizer file: {feature}")


def _require_unset(section: dict, *options: str) -> None:
    for option in options:
        _require(not section.get(option), option)


def _get_stage_steps(config: dict, stage: str) -> list[dict]:
    section = config[stage]
    if section and section["type"] == "Sequence":
        return section[stage.replace("_", "") + "s"]
    return [section] if section else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    step_type = step["type"]
    if step_type == "Lowercase":
        return _lowercase_per_char
    if step_type == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        replacement = step["content"].replace("\\", r"\\")
        return partial(regex.sub, pattern, replacement, concurrent=False)
    _require(step_type in ("NFC", "NFD", "NFKC", "NFKD"), f"normalizer {step_type}")
    return partial(unicodedata.normalize, step_type)


def _lowercase_per_char(text: str) -> str:
    """Lowercase `text` without the word-final sigma rule that `str.lower` applies."""
    return text.replace("Σ", "σ").lower()


def _word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise ValueError(f"unsupported in a tokenizer file: pre-tokenizer {steps}")


def _build_decode_table(
    decoder: dict | None, ids: dict[str, int]
) -> tuple[pa.Array, bytes]:
    """Return the bytes for each token id and the separator to join them with.

    Without a decoder, tokens are left as they are and separated by spaces.
    """
    tokens = sorted(ids, key=ids.get)
    _require(
        [ids[token] for token in tokens] == list(range(len(ids))), "gaps between ids"
    )
    if decoder is None:
        return pa.array(tokens, pa.binary()), b" "
    _require(decoder["type"] == "ByteLevel", f"decoder {decoder['type']}")
    token_bytes = [
        (
            bytes(map(_CHAR_TO_BYTE.get, token))
            if _CHAR_TO_BYTE.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return pa.array(token_bytes, pa.binary()), b""
