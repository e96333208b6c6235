"""Text scoring with a word n-gram model backed by a log-frequency Bloom filter.

Texts are tokenized into ASCII-lowercased words followed by an end token. Tokens and n-grams are
represented only by their hashes. Null or empty texts yield just the end token, and long texts are
not truncated. Duplicate rows and rows with a null id are all counted and scored. A model trained
on an empty corpus has only the unknown token in its vocabulary and scores every text as 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermill.llm.arrays import GOLDEN_RATIO_64, mix64, segment_sum
from ordermill.llm.bloom import LogFrequencyFilter, levels_to_counts
from ordermill.llm.counts import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    CountTable,
    ExactCounts,
    CountLookup,
)
from ordermill.llm.documents import select_texts
from ordermill.llm.tasks import Columns
from ordermill.llm.words import split_on_whitespace

_END_TOKEN = GOLDEN_RATIO_64
_PSEUDO_COUNT = 0.1

# The low byte of an n-gram key stores its order, n.
_ORDER_MASK = np.uint64(0xFF)


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with exact counts, used as the baseline for n-gram models."""

    table: CountTable

    @classmethod
    def train(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> UnigramModel:
        texts = select_texts(docs)
        return cls(
            CountTable.count(texts, _token_keys, ExactCounts.build_shard, block_bytes)
        )

    @property
    def mass(self) -> float:
        """Sum of all counts and pseudo-counts, including the unknown token's."""
        return self.table.total + _PSEUDO_COUNT * (self.table.distinct + 1)

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and log10 `base_score` per row."""
        schema = "doc_id long, n_tokens long, n_known long, base_score double"
        score_chunk = partial(_score_unigrams, self.mass)
        scored = self.table.score(
            select_texts(docs), ExactCounts, score_chunk, schema, broadcast_bytes
        )
        return scored.withColumn("train_tokens", lit(self.table.total).cast("long"))


@dataclass(frozen=True)
class BloomModel:
    """N-gram model that interpolates relative frequencies across orders (Jelinek-Mercer).

    A seen context gets weight `context_weight`, and the next lower order gets the remainder.
    Multi-token n-grams are stored only if they occur at least `min_count` times. The default of 1
    keeps them all, so training texts score higher than comparable unseen texts.
    """

    table: CountTable
    unigram_mass: float
    order: int
    min_count: int
    context_weight: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        unigrams: UnigramModel,
        order: int = 3,
        min_count: int = 1,
        context_weight: float = 0.2,
        block_bytes: int = BLOCK_BYTES,
    ) -> BloomModel:
        """Count all n-grams in `docs`. `unigrams` must be trained on the same documents."""
        extract_keys = partial(_all_ngram_keys, order)
        build_shard = partial(_build_filter, min_count)
        table = CountTable.count(
            select_texts(docs), extract_keys, build_shard, block_bytes
        )
        return cls(table, unigrams.mass, order, min_count, context_weight)

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `score` (the text's log10 probability) and `perplexity` per row."""
        model_params = (
            self.unigram_mass,
            self.order,
            self.min_count,
            self.context_weight,
        )
        schema = "doc_id long, score double, perplexity double"
        score_chunk = partial(_score_ngrams, *model_params)
        return self.table.score(
            select_texts(docs), LogFrequencyFilter, score_chunk, schema, broadcast_bytes
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), offsets


def _token_keys(texts: pa.Array) -> np.ndarray:
    return _tokenize(texts)[0]


def _lag_values(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged


def _ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return, for each order, the key of the n-gram ending at each token.

    Each text is left-padded with an end token.
    """
    hashes = [tokens]
    while len(hashes) < order:
        hashes.append(
            mix64(
                _lag_values(hashes[-1], offsets, _END_TOKEN) * GOLDEN_RATIO_64 ^ tokens
            )
        )
    return [
        ngram_hashes & ~_ORDER_MASK | n
        for n, ngram_hashes in enumerate(hashes, start=1)
    ]


def _all_ngram_keys(order: int, texts: pa.Array) -> np.ndarray:
    return np.concatenate(_ngram_keys(*_tokenize(texts), order))


def _build_filter(min_count: int, keys: np.ndarray, counts: np.ndarray) -> bytes:
    keep_mask = (keys & _ORDER_MASK == 1) | (counts >= min_count)
    return LogFrequencyFilter.build_shard(keys[keep_mask], counts[keep_mask])


def _score_unigrams(mass: float, chunk: pa.RecordBatch, read: CountLookup) -> Columns:
    tokens, offsets = _tokenize(chunk["text"])
    counts = read(tokens)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": segment_sum(counts > 0, offsets),
        "base_score": segment_sum(np.log10((counts + _PSEUDO_COUNT) / mass), offsets),
    }


def _score_ngrams(
    mass: float,
    order: int,
    min_count: int,
    weight: float,
    chunk: pa.RecordBatch,
    read: CountLookup,
) -> Columns:
    tokens, offsets = _tokenize(chunk["text"])
    unigram_keys, *higher_order_keys = _ngram_keys(tokens, offsets, order)
    levels = read(unigram_keys)
    end_level = levels[-1]
    probabilities = np.minimum((levels_to_counts(levels) + _PSEUDO_COUNT) / mass, 1)
    min_level = min_count.bit_length()
    for keys in higher_order_keys:
        context_levels = _lag_values(levels, offsets, end_level)
        # An n-gram is no more frequent than its prefix or suffix. Applying this bound reduces
        # filter probes and false positives.
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels >= min_level)
        levels[candidates] = np.minimum(levels[candidates], read(keys[candidates]))
        levels[levels < min_level] = 0
        relative_freq = levels_to_counts(levels) / np.maximum(
            levels_to_counts(context_levels), 1
        )
        probabilities += np.where(context_levels >= min_level, weight, 0) * (
            relative_freq - probabilities
        )
    scores = segment_sum(np.log10(probabilities), offsets)
    return {
        "doc_id": chunk["doc_id"],
        "score": scores,
        "perplexity": 10 ** (-scores / np.diff(offsets)),
    }
