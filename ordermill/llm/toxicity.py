"""Toxicity scoring based on the clauses matched by the abuse grammar."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.llm.abuse_grammar import DEFAULT_FACTORS, Match, find_matches
from ordermill.llm.documents import select_texts
from ordermill.llm.tasks import Columns, map_chunks
from ordermill.llm.words import split_on_whitespace_and_punctuation

# Default lexicon of common English insults. Training on labels can override their weights.
_COMMON_INSULTS = (
    "bastard cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum stupid worthless"
)

# Above this word count, length normalization may down-weight matches.
_LENGTH_NORM_THRESHOLD_WORDS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for insult stems and grammar factors, plus score calibration parameters.

    The defaults work without labels; `toxicity_training.fit` tunes all of them to a corpus.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: {f"{word} ": 1.0 for word in _COMMON_INSULTS.split()}
    )
    factors: Mapping[str, float] = field(default_factory=DEFAULT_FACTORS.copy)
    bias: float = -4.5
    slope: float = 5.5
    dilution: float = 0.0

    def weigh(self, match: Match) -> float:
        return match.weight * math.prod(self.factors[name] for name in match.factors)

    def log_odds(self, total_weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        length_norm = (
            np.maximum(n_words / _LENGTH_NORM_THRESHOLD_WORDS, 1) ** -self.dilution
        )
        return self.bias + self.slope * np.log1p(total_weights * length_norm)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` in [0, 1] and `predicted` label.

    `predicted` is 1 if the score is at least `threshold`, otherwise 0. `n_clauses` counts matched
    clauses, and `worst_clause` is the highest-weighted one, lowercased; ties go to the first. A
    text with no matches, including null or empty text, gets the model's minimum score and a null
    clause. Long texts are not truncated. Duplicate rows and rows with a null id are all scored.
    No shuffle is required.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace_and_punctuation(chunk["text"])
        total_weights, max_weights = np.zeros((2, len(chunk)))
        n_clauses = np.zeros(len(chunk), np.int64)
        worst_clauses = [None] * len(chunk)
        for clause_span, matches in groupby(
            find_matches(words, model.insults), lambda m: m[:2]
        ):
            doc_idx = words.text_numbers[clause_span[0]]
            weight = sum(map(model.weigh, matches))
            total_weights[doc_idx] += weight
            n_clauses[doc_idx] += 1
            if weight > max_weights[doc_idx]:
                max_weights[doc_idx], worst_clauses[doc_idx] = weight, words.between(
                    *clause_span
                )
        return {
            "doc_id": chunk["doc_id"],
            "score": 1 / (1 + np.exp(-model.log_odds(total_weights, words.counts))),
            "n_clauses": n_clauses,
            "worst_clause": worst_clauses,
        }

    schema = "doc_id long, score double, n_clauses long, worst_clause string"
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = map_chunks(select_texts(docs), score_chunk, schema)
    return scored.select("doc_id", "score", predicted, "n_clauses", "worst_clause")
