"""Train the toxicity model on labelled documents.

Spark counts stems and runs the abuse grammar on a bounded sample. Only a few numeric features per
sampled document are collected to the driver, never the document text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, xxhash64

from ordermill.llm.abuse_grammar import find_matches
from ordermill.llm.documents import select_distinct_texts
from ordermill.llm.stems import lookup_stem_indices, extract_stems
from ordermill.llm.tasks import Columns, map_chunks, stored
from ordermill.llm.toxicity import ToxicityModel
from ordermill.llm.words import split_on_whitespace_and_punctuation

_EXAMPLE_SCHEMA = (
    "doc_id long, toxic boolean, n_words long, columns array<int>, amounts array<float>"
)

_STEM_LENGTHS = range(3, 11)
_STEM_WEIGHTS = (0.0, 0.5, 1.0)

# A candidate stem must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 5

# Minimum log loss reduction for a lexicon update; more than a single document can contribute.
_MIN_GAIN = 7.0

# L2 regularisation strengths for the curve's bias, slope and dilution, and for each log factor.
_CURVE_PRIOR = (0.1, 0.1, 10.0)
_FACTOR_PRIOR = 1.0


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_stems: int = 1_000
) -> ToxicityModel:
    """Learn insult stems in any language, then the grammar's factors, from `labels.toxic`.

    Samples at most `max_rows` labelled documents by id hash and considers at most `max_stems` new
    stems. Null labels are ignored, and a document with conflicting labels is treated as toxic.
    Returns the default model unless the sample contains both classes.
    """
    model = ToxicityModel()
    sample = _sample_labelled_docs(docs, labels, max_rows)
    n_toxic, n_clean = sample.select(count_if("toxic"), count_if(~col("toxic"))).first()
    if not (n_toxic and n_clean):
        return model
    stems = {
        *model.insults,
        *_find_candidate_stems(sample, n_toxic, n_clean, max_stems),
    }
    longest_first = sorted(stems, key=lambda stem: (-len(stem), stem))
    return _fit_factors(
        sample, replace(model, insults=_fit_lexicon(sample, model, longest_first))
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(expr("max(CAST(toxic AS BOOLEAN)) AS toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return stored(select_distinct_texts(docs).join(broadcast(sampled_labels), "doc_id"))


def _find_candidate_stems(
    sample: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return up to `limit` stems that are frequent in toxic texts and rare in clean ones."""

    def count_stems(chunk: pa.RecordBatch) -> Columns:
        words = split_on_whitespace_and_punctuation(chunk["text"])
        terms, term_indices = words.dictionary()
        text_ids, term_ids, _ = _count_text_item_pairs(words.text_numbers, term_indices)
        toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        stem_counts = []
        for stems in map(pc.dictionary_encode, extract_stems(terms, _STEM_LENGTHS)):
            rows, stem_ids, _ = _count_text_item_pairs(
                text_ids, stems.indices.fill_null(-1).to_numpy()[term_ids]
            )
            counts = np.bincount(
                2 * stem_ids + toxic[rows], minlength=2 * len(stems.dictionary)
            )
            stem_counts.append(
                (stems.dictionary, pa.array(counts[::2]), pa.array(counts[1::2]))
            )
        return dict(
            zip(("stem", "clean", "toxic"), map(pa.concat_arrays, zip(*stem_counts)))
        )

    ranked = (
        map_chunks(
            sample,
            count_stems,
            "stem string, clean long, toxic long",
            chunk_bytes=2 << 20,
        )
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("lift", expr(f"toxic / (clean + 0.5D) * {n_clean} / {n_toxic}"))
        .where(f"toxic > 1 AND lift >= {_MIN_LIFT}")
        .orderBy(expr("toxic * ln(lift)").desc(), "stem")
    )
    return [row.stem for row in ranked.limit(limit).collect()]


def _count_text_item_pairs(
    text_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text id, item id and count of each distinct pair, ignoring missing items (-1)."""
    pairs, counts = np.unique(
        (text_ids << 32 | item_ids)[item_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class _SparseExamples:
    """Sampled documents as a sparse feature matrix in COO format (`rows`, `columns`, `amounts`)."""

    def __init__(self, sample: DataFrame, extract_features: Callable):
        def featurize(chunk: pa.RecordBatch) -> Columns:
            words = split_on_whitespace_and_punctuation(chunk["text"])
            text_ids, columns, amounts = extract_features(words)
            offsets = np.searchsorted(text_ids, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            return {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "n_words": words.counts,
                "columns": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
                "amounts": pa.ListArray.from_arrays(
                    offsets, amounts.astype(np.float32)
                ),
            }

        table = (
            map_chunks(sample, featurize, _EXAMPLE_SCHEMA).toArrow().sort_by("doc_id")
        )
        self.signs = np.where(table["toxic"].to_numpy(), 1.0, -1.0)
        self.n_words = table["n_words"].to_numpy()
        self.rows = pc.list_parent_indices(table["columns"]).to_numpy()
        self.columns = pc.list_flatten(table["columns"]).to_numpy()
        self.amounts = pc.list_flatten(table["amounts"]).to_numpy()

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.amounts, len(self.signs)
        )

    def losses(
        self, model: ToxicityModel, evidence: np.ndarray, rows=slice(None)
    ) -> np.ndarray:
        return np.logaddexp(
            0, -self.signs[rows] * model.log_odds(evidence, self.n_words[rows])
        )


def _fit_lexicon(
    sample: DataFrame, model: ToxicityModel, stems: list[str]
) -> dict[str, float]:
    """Fit stem weights by greedy coordinate descent, taking the largest loss reduction each step.

    A word that merely co-occurs with insults yields no gain once those insults are in the lexicon.
    """

    def count_stem_occurrences(words):
        terms, term_indices = words.dictionary()
        stem_ids = np.array(list(lookup_stem_indices(terms, stems)))[:, term_indices]
        return _count_text_item_pairs(words.text_numbers, stem_ids)

    examples = _SparseExamples(sample, count_stem_occurrences)
    rows, columns = examples.rows, examples.columns
    weights = np.array([model.insults.get(stem, 0.0) for stem in stems])
    while True:
        evidence = examples.evidence(weights)[rows]
        current_losses = examples.losses(model, evidence, rows)
        trials = (
            evidence + (w - weights[columns]) * examples.amounts for w in _STEM_WEIGHTS
        )
        reductions = (
            current_losses - examples.losses(model, trial, rows) for trial in trials
        )
        gains = np.array(
            [np.bincount(columns, reduction, len(stems)) for reduction in reductions]
        )
        weight_idx, stem_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[weight_idx, stem_idx] < _MIN_GAIN:
            return {
                stem: weight for stem, weight in zip(stems, weights.tolist()) if weight
            }
        weights[stem_idx] = _STEM_WEIGHTS[weight_idx]


def _fit_factors(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Jointly fit the factors and curve parameters, regularised towards their defaults."""
    names = list(model.factors)

    def sum_weights_by_factor_mask(words):
        totals = Counter()
        for match in find_matches(words, model.insults):
            factor_mask = sum(1 << names.index(name) for name in match.factors)
            totals[words.text_numbers[match.first_word], factor_mask] += match.weight
        return (
            np.array([(*key, total) for key, total in totals.items()]).reshape(-1, 3).T
        )

    examples = _SparseExamples(sample, sum_weights_by_factor_mask)
    has_factor = np.arange(1 << len(names))[:, None] >> np.arange(len(names)) & 1
    prior = np.array(
        [model.bias, model.slope, model.dilution, *np.log([*model.factors.values()])]
    )
    l2 = np.array([*_CURVE_PRIOR, *[_FACTOR_PRIOR] * len(names)])

    def build_model(params: np.ndarray) -> ToxicityModel:
        bias, slope, dilution = params[:3].tolist()
        factors = dict(zip(names, np.exp(params[3:]).tolist()))
        return ToxicityModel(
            model.insults, factors, bias, max(slope, 0), max(dilution, 0)
        )

    def compute_loss(params: np.ndarray) -> float:
        evidence = examples.evidence(np.exp(has_factor @ params[3:]))
        return (
            examples.losses(build_model(params), evidence).sum()
            + l2 @ (params - prior) ** 2
        )

    return build_model(_compass_search(compute_loss, prior))


def _compass_search(
    loss_fn: Callable[[np.ndarray], float], params: np.ndarray
) -> np.ndarray:
    """Minimise `loss_fn` by stepping along each axis, halving the step when none improves it."""
    best_loss, step = loss_fn(params), 1.0
    while step > 0.01:
        prev_loss = best_loss
        for direction in np.concatenate([np.eye(len(params)), -np.eye(len(params))]):
            trial_loss = loss_fn(params + step * direction)
            if trial_loss < best_loss:
                best_loss = trial_loss
                params = params + step * direction
        if best_loss == prev_loss:
            step /= 2
    return params
