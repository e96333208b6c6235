"""Language identification by selecting the character model with the lowest cross-entropy.

Spark counts the n-grams of all labelled texts. To calibrate rejection thresholds, a 10% holdout is
scored with models trained on the other 90%, giving each language's cross-entropy on unseen text.
A text with higher cross-entropy than nearly all of these is rejected as probably another language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from ordermill.llm.character_models import extract_char_ngrams
from ordermill.llm.documents import select_texts, sanitize_text
from ordermill.llm.kneser_ney import BROADCAST_BYTES, CharacterModels
from ordermill.llm.tasks import iter_chunks, map_batches, stored

UNDETERMINED = "und"

# Short texts have higher variance, so each length bucket (in symbols) has its own threshold.
_LENGTH_BUCKET_BOUNDS = [16, 64, 256, 1024]
_NO_THRESHOLDS = [np.inf] * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_MIN_CALIBRATION_TEXTS = 10
_BINS_PER_BIT = 20

_COUNTED_BYTES = 4 << 20

_UNDETERMINED_DEFAULTS = {
    "lang_pred": f"'{UNDETERMINED}'",
    "score": "0D",
    "bits_per_symbol": "double(NULL)",
    "rejected": "true",
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with a rejection threshold, in bits per symbol, per length bucket."""

    models: CharacterModels | None
    limits: Mapping[str, list[float]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        rejection_rate: float = 0.01,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> LanguageIdentifier:
        """Train on all n-grams of the rows that have both `text` and `lang`.

        `rejection_rate` is the target false rejection rate per language. `broadcast_bytes` limits
        how much of the models is collected and broadcast, and does not affect the results.
        """
        labelled = docs.where("lang IS NOT NULL").select(
            col("lang").cast("string"),
            sanitize_text(),
            (pmod(xxhash64("text"), lit(10)) == 0).alias("calibrates"),
        )
        subsets = [~col("calibrates"), lit(True)]
        models = CharacterModels.estimate(
            stored(_count_ngrams(labelled)), subsets, broadcast_bytes
        )
        if not models:
            return cls(None, {})
        calibration_models, final_models = models
        return cls(
            final_models,
            _calibrate_thresholds(
                labelled.where("calibrates"), calibration_models, rejection_rate
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score`, `bits_per_symbol` and `rejected` for each row.

        The score is the predicted language's normalized likelihood (0 to 1), temperature-scaled
        because symbols are not independent. Rejected texts still report the closest language.
        Texts that are null or have no letters are rejected as `und` with score 0, as are all texts
        if no model was trained. Ties are broken by language name. Texts are never truncated or
        shuffled. Duplicate rows and rows with a null id each get a result.
        """
        texts = select_texts(docs)
        defaults = {name: expr(value) for name, value in _UNDETERMINED_DEFAULTS.items()}
        if self.models is None:
            return texts.select("doc_id").withColumns(defaults)
        thresholds = lit(
            [self.limits.get(name, _NO_THRESHOLDS) for name in self.models.languages]
        )
        likelihood_ratio = "pow(2, (least_bits - other) * sqrt(n_symbols))"
        predictions = {
            "lang_pred": col("winner"),
            "score": expr(
                f"1 / aggregate(bits, 0D, (total, other) -> total + {likelihood_ratio})"
            ),
            "bits_per_symbol": col("least_bits"),
            "rejected": col("least_bits")
            > thresholds[col("place")][col("length_range")],
        }
        columns = [
            when(col("has_letter"), value).otherwise(defaults[name]).alias(name)
            for name, value in predictions.items()
        ]
        return _with_best_language(texts, self.models).select("doc_id", *columns)


def _with_best_language(texts: DataFrame, models: CharacterModels) -> DataFrame:
    """Compute cross-entropies and select the best language for each text.

    Adds the language (`winner`), its index (`place`), its cross-entropy (`least_bits`) and the
    text's length bucket (`length_range`).
    """
    exceeded_bounds = F.filter(
        lit(_LENGTH_BUCKET_BOUNDS), lambda bound: bound < col("n_symbols")
    )
    return (
        models.cross_entropies(texts)
        .withColumns(
            {"least_bits": array_min("bits"), "length_range": size(exceeded_bounds)}
        )
        .withColumn("place", expr("int(array_position(bits, least_bits)) - 1"))
        .withColumn("winner", lit(models.languages)[col("place")])
    )


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    def count_partition(batches):
        for chunk in iter_chunks(batches, _COUNTED_BYTES):
            groups = defaultdict(list)
            for row in chunk.to_pylist():
                groups[row["lang"], row["calibrates"]].append(row["text"])
            for (lang, is_holdout), texts in groups.items():
                ngrams, counts = np.unique(
                    extract_char_ngrams(texts).values, return_counts=True
                )
                yield {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "calibrates": pa.repeat(is_holdout, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "count": counts,
                }

    counts = map_batches(
        labelled,
        count_partition,
        "lang string, calibrates boolean, gram long, count long",
    )
    return counts.groupBy("lang", "calibrates", "gram").agg(
        F.sum("count").alias("count")
    )


def _calibrate_thresholds(
    labelled: DataFrame, models: CharacterModels, rejection_rate: float
) -> dict[str, list[float]]:
    """Derive rejection thresholds from cross-entropy histograms per language and length bucket."""
    # Exclude misclassified texts, since they are probably mislabelled.
    correctly_classified = _with_best_language(labelled, models).where(
        "has_letter AND winner = lang"
    )
    bins = correctly_classified.groupBy(
        "lang", "length_range", ceil(col("least_bits") * _BINS_PER_BIT)
    )
    histograms = defaultdict(lambda: [[] for _ in _NO_THRESHOLDS])
    for lang, length_bucket, *bin_and_count in sorted(bins.count().collect()):
        histograms[lang][length_bucket].append(bin_and_count)
    return {
        lang: [_histogram_quantile(bins, 1 - rejection_rate) for bins in by_length]
        for lang, by_length in histograms.items()
    }


def _histogram_quantile(bins: list[list[float]], quantile: float) -> float:
    """Return the quantile in bits per symbol, or infinity if there are too few samples."""
    cumulative_counts = np.cumsum([count for _, count in bins])
    if not bins or cumulative_counts[-1] < _MIN_CALIBRATION_TEXTS:
        return np.inf
    return (
        bins[np.searchsorted(cumulative_counts, quantile * cumulative_counts[-1])][0]
        / _BINS_PER_BIT
    )
