"""Estimate and apply interpolated Kneser-Ney character models of any size with Spark.

At each order, P(symbol | context) = share(gram) + backoff(context) * P(one order lower). Factoring
out the backoff makes a text's log probability additive: the uniform baseline plus one weight for
each known context and each known n-gram. A model can therefore be applied in parts. The most
frequent features are broadcast, and those that do not fit are joined. Frequent features never enter
that join, and no n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sha2,
    unhex,
    when,
    zip_with,
)

from ordermill.llm.character_models import (
    ORDER,
    SYMBOL_BITS,
    WeightTable,
    extract_char_ngrams,
)
from ordermill.llm.tasks import Columns, iter_chunks, map_batches, map_chunks, stored
from ordermill.operators.frames import skew_join_aggregate

BROADCAST_BYTES = 64 << 20

# Features are selected for broadcast by log-scale frequency class, with this many classes per doubling.
_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class CharacterModels:
    """Weights for all `languages`: a broadcast table of `frequent` features, plus any `rare` ones."""

    languages: list[str]
    frequent: Broadcast[WeightTable]
    rare: DataFrame | None

    @classmethod
    def estimate(
        cls, counts: DataFrame, subsets: Sequence[Column], broadcast_bytes: int
    ) -> list[CharacterModels]:
        """Estimate models for each subset of `counts`, which has a `count` per `lang` and full-order `gram`.

        All subsets share the same shuffles. Returns an empty list if `counts` is empty.
        """
        languages = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        )
        if not languages:
            return []
        lang_idx = array_position(lit(languages), col("lang")).cast("int") - 1
        model_ids = [
            when(in_subset, n * len(languages) + lang_idx)
            for n, in_subset in enumerate(subsets)
        ]
        model_counts = counts.withColumn(
            "model", explode(array_compact(array(*model_ids)))
        )
        features = stored(
            _group_weights_by_feature(
                _weights(stored(_count_all_orders(model_counts))), len(languages)
            )
        )
        features_by_subset = (
            features.where(f"subset = {n}").drop("subset") for n in range(len(subsets))
        )
        return [
            cls._split(subset_features, languages, broadcast_bytes)
            for subset_features in features_by_subset
        ]

    @classmethod
    def _split(
        cls, features: DataFrame, languages: list[str], broadcast_bytes: int
    ) -> CharacterModels:
        capacity = WeightTable.capacity(broadcast_bytes, len(languages))
        cutoff = _find_frequency_cutoff(features, capacity)
        frequent = features.where(col("frequency") > cutoff).drop("frequency").toArrow()
        table = WeightTable(
            frequent["level"].to_numpy(),
            frequent["value"].to_numpy().view(np.uint64),
            pc.list_flatten(frequent["weights"]).to_numpy().reshape(-1, len(languages)),
        )
        rare = (
            features.where(col("frequency") <= cutoff).drop("frequency")
            if cutoff >= 0
            else None
        )
        return cls(languages, features.sparkSession.sparkContext.broadcast(table), rare)

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `n_symbols`, `has_letter` and each language's `bits` per symbol."""
        if self.rare is None:
            scored = self._weigh_frequent(texts)
        else:
            texts = texts.withColumn("digest", unhex(sha2("text", 256)))
            frequent_scores = self._weigh_frequent(texts)
            rare_scores = self._weigh_rare(texts)
            joined = skew_join_aggregate(frequent_scores, rare_scores, "digest", "left")
            total_weights = coalesce(
                zip_with("weights", "rare_weights", lambda a, b: a + b), "weights"
            )
            scored = joined.withColumn("weights", total_weights).drop(
                "digest", "rare_weights"
            )
        bits = f"transform(weights, weight -> {SYMBOL_BITS} - weight / greatest(n_symbols, 1))"
        return scored.withColumn("bits", expr(bits)).drop("weights")

    def _weigh_frequent(self, texts: DataFrame) -> DataFrame:
        frequent_bc = self.frequent
        passthrough_schema = texts.drop("text").schema

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            ngrams = extract_char_ngrams(chunk["text"].to_pylist())
            return {
                **{name: chunk[name] for name in passthrough_schema.names},
                "n_symbols": np.diff(ngrams.offsets),
                "has_letter": ngrams.has_letter,
                "weights": list(frequent_bc.value.weigh(ngrams)),
            }

        schema = f"{passthrough_schema.toDDL()}, n_symbols long, has_letter boolean, weights array<double>"
        return map_chunks(texts, score_chunk, schema)

    def _weigh_rare(self, texts: DataFrame) -> DataFrame:
        """Compute `rare_weights` for each `digest`. Duplicate texts enter the join only once."""
        frequent_bc = self.frequent

        def find_missing_features(batches):
            for chunk in iter_chunks(batches):
                ngrams = extract_char_ngrams(chunk["text"].to_pylist())
                for level, text_idx, values, counts in frequent_bc.value.absent(ngrams):
                    yield {
                        "digest": chunk["digest"].take(text_idx),
                        "level": np.full(len(text_idx), level),
                        "value": values.view(np.int64),
                        "count": counts,
                    }

        missing = map_batches(
            texts,
            find_missing_features,
            "digest binary, level int, value long, count long",
        )
        weight_sums = [
            expr(f"sum(double(count) * weights[{i}])")
            for i in range(len(self.languages))
        ]
        matched = missing.distinct().join(self.rare, ["level", "value"])
        return matched.groupBy("digest").agg(array(*weight_sums).alias("rare_weights"))


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Return each `model`'s n-grams of every order `n`, with their `context` and raw count (`uses`).

    `count` is the raw count at the highest order, and the continuation count (number of distinct
    predecessors) at lower orders.
    """
    raw_count = F.sum("uses").alias("uses")
    full_ngrams = counts.groupBy("model", "gram").agg(F.sum("count").alias("uses"))
    lower_orders = (
        full_ngrams.withColumn("size", explode(lit(list(range(2, ORDER + 1)))))
        .groupBy(
            "model",
            "size",
            expr(f"gram >>> ({SYMBOL_BITS} * ({ORDER} - size)) AS longer"),
        )
        .agg(raw_count)
        .groupBy(
            "model", expr("size - 1 AS n"), expr(f"longer >>> {SYMBOL_BITS} AS gram")
        )
        .agg(F.count("*").alias("count"), raw_count)
    )
    highest_order = full_ngrams.selectExpr(
        "model", f"{ORDER} AS n", "gram", "uses AS count", "uses"
    )
    context = expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (n - 1)) - 1)")
    return highest_order.unionByName(lower_orders).withColumn("context", context)


def _compute_context_stats(ngrams: DataFrame) -> DataFrame:
    """Compute each context's `total` count, its order's `discount` and the resulting `backoff` weight."""
    raw_discount = "count_if(count = 1) / greatest(count_if(count = 1) + 2 * count_if(count = 2), 1)"
    discounts = ngrams.groupBy("model", "n").agg(
        expr(f"least(greatest({raw_discount}, 0.1D), 0.9D) AS discount")
    )
    contexts = ngrams.groupBy("model", "n", "context").agg(
        F.sum("count").alias("total"),
        F.count("*").alias("followers"),
        F.sum("uses").alias("uses"),
    )
    backoff = expr("discount * followers / total")
    return skew_join_aggregate(contexts, discounts, ["model", "n"]).withColumn(
        "backoff", backoff
    )


def _weights(ngrams: DataFrame) -> DataFrame:
    """Compute each feature's contribution to a symbol's log2 probability, per model."""
    contexts = stored(_compute_context_stats(ngrams))
    terms = ngrams.join(contexts.drop("uses"), ["model", "n", "context"]).selectExpr(
        "model", "n", "gram", "(count - discount) / total AS share", "backoff"
    )
    gain = f"""aggregate(
        chain,
        struct(pow(2, -{SYMBOL_BITS}) AS chance, 0D AS gain),
        (below, term) -> struct(
            term.share + term.backoff * below.chance AS chance,
            log2(1 + term.share / (term.backoff * below.chance)) AS gain)).gain"""
    ngram_weights = (
        ngrams.selectExpr("model", "n AS level", "gram AS value", "uses")
        .withColumn("n", expr("explode(sequence(1, level))"))
        .withColumn("gram", expr(f"value >>> ({SYMBOL_BITS} * (level - n))"))
        .join(terms, ["model", "n", "gram"])
        .groupBy("model", "level", "value", "uses")
        .agg(expr("sort_array(collect_list(struct(n, share, backoff))) AS chain"))
        .selectExpr("model", "level", "value", "uses", f"{gain} AS weight")
    )
    return ngram_weights.union(
        contexts.selectExpr("model", "-n", "context", "uses", "log2(backoff)")
    )


def _group_weights_by_feature(weights: DataFrame, n_languages: int) -> DataFrame:
    """Return each `subset`'s features with a zero-based `frequency` class and per-language `weights`."""
    weights_by_language = f"transform(sequence(0, {n_languages - 1}), place -> zeroifnull(weights[place]))"
    return (
        weights.withColumn("place", col("model") % n_languages)
        .groupBy(expr(f"model DIV {n_languages} AS subset"), "level", "value")
        .agg(
            expr(f"ceil({_CLASSES_PER_DOUBLING} * log2(sum(uses))) AS frequency"),
            expr("map_from_entries(collect_list(struct(place, weight))) AS weights"),
        )
        .withColumn("weights", expr(weights_by_language).cast("array<float>"))
    )


def _find_frequency_cutoff(features: DataFrame, capacity: int) -> int:
    """Return the first frequency class, in descending order, to overflow `capacity`; -1 if all fit."""
    for frequency, count in sorted(
        features.groupBy("frequency").count().collect(), reverse=True
    ):
        capacity -= count
        if capacity < 0:
            return frequency
    return -1
