"""Named queries that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`pages` (page_id, url, html) and `benchmark` (item_id, text), each as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.llm import bpe, quality, toxicity_training
from ordermill.llm.decontamination import flag_contaminated
from ordermill.llm.documents import select_distinct_texts, assign_fold
from ordermill.llm.extraction import extract_main_text
from ordermill.llm.language_id import LanguageIdentifier
from ordermill.llm.language_model import BloomModel, UnigramModel
from ordermill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ordermill.llm.repeats import remove_duplicate_substrings
from ordermill.llm.sharding import shard_colocating_duplicates
from ordermill.llm.tasks import stored
from ordermill.llm.toxicity import score_toxicity
from ordermill.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the production vocabulary from `tokenizer_dir`, or the local path in `$TOKENIZER_DIR`."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return Vocabulary.read(spark, tokenizer_dir, TOKENIZER_FILE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-document quality metrics and apply the base and current policies."""
    metrics = stored(quality.compute_quality_metrics(read_table(spark, data_dir)))
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents pass each policy with and without each of its rules."""
    metrics = stored(quality.compute_quality_metrics(read_table(spark, data_dir)))
    return quality.compute_rule_ablations(
        metrics, [quality.BASE_POLICY, quality.CURRENT_POLICY]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model and a unigram baseline trained on a 90% split."""
    docs = select_distinct_texts(read_table(spark, data_dir))
    held_out = assign_fold(10) == 0
    unigram_model = UnigramModel.train(docs.where(~held_out))
    baseline = stored(unigram_model.score(docs))
    scores = stored(BloomModel.train(docs.where(~held_out), unigram_model).score(docs))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on a 75% split."""
    docs = read_table(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = LanguageIdentifier.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, colocating exact duplicates."""
    return shard_colocating_duplicates(
        read_table(spark, data_dir), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids, decode them back to text, and hash both."""
    encoded = bpe.encode(
        read_table(spark, data_dir), read_vocabulary(spark), decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have at least 80% Jaccard similarity."""
    config = SimilarityConfig(shingle_words=4, percent=80)
    return group_near_duplicates(read_table(spark, data_dir), config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = toxicity_training.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


QUERIES = (
    quality_verdicts,
    quality_rule_ablations,
    language_model_scores,
    page_main_texts,
    document_languages,
    balanced_shards,
    repeated_passages,
    token_round_trip,
    benchmark_leaks,
    near_duplicate_groups,
    toxicity_scores,
)
