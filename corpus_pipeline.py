"""Corpus preprocessing: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels`
and `benchmark`, and processes the full output of the previous stage. Every stage except the last
preserves the columns of `docs`, including any extra ones. Empty input produces empty output. Rows
with a null `doc_id` are dropped, and duplicate IDs resolve to the row whose text sorts last. Null
and empty texts pass every filter and produce no tokens; long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from ordermill.llm import bpe, toxicity_training
from ordermill.llm.decontamination import find_overlaps
from ordermill.llm.documents import deduplicate_by_id
from ordermill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ordermill.llm.queries import read_table, read_vocabulary
from ordermill.llm.repeats import remove_duplicate_substrings
from ordermill.llm.tasks import stored
from ordermill.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model to the labels and drop the documents it classifies as toxic."""
    docs = deduplicate_by_id(docs)
    model = toxicity_training.fit(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle similarity >= 80%)."""
    docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))
    return _exclude_rejected(docs, groups.where("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and drop documents this leaves blank."""
    docs = deduplicate_by_id(docs)
    trimmed = stored(
        remove_duplicate_substrings(docs, length=50)
        .where("n_removed > 0")
        .select("doc_id", "text")
    )
    updates = {"text": trimmed["text"], "n_chars": length(trimmed["text"])}
    columns = [
        (
            coalesce(updates[name], docs[name]).alias(name)
            if name in updates
            else docs[f"`{name}`"]
        )
        for name in docs.columns
    ]
    return (
        docs.join(trimmed.hint("shuffle_hash"), "doc_id", "left")
        .where(trimmed["text"].isNull() | trimmed["text"].rlike(r"\S"))
        .select(*columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its `doc_id`, token `ids` and `n_tokens`."""
    encoded = bpe.encode(deduplicate_by_id(docs), read_vocabulary(spark))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on rejected IDs, materialized so Spark can size them and broadcast a small set."""
    return docs.join(stored(rejected.select("doc_id")), "doc_id", "anti").select(
        docs["*"]
    )
