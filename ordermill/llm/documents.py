"""Helpers for the input schema shared by all operators: an integer `doc_id` and a `text`.

Other columns are never read, so their names cannot collide. Null text is treated as empty.

Operators that evaluate each text independently return one row per input row, regardless of its id.
Operators that compare documents need unique ids: they drop rows with a null id and deduplicate by
id, keeping the lexicographically greatest text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    nvl,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from ordermill.llm.tasks import stored


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and sanitized `text` of every row."""
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null `doc_id`. Texts are shuffled only if there are duplicate ids."""
    docs = docs.where("doc_id IS NOT NULL")
    n_rows, n_distinct_ids = docs.select(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_distinct_ids:
        return docs
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, deduplicated by id."""
    return deduplicate_by_id(select_texts(docs))


def apply_per_distinct_row(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct rows and join the results back to every input row.

    Hash partitioning cannot spread identical rows across tasks, so they are deduplicated first.
    `transform` receives the rows with a `digest` join key, which it must return with each result.
    """
    column_hashes = (
        nvl(sha2(col(name).cast("string"), 256), lit("")) for name in df.columns
    )
    keyed_df = df.withColumn("digest", unhex(sha2(concat_ws(" ", *column_hashes), 256)))
    return (
        keyed_df.select("digest")
        .join(transform(stored(keyed_df.distinct())), "digest")
        .drop("digest")
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts also count."""
    return texts.select(F.sum(octet_length("text").cast("long") + 16)).first()[0] or 0


def assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold index, determined only by its id."""
    return crc32(col("doc_id").cast("string")) % n_folds
