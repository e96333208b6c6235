"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermill.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score rank at bucket size kept shard family words n_words seed block host".split()
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with IDs starting at 0 and extra columns that conflict with internal ones."""
    return with_conflicting_columns(
        table(spark, enumerate(texts), "doc_id long, text string")
    )


def with_duplicate_and_null_id_rows(docs_df: DataFrame) -> DataFrame:
    """Append two copies of document 0: an exact duplicate and one with a null ID."""
    first_doc_df = docs_df.where("doc_id = 0")
    return docs_df.union(first_doc_df).union(
        first_doc_df.withColumn("doc_id", lit(None).cast("long"))
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir)}
