import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from ordermill.llm.__main__ import main
from ordermill.llm.documents import select_distinct_texts
from ordermill.llm.parcels import (
    map_buckets,
    pack_records,
    build_record_array,
    unpack_records,
)
from ordermill.llm.tasks import iter_chunks
from ordermill.llm.words import split_on_whitespace_and_punctuation, split_on_whitespace
from tests.llm.support import read_parquet_rows
from tests.support import get_query_plan, collect_sorted_rows


def test_selects_max_text_per_id_as_valid_utf8(spark):
    # The last text is deliberately invalid UTF-8.
    values_sql = "(1, 'a'), (1, 'b'), (1, NULL), (2, NULL), (NULL, 'c'), (3, CAST(X'41FF' AS STRING))"
    docs_df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS docs(doc_id, text)")
    assert collect_sorted_rows(select_distinct_texts(docs_df)) == [
        (1, "b"),
        (2, ""),
        (3, "A\ufffd"),
    ]


def test_chunking_preserves_order_and_never_splits_a_text():
    texts = ["a" * size for size in (0, 3, 500, 0, 40, 40, 40, 1)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3


def test_word_hashes_match_only_for_equal_words():
    tokens = [
        char * size + suffix for char in "a\0" for size in range(40) for suffix in "ab"
    ]
    words = split_on_whitespace(
        pa.array(["skipped", *tokens, " ".join(tokens).upper()])[1:]
    )
    lowercase_hashes, uppercase_hashes = np.split(words.hashes, 2)
    assert (lowercase_hashes == uppercase_hashes).all() and len(
        set(lowercase_hashes)
    ) == len(set(tokens))


def test_word_splitting_lowercases_and_strips_punctuation():
    vocabulary, indices = split_on_whitespace_and_punctuation(
        pa.array(["«ÉTÉ»—it’s\xa02,5", "", "été"])
    ).dictionary()
    assert vocabulary.take(indices).to_pylist() == ["été", "it", "s", "2", "5", "été"]


def test_pack_records_groups_records_by_bucket():
    dtype = np.dtype([("key", "u8"), ("flag", "?")])
    keys = np.arange(1000)
    packed = pa.table(
        pack_records(build_record_array(dtype, key=keys, flag=keys % 2), keys % 300)
    )
    assert unpack_records(packed.slice(299), dtype).tolist() == [
        (299, True),
        (599, True),
        (899, True),
    ]


def test_query_runs_from_cli(spark, small_data, tmp_path):
    main(["page_main_texts", small_data, f"{tmp_path}/texts.parquet"])
    assert len(read_parquet_rows(tmp_path, "texts")) == len(
        read_parquet_rows(small_data, "pages")
    )


def test_buckets_are_evenly_partitioned_with_single_shuffle(spark, capsys):
    packed_df = spark.range(640).selectExpr("int(id % 64) AS bucket", "X'00' AS parcel")
    counts_df = map_buckets(
        packed_df, 64, lambda group: {"parcels": [len(group)]}, "parcels long"
    )
    assert get_query_plan(counts_df, capsys).count("Exchange") == 1
    partition_totals = counts_df.groupBy(spark_partition_id()).sum("parcels").collect()
    assert [total for _, total in partition_totals] == [20] * 32
