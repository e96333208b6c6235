import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from ordermill.llm import queries, suffixes
from ordermill.llm.repeats import remove_duplicate_substrings
from ordermill.llm.suffixes import rank_suffixes
from ordermill.llm.tasks import stored
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_text,
    read_document_texts,
    with_duplicate_and_null_id_rows,
)
from tests.support import settings


def reference_remove_repeats(texts: dict, min_length: int) -> dict:
    """Return each document's retained bytes and removed spans, computed by brute force."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[pos : pos + min_length] for pos in range(len(data) - min_length + 1)
        ]
        removed_mask = bytearray(len(data))
        for pos in (pos for pos, window in enumerate(windows) if window in seen):
            removed_mask[pos : pos + min_length] = b"\1" * min_length
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = retained_bytes, [(run[0], run[-1] + 1) for run in runs]
    return results


def outcome(df) -> dict:
    return {
        i: (bytes(row.kept), list(map(tuple, row.removed)))
        for i, row in collect_by_id(df).items()
    }


def make_overlapping_texts(seed: int, num_texts: int) -> list[str]:
    """Generate texts by concatenating random substrings of a few sources, some of them periodic."""
    rng = random.Random(seed)
    sources = [
        random_text(1, 80),
        "ab" * 200,
        "é€" * 90,
        "".join(rng.choices("xy", k=400)),
        "z" * 300,
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randint(1, 140)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 5)))
        for _ in range(num_texts)
    ]


@pytest.mark.parametrize("length", [50, 17])
def test_removal_matches_brute_force_across_buckets_and_partitions(
    spark, many_partitions, length
):
    long_text = random_text(2, 40_000)
    texts = [
        *make_overlapping_texts(length, 300),
        None,
        "",
        long_text,
        long_text[90_000:] + "!",
        long_text,
    ]
    docs = with_duplicate_and_null_id_rows(make_corpus(spark, texts))
    actual = outcome(remove_duplicate_substrings(docs, length, block_bytes=20_000))
    assert actual == reference_remove_repeats(dict(enumerate(texts)), length)


def test_removal_boundary_conditions(spark):
    passage = random_text(3, 20)[:50]
    texts = [
        passage + passage,
        "<" + passage[:49],
        passage[:25],
        passage[25:],
        passage + "é",
        passage + "è",
    ]
    rows = collect_by_id(remove_duplicate_substrings(make_corpus(spark, texts)))
    assert [rows[i].n_removed for i in range(6)] == [0, 0, 0, 0, 50, 51]
    assert (bytes(rows[5].kept), rows[5].text) == (b"\xa8", "")


def test_ranks_follow_suffix_order_across_partitions_and_batches(
    spark, many_partitions
):
    texts = [text for text in make_overlapping_texts(4, 40) if len(text.encode()) >= 21]
    all_starts = expr("sequence(0, octet_length(text) - 21) AS starts")
    candidates_df = make_corpus(spark, texts).select("doc_id", "text", all_starts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        rows = rank_suffixes(candidates_df, 21).collect()
    occurrences = {}
    for doc_id, data in enumerate(map(str.encode, texts)):
        for pos in range(len(data) - 20):
            occurrences.setdefault(data[pos : pos + 21], []).append((doc_id, pos))
    prefix_by_location = {
        loc: prefix for prefix, locations in occurrences.items() for loc in locations
    }

    ranked = sorted(
        {(row.rank, prefix_by_location[row.doc_id, row.at]) for row in rows}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(ranked, ranked[1:]))
    assert all(
        row.first_doc_id == occurrences[prefix_by_location[row.doc_id, row.at]][0][0]
        for row in rows
    )
    cross_doc_matches = {
        loc
        for locations in occurrences.values()
        if locations[0][0] != locations[-1][0]
        for loc in locations
    }
    assert (
        cross_doc_matches
        <= {(row.doc_id, row.at) for row in rows}
        < set(prefix_by_location)
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).count() == 0


def test_query_counts_and_digests_match_brute_force(spark, small_data):
    texts = read_document_texts(small_data)
    expected = {
        i: (
            i,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for i, (retained_bytes, spans) in reference_remove_repeats(texts, 50).items()
        for size in [len((texts[i] or "").encode())]
    }
    assert collect_by_id(queries.repeated_passages(spark, small_data)) == expected


def test_ranking_sorts_three_rows_per_50_byte_suffix(spark, monkeypatch):
    row_counts = []

    def store_and_count(df):
        df = stored(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(suffixes, "stored", store_and_count)
    duplicate_docs = make_corpus(spark, [random_text(5, 200)] * 2)
    candidates_df = duplicate_docs.selectExpr(
        "doc_id", "text", "sequence(0, 450, 50) AS starts"
    )
    ranked_df = rank_suffixes(candidates_df, 50).select("doc_id", "at", "first_doc_id")
    assert sorted(ranked_df.collect()) == [
        (i, pos, 0) for i in (0, 1) for pos in range(0, 500, 50)
    ]
    assert sum(row_counts) == 3 * 20


@pytest.mark.parametrize("length", [8, 32, 33, 50, 131])
def test_rank_uses_every_prefix_byte_and_ignores_later_bytes(
    spark, many_partitions, length
):
    # Synthetic variants of one text, with each byte in turn replaced by a very low or high value.
    base = random_text(6, 60)[: length + 2]
    texts = [
        base[:pos] + char + base[pos + 1 :]
        for pos in range(len(base))
        for char in "\0\x7fé"
    ] * 2
    prefixes = [text.encode()[:length] for text in texts]
    candidates_df = make_corpus(spark, texts).selectExpr(
        "doc_id", "text", "array(0) AS starts"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = collect_by_id(rank_suffixes(candidates_df, length))

    ranked = sorted({(row.rank, prefixes[i]) for i, row in rows.items()})
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(ranked, ranked[1:]))
    expected_first_ids = {
        i: prefixes.index(prefix) for i, prefix in enumerate(prefixes)
    }
    assert {i: row.first_doc_id for i, row in rows.items()} == expected_first_ids
