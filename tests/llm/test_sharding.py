import random
import zlib
from collections import defaultdict
from itertools import permutations

from ordermill.llm import queries
from ordermill.llm.sharding import (
    assign_shards,
    allocate_move_quotas,
    shard_colocating_duplicates,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_text,
    read_document_texts,
    table,
    with_duplicate_and_null_id_rows,
)


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def shards_by_text(texts: dict, rows: dict) -> dict:
    text_to_shards = defaultdict(set)
    for doc_id, row in rows.items():
        text_to_shards[texts[doc_id] or ""].add(row.shard)
    return text_to_shards


def test_move_quotas_respect_shard_capacity():
    rng = random.Random(1)
    for _ in range(200):
        shard_pairs = rng.sample(list(permutations(range(4), 2)), 7)
        requested_moves = {
            (rng.randint(0, 1), *pair): rng.randint(1, 9) for pair in shard_pairs
        }
        capacity = [rng.choice([0, 0, 3, 20]) for _ in range(4)]
        quotas, remaining_capacity = allocate_move_quotas(requested_moves, capacity)
        for (move_group, source, target), quota in quotas.items():
            assert 0 <= quota <= requested_moves[move_group, source, target]
            capacity[source], capacity[target] = (
                capacity[source] + quota,
                capacity[target] - quota,
            )
        assert capacity == remaining_capacity and min(remaining_capacity) >= 0


def test_splits_only_duplicate_groups_larger_than_a_shard(spark, many_partitions):
    long_text = random_text(1, 100_000)
    texts = [
        *["hot"] * 200,
        *(f"copy {i % 20}" for i in range(60)),
        *map(str, range(335)),
    ]
    texts += [None, "", long_text, long_text, long_text + "é"]
    rows = collect_by_id(
        shard_colocating_duplicates(
            with_duplicate_and_null_id_rows(make_corpus(spark, texts)), 8
        )
    )
    assert_balanced_and_contiguous(rows.values(), 8)
    text_to_shards = shards_by_text(dict(enumerate(texts)), rows)
    assert [text for text, shards in text_to_shards.items() if len(shards) > 1] == [
        "hot"
    ]
    assert (rows[595].size, rows[595].text_crc32, rows[599].size) == (
        1,
        0,
        len(long_text) + 3,
    )


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    valid_edges = [(a, b) for a in range(120) for b in range(a) if a // 4 == b // 4]
    ignored_edges = [(3, 3), (None, 1), (5, 999), valid_edges[0]]
    edges_df = table(spark, valid_edges + ignored_edges, "a long, b long")
    rows = collect_by_id(
        assign_shards(make_corpus(spark, [""] * 120), edges_df, shards=3, rounds=2)
    )
    assert_balanced_and_contiguous(rows.values(), 3)
    expected_random_cut = len(valid_edges) * 2 / 3
    assert (
        sum(rows[a].shard != rows[b].shard for a, b in valid_edges)
        < expected_random_cut / 2
    )


def test_handles_empty_input(spark):
    assert shard_colocating_duplicates(make_corpus(spark, [])).count() == 0


def test_query_balances_shards_and_colocates_duplicates(spark, small_data):
    texts = read_document_texts(small_data)
    rows = collect_by_id(queries.balanced_shards(spark, small_data))
    assert_balanced_and_contiguous(rows.values(), 8)
    for doc_id, text in texts.items():
        data, row = (text or "").encode(), rows[doc_id]
        assert (*row[1:4], row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "rows",
            None,
        )
    assert all(len(shards) == 1 for shards in shards_by_text(texts, rows).values())
