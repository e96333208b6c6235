import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from ordermill.operators import graphs
from ordermill.operators.graphs import basket_pagerank, connected_components
from ordermill.operators.itemsets import find_frequent_itemsets, count_neighbours
from ordermill.operators.similarity import find_similar_sets
from ordermill.operators.tiles import tiled_join
from tests.support import assert_same_rows, collect_sorted_rows


def random_baskets(seed: int, count: int = 150, items: int = 40) -> dict[str, set[str]]:
    """Generate mostly small baskets and some large ones, with Zipf-distributed item popularity."""
    rng = random.Random(seed)
    catalogue = [f"item{i:03d}" for i in range(items)]
    weights = [1 / (1 + i) for i in range(items)]
    return {
        f"basket{i}": set(
            rng.choices(catalogue, weights, k=rng.choice([1, 2, 3, 5, 9, 14, 30]))
        )
        for i in range(count)
    }


def make_basket_items(spark, baskets, id_col="basket"):
    pairs = [
        {id_col: basket, "item": item}
        for basket, items in baskets.items()
        for item in items
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pairs))


def make_large_baskets(spark, count: int, size: int):
    """Build `count` baskets of the same `size` items, plus one with only the first two items."""
    large_df = spark.range(count * size).selectExpr(
        f"id DIV {size} AS basket", f"id % {size} item"
    )
    return large_df.union(spark.range(2).selectExpr("-1", "id"))


def test_tiled_join_matches_inner_join(spark):
    left = spark.range(300).selectExpr("IF(id < 200, 0, id % 9) AS key", "id AS a")
    right = spark.range(90).selectExpr("IF(id < 50, 0, id % 13) AS key", "id AS b")
    assert collect_sorted_rows(
        tiled_join(left, right, ["key"], 8)
    ) == collect_sorted_rows(left.join(right, "key"))


@pytest.mark.parametrize(("min_support", "tile_rows"), [(6, 256), (4, 5)])
def test_frequent_itemsets_match_brute_force(spark, min_support, tile_rows):
    baskets = random_baskets(seed=min_support)
    levels = find_frequent_itemsets(
        make_basket_items(spark, baskets), min_support, 4, tile_rows
    )
    for size, level in enumerate(levels, start=1):
        counts = Counter(
            s for items in baskets.values() for s in combinations(sorted(items), size)
        )
        expected = [(*items, n) for items, n in counts.items() if n >= min_support]
        assert expected
        assert_same_rows(level.collect(), expected)


def test_large_baskets_add_support_without_enumerating_pairs(spark):
    _, pairs = find_frequent_itemsets(
        make_large_baskets(spark, 2, 200_000), min_support=3, max_size=2
    )
    assert collect_sorted_rows(pairs) == [(0, 1, 3)]


@pytest.mark.parametrize("tile_rows", [256, 12, 2])
def test_neighbour_counts_match_brute_force(spark, tile_rows):
    baskets = random_baskets(seed=1, items=400)
    adjacency: dict[str, set[str]] = {}
    for items in baskets.values():
        for item in items:
            adjacency.setdefault(item, set()).update(items - {item})
    expected = [
        (item, len(neighbours)) for item, neighbours in adjacency.items() if neighbours
    ]
    assert_same_rows(
        count_neighbours(make_basket_items(spark, baskets), tile_rows).collect(),
        expected,
    )


def test_counts_neighbours_in_large_baskets_without_enumerating_pairs(spark):
    counts = count_neighbours(make_large_baskets(spark, 3, 100_000))
    assert collect_sorted_rows(counts.groupBy("neighbours").count()) == [
        (99_999, 100_000)
    ]


@pytest.mark.parametrize(
    ("iterations", "window_rows", "broadcast_scores"),
    [(7, 10_000, 1000), (7, 10_000, 0), (4, 6, 0), (25, 6, 1000)],
)
def test_pagerank_matches_edge_list_reference(
    spark, monkeypatch, iterations, window_rows, broadcast_scores
):
    monkeypatch.setattr(graphs, "BROADCAST_SCORES", broadcast_scores)
    baskets = random_baskets(seed=2)
    edges = Counter(
        (a, b) for items in baskets.values() for a in items for b in items - {a}
    )
    out_weights = Counter(a for a, _ in edges.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (a, b), edge_weight in edges.items():
            next_scores[b] += 0.85 * scores[a] * edge_weight / out_weights[a]
        scores = next_scores
    result = basket_pagerank(
        make_basket_items(spark, baskets), iterations, window_rows=window_rows
    )
    assert_same_rows(result.collect(), scores.items())


@pytest.mark.parametrize(
    ("threshold", "min_size", "tile_rows"), [(0.3, 7, 8), (0.5, 1, 256)]
)
def test_similar_sets_match_brute_force(
    spark, many_partitions, threshold, min_size, tile_rows
):
    sets = random_baskets(seed=3)
    eligible_ids = sorted(
        set_id for set_id, items in sets.items() if len(items) >= min_size
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(eligible_ids, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert any(similarity == threshold for *_, similarity in expected)
    result = find_similar_sets(
        make_basket_items(spark, sets, "set_id"), threshold, min_size, tile_rows
    )
    assert_same_rows(result.collect(), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(5001, 6000).selectExpr("id", "5000")
    pair = spark.range(2).selectExpr("7000 + id", "7001 - id")
    labels = connected_components(chain.union(star).union(pair))
    members: dict[int, set[int]] = {}
    for node, component in labels.collect():
        members.setdefault(component, set()).add(node)
    expected = [set(range(3001)), set(range(5000, 6000)), {7000, 7001}]
    assert sorted(members.values(), key=min) == expected
