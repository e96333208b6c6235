"""Iterative graph algorithms built on joins and aggregates, with reliable checkpointing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from ordermill.operators.frames import skew_join_aggregate
from ordermill.session import materialize, materialize_as_parquet

# Maximum score rows to broadcast. At two 8-byte values per row, this is a few dozen megabytes.
BROADCAST_SCORES = 1_000_000

# Baskets up to this size are summed in a window; larger ones by an aggregate and a join.
WINDOW_ROWS = 10_000

# Number of iterations to run in one query plan before materialising the scores.
_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with a representative node of its `component`.

    Uses randomised contraction (Bögeholz et al., 2020): every node merges into the neighbour with
    the smallest hash, which shrinks the graph by a constant factor. The iteration count for a chain
    is therefore logarithmic in its length, and fully contracted components drop out.
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges)
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = materialize_as_parquet(
            edges.join(representatives.toDF("a", "leader_a"), "a")
            .join(representatives.toDF("b", "leader_b"), "b")
            .where("leader_a <> leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = representatives.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"named_struct('draw', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({a}, {b}) AS candidate"
        )
        .groupBy("node")
        .agg(expr("min(candidate).node AS component"))
    )


def basket_pagerank(
    basket_items: DataFrame,
    iterations: int,
    damping: float = 0.85,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Compute each `item`'s weighted PageRank `score`, with one edge per pair per shared `basket`.

    The edges are never materialised. Contributions are summed per basket and each item receives the
    total minus its own, so an iteration is linear in the input rows regardless of basket size.
    """
    nodes, memberships = _index_memberships(basket_items)
    node_count = max(nodes.count(), 1)
    can_broadcast = node_count <= BROADCAST_SCORES
    is_large = col("size") > window_rows
    large_basket_items = (
        None if memberships.where(is_large).isEmpty() else memberships.where(is_large)
    )
    # Large baskets re-read the scores, so the plan would triple in size with each iteration.
    checkpoint_interval = _ITERATIONS_PER_PLAN if large_basket_items is None else 1

    next_score = (1 - damping) / node_count + damping * col("received")
    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    with _cache_partitioned_by(
        memberships.where(~is_large), "pot" if can_broadcast else "node"
    ) as small_basket_items:
        for remaining in reversed(range(iterations)):
            prev_scores = broadcast(scores) if can_broadcast else scores
            scores = _sum_incoming_scores(
                prev_scores, small_basket_items, large_basket_items
            ).select("node", next_score.alias("score"))
            if remaining % checkpoint_interval == 0:
                scores = materialize_as_parquet(scores)
    return nodes.join(scores, "node").select("item", "score")


def _sum_incoming_scores(
    scores: DataFrame,
    small_basket_items: DataFrame,
    large_basket_items: DataFrame | None,
) -> DataFrame:
    """Sum each node's contributions from the other items in its baskets as `received`."""

    def compute_contributions(memberships: DataFrame) -> DataFrame:
        return memberships.join(scores, "node").selectExpr(
            "pot", "node", "score / weight AS share"
        )

    contributions = compute_contributions(small_basket_items).withColumn(
        "paid_in", F.sum("share").over(Window.partitionBy("pot"))
    )
    if large_basket_items is not None:
        basket_totals = (
            compute_contributions(large_basket_items)
            .groupBy("pot")
            .agg(F.sum("share").alias("paid_in"))
        )
        contributions = contributions.union(
            skew_join_aggregate(
                compute_contributions(large_basket_items), basket_totals, "pot"
            )
        )
    return contributions.groupBy("node").agg(expr("sum(paid_in - share) AS received"))


@contextmanager
def _cache_partitioned_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted by `key`, saving a shuffle and a sort per iteration."""
    num_partitions = max(rows.rdd.getNumPartitions(), 1)
    cached = rows.repartition(num_partitions, key).sortWithinPartitions(key).cache()
    try:
        # The planner only uses a cache's partitioning and ordering once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _index_memberships(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes and basket memberships with numeric item (`node`) and basket (`pot`) IDs.

    Single-item baskets are dropped, and an item's `weight` is its edge count. Numeric IDs shuffle
    much faster than string IDs.
    """
    basket_sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).where("size > 1")
    )
    baskets = materialize(basket_sizes.withColumn("pot", monotonically_increasing_id()))
    memberships = materialize(basket_items.join(baskets, "basket").drop("basket"))
    weights = memberships.groupBy("item").agg(expr("sum(size - 1) AS weight"))
    nodes = materialize(weights.withColumn("node", monotonically_increasing_id()))
    return nodes, materialize(memberships.join(nodes, "item").drop("item"))
