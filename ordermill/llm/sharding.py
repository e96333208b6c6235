"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only Spark built-ins.

Linked documents are initially assigned round-robin. In each round they request a move to the shard
with most of their neighbours, and per-shard-pair quotas accept as many moves as capacity allows.
Isolated documents do not affect the edge cut, so they are assigned last to fill spare capacity.
Only aggregated move counts per shard pair are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)

from ordermill.llm.documents import select_distinct_texts
from ordermill.llm.tasks import stored
from ordermill.operators.frames import skew_join_aggregate

# Moves are counted per route: (size bucket of the group being joined, source shard, target shard).
_ROUTE_COLUMNS = ["crowd", "shard", "target"]
MoveCounts = Mapping[tuple[int, int, int], int]


def shard_colocating_duplicates(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard documents, colocating exact duplicates, and add each text's `size` and `text_crc32`.

    `size` is the UTF-8 byte length plus one for a separator. Null and empty texts count as
    duplicates, with size 1 and checksum 0. Long texts are not truncated. A duplicate group that
    does not fit in its shard is split. Rows are deduplicated by id, and null ids are dropped.
    """
    fingerprints = stored(
        select_distinct_texts(docs).selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    digest_groups = fingerprints.groupBy("digest").agg(
        expr("min(doc_id) AS b"), expr("count(*) AS copies")
    )
    duplicates = skew_join_aggregate(
        fingerprints, digest_groups.where("copies > 1"), "digest"
    )
    links = duplicates.selectExpr("doc_id AS a", "b")
    return fingerprints.drop("digest").join(
        assign_shards(fingerprints, links, shards), "doc_id"
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, rounds: int = 10
) -> DataFrame:
    """Assign each `doc_id` a `shard` and a `slot` in it, keeping the edge cut of `links` small.

    Each link connects ids `a` and `b`. Shard row counts differ by at most one, and slots are
    contiguous from 0 in pseudorandom order. The edge cut never increases, and `rounds` caps the
    iterations. Ties are broken by id, so the result is deterministic. Ids and links are
    deduplicated. Null ids, self-loops and links to unknown documents are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ids = docs.select("doc_id").dropna().distinct()
    edges = _build_symmetric_edges(links, ids)
    degrees = stored(edges.groupBy("doc_id").agg(F.count("*").alias("degree")))
    labels = stored(
        _with_group_index(degrees, "position").selectExpr(
            "doc_id", f"CAST(position % {shards} AS INT) AS shard", "degree"
        )
    )
    capacities, loads = (
        _compute_shard_sizes(df.count(), shards) for df in (ids, degrees)
    )
    free_capacity = [capacity - load for capacity, load in zip(capacities, loads)]

    labels, free_capacity = _propagate_labels(edges, labels, free_capacity, rounds)
    isolated_ids = ids.join(degrees, "doc_id", "anti")
    assignments = stored(
        labels.select("doc_id", "shard").union(
            _fill_remaining_capacity(isolated_ids, free_capacity)
        )
    )
    return _with_group_index(assignments, "slot", keys=["shard"])


def _with_group_index(
    docs: DataFrame,
    index_col: str,
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based index within each group, sorted by `order_by` and then pseudorandomly.

    Each group is bucketed by a hash of the id. Buckets are numbered in parallel, then offset by
    the total size of the preceding buckets. Buckets are hash ranges, so the bucket count does not
    affect the result.
    """
    id_hash = xxhash64(lit(index_col), "doc_id")
    bucket_keys = [*keys, *order_by, "slice"]
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = docs.withColumn(
        "slice", shiftright(id_hash, 64 - (8 * n_partitions).bit_length())
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(*order_by, "slice")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_total - col("count")).alias("shift"))
    )
    local_index = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_hash, "doc_id"))
        - 1
    )
    return bucketed.join(offsets, bucket_keys).select(
        *docs.columns, (col("shift") + local_index).alias(index_col)
    )


def _compute_shard_sizes(count: int, shards: int) -> list[int]:
    return [count // shards + (shard < count % shards) for shard in range(shards)]


def _build_symmetric_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return distinct (`doc_id`, `other`) edges in both directions for each valid link."""
    valid_links = links.select("a", "b").where("a <> b")
    for endpoint in "ab":
        valid_links = skew_join_aggregate(
            valid_links, ids.toDF(endpoint), endpoint, "semi"
        )
    symmetric_expr = "inline(array(struct(a AS doc_id, b AS other), struct(b AS doc_id, a AS other)))"
    return stored(valid_links.selectExpr(symmetric_expr).distinct())


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, free_capacity: list[int], rounds: int
) -> tuple[DataFrame, list[int]]:
    was_stalled = False
    for round_idx in range(rounds):
        candidates = stored(_find_candidate_moves(edges, labels))
        if candidates.isEmpty():
            break
        moves = stored(
            _drop_conflicting_moves(candidates, edges, leaves_first=round_idx % 2 == 0)
        )
        demand = {
            row[:-1]: row[-1]
            for row in moves.groupBy(*_ROUTE_COLUMNS).count().collect()
        }
        quotas, free_capacity = allocate_move_quotas(demand, free_capacity)
        is_stalled = not any(quotas.values())
        if is_stalled and was_stalled:
            break
        was_stalled = is_stalled
        if not is_stalled:
            accepted_moves = (
                moves
                if quotas == demand
                else _select_moves_within_quotas(moves, quotas)
            )
            with_targets = labels.join(
                accepted_moves.select("doc_id", "target"), "doc_id", "left"
            )
            labels = stored(
                with_targets.selectExpr(
                    "doc_id", "nvl(target, shard) AS shard", "degree"
                )
            )
    return labels, free_capacity


def _find_candidate_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Find documents with more neighbours in a `target` shard than in their current shard.

    `gain` is the difference. `crowd` is floor(log2) of the minimum neighbour degree in the target.
    """
    votes = edges.join(labels.toDF("other", "shard", "crowd"), "other").selectExpr(
        "doc_id", "shard", "1 AS votes", "crowd", "false AS is_home"
    )
    return (
        votes.union(labels.selectExpr("doc_id", "shard", "0", "NULL", "true"))
        .groupBy("doc_id", "shard")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("crowd").alias("crowd"),
            bool_or("is_home").alias("is_home"),
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(votes) AS degree"),
            expr("max(IF(is_home, struct(shard, votes), NULL)) AS home"),
            expr(
                "max(struct(votes, xxhash64(doc_id, shard) AS draw, shard, crowd)) AS best"
            ),
        )
        .selectExpr(
            "doc_id",
            "degree",
            "home.shard",
            "best.shard AS target",
            "best.votes - home.votes AS gain",
            "CAST(log2(best.crowd) AS INT) AS crowd",
        )
        .where("gain > 0")
    )


def _drop_conflicting_moves(
    candidates: DataFrame, edges: DataFrame, leaves_first: bool
) -> DataFrame:
    """Allow at most one of any two neighbours to move, so they cannot swap shards indefinitely.

    Priority alternates between low and high degrees each round, so a move to a full shard does
    not starve its neighbours.
    """
    priorities = candidates.select("doc_id", struct("degree", "doc_id").alias("turn"))
    blocked = (
        edges.join(priorities, "doc_id")
        .join(priorities.toDF("other", "other_turn"), "other")
        .where("other_turn < turn" if leaves_first else "other_turn > turn")
    )
    return candidates.join(blocked.select("doc_id").distinct(), "doc_id", "anti")


def allocate_move_quotas(
    demand: MoveCounts, free_capacity: list[int]
) -> tuple[MoveCounts, list[int]]:
    """Return the move quota for each route and the remaining capacity of each shard.

    Moves in opposite directions are swaps and need no free capacity. Other moves consume capacity
    in the target and release it in the source. Small groups have priority, so oversized groups are
    the ones left split.
    """
    quotas = {
        (size_bucket, source, target): min(
            count, demand.get((size_bucket, target, source), 0)
        )
        for (size_bucket, source, target), count in demand.items()
    }
    free_capacity = list(free_capacity)
    for _, bucket_routes in groupby(sorted(demand), key=lambda route: route[0]):
        routes = list(bucket_routes)
        for _ in free_capacity:
            prev_capacity = list(free_capacity)
            for route in routes:
                _, source, target = route
                extra_moves = min(demand[route] - quotas[route], free_capacity[target])
                quotas[route] += extra_moves
                free_capacity[source] += extra_moves
                free_capacity[target] -= extra_moves
            if free_capacity == prev_capacity:
                break
    return quotas, free_capacity


def _select_moves_within_quotas(moves: DataFrame, quotas: MoveCounts) -> DataFrame:
    """Select the highest-gain moves on each route, up to its quota."""
    quotas_json = json.dumps(
        [
            dict(zip(_ROUTE_COLUMNS, route), quota=quota)
            for route, quota in quotas.items()
        ]
    )
    schema = "array<struct<crowd: int, shard: int, target: int, quota: long>>"
    one_row = moves.sparkSession.range(1, numPartitions=1)
    route_quotas = one_row.select(inline(from_json(lit(quotas_json), schema)))
    ranked = _with_group_index(
        moves.withColumn("cost", -col("gain")), "position", _ROUTE_COLUMNS, ["cost"]
    )
    return ranked.join(broadcast(route_quotas), _ROUTE_COLUMNS).where(
        "position < quota"
    )


def _fill_remaining_capacity(ids: DataFrame, free_capacity: list[int]) -> DataFrame:
    upper_bounds = lit(list(accumulate(free_capacity)))
    shard = size(F.filter(upper_bounds, lambda bound: bound <= col("position")))
    return _with_group_index(ids, "position").select("doc_id", shard.alias("shard"))
