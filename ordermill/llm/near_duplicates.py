"""Near-duplicate clustering with similarity sketches, LSH banding and exact Jaccard verification.

One bucket may hold a third of the corpus, so no step compares all pairs within a bucket:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each bucket member is compared with one pivot. The matches form trees, or clusters (`family`).
3. For buckets that still span several clusters, a prefix filter generates the remaining
   cross-cluster candidates without missing any pair that could reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, row_number

from ordermill.llm.documents import select_distinct_texts
from ordermill.llm.sketches import (
    compute_band_keys,
    compute_shingle_hashes,
    shingle_set,
    compute_sketches,
)
from ordermill.llm.tasks import Columns, map_batches, map_chunks, stored
from ordermill.operators.frames import skew_join_aggregate
from ordermill.operators.graphs import connected_components


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of `percent` or more.

    With the default banding, LSH misses a pair at 80% similarity about once in 20 million times.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 4


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words never match. Long texts are not truncated, and the
    threshold is inclusive. Rows that share an id are treated as one document, and rows with a
    null id are dropped.
    """
    texts = select_distinct_texts(docs)
    sketched = _compute_lsh_buckets(texts, similarity)
    memberships = _get_bucket_memberships(sketched.where("doc_id = original_id"))
    candidate_ids = memberships.select("doc_id").distinct()
    texts = stored(texts.join(candidate_ids.hint("shuffle_hash"), "doc_id"))

    pivot_edges = _verified(
        _get_pivot_candidate_pairs(memberships, similarity), texts, similarity
    )
    clusters = _assign_pivot_clusters(memberships, pivot_edges)
    unresolved = texts.join(_find_unresolved_docs(memberships, clusters), "doc_id")
    prefix_edges = _verified(
        _get_prefix_filter_pairs(unresolved, similarity), texts, similarity
    )

    components = _merge_linked_clusters(clusters, pivot_edges.union(prefix_edges))
    return (
        sketched.join(
            components.toDF("original_id", "component_id"), "original_id", "left"
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, original_id) AS component_id",
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's LSH `buckets` and `original_id` (lowest id with equal shingles)."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_hashes(
            chunk["text"], similarity.shingle_words
        )
        sketches = compute_sketches(
            hashes, offsets, similarity.bands * similarity.band_size
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ],
            "buckets": list(compute_band_keys(sketches, similarity.bands)),
        }

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketched = stored(map_chunks(texts, sketch_chunk, schema))
    originals = sketched.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return stored(
        skew_join_aggregate(sketched, originals, "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles > 0, first_id, doc_id) AS original_id",
            "buckets",
        )
    )


def _get_bucket_memberships(originals: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton bucket, with the bucket's `pivot`.

    The pivot is the member with the most collisions across all buckets (`mates`). In a large group
    of near-duplicates this is their common source text, so nearly every comparison with it matches.
    """
    members = originals.where("n_shingles > 0").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_collisions = (
        members.groupBy("bucket").agg(expr("count(*) - 1 AS mates")).where("mates > 0")
    )
    total_collisions = F.sum("mates").over(Window.partitionBy("doc_id"))
    memberships = stored(
        skew_join_aggregate(members, bucket_collisions, "bucket").withColumn(
            "mates", total_collisions
        )
    )
    pivots = memberships.groupBy("bucket").agg(
        expr("max(struct(mates, doc_id, n_shingles)) AS pivot")
    )
    return stored(skew_join_aggregate(memberships, pivots, "bucket"))


def _get_pivot_candidate_pairs(
    memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    size_columns = "n_shingles, pivot.n_shingles"
    return (
        memberships.where("doc_id <> pivot.doc_id")
        .where(
            f"100 * least({size_columns}) >= {similarity.percent} * greatest({size_columns})"
        )
        .selectExpr("doc_id AS a", "pivot.doc_id AS b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the Jaccard threshold on exact, unhashed shingles."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, size=similarity.shingle_words)
        )

        def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a, b = (
                get_shingles(text.as_buffer().to_pybytes()) for text in (text_a, text_b)
            )
            overlap = len(a & b)
            return 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)

        for batch in batches:
            match_mask = list(map(is_similar, batch["text_a"], batch["text_b"]))
            yield {column: batch[column].filter(match_mask) for column in "ab"}

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return stored(map_batches(text_pairs, verify_batches, "a long, b long"))


def _assign_pivot_clusters(memberships: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Assign each candidate to the root (`family`) reached via its highest-ranked matching pivot.

    Edges always point to higher-ranked pivots, so there are no cycles. Each round of pointer
    jumping halves the distance to the root.
    """
    collision_counts = memberships.select("doc_id", "mates").distinct()
    parent_candidates = pivot_edges.join(
        collision_counts.toDF("b", "mates"), "b"
    ).unionByName(collision_counts.selectExpr("doc_id AS a", "doc_id AS b", "mates"))
    parents = parent_candidates.groupBy("a").agg(expr("max(struct(mates, b)).b"))
    clusters = stored(parents.toDF("doc_id", "family"))
    while True:
        grandparents = stored(
            clusters.join(clusters.toDF("family", "beyond"), "family")
        )
        if grandparents.where("family <> beyond").isEmpty():
            return clusters
        clusters = grandparents.selectExpr("doc_id", "beyond AS family")


def _find_unresolved_docs(memberships: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return documents that share a bucket with a not-yet-compared member of another cluster."""
    members = memberships.where("doc_id <> pivot.doc_id").join(clusters, "doc_id")
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(family) <> max(family) AS is_mixed")
    )
    unresolved = skew_join_aggregate(
        members, bucket_flags.where("is_mixed"), "bucket", "semi"
    )
    return stored(unresolved.select("doc_id", "family").distinct())


def _get_prefix_filter_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a superset of the cross-cluster matches by prefix filtering (Xiao et al., 2008).

    Only shingles found in multiple clusters can contribute. Ranked by descending frequency, a
    shingle's `depth` in a text is the maximum possible overlap if it is the rarest shared shingle.
    Texts that share only boilerplate fall below the required depth and are never joined.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_hashes(
            chunk["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        ids = {
            name: np.repeat(chunk[name].to_numpy(), sizes)
            for name in ("doc_id", "family")
        }
        return {
            **ids,
            "size": np.repeat(sizes, sizes),
            "shingle": hashes.view(np.int64),
        }

    def build_overlap_predicate(overlap: str, total_size: str) -> str:
        return f"{100 + similarity.percent} * {overlap} >= {similarity.percent} * ({total_size})"

    shingles = map_chunks(
        texts, explode_shingles, "doc_id long, family long, size long, shingle long"
    )
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("frequency"), expr("min(family) <> max(family) AS crosses")
        )
        .where("crosses")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    depth = row_number().over(frequency_window)
    prefixes = stored(
        skew_join_aggregate(shingles, cross_cluster_shingles, "shingle")
        .select(
            "doc_id", "shingle", "family", "size", depth.cast("long").alias("depth")
        )
        .where(f"100 * depth >= {similarity.percent} * size")
    )
    # Join against distinct keys first to avoid generating all pairs within a cluster.
    join_keys = ["shingle", "family_b", "size_b", "depth_b"]
    larger = prefixes.toDF("b", *join_keys)
    smaller = prefixes.where(build_overlap_predicate("depth", "2 * size"))
    return (
        skew_join_aggregate(smaller, larger.select(*join_keys).distinct(), "shingle")
        .where(
            "family <> family_b AND (size < size_b OR size = size_b AND family < family_b)"
        )
        .where(build_overlap_predicate("least(depth, depth_b)", "size + size_b"))
        .join(larger, join_keys)
        .selectExpr("doc_id AS a", "b")
        .distinct()
    )


def _merge_linked_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge connected clusters and label each candidate with the smallest id in its component."""
    cluster_edges = stored(
        edges.join(clusters.toDF("a", "family_a"), "a")
        .join(clusters.toDF("b", "family_b"), "b")
        .where("family_a <> family_b")
        .selectExpr("family_a AS a", "family_b AS b")
        .distinct()
    )
    if not cluster_edges.isEmpty():
        components = connected_components(cluster_edges).toDF("family", "clan")
        clusters = stored(
            clusters.join(components, "family", "left").selectExpr(
                "doc_id", "coalesce(clan, family) AS family"
            )
        )
    component_ids = clusters.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join_aggregate(clusters, component_ids, "family").select(
        "doc_id", "component_id"
    )
