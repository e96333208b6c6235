"""Cluster each host's pages by layout without shuffling the pages themselves.

Pages with the same set of element label paths share a DOM signature (`kind`). Each signature is
represented by one page with its text stripped. Signatures are then clustered into layouts using the
same similarity rule that wrappers use to accept pages.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.llm.dom import Node, parse
from ordermill.llm.tasks import Columns, map_batches, map_groups, stored
from ordermill.llm.tree_matching import match_trees
from ordermill.llm.wrappers import is_same_layout

# A host's signatures are clustered in groups of about this size, then the leaders are clustered.
_SIGNATURES_PER_GROUP = 1024


def with_dom_signatures(pages: DataFrame, outlined: bool = False) -> DataFrame:
    """Add a DOM signature (`kind`) from `host` and `html`, and optionally the tree's `outline`."""

    def add_signatures(batches):
        for batch in batches:
            signatures, outlines = [], []
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                tree = parse(html.as_py())
                signatures.append(_compute_dom_signature(host, tree))
                outlines.append(
                    json.dumps(_tree_to_outline(tree)) if outlined else None
                )
            yield dict(
                zip(batch.column_names, batch.columns),
                kind=signatures,
                outline=outlines,
            )

    return map_batches(
        pages, add_signatures, f"{pages.schema.toDDL()}, kind long, outline string"
    )


def find_layouts(pages: DataFrame) -> DataFrame:
    """Return `host`, `layout`, `n_pages` and `n_bytes` for each DOM signature (`kind`)."""
    signatures = stored(
        with_dom_signatures(pages.select("host", "html"), outlined=True)
        .groupBy("host", "kind")
        .agg(
            expr("count(*) AS n_pages"),
            expr("sum(octet_length(html)) AS n_bytes"),
            expr("min_by(outline, xxhash64(html)) AS outline"),
        )
    )
    groups_per_host = signatures.groupBy("host").agg(
        expr(f"ceil(count(*) / {_SIGNATURES_PER_GROUP}) AS parts")
    )
    salted = signatures.join(
        stored(groups_per_host.where("parts > 1")), "host", "left"
    ).selectExpr(
        *signatures.columns, "host || '/' || pmod(kind, nvl(parts, 1)) AS part"
    )
    local_clusters = stored(
        map_groups(salted, ["part"], _cluster_signatures, "kind long, leader long")
    )
    leaders = signatures.join(local_clusters.where("kind = leader"), "kind", "semi")
    host_clusters = map_groups(
        leaders, ["host"], _cluster_signatures, "kind long, leader long"
    )
    layouts = local_clusters.join(
        stored(host_clusters.toDF("leader", "layout")), "leader"
    ).drop("leader")
    return stored(signatures.drop("outline").join(layouts, "kind"))


def _compute_dom_signature(host: str, tree: Node) -> int:
    path_trie: dict = {}
    stack = [(tree, path_trie)]
    while stack:
        node, subtrie = stack.pop()
        for child in node.children:
            stack.append((child, subtrie.setdefault(child.label, {})))
    serialized = json.dumps([host, path_trie], sort_keys=True).encode()
    return int.from_bytes(
        hashlib.blake2b(serialized, digest_size=8).digest(), signed=True
    )


def _tree_to_outline(node: Node) -> list:
    return [node.label, *map(_tree_to_outline, node.children)]


def _outline_to_tree(outline: list) -> Node:
    label = outline[0]
    children = list(map(_outline_to_tree, outline[1:]))
    shape = hash((label, *(child.shape for child in children)))
    return Node(label, label, children=children, shape=shape)


def _cluster_signatures(kinds: pa.Table) -> Columns:
    """Run leader clustering on signatures in descending order of page count.

    Each signature is assigned to the first leader with a matching layout, or starts a new cluster.
    """
    kinds = kinds.sort_by([("n_pages", "descending"), ("kind", "ascending")])
    assignments = []
    leaders = []
    by_top_label = defaultdict(list)
    for signature, outline in zip(kinds["kind"].to_pylist(), kinds["outline"]):
        tree = _outline_to_tree(json.loads(outline.as_py()))
        size, labels = sum(1 for _ in tree.walk()), {
            child.label for child in tree.children
        }
        # Only compare trees that share a top-level label, since others cannot be aligned.
        for index in sorted(
            {index for label in labels for index in by_top_label[label]}
        ):
            leader, leader_tree, leader_size = leaders[index]
            if is_same_layout(len(match_trees(tree, leader_tree)), size, leader_size):
                break
        else:
            leader = signature
            for label in labels:
                by_top_label[label].append(len(leaders))
            leaders.append((signature, tree, size))
        assignments.append(leader)
    return {"kind": kinds["kind"], "leader": assignments}
