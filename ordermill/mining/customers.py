"""Customer similarity and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array

from ordermill.operators.codes import CodeBook, build_unique_code
from ordermill.operators.frames import skew_join_aggregate
from ordermill.operators.graphs import connected_components
from ordermill.operators.ordered import top_k
from ordermill.operators.similarity import find_similar_sets
from ordermill.session import materialize


def find_similar_customers(
    sale_lines: DataFrame, threshold: float = 0.3, min_products: int = 7
) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least `threshold`."""
    lines = materialize(
        sale_lines.selectExpr("customer_id AS set_id", "products_id AS item")
    )
    codebook = CodeBook(lines, "set_id")
    purchases = lines.withColumns(
        {"set_id": codebook.code, "item": build_unique_code(lines, "item")}
    ).distinct()
    pairs = find_similar_sets(materialize(purchases), threshold, min_products)
    return codebook.decode(pairs, "a", "b").selectExpr(
        "least(a, b) AS customer_a",
        "greatest(a, b) AS customer_b",
        "shared AS shared_products",
        "similarity",
    )


def resolve_identities(customers: DataFrame, max_accounts: int = 50) -> DataFrame:
    """Cluster accounts that match transitively on email, or on name and city.

    A match key shared by more than `max_accounts` accounts is treated as a placeholder and ignored.
    The cluster id is the smallest customer id in the cluster.
    """
    components = materialize(
        connected_components(_build_identity_edges(customers, max_accounts))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = skew_join_aggregate(
        components, clusters, "component"
    ).withColumnRenamed("node", "customer_id")
    return customers.join(assignments, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _build_identity_edges(customers: DataFrame, max_accounts: int) -> DataFrame:
    """Build edges from the smallest customer id to the others with its email, or name and city."""
    email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    match_keys = customers.selectExpr(
        "customer_id",
        f"stack(2, {email}, NULL, IF(city <> '', name, NULL), city) AS (text, place_name)",
    ).where("text <> ''")
    # One account over the limit is enough to detect a placeholder, so no task shuffles any more.
    account_groups = (
        top_k(
            match_keys, ["customer_id"], max_accounts + 1, keys=["text", "place_name"]
        )
        .groupBy("text", "place_name")
        .agg(sort_array(collect_list("customer_id")).alias("ids"))
        .where(f"size(ids) BETWEEN 2 AND {max_accounts}")
    )
    return account_groups.selectExpr(
        "ids[0] AS a", "explode(slice(ids, 2, size(ids))) AS b"
    )
