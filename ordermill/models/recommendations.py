"""Product recommendations from association rules, with a popularity fallback.

Within this module, `product` is the product's zero-based best-seller rank. The rank shuffles much
faster than an ID and breaks ties in favour of the more popular product. Customer and order IDs are
encoded as compact surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    sequence,
)

from ordermill.operators.codes import CodeBook, build_unique_code
from ordermill.operators.frames import union_all
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.ordered import top_k, with_row_index
from ordermill.session import materialize, materialize_as_parquet

# Added to each product's order count, so that rare products do not yield overconfident rules.
_PRIOR_ORDERS = 10

# Fixed-point scale for votes. Integer sums do not depend on the order of addition.
_VOTE = 10**9

# A customer's fallback candidates are generated in chunks of this size to spread them across tasks.
_PIECE = 1000

# Approximate maximum number of vote rows aggregated by one task.
_VOTES_PER_TASK = 1_000_000


def recommend(
    sale_lines: DataFrame,
    k: int = 10,
    min_support: int = 2,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Return each customer's top `k` products that have sales but that they have not purchased.

    Each purchased product votes for the products that co-occur in at least `min_support` of its
    orders with a confidence of at least `min_confidence`; best sellers also get popularity votes.
    This avoids both a cross join with the catalogue and a self-join of each customer's history.
    """
    raw_lines = materialize(sale_lines.select("customer_id", "order_id", "products_id"))
    customer_codebook = CodeBook(raw_lines, "customer_id")
    encoded_ids = {
        "customer_id": customer_codebook.code,
        "order_id": build_unique_code(raw_lines, "order_id"),
    }
    encoded_lines = materialize(raw_lines.withColumns(encoded_ids).distinct())
    purchases = materialize(encoded_lines.drop("order_id").distinct())
    catalogue = _rank_best_sellers(purchases)
    customer_products = materialize(
        purchases.join(catalogue, "products_id").select("customer_id", "product")
    )
    baskets = encoded_lines.join(catalogue, "products_id").selectExpr(
        "order_id basket", "product item"
    )

    rules = _mine_association_rules(materialize(baskets), min_support, min_confidence)
    scored = _score_candidates(
        customer_products, rules, catalogue.drop("products_id"), k
    )
    top_candidates = top_k(scored, [desc("score"), "product"], k, keys=["customer_id"])
    recommendations = top_candidates.join(catalogue, "product").select(
        "customer_id", "place", "products_id", "score"
    )
    return customer_codebook.decode(recommendations, "customer_id")


def _score_candidates(
    customer_products: DataFrame, rules: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Sum votes into a `score` per customer and candidate, excluding products already purchased.

    Each task emits many times more rows than it reads, a fan-out that adaptive query execution
    cannot predict. The row count is therefore estimated first and used to repartition the votes
    before aggregation.
    """
    rule_votes = customer_products.join(rules, "product").selectExpr(
        "customer_id", "related product", "votes"
    )
    popularity_votes = _get_fallback_candidates(customer_products, k).join(
        popularity, "product"
    )
    already_purchased = customer_products.selectExpr(
        "customer_id", "product", "true AS owned"
    )
    parallelism = customer_products.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        _estimate_max_vote_rows(customer_products, rules, k) // _VOTES_PER_TASK + 1,
    )
    return (
        union_all([rule_votes, popularity_votes, already_purchased])
        .repartition(num_partitions, "customer_id", "product")
        .groupBy("customer_id", "product")
        .agg((F.sum("votes") / _VOTE).alias("score"), bool_or("owned").alias("owned"))
        .where("owned IS NULL")
    )


def _estimate_max_vote_rows(
    customer_products: DataFrame, rules: DataFrame, k: int
) -> int:
    """Estimate an upper bound on the number of vote rows.

    Each purchase yields one row per rule, one `owned` row and one fallback candidate. Each customer
    adds `k` more fallback candidates.
    """
    buyer_counts = customer_products.groupBy("product").agg(count("*").alias("buyers"))
    product_counts = buyer_counts.join(
        rules.groupBy("product").count(), "product", "left"
    )
    (vote_row_count,) = product_counts.selectExpr(
        "zeroifnull(sum(buyers * (zeroifnull(count) + 2)))"
    ).first()
    return (
        vote_row_count
        + k * customer_products.select(approx_count_distinct("customer_id")).first()[0]
    )


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, with each one's share of all distinct purchases as `votes`."""
    buyer_counts = purchases.groupBy("products_id").count()
    ranked = with_row_index(buyer_counts, [desc("count"), "products_id"], "product")
    share = col("count") / ranked.select(F.sum("count")).scalar()
    return materialize_as_parquet(
        ranked.select(
            "products_id", "product", (share * _VOTE).cast("long").alias("votes")
        )
    )


def _mine_association_rules(
    baskets: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine `product` -> `related` rules from exact pair counts; `votes` is scaled confidence."""
    product_counts, pair_counts = find_frequent_itemsets(
        baskets, min_support, max_size=2
    )
    both_directions = "stack(2, item_1, item_2, item_2, item_1) AS (product, related)"
    return materialize_as_parquet(
        pair_counts.selectExpr(both_directions, "basket_count AS together")
        .join(product_counts.toDF("product", "orders"), "product")
        .withColumn("confidence", col("together") / (col("orders") + _PRIOR_ORDERS))
        .where(col("confidence") >= min_confidence)
        .select(
            "product",
            "related",
            (col("confidence") * _VOTE).cast("long").alias("votes"),
        )
    )


def _get_fallback_candidates(customer_products: DataFrame, k: int) -> DataFrame:
    """Return enough best sellers per customer to leave `k` after excluding their purchases."""
    return (
        customer_products.groupBy("customer_id")
        .agg((count("*") + k - 1).alias("deepest"))
        .withColumn("start", expr(f"explode(sequence(0L, deepest, {_PIECE}))"))
        .hint("rebalance")
        .withColumn("end", least(col("start") + _PIECE - 1, "deepest"))
        .select("customer_id", explode(sequence("start", "end")).alias("product"))
    )
