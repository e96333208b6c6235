"""Market basket analysis. A basket is the distinct products in one order, with no size limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, size, sort_array, struct

from ordermill.operators.codes import CodeBook, build_unique_code
from ordermill.operators.frames import union_all
from ordermill.operators.graphs import basket_pagerank
from ordermill.operators.itemsets import find_frequent_itemsets, count_neighbours
from ordermill.session import materialize


def basket_members(items: DataFrame) -> DataFrame:
    return materialize(_basket_lines(items).distinct())


def _encode_basket_members(items: DataFrame) -> tuple[DataFrame, CodeBook]:
    """Return `basket_members` with both ids encoded, and the codebook for decoding products."""
    lines = _basket_lines(items)
    codebook = CodeBook(lines, "item")
    encoded = lines.withColumns(
        {"basket": build_unique_code(lines, "basket"), "item": codebook.code}
    )
    return materialize(encoded.distinct()), codebook


def _basket_lines(items: DataFrame) -> DataFrame:
    return items.selectExpr("order_id AS basket", "products_id AS item").dropna()


def compute_pair_affinity(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least `min_baskets` baskets."""
    members, codebook = _encode_basket_members(items)
    products, pairs = find_frequent_itemsets(members, min_baskets, max_size=2)
    product_counts = codebook.decode(
        products.withColumn("id", col("item_1")), "id"
    ).select("item_1", struct("id", "basket_count"))
    # Encoding does not preserve sort order, so each pair is ordered after decoding its ids.
    return (
        pairs.join(product_counts.toDF("item_1", "one"), "item_1")
        .join(product_counts.toDF("item_2", "other"), "item_2")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "basket_count"
        )
        .select("a.*", "b.*", "basket_count")
        .toDF("product_a", "baskets_a", "product_b", "baskets_b", "baskets_both")
        .withColumn("all_baskets", _basket_count(members))
        .selectExpr(
            "product_a",
            "product_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            "baskets_both / baskets_a AS confidence_a_to_b",
            "baskets_both / baskets_b AS confidence_b_to_a",
            "double(baskets_both) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def find_frequent_bundles(
    items: DataFrame, min_baskets: int = 10, min_size: int = 2, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of `min_size` to `max_size` products in at least `min_baskets` baskets."""
    members, codebook = _encode_basket_members(items)
    encoded_levels = find_frequent_itemsets(members, min_baskets, max_size)[
        min_size - 1 :
    ]
    levels = [codebook.decode(level, *level.columns[:-1]) for level in encoded_levels]
    itemsets = union_all(
        level.select(
            sort_array(array(*level.columns[:-1])).alias("products"), "basket_count"
        )
        for level in levels
    )
    return itemsets.select(
        "products",
        size("products").alias("set_size"),
        "basket_count",
        (col("basket_count") / _basket_count(members)).alias("support"),
    )


def compute_centrality(items: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the degree and PageRank of each product in the co-purchase graph."""
    members = basket_members(items)
    scored = count_neighbours(members).join(
        basket_pagerank(members, iterations), "item"
    )
    return scored.withColumnRenamed("item", "products_id")


def _basket_count(members: DataFrame) -> Column:
    return members.select(count_distinct("basket")).scalar()
