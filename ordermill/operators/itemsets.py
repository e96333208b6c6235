"""Exact item co-occurrence counts for baskets of any size.

`basket_items` has one row per (`basket`, `item`). No basket is ever collected into a single row or
task. Self-joins only run on groups of bounded size, and the largest baskets are handled by lookups
instead of pair generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, count, desc

from ordermill.operators.frames import union_all
from ordermill.operators.ordered import top_k
from ordermill.operators.tiles import TILE_ROWS, tiled_join
from ordermill.session import materialize, materialize_as_parquet

# An item's membership in the largest baskets is stored as a bitmask in one positive long.
_MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int, tile_rows: int = TILE_ROWS
) -> list[DataFrame]:
    """Return the itemsets in at least `min_support` baskets, for each size from 1 to `max_size`.

    Each row holds the items in ascending order as `item_1`, `item_2`, ..., and a `basket_count`.
    Candidates come from joining frequent itemsets of the previous size that differ only in their
    last item, as in Eclat (Zaki, 2000). MLlib's FP-growth cannot limit the itemset size and
    requires each basket as a single array.
    """
    itemsets_by_size: list[DataFrame] = []
    occurrences = basket_items.selectExpr("basket", "item AS item_1")
    for size in range(1, max_size + 1):
        *prefix_cols, last_col = item_cols = [f"item_{i}" for i in range(1, size + 1)]
        support_counts = occurrences.groupBy(*item_cols).agg(
            count("*").alias("basket_count")
        )
        itemsets_by_size.append(
            materialize(support_counts.where(f"basket_count >= {min_support}"))
        )
        if size < max_size:
            frequent = occurrences.join(itemsets_by_size[-1], item_cols, "left_semi")
            extension_items = materialize(frequent.withColumnRenamed(last_col, "item"))
            pairs = _find_pair_occurrences(
                extension_items, prefix_cols, min_support, tile_rows
            )
            occurrences = pairs.withColumnsRenamed(
                {"a": last_col, "b": f"item_{size + 1}"}
            )
    return itemsets_by_size


def _find_pair_occurrences(
    basket_items: DataFrame, prefix_cols: list[str], min_support: int, tile_rows: int
) -> DataFrame:
    """Return item pairs `a` < `b` with each shared `basket`; complete for every frequent pair.

    A frequent pair shares some basket that is not among the `min_support` - 1 largest of either
    item. Each item is therefore excluded from the self-join in those baskets, which are checked
    afterwards only for the candidate pairs found elsewhere.
    """
    group_keys = [*prefix_cols, "basket"]
    basket_sizes = basket_items.groupBy(*group_keys).agg(count("*").alias("size"))
    large_baskets = materialize_as_parquet(basket_sizes.where(f"size > {tile_rows}"))
    if large_baskets.isEmpty():
        return (
            _rename_item_column(basket_items, "a")
            .join(_rename_item_column(basket_items, "b"), group_keys)
            .where("a < b")
        )

    small_basket_items = basket_items.join(large_baskets, group_keys, "left_anti")
    large_basket_items = basket_items.join(large_baskets, group_keys)
    largest_per_item = top_k(
        large_basket_items,
        [desc("size"), "basket"],
        min_support - 1,
        [*prefix_cols, "item"],
    )
    deferred_items = materialize_as_parquet(
        largest_per_item.select(*group_keys, "item")
    )
    self_join_items = materialize_as_parquet(
        large_basket_items.drop("size").join(
            deferred_items, [*group_keys, "item"], "left_anti"
        )
    )
    pairs = union_all(
        [
            _rename_item_column(small_basket_items, "a").join(
                _rename_item_column(small_basket_items, "b"), group_keys
            ),
            tiled_join(
                _rename_item_column(self_join_items, "a"),
                _rename_item_column(self_join_items, "b"),
                group_keys,
                tile_rows,
            ),
        ]
    ).where("a < b")
    candidates = materialize(pairs.select(*prefix_cols, "a", "b").distinct())

    def find_deferred_pairs(
        deferred_col: str, other_col: str, lookup_df: DataFrame
    ) -> DataFrame:
        candidate_baskets = candidates.join(
            _rename_item_column(deferred_items, deferred_col),
            [*prefix_cols, deferred_col],
        )
        return candidate_baskets.join(
            _rename_item_column(lookup_df, other_col), [*group_keys, other_col]
        )

    all_large_basket_items = deferred_items.unionByName(self_join_items)
    return union_all(
        [
            pairs,
            find_deferred_pairs("a", "b", lookup_df=all_large_basket_items),
            find_deferred_pairs("b", "a", lookup_df=self_join_items),
        ]
    )


def _rename_item_column(basket_items: DataFrame, name: str) -> DataFrame:
    return basket_items.withColumnRenamed("item", name)


def count_neighbours(basket_items: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Count the distinct items that share a basket with each item, omitting items with none.

    Each of the largest baskets is assigned a bit, and an item's bitmask records which contain it.
    Neighbours in those baskets are counted per distinct mask; only other baskets are self-joined.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    largest_baskets = top_k(
        basket_sizes.where(f"size > {tile_rows}"), [desc("size"), "basket"], _MASK_BITS
    )
    basket_bits = materialize(
        largest_baskets.selectExpr("basket", "size", "shiftleft(1L, place - 1) AS bit")
    )
    if basket_bits.isEmpty():
        return _count_neighbours_from_pairs(
            _rename_item_column(basket_items, "a").join(
                _rename_item_column(basket_items, "b"), "basket"
            )
        )

    item_masks = materialize(
        basket_items.join(broadcast(basket_bits), "basket")
        .groupBy("item")
        .agg(bit_or("bit").alias("mask"), F.max("size").alias("largest"))
    )
    other_basket_items = materialize(
        basket_items.join(broadcast(basket_bits), "basket", "left_anti").join(
            item_masks, "item", "left"
        )
    )
    left, right = (
        other_basket_items.selectExpr(
            "basket", f"item AS {side}", f"zeroifnull(mask) AS mask_{side}"
        )
        for side in "ab"
    )
    disjoint_mask_pairs = tiled_join(left, right, ["basket"], tile_rows).where(
        "mask_a & mask_b = 0"
    )
    counts = _count_neighbours_from_pairs(disjoint_mask_pairs).union(
        _count_neighbours_by_mask(item_masks, tile_rows)
    )
    return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))


def _count_neighbours_from_pairs(pairs: DataFrame) -> DataFrame:
    distinct_pairs = pairs.where("a < b").select("a", "b").distinct()
    endpoints = distinct_pairs.selectExpr("explode(array(a, b)) AS item")
    return endpoints.groupBy("item").agg(count("*").alias("neighbours"))


def _count_neighbours_by_mask(item_masks: DataFrame, tile_rows: int) -> DataFrame:
    """Count each item's neighbours in its largest basket, plus any new ones in smaller baskets."""
    masks_by_basket = (
        item_masks.groupBy("mask")
        .count()
        .selectExpr("*", f"explode(sequence(0, {_MASK_BITS - 1})) AS place")
        .where("getbit(mask, place) = 1")
    )
    no_lower_bits = "& (shiftleft(1L, place) - 1) = 0"
    smaller_basket_masks = masks_by_basket.where(f"NOT mask {no_lower_bits}").select(
        "mask", "place"
    )
    additional_neighbours = materialize(
        tiled_join(
            smaller_basket_masks,
            masks_by_basket.withColumnRenamed("mask", "other"),
            ["place"],
            tile_rows,
        )
        .where(f"mask & other {no_lower_bits}")
        .groupBy("mask")
        .agg(F.sum("count").alias("later"))
    )
    return item_masks.join(additional_neighbours, "mask", "left").selectExpr(
        "item", "largest - 1 + zeroifnull(later) AS neighbours"
    )
