"""An exact Jaccard similarity join.

Two sets form a candidate pair if they share a signature: two of their rarer items that hash to the
same bucket (Wang et al., 2016). Candidates are then pruned with a bitmap filter (Sandes et al.,
2020). Neither step produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ordermill.operators.frames import skew_join_aggregate
from ordermill.operators.key_filter import prefilter_by_keys
from ordermill.operators.ordered import with_row_index
from ordermill.operators.tiles import TILE_ROWS, tiled_join
from ordermill.session import materialize

# Number of 64-bit words in each set's bitmap. Each item sets one bit.
_BITMAP_WORDS = 4


def find_similar_sets(
    members_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the pairs of sets `a` < `b` whose Jaccard `similarity` is at least `threshold`.

    `members_df` must have one row per `set_id` and `item`. Sets with fewer than `min_size` items
    are ignored. The `shared` column holds the size of each pair's intersection.
    """
    exact_threshold = Fraction(str(threshold))
    ranked_df = rank_items_by_rarity(members_df, min_size)
    min_overlap = _min_required_overlap(exact_threshold, "size_a", "size_b")
    return (
        find_signature_matches(ranked_df, exact_threshold, min_size, tile_rows)
        .where("(size_a, a) < (size_b, b)")
        .where(_overlap_upper_bound() >= min_overlap)
        .select("a", "b", "size_a", "size_b")
        .distinct()
        .join(ranked_df.selectExpr("set_id AS a", "item"), "a")
        .join(ranked_df.selectExpr("set_id AS b", "item"), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .where(col("shared") >= min_overlap)
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def find_signature_matches(
    ranked_df: DataFrame, threshold: Fraction, min_size: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row for each signature that a set `a` shares with a possibly larger set `b`.

    By the pigeonhole principle, if two sets share more items than there are buckets, two of their
    `num_buckets + 1` rarest shared items fall in the same bucket. The bucket count grows with the
    smaller set, so the number of signatures is linear in set size. Sets that share a frequent item
    become candidates only if they also share a rarer one.
    """

    def get_level(size: str) -> Column:
        """Return the signature level for a set size.

        Level n has 2**(n - 1) buckets. Level 0 is for sets that need an overlap of only one item.
        """
        max_buckets = _min_required_overlap(threshold, size, size) - 1
        log2_level = greatest(length(F.bin(max_buckets)) - 1, lit(1))
        return when(max_buckets > 0, log2_level).otherwise(0)

    min_match_size = f"greatest({min_size}, size * {threshold.numerator} DIV {threshold.denominator})"
    probe_levels = explode(sequence(get_level(min_match_size), get_level("size")))
    index_df = _generate_signatures(
        ranked_df.withColumn("level", get_level("size")), threshold, "size", "a"
    )
    probe_df = _generate_signatures(
        ranked_df.withColumn("level", probe_levels), threshold, min_match_size, "b"
    )
    smaller_sets_df = materialize(index_df)
    larger_sets_df = materialize(
        prefilter_by_keys(probe_df, smaller_sets_df, ["signature"])
    )
    return tiled_join(smaller_sets_df, larger_sets_df, ["signature"], tile_rows)


def _generate_signatures(
    items_df: DataFrame, threshold: Fraction, min_match_size: str, side: str
) -> DataFrame:
    num_buckets = expr("shiftleft(1L, level) DIV 2")
    max_unmatched = col("size") - _min_required_overlap(
        threshold, "size", min_match_size
    )
    item_hash = xxhash64("item")
    bucket = when(num_buckets > 0, pmod(item_hash, num_buckets)).otherwise(item_hash)
    # A bucket holds at most a few dozen items, regardless of set size.
    buckets_df = (
        items_df.where(col("position") <= max_unmatched + num_buckets)
        .groupBy("set_id", "size", "bitmap", "level", bucket)
        .agg(collect_list(item_hash).alias("items"))
    )
    return (
        buckets_df.withColumn("first", explode("items"))
        .withColumn("second", explode("items"))
        .where("first < second OR level = 0")
        .selectExpr(
            "xxhash64(level, first, second) AS signature",
            f"set_id AS {side}",
            f"size AS size_{side}",
            f"bitmap AS bitmap_{side}",
        )
    )


def _min_required_overlap(threshold: Fraction, size: str, other_size: str) -> Column:
    """Return the minimum overlap for sets of these sizes to meet `threshold`, using integer math."""
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()
    return expr(
        f"(({size} + {other_size}) * {numerator} + {denominator - 1}) DIV {denominator}"
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two sets, based on their bitmaps.

    Each differing bit implies at least one item that is in only one of the sets.
    """
    hamming_distance = sum(
        expr(f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    return (col("size_a") + col("size_b") - hamming_distance) / 2


def rank_items_by_rarity(members_df: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's items by ascending frequency, adding `position`, set `size` and `bitmap`.

    Drops sets with fewer than `min_size` items and, after ranking, items found in only one set.
    """
    word_aggs = (
        expr(f"bit_or(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))")
        for word in range(_BITMAP_WORDS)
    )
    sets_df = (
        members_df.withColumn("bit", pmod(F.hash("item"), lit(64 * _BITMAP_WORDS)))
        .groupBy("set_id")
        .agg(count("*").alias("size"), array(*word_aggs).alias("bitmap"))
        .where(col("size") >= min_size)
    )
    item_counts_df = members_df.groupBy("item").agg(count("*").alias("holders"))
    enriched_df = skew_join_aggregate(
        skew_join_aggregate(members_df, sets_df, "set_id"), item_counts_df, "item"
    )
    ranked_df = with_row_index(
        enriched_df, ["holders", "item"], "position", keys=["set_id"]
    )
    return materialize(ranked_df.where("holders > 1").drop("holders"))
