"""Bloom filter pruning that drops non-matching rows before a join's shuffle.

The join keys of the smaller side are hashed into a split-block Bloom filter, which is broadcast as
a table of bounded size. It has no false negatives, and the subsequent join removes false positives.
The false positive rate is a few percent at ten million keys; with far more, every row passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Each key sets one bit in each word of its block. The filter holds at most 8 MB of bits.
_BLOCKS = 2**18
_WORDS = 4


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus any false positives. Keys are null-safe."""
    return split_by_keys(df, keys_df, keys)[0]


def semi_join_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join `df` to `keys_df`, applying a Bloom filter first to reduce the shuffle."""
    return prefilter_by_keys(df, keys_df, keys).join(keys_df, list(keys), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key in `keys_df` and rows that definitely do not."""
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Skip the filter, since equal values of different types hash differently.
        return df, df.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    block_index = f"pmod(shiftright({key_hash}, {6 * _WORDS}), {_BLOCKS})"
    masks = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_WORDS)
    ]
    word_aggs = (expr(f"bit_or({mask}) AS _word_{i}") for i, mask in enumerate(masks))
    bloom_df = broadcast(
        keys_df.groupBy(expr(f"{block_index} AS _block")).agg(*word_aggs)
    )
    bit_checks = (f"(_word_{i} & {mask}) <> 0" for i, mask in enumerate(masks))
    might_match = expr(" AND ".join([f"_block = {block_index}", *bit_checks]))
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )
