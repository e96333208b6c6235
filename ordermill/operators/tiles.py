"""A many-to-many equi-join that salts skewed keys to spread them across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.session import materialize_as_parquet

# Target number of rows from each side per salted join key.
TILE_ROWS = 256


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join two DataFrames, splitting each skewed key's matches into a grid of tiles.

    Adaptive query execution detects skew from input size only, so it misses keys with a large join
    output. Each row is hashed to one row or column of its key's grid and replicated along it.
    """
    tagged_keys_df = left_df.selectExpr(*keys, "true AS is_left").union(
        right_df.selectExpr(*keys, "false")
    )
    tile_counts_df = materialize_as_parquet(
        tagged_keys_df.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {tile_rows}) AS _left_tiles"),
            expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _right_tiles"),
        )
        .where("_left_tiles > 1 OR _right_tiles > 1")
    )
    if tile_counts_df.isEmpty():
        return left_df.join(right_df, list(keys))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = f"pmod(xxhash64({', '.join(df.columns)}), greatest(_{side}_tiles, 1))"
        return df.join(tile_counts_df, list(keys), "left").selectExpr(
            *df.columns,
            f"{salt} AS _{side}_tile",
            f"explode(sequence(0L, greatest(_{other_side}_tiles, 1) - 1)) AS _{other_side}_tile",
        )

    salt_cols = ["_left_tile", "_right_tile"]
    salted_right_df = add_salt(right_df, "right", "left").hint("merge")
    return (
        add_salt(left_df, "left", "right")
        .join(salted_right_df, [*keys, *salt_cols])
        .drop(*salt_cols)
    )
