from datetime import date

from pyspark.sql.functions import count, expr

from ordermill.operators.frames import (
    fill_gaps,
    skew_join_aggregate,
    compute_subtotals,
    with_columns_no_pushdown,
)
from ordermill.operators.keyed import get_latest_per_key, upsert, build_scd2_history
from tests.support import assert_same_rows, collect_sorted_rows, settings


def values(spark, columns: str, rows: str):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")


def test_filter_does_not_duplicate_no_pushdown_expressions(spark, capsys):
    columns = {"digest": expr("sha1(string(id))")}
    with_columns_no_pushdown(spark.range(9), columns).where(
        "digest > 'a' AND digest < 'c'"
    ).explain()
    assert capsys.readouterr().out.count("sha1") == 1


def test_skew_join_aggregate_splits_skewed_partition(spark, many_partitions, capsys):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        df = spark.range(20_000, numPartitions=8).selectExpr(
            "IF(id % 9 > 0, 1, id) AS key", "id"
        )
        joined_df = skew_join_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 20_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_fill_gaps_inserts_zeros_up_to_upper_bound(spark):
    df = values(
        spark, "grp, step, n, last", "('a', 1, 5, 4), ('a', 3, 6, 4), ('b', 4, 7, 4)"
    )
    assert collect_sorted_rows(fill_gaps(df, "step", ["grp"], until="last")) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 6),
        ("a", 4, 0),
        ("b", 4, 7),
    ]


def test_subtotals_distinguish_null_group_from_grand_total(spark):
    df = values(spark, "place, n", "('x', 1), (NULL, 2)")
    result = compute_subtotals(df, "depth", {0: [], 1: ["place"]}, ["n"])
    assert_same_rows(result.collect(), [(0, None, 3), (1, "x", 1), (1, None, 2)])


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = values(
        spark, "key, at, text", "('k', 2, NULL), ('k', 1, 'old'), ('k', NULL, 'oldest')"
    )
    assert collect_sorted_rows(
        get_latest_per_key(df, ["key"], ["at"], n=count("*"))
    ) == [("k", 2, None, 3)]


def test_upsert_key_matching_is_null_safe(spark):
    current_df = values(spark, "key, n", "('a', 1), ('b', 1), (NULL, 1)")
    changes_df = values(spark, "key, n", "('b', 2), ('c', 2), (NULL, 2)")
    expected = [("a", 1), ("b", 2), ("c", 2), (None, 2)]
    assert_same_rows(upsert(current_df, changes_df, ["key"]).collect(), expected)


def test_scd2_validity_periods_are_contiguous_per_key(spark):
    initial_df = values(spark, "key, n", "('a', 0), ('b', 0)")
    changes_df = values(
        spark, "key, n, day", "('a', 2, DATE '2026-01-09'), ('a', 1, DATE '2026-01-02')"
    )
    first_change = date(2026, 1, 2)
    second_change = date(2026, 1, 9)
    assert collect_sorted_rows(
        build_scd2_history(initial_df, changes_df, "key", "day")
    ) == [
        ("a", 0, None, first_change),
        ("a", 1, first_change, second_change),
        ("a", 2, second_change, None),
        ("b", 0, None, None),
    ]
