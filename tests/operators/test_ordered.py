import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    desc_nulls_first,
    lag,
    rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ordermill.operators.ordered import (
    top_k,
    with_row_index,
    with_lag,
    with_rank,
    with_exclusive_running_sum,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows share one group, and many values are tied or null."""
    return spark.range(2000, numPartitions=3).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 37)) AS grp",
        "CASE WHEN id % 5 < 2 THEN 50 WHEN id % 5 > 2 THEN pmod(hash(id), 120) - 10 END AS value",
    )


@pytest.mark.parametrize("keys", [[], ["grp"]])
def test_exclusive_running_sum_matches_window_function(rows, keys):
    order_by = [desc("value"), "id"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn("before", zeroifnull(F.sum("value").over(window)))
    assert collect_sorted_rows(
        with_exclusive_running_sum(rows, "value", order_by, "before", keys)
    ) == collect_sorted_rows(expected)


def test_row_index_is_zero_based_per_group(rows):
    expected = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY grp ORDER BY id) - 1"
    )
    assert collect_sorted_rows(
        with_row_index(rows, ["id"], "n", ["grp"])
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("direction", [desc_nulls_first, asc_nulls_last])
def test_ties_share_rank_across_partitions(rows, direction):
    ranked_df = with_rank(rows, "value", direction("value"), "id", "rank")
    expected = rows.withColumn("rank", rank().over(Window.orderBy(direction("value"))))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected)
    collected_ranks = [row.rank for row in ranked_df.collect()]
    assert collected_ranks == sorted(collected_ranks)


def test_lag_crosses_partition_boundaries(rows):
    expected_lag = lag(struct("value")).over(Window.partitionBy("grp").orderBy("id"))
    result = with_lag(rows, ["value"], "grp", ["id"], "before")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rows.withColumn("before", expected_lag)
    )


def test_skewed_group_is_spread_across_partitions(rows):
    indexed_df = with_row_index(rows, ["id"], "n", ["grp"])
    sizes = (
        indexed_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("n")).collect()
    )
    assert max(size for _, size, _ in sizes) < 2000 / 4


def test_top_k_applies_partial_limit_before_shuffle(rows, capsys):
    top_df = top_k(rows, [desc("id")], 2, ["grp"])
    assert [(r.id, r.place) for r in top_df.where("grp = 'hot'").collect()] == [
        (1998, 1),
        (1996, 2),
    ]
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
