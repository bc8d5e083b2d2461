"""Test skew handling: a hot key with a third of all rows is split across partitions."""

import pytest
from pyspark.sql import functions as F

from editpulse.operators.ordered import (
    build_balanced_ordering,
    running_count,
    with_running_aggregates,
)
from editpulse.operators.skew import lookup_join
from editpulse.session import default_settings
from tests.helpers import NO_BROADCASTS, collect_sorted_tuples

ROW_COUNT = 300_000


@pytest.fixture
def rows(spark):
    """Yield skewed data whose hot-key rows tie on ``time``. Disable AQE coalescing to keep eight shuffle partitions."""
    settings = {
        **NO_BROADCASTS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield spark.range(ROW_COUNT).selectExpr(
            "id",
            "if(id % 3 = 0, -1, id % 5000) AS key",
            "if(id % 3 = 0, 7, id) AS time",
        )


def max_partition_rows(df, column: str) -> int:
    by_partition = df.select(F.spark_partition_id().alias("task"), column).groupBy(
        "task"
    )
    return max(
        count
        for _, count, _ in collect_sorted_tuples(
            by_partition.agg(F.count("*"), F.max(column))
        )
    )


def test_running_aggregates_split_hot_key_even_if_input_is_partitioned_by_key(rows):
    ordering = build_balanced_ordering(rows, ["key"], ["time", "id"])
    numbered_df = with_running_aggregates(
        rows.repartition("key"), ordering, number=running_count()
    )
    assert max_partition_rows(numbered_df, "number") < ROW_COUNT / 5
    assert numbered_df.filter("key = -1 AND number <> id / 3 + 1").count() == 0


def test_query_plan_scales_to_thousands_of_range_boundaries(spark):
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = cluster_session.range(ROW_COUNT).selectExpr(
        "id", "if(id < 100000, 0, id) AS time"
    )
    ordering = build_balanced_ordering(df, [], ["time", "id"])
    assert ordering.cut(df).select("_block").distinct().count() > 2000
    numbered_df = with_running_aggregates(df, ordering, number=running_count())
    assert numbered_df.filter("number = id + 1").count() == ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_hot_key_and_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(-1, 4000).selectExpr("id AS key", "-id AS label")
    joined_df = lookup_join(rows, lookup_df, ["key"], how, spread_by="id")
    assert max_partition_rows(joined_df, "id") < ROW_COUNT / 5
    checksum_exprs = ["count(*)", "sum(hash(*))"]
    expected_df = rows.join(lookup_df, "key", how)
    assert collect_sorted_tuples(
        joined_df.selectExpr(checksum_exprs)
    ) == collect_sorted_tuples(expected_df.selectExpr(checksum_exprs))


def test_lookup_join_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            rows,
            spark.range(1).selectExpr("int(id) AS key"),
            ["key"],
            "inner",
            spread_by="id",
        )
