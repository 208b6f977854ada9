"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.running import (
    add_cumulative_counts,
    add_running_aggregates,
    running_max,
    running_sum,
)
from regulars.operators.sessions import session_gaps
from regulars.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    broadcast_join_if_small,
    lookup_join,
    repeat_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with AQE partition coalescing disabled so shuffle partition sizes can be inspected."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def create_skewed_table(spark, n_rows: int = 20_000) -> DataFrame:
    """Create a table where half of the rows have key 0, a quarter have a null key, and the rest have unique keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(n_rows).select("id", key.alias("key"))


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_detected_as_hot(unmerged):
    assert len(HotKeys.find(create_skewed_table(unmerged), "key").tasks_by_hash) == 2
    assert not HotKeys.find(create_skewed_table(unmerged), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(unmerged, how):
    df = create_skewed_table(unmerged)
    lookup = unmerged.range(0, 20_000, 3).select(F.col("id").alias("key"), F.lit("x"))
    joined = lookup_join(df, lookup, ["key"], how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    assert (
        max_partition_fraction(joined)
        < 0.3
        < max_partition_fraction(df.join(lookup, "key", how))
    )


def test_salted_join_handles_mismatched_key_types(unmerged):
    lookup = unmerged.range(2).select(F.col("id").cast("int").alias("key"))
    assert lookup_join(create_skewed_table(unmerged), lookup, ["key"]).count() == 10_001


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    df = session.range(100_000).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_join_if_small(df, df.filter("key < 10"), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        broadcast_join_if_small(df, df.filter("key < 5000"), ["key"])
    )


def test_large_repeat_count_is_distributed_across_partitions(spark):
    repeated = repeat_rows(
        spark.range(1).withColumn("times", F.lit(400_001)), "times", "number"
    )
    stats = repeated.agg(F.count_distinct("number"), F.min("number"), F.max("number"))
    assert collect_rows(stats) == [(400_001, 1, 400_001)]
    assert max_partition_fraction(repeated) < 0.3


def test_hot_user_sessions_are_numbered_across_partitions(unmerged):
    ts = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, id)")
    sessions = unmerged.range(20_000).withColumns(
        {"ts": ts, "user_id": F.lit(1).cast("long"), "visited": F.lit(1)}
    )
    gaps = session_gaps(sessions)
    assert max_partition_fraction(gaps) < 0.3
    assert collect_rows(
        gaps.agg(F.count_distinct("seq"), F.max("seq"), F.sum("gap_hours"))
    ) == [(20_000, 20_000, 333)]


def test_sliced_running_aggregates_match_single_window(spark):
    df = spark.range(500).withColumns(
        {"group": F.col("id") % 3, "x": F.nullif(F.hash("id") % 5, F.lit(1))}
    )
    args = (df, ["group"], ["id"], {"sum": running_sum("x"), "max": running_max("x")})
    expected = add_running_aggregates(*args, totals={"all": "sum"})
    assert_same_rows(
        add_running_aggregates(
            *args, slices=F.floor(F.col("id") / 7), totals={"all": "sum"}
        ),
        expected,
    )


def test_cumulative_counts_order_values_across_full_long_range(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 1, 10**6, 10**6 + 1, 2**63 - 2, 2**63 - 1]
    histogram = spark.createDataFrame(
        [(value, 2) for value in values], "value long, n long"
    )
    expected = [(value, 2, 2 * index, 20) for index, value in enumerate(values)]
    assert (
        collect_rows(add_cumulative_counts(histogram, [], "value", ["n"])) == expected
    )
