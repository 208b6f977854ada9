"""Tests for applying user-defined functions to each user's sessions."""

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from regulars.operators.habits import build_visit_periods
from regulars.operators.per_user import SlicedAggregator, map_sessions, reduce_sessions
from regulars.plans.sessions_sql import PER_USER_MAP
from regulars.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    jan,
    collect_rows,
    run_sql,
    create_visits,
)


def test_udf_receives_full_history_in_time_order_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    days = {
        user: [(7 * n + user) % 29 + 1 for n in range(user)] for user in range(1, 12)
    }
    result = reduce_sessions(
        create_visits(session, days),
        lambda pdf: list(pdf["ts"].dt.day),
        "days",
        "array<int>",
    )
    assert {user: actual_days for user, actual_days in result.collect()} == {
        user: sorted(days[user]) for user in days
    }


def test_udf_can_return_dataframe_or_none(spark):
    def drop_first_session(pdf: pd.DataFrame) -> pd.DataFrame | None:
        return pdf.iloc[1:].assign(note="again") if len(pdf) > 1 else None

    result = map_sessions(
        create_visits(spark, {1: [3, 1, 2], 2: [5]}),
        drop_first_session,
        "ts timestamp_ntz, note string",
    )
    assert collect_rows(result) == [(1, jan(2), "again"), (1, jan(3), "again")]


def test_large_integers_keep_precision_in_column_with_nulls(spark):
    result = reduce_sessions(
        create_visits(spark, {1: [1], 2: [1, 2]}),
        lambda pdf: 2**62 + 1 if len(pdf) > 1 else None,
        "value",
        "long",
    )
    assert collect_as_dict(result, "user_id", "value") == {1: None, 2: 2**62 + 1}


def create_hot_user_sessions(spark, n_sessions: int, n_days: int = 100):
    ts = F.expr(
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL {n_days} DAYS * (id / {n_sessions})"
    )
    return (
        spark.range(n_sessions)
        .select(ts, F.lit(1).cast("long"), F.lit(1))
        .toDF("ts", "user_id", "visited")
    )


def test_sliced_aggregator_receives_same_slices_with_and_without_hot_keys(
    spark, strained
):
    aggregator = SlicedAggregator(
        30, lambda pdf: f"{list(pdf)} {list(pdf['ts'].dt.dayofyear)}", " | ".join
    )
    days = {1: range(100, 0, -1), 2: [1] * 70, 3: [1, 90]}
    baseline_df, hot_key_df = (
        reduce_sessions(create_visits(session, days), aggregator, "slices", "string")
        for session in (spark, strained)
    )
    assert collect_rows(baseline_df) == collect_rows(hot_key_df)
    assert (
        collect_as_dict(hot_key_df, "user_id", "slices")[3]
        == "['ts', 'user_id', 'visited'] [1] | ['ts', 'user_id', 'visited'] [90]"
    )


def test_condense_applies_to_hot_and_non_hot_users(strained):
    sessions = create_visits(strained, {1: [1] * 70, 2: [1, 1, 2]})
    counts = reduce_sessions(
        sessions, len, "n", "int", condense=lambda df: df.distinct()
    )
    assert collect_rows(counts) == [(1, 1), (2, 2)]


def test_hot_user_slices_run_in_parallel_with_constant_job_count(spark):
    session = spark.newSession()
    context = spark.sparkContext
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    aggregator = SlicedAggregator(
        5,
        lambda pdf: (TaskContext.get().stageId(), TaskContext.get().partitionId()),
        list,
    )

    def count_jobs(n_sessions: int) -> int:
        context.setJobGroup(group := f"busy user with {n_sessions} sessions", group)
        (row,) = reduce_sessions(
            create_hot_user_sessions(session, n_sessions),
            aggregator,
            "tasks",
            "array<array<int>>",
        ).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        stages, partitions = map(set, zip(*row.tasks))
        assert len(stages) == 1 and len(partitions) >= 5
        return len(context.statusTracker().getJobIdsForGroup(group))

    assert count_jobs(200_000) == count_jobs(3_000_000)


@pytest.mark.parametrize("slice_days", [1, 3])
def test_visit_periods_are_independent_of_slice_size(
    spark, strained, awkward_dir, slice_days
):
    for session in (spark, strained):
        periods = build_visit_periods(
            read_table(session, awkward_dir, "engagement"), slice_days=slice_days
        )
        assert_same_rows(periods, run_sql(awkward_dir, PER_USER_MAP)[1])


def test_visit_period_can_span_multiple_slices(spark):
    periods = build_visit_periods(
        create_visits(spark, {1: [1, 2, 2, 3, 4.9, 5, 9]}), hours=96, slice_days=1
    )
    assert collect_rows(periods) == [
        (1, 1, jan(1), jan(4.9), 5),
        (1, 2, jan(5), jan(5), 1),
        (1, 3, jan(9), jan(9), 1),
    ]


def test_unsliced_udf_receives_full_history_regardless_of_size(spark):
    assert collect_rows(
        reduce_sessions(create_hot_user_sessions(spark, 1_200_000), len, "n", "int")
    ) == [(1, 1_200_000)]
