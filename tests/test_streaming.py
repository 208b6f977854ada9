"""Tests for streaming jobs with out-of-order data, duplicate deliveries and restarts."""

from datetime import date

import pytest

from regulars.plans import streams, streams_sql
from regulars.sources.storage import publish
from regulars.streaming.activation import SignupActivation
from regulars.streaming.alerts import AdoptionEvents, InactivityAlerts
from regulars.streaming.replay import split_into_batches
from regulars.streaming.sessions import DailyActivity, SessionLanding, VisitStats
from regulars.streaming.spells import WorkingSpells
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    jan,
    collect_rows,
    run_sql,
    interrupt_before_commit,
    table,
    create_visits,
)

ROWS = generate_edge_case_rows()

# (job class, input table names, commits per micro-batch, reference SQL for the expected result)
STREAMING_JOB_CASES = [
    (SessionLanding, ["engagement_feed"], 2, streams_sql.STREAM_LAND_SESSIONS),
    (VisitStats, ["engagement"], 1, streams_sql.STREAM_VISIT_STATS),
    (DailyActivity, ["engagement_feed"], 3, streams_sql.STREAM_DAILY_ACTIVITY),
    (AdoptionEvents, ["engagement"], 1, streams_sql.STREAM_ADOPTION_EVENTS),
    (InactivityAlerts, ["engagement"], 4, streams_sql.STREAM_INACTIVITY_ALERTS),
    (
        SignupActivation,
        ["user_updates", "engagement_feed"],
        3,
        streams_sql.STREAM_SIGNUP_ACTIVATION,
    ),
    (WorkingSpells, ["product_actions"], 2, streams_sql.STREAM_ACTION_SESSIONS),
]


@pytest.mark.parametrize(
    ("job_class", "names", "n_commits", "sql"),
    STREAMING_JOB_CASES,
    ids=[case[0].__name__ for case in STREAMING_JOB_CASES],
)
def test_result_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    spark, awkward_dir, folder, job_class, names, n_commits, sql
):
    def create_job():
        needs_users = job_class in (DailyActivity, InactivityAlerts)
        return job_class(
            spark, folder, *[table(spark, "users", ROWS["users"])] * needs_users
        )

    def publish_batch(batch_id: int) -> None:
        for table_name, input_dir in zip(names, input_dirs):
            publish(
                table(spark, table_name, ROWS[table_name][batch_id::3]).coalesce(1),
                f"{input_dir}/{batch_id}",
            )

    input_dirs = [f"{folder}/{table_name}" for table_name in names]
    publish_batch(0)
    publish_batch(1)
    interrupt_before_commit(
        2 * n_commits, lambda: create_job().catch_up(*input_dirs, max_files=1)
    )
    publish_batch(2)
    create_job().catch_up(*input_dirs)
    assert_same_rows(create_job().read(), run_sql(awkward_dir, sql)[1])


class MicroBatchFeeder:
    """Feed a streaming job one micro-batch per call and return its current output rows."""

    def __init__(self, job):
        self._job, self._count = job, 0

    def __call__(self, batch_df) -> list[tuple]:
        self._count += 1
        publish(batch_df, f"{self._job.folder}/inbox/{self._count}")
        self._job.catch_up(f"{self._job.folder}/inbox")
        return collect_rows(self._job.read())


def day(day_of_month: int) -> date:
    return jan(day_of_month).date()


def test_adoption_event_is_emitted_once_and_updated_by_late_visit(spark, folder):
    job = AdoptionEvents(spark, folder)
    feed_batch = MicroBatchFeeder(job)
    events = feed_batch(create_visits(spark, {1: [10, 12, 15], 2: [1, 2, 3], 3: [1]}))
    assert events == [(1, day(15), day(10)), (2, day(3), day(1))]
    feed_batch(create_visits(spark, {1: [9], 2: [4]}))
    assert collect_rows(job.events.written_after(1)) == [(1, day(12), day(9))]


def test_inactivity_alert_fires_as_event_time_advances_and_is_retracted_by_late_visit(
    spark, folder
):
    feed_batch = MicroBatchFeeder(
        InactivityAlerts(spark, folder, table(spark, "users", [(1,)]))
    )
    assert feed_batch(create_visits(spark, {1: [1], None: [15]})) == []
    assert feed_batch(create_visits(spark, {None: [16]})) == [
        (1, day(1), day(15), None)
    ]
    assert feed_batch(create_visits(spark, {1: [15]})) == []


def test_late_action_merges_two_sessions(spark, folder):
    feed_batch = MicroBatchFeeder(WorkingSpells(spark, folder))
    assert (
        len(
            feed_batch(
                table(spark, "product_actions", [(1, jan(1, 9), 1), (2, jan(1, 10), 1)])
            )
        )
        == 2
    )
    assert feed_batch(table(spark, "product_actions", [(3, jan(1, 9.5), 1)])) == [
        (1, jan(1, 9), jan(1, 10), 3)
    ]


def test_records_with_null_user_id_are_quarantined_once(spark, folder):
    job = SessionLanding(spark, folder)
    records = [(1, jan(1), None, 1, jan(2))]
    feed_batch = MicroBatchFeeder(job)
    assert (
        feed_batch(table(spark, "engagement_feed", records))
        == feed_batch(table(spark, "engagement_feed", records))
        == []
    )
    assert collect_rows(job.quarantine.read()) == records


def test_interrupted_replay_resumes_unless_source_table_changed(
    spark, small_dir, awkward_dir, folder
):
    interrupt_before_commit(
        2, lambda: streams.stream_visit_stats(spark, small_dir, folder)
    )
    resumed_df = streams.stream_visit_stats(spark, small_dir, folder)
    assert_same_rows(resumed_df, run_sql(small_dir, streams_sql.STREAM_VISIT_STATS)[1])
    assert any(
        name.endswith(".changelog") for name in get_file_mtimes(f"{folder}/checkpoint")
    )
    with pytest.raises(ValueError, match="n_rows"):
        streams.stream_visit_stats(spark, awkward_dir, folder)


def test_batches_contain_each_row_once_in_ascending_order(spark):
    feed_df = table(
        spark, "engagement_feed", [(i // 2,) for i in range(60)] + [(None,)]
    )
    batches = [collect_rows(batch_df) for batch_df in split_into_batches(feed_df, 3)]
    assert all(batches) and sum(batches, []) == collect_rows(feed_df)
